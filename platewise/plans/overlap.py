"""An exact set-similarity join that avoids generating pairs from high-frequency elements."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, greatest, least

from platewise import settings
from platewise.plans.joins import lookup, tiled_join
from platewise.plans.ranking import with_row_number, top_n
from platewise.plans.scratch import materialize, materialize_with
from platewise.plans.sizing import shared


def overlapping_pairs(
    members: DataFrame,
    min_shared: int,
    min_jaccard: Fraction = Fraction(0),
    within: Sequence[str] = (),
) -> DataFrame:
    """Return set pairs with at least `min_shared` common elements and `min_jaccard` similarity.

    `members` has one row per set (`owner`) and `element`, with a `weight`. Only sets that match on
    the `within` columns are compared. The result has those columns, `owner_a` < `owner_b`,
    `shared`, `jaccard`, and `product`, the sum of weight products over common elements.

    Uses a self-join on elements when the average number of matches per row is low, and prefix
    filtering otherwise (Chaudhuri et al., ICDE 2006). A set that needs an overlap of r excludes
    its r - 1 most frequent elements (its suffix) from the join, since any qualifying pair still
    matches on another element. Suffix elements are then looked up for the remaining candidates.
    """
    return _OverlapJoin(min_shared, min_jaccard, within).run(members)


class _OverlapJoin:
    def __init__(self, min_shared: int, min_jaccard: Fraction, within: Sequence[str]):
        self.min_shared = min_shared
        self.part = min_jaccard.numerator
        self.whole = min_jaccard.denominator
        self.owner = [*within, "owner"]
        self.element = [*within, "element"]
        self.pair = [*within, "owner_a", "owner_b"]

    def run(self, members: DataFrame) -> DataFrame:
        threshold = settings.COMMON_ELEMENT.of(members)
        df, metrics = materialize_with(self._with_sizes(members), met=avg("frequency"))
        if (metrics["met"] or 0) <= threshold:
            overlaps = self._count(self._meet(df))
        else:
            overlaps = self._count_by_prefixes(
                df, df.filter(col("frequency") > threshold)
            )
        return overlaps.filter(self._is_enough("shared")).selectExpr(
            *self.pair, "shared", "shared / (sizes - shared) AS jaccard", "product"
        )

    def _is_enough(self, overlap: str) -> str:
        """Build a SQL predicate that checks both thresholds using integer arithmetic.

        The `sizes` column must hold the sum of the two set sizes.
        """
        jaccard_condition = (
            f"({overlap}) * {self.part + self.whole} >= sizes * {self.part}"
        )
        return f"{overlap} >= {self.min_shared} AND {jaccard_condition}"

    def _with_sizes(self, members: DataFrame) -> DataFrame:
        """Add set `size` and element `frequency`, dropping rows that cannot affect the result."""
        members = shared(members)
        sizes = members.groupBy(self.owner).agg(count("*").alias("size"))
        frequencies = members.groupBy(self.element).agg(count("*").alias("frequency"))
        with_size = lookup(
            members, sizes.filter(col("size") >= self.min_shared), self.owner
        )
        return lookup(
            shared(with_size), frequencies.filter("frequency > 1"), self.element
        )

    def _meet(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Self-join `df`, returning one row per element shared by two sets of compatible size."""
        columns = ["owner", "weight", "size", *extra_columns]
        left, right = (
            df.selectExpr(
                *self.element, *(f"{name} AS {name}_{side}" for name in columns)
            )
            for side in "ab"
        )
        min_size = least("size_a", "size_b")
        max_size = greatest("size_a", "size_b")
        return (
            tiled_join(left, right, self.element)
            .filter("owner_a < owner_b")
            .filter(min_size * self.whole >= max_size * self.part)
            .selectExpr(
                "*",
                "size_a + size_b AS sizes",
                "1L AS shared",
                "weight_a * weight_b AS product",
            )
        )

    def _count(self, matches: DataFrame, *extra_columns: str) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in ("shared", "product"))
        return matches.groupBy(*self.pair, "sizes", *extra_columns).agg(*totals)

    def _held_back(self, frequent: DataFrame) -> DataFrame:
        frequency_desc = [desc("frequency"), desc("element")]
        if not self.part:
            return top_n(frequent, self.owner, frequency_desc, self.min_shared - 1)
        ranked = with_row_number(frequent, self.owner, frequency_desc, "rank")
        return ranked.filter(
            f"rank < {self.min_shared} OR rank * {self.whole} < size * {self.part}"
        )

    def _count_by_prefixes(self, df: DataFrame, frequent: DataFrame) -> DataFrame:
        suffixes = shared(self._held_back(frequent))
        cutoffs = suffixes.groupBy(self.owner).agg(
            count("*").alias("held"), expr("min(struct(frequency, element)) AS cut")
        )
        prefixes = lookup(df, cutoffs, self.owner, "left").fillna(0, ["held"])
        prefixes = materialize(
            prefixes.filter("held = 0 OR struct(frequency, element) < cut")
        )

        # The prefix join covers elements before the lower of the two cutoffs. The set with that
        # cutoff has all its other elements in its suffix, so only those need a lookup in the
        # other set.
        matches = self._meet(prefixes, "held", "cut").selectExpr(
            "*",
            "coalesce(cut_a <= cut_b, held_b = 0) AS a_cuts_first",
            "if(a_cuts_first, held_a, held_b) AS held",
        )
        prefix_overlaps = self._count(matches, "a_cuts_first", "held")
        candidates = materialize(
            prefix_overlaps.filter(self._is_enough("shared + held"))
        )
        suffix_matches = self._look_up_held(
            candidates.filter("held > 0"), suffixes, frequent
        )
        return self._count(
            candidates.select(suffix_matches.columns).unionByName(suffix_matches)
        )

    def _look_up_held(
        self, candidates: DataFrame, suffixes: DataFrame, frequent: DataFrame
    ) -> DataFrame:
        pairs = candidates.selectExpr(
            *self.pair,
            "sizes",
            "if(a_cuts_first, owner_a, owner_b) AS owner",
            "if(a_cuts_first, owner_b, owner_a) AS partner",
        )
        probes = shared(
            lookup(pairs, suffixes.select(*self.owner, "element", "weight"), self.owner)
        )
        partners = frequent.selectExpr(
            *self.element, "owner AS partner", "weight AS other_weight"
        )
        return lookup(probes, partners, [*self.element, "partner"]).selectExpr(
            *self.pair, "sizes", "1L AS shared", "weight * other_weight AS product"
        )
