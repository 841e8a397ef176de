"""Item-to-item collaborative filtering based on co-occurrence counts.

Let n(u, b) be the number of ratings by user u of business b. The co-occurrence count C(a, b) is the
sum of n(u, a) * n(u, b) over all users. The row total T(a) sums C(a, b) over all b, including a.
A user's score for a is the sum of C(a, b) * star_sum(u, b) over their businesses, divided by T(a).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    expr,
)

from platewise import settings
from platewise.operators.ratings import RATING_COLUMNS, VISIT_KEY, rating_matrix
from platewise.plans.gathering import KeyPartitioner
from platewise.plans.joins import lookup, lookup_stored, tiled_join
from platewise.plans.scratch import materialize, materialize_with
from platewise.plans.short_ids import run_with_short_ids
from platewise.plans.sizing import (
    expanding_task_count,
    fits_broadcast,
    shared,
    task_count,
)

PAIR_KEY = ["item_a", "item_b"]


def user_sizes(matrix: DataFrame) -> DataFrame:
    """Count the businesses (`history`) and ratings (`user_rows`) for each user."""
    aggregates = count("*").alias("history"), F.sum("n").alias("user_rows")
    return matrix.groupBy("user_id").agg(*aggregates)


def with_user_sizes(matrix: DataFrame) -> DataFrame:
    return lookup(matrix, user_sizes(matrix), "user_id")


def row_totals(sized_matrix: DataFrame, *extra_columns: str) -> DataFrame:
    """Compute T(a) as `row_total` without pairs, as a rating co-occurs with all of its user's."""
    total = expr("sum(n * user_rows) AS row_total")
    return sized_matrix.groupBy("business_id", *extra_columns).agg(total)


def _as_side(matrix: DataFrame, side: str) -> DataFrame:
    return matrix.selectExpr("user_id", f"business_id AS item_{side}", f"n AS n_{side}")


def sum_pairs(terms: DataFrame, items: DataFrame, *sum_exprs: str) -> DataFrame:
    """Aggregate `sum_exprs` by pair. `items` is a cheap table used to detect hot `item_a` keys.

    Pairs of the same business stay adjacent so that its id compresses well.
    """
    partitioner = KeyPartitioner(items, "item_a", expanding_task_count(items))
    return partitioner.apply(
        terms, lambda df: df.groupBy(PAIR_KEY).agg(*map(expr, sum_exprs))
    )


def pair_counts(matrix: DataFrame) -> DataFrame:
    """Compute C(a, b) as `cooccurrence` for `item_a <= item_b` from a materialized rating matrix."""
    pairs = tiled_join(_as_side(matrix, "a"), _as_side(matrix, "b"), ["user_id"])
    unordered = pairs.filter("item_a <= item_b")
    return sum_pairs(unordered, _as_side(matrix, "a"), "sum(n_a * n_b) AS cooccurrence")


def pair_count_changes(old_matrix: DataFrame, delta: DataFrame) -> DataFrame:
    """Compute the change in `pair_counts` from adding the counts `n` in `delta` to `old_matrix`.

    Only pairs with a changed item are generated. If d is the delta and s is the sum of the old and
    new counts, a user's product for (a, b) changes by (d(a) * s(b) + d(b) * s(a)) / 2.
    """
    affected = lookup(
        old_matrix, delta.select("user_id").distinct(), "user_id", "left_semi"
    )
    old_plus_new = shared(
        affected.selectExpr(*VISIT_KEY, "2 * n AS n")
        .unionByName(delta.select(*VISIT_KEY, "n"))
        .groupBy(VISIT_KEY)
        .agg(F.sum("n").alias("n"))
    )
    cross_terms = tiled_join(
        _as_side(delta, "a"), _as_side(old_plus_new, "b"), ["user_id"]
    )
    ordered = cross_terms.selectExpr(
        "least(item_a, item_b) AS item_a",
        "greatest(item_a, item_b) AS item_b",
        "n_a * n_b * if(item_a = item_b, 2, 1) AS doubled",
    )
    return sum_pairs(
        ordered, _as_side(old_plus_new, "a"), "sum(doubled) div 2 AS cooccurrence"
    )


def to_ordered_pairs(pairs: DataFrame) -> DataFrame:
    """Expand unordered pairs into ordered (`item`, `neighbor`) rows. A self-pair stays one row."""
    other_columns = [name for name in pairs.columns if name not in PAIR_KEY]
    return pairs.withColumn(
        "item", explode(array_distinct(array(*PAIR_KEY)))
    ).selectExpr(
        "item", "if(item = item_a, item_b, item_a) AS neighbor", *other_columns
    )


def item_weights(reviews: DataFrame) -> DataFrame:
    """Build the full model: C(a, b), T(a) and their ratio for every co-occurring ordered pair.

    Pair terms are shuffled once, along with their row totals. Only businesses with too many terms
    for a single task are partially aggregated before the shuffle.
    """
    matrix = materialize(rating_matrix(reviews))
    max_terms = settings.ROWS_PER_TASK.of(matrix)
    items, stats = materialize_with(
        _item_blocks(matrix, max_terms), terms=F.sum("terms")
    )
    num_tasks = max(
        task_count(matrix), (stats["terms"] or 0) // settings.PAIR_TERMS.of(matrix)
    )
    left = materialize(lookup(matrix, items.drop("terms"), "business_id"))
    terms = tiled_join(left, _as_side(matrix, "b"), ["user_id"]).selectExpr(
        "circle",
        "business_id AS item",
        "item_b AS neighbor",
        "row_total",
        "n * n_b AS term",
    )

    def sum_terms(terms: DataFrame) -> DataFrame:
        pairs = terms.groupBy("circle", "item", "neighbor", "row_total")
        return pairs.agg(F.sum("term").alias("cooccurrence"))

    repartitioned = terms.filter("circle IS NOT NULL").repartition(num_tasks, "circle")
    edges = sum_terms(repartitioned).unionByName(
        sum_terms(terms.filter("circle IS NULL"))
    )
    weight = "cooccurrence / row_total AS weight"
    return edges.selectExpr("item", "neighbor", "cooccurrence", "row_total", weight)


def _item_blocks(matrix: DataFrame, max_terms: int) -> DataFrame:
    """Compute each business's `row_total`, term count (`terms`) and block id (`circle`).

    The block id is null for businesses with more than `max_terms` terms. A block holds up to about
    `max_terms` terms from businesses with the same most active visitor. These businesses share many
    neighbors, whose ids compress well when they are shuffled and written together.
    """
    items = (
        with_user_sizes(matrix)
        .groupBy("business_id")
        .agg(
            expr("sum(n * user_rows) AS row_total"),
            expr("sum(history) AS terms"),
            expr("max(struct(history, hash(user_id) AS name)) AS visitor"),
        )
    )
    bucket = f"pmod(xxhash64(business_id), ceil(terms / {max_terms} * visitor.history))"
    block_id = expr(f"if(terms <= {max_terms}, hash(visitor.name, {bucket}), NULL)")
    return items.withColumn("circle", block_id).drop("visitor")


def predicted_scores(reviews: DataFrame, pairs: DataFrame) -> DataFrame:
    """Score user-business `pairs` with a `CooccurrenceModel` built from `reviews`."""

    def score_pairs(reviews: DataFrame, pairs: DataFrame) -> DataFrame:
        return CooccurrenceModel(materialize(rating_matrix(reviews))).score(pairs)

    return run_with_short_ids(
        score_pairs,
        reviews.select(RATING_COLUMNS),
        materialize(pairs.select(VISIT_KEY)),
    )


class CooccurrenceModel:
    """Compute exact scores from the rating matrix without building the full co-occurrence matrix.

    A score is a dot product of user weights (`tastes`) and candidate feature values (`traits`).
    Usually a feature is a business b: the user's weight is their star sum for b, and a candidate's
    value is its co-occurrence with b. A user v with a long history would add a quadratic number of
    pairs, so v becomes a single feature instead. A candidate's value is then n(v, a), and a user's
    weight is the overlap of their history with v's. Popular (`busy`) businesses always remain
    separate features, because otherwise nearly every user would overlap with every long history.
    Feature names are ids prefixed with `b` for a business or `u` for a user.
    """

    def __init__(
        self,
        matrix: DataFrame,
        users: DataFrame | None = None,
        long_history: int | None = None,
        busy_business: int | None = None,
    ):
        """Build the model from a materialized rating matrix and, optionally, its `user_sizes`.

        All matrix columns are kept in `visits`. The `long_history` and `busy_business` thresholds
        default to the session settings. They affect the features but not the scores.
        """
        long_history = long_history or settings.LONG_HISTORY.of(matrix)
        busy_business = busy_business or settings.BUSY_BUSINESS.of(matrix)
        sized_matrix = lookup(
            matrix, user_sizes(matrix) if users is None else users, "user_id"
        )
        visitor_counts = matrix.groupBy("business_id").agg(count("*").alias("visitors"))
        popular_businesses = materialize(
            visitor_counts.filter(col("visitors") > busy_business)
        )
        if not fits_broadcast(popular_businesses):
            sized_matrix = shared(sized_matrix)
        flagged = lookup_stored(
            sized_matrix, popular_businesses, "business_id", "left"
        ).withColumns(
            {
                "busy": col("visitors").isNotNull(),
                "long_history": col("history") > long_history,
            }
        )
        self.visits, stats = materialize_with(
            flagged.drop("visitors", "history"), long_history=count_if("long_history")
        )
        self.has_long_histories = bool(stats["long_history"])

    def visitor_features(self) -> DataFrame:
        """Return how much (`scale`) one rating by each user adds to each `feature` of a business."""
        item_features = self.visits.filter("busy OR NOT long_history").selectExpr(
            "user_id", "'b' || business_id AS feature", "n AS scale"
        )
        if not self.has_long_histories:
            return item_features
        users = self.visits.filter("long_history").select("user_id").distinct()
        user_features = users.selectExpr(
            "user_id", "'u' || user_id AS feature", "1L AS scale"
        )
        return item_features.unionByName(user_features)

    def traits(self, visits: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
        """Compute feature values per business. `visits` must hold all rows for those businesses."""
        rating_counts = visits.select(*VISIT_KEY, "n", *extra_columns)
        terms = lookup(rating_counts, self.visitor_features(), "user_id")
        value = expr("sum(n * scale) AS value")
        return terms.groupBy("business_id", *extra_columns, "feature").agg(value)

    def tastes(self, visits: DataFrame, user_columns: Sequence[str] = ()) -> DataFrame:
        """Add `feature` and `weight` to `visits`, and append rows for overlaps with long histories.

        Of the other columns, appended rows populate only `user_id`, `long_history` and
        `user_columns`.
        """
        direct_weights = visits.selectExpr(
            "*", "'b' || business_id AS feature", "star_sum AS weight"
        )
        if not self.has_long_histories:
            return direct_weights
        long_histories = self.visits.filter("long_history AND NOT busy").selectExpr(
            "business_id", "'u' || user_id AS feature", "n AS scale"
        )
        # This join has no hot keys, since popular businesses are filtered out on both sides.
        overlaps = (
            visits.filter("NOT busy")
            .join(long_histories, "business_id")
            .groupBy("user_id", "long_history", *user_columns, "feature")
            .agg(expr("sum(star_sum * scale) AS weight"))
        )
        return direct_weights.unionByName(overlaps, allowMissingColumns=True)

    def _traits_of(self, pairs: DataFrame) -> DataFrame:
        business_ids = pairs.select("business_id").distinct()
        return self.traits(
            shared(lookup(self.visits, business_ids, "business_id", "left_semi"))
        )

    def score(self, pairs: DataFrame) -> DataFrame:
        """Compute the `score` for each user-business pair, regardless of location.

        The score is null if the user or the business is not in the model.
        """
        users = self.visits.select("user_id", "long_history").distinct()
        query_pairs = shared(pairs.select(VISIT_KEY).distinct())
        query_pairs = materialize(lookup(query_pairs, users, "user_id", "left"))
        user_weights = self.tastes(self.visits).select("user_id", "feature", "weight")
        feature_values = self._traits_of(query_pairs)
        if self.has_long_histories:
            feature_values = shared(feature_values)

        terms = lookup(query_pairs.filter("NOT long_history"), user_weights, "user_id")
        terms = lookup(shared(terms), feature_values, ["business_id", "feature"])
        if self.has_long_histories:
            # Long-history users have too many features, so join the business's features first.
            extra_terms = tiled_join(
                query_pairs.filter("long_history"), feature_values, ["business_id"]
            )
            terms = terms.unionByName(
                lookup(shared(extra_terms), user_weights, ["user_id", "feature"])
            )
        dot_products = terms.groupBy(VISIT_KEY).agg(
            expr("sum(weight * value) AS product")
        )
        return (
            lookup(query_pairs, row_totals(self.visits), "business_id", "left")
            .join(dot_products, VISIT_KEY, "left")
            .join(self.visits.select(*VISIT_KEY, "n"), VISIT_KEY, "left")
            .selectExpr(
                *VISIT_KEY,
                "if(long_history IS NULL, NULL, coalesce(product, 0) / row_total) AS score",
                "n IS NOT NULL AS visited",
            )
        )

    def score_terms(self, pairs: DataFrame) -> DataFrame:
        """Break scores down into their terms. Intended for a few businesses per user.

        Returns a row for each business in the user's history (`source_id`) that co-occurs with the
        scored business. Its contribution to the score is `product` divided by `row_total`.
        """
        join_keys = ["business_id", "source_id"]
        sources = self.visits.selectExpr(
            "user_id", "business_id AS source_id", "star_sum"
        )
        terms = shared(lookup(sources, pairs.select(VISIT_KEY), "user_id"))
        counts = (
            self._traits_of(pairs)
            .filter(col("feature").startswith("b"))
            .selectExpr("business_id", "substr(feature, 2) AS source_id", "value")
        )
        if self.has_long_histories:
            long_histories = self.visits.filter("long_history")
            source_visits = long_histories.filter("NOT busy").selectExpr(
                "user_id", "business_id AS source_id", "n AS scale"
            )
            pair_visits = lookup(
                shared(terms.select(join_keys).distinct()), source_visits, "source_id"
            )
            co_visits = lookup(
                shared(pair_visits), long_histories.select(*VISIT_KEY, "n"), VISIT_KEY
            )
            counts = counts.unionByName(
                co_visits.selectExpr(*join_keys, "n * scale AS value")
            )
            counts = counts.groupBy(join_keys).agg(F.sum("value").alias("value"))
        products = lookup(terms, counts, join_keys)
        return products.selectExpr(
            *VISIT_KEY, "source_id", "star_sum * value AS product"
        )
