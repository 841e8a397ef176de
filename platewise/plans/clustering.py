"""Clustered tables that support key lookups without a full scan.

Rows are sorted by *slot*, the hash bucket of their key. Filtering on the requested slots lets
Parquet skip all other row groups and pages using their min/max statistics.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64

from platewise.plans.joins import lookup
from platewise.plans.scratch import materialize, scratch_path, store
from platewise.plans.sizing import fits_broadcast

SLOT = "_slot"
# Bounds the data collected to the driver, regardless of how many keys are requested.
SLOTS = 1 << 16
# Maximum slot ranges per filter. Above this, the ranges with the smallest gaps are merged.
MAX_SLOT_RANGES = 256


def hash_slot(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(SLOTS)).cast("int")


def build_slot_filter(keys_df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a Parquet pushdown filter that matches at least the rows with a key in `keys_df`."""
    slots = sorted(keys_df.select(hash_slot(keys)).distinct().toArrow()[0].to_pylist())
    if not slots:
        return lit(False)
    widest_gaps = sorted(range(1, len(slots)), key=lambda i: slots[i - 1] - slots[i])
    boundaries = [0, *sorted(widest_gaps[: MAX_SLOT_RANGES - 1]), len(slots)]
    ranges = [
        (slots[start], slots[end - 1]) for start, end in zip(boundaries, boundaries[1:])
    ]
    # Ranges that cover most slots touch nearly every page, so filtering is not worth the cost.
    if 2 * sum(last - first + 1 for first, last in ranges) > SLOTS:
        return lit(True)
    return expr(_build_range_predicate(ranges))


def _build_range_predicate(ranges: Sequence[tuple[int, int]]) -> str:
    """Build a SQL predicate for sorted slot ranges, nested to evaluate as a binary search."""
    if len(ranges) == 1:
        return f"{SLOT} >= {ranges[0][0]} AND {SLOT} <= {ranges[0][1]}"
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    in_lower = f"{SLOT} <= {lower[-1][1]}"
    in_upper = f"{SLOT} >= {upper[0][0]}"
    return f"({in_lower} AND {_build_range_predicate(lower)} OR {in_upper} AND {_build_range_predicate(upper)})"


class ClusteredTable:
    """A static table clustered by key for lookups from streaming micro-batches."""

    def __init__(self, df: DataFrame, keys: Sequence[str], in_place: bool = False):
        """With `in_place`, sort within partitions only. This avoids a shuffle and a second copy
        of a very large table, but each key lookup then reads a page from every file."""
        self.keys = list(keys)
        bucketed = df.withColumn(SLOT, hash_slot(keys))
        if in_place:
            path = scratch_path(df.sparkSession, "table")
            self._rows = store(bucketed.sortWithinPartitions(SLOT), path)
        else:
            self._rows = materialize(bucketed)
        self._is_large = not fits_broadcast(self._rows)
        if self._is_large and not in_place:
            self._rows = materialize(self._rows.orderBy(SLOT, *df.columns))

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in `keys_df`."""
        df = self._near(keys_df) if self._is_large else self._rows
        return lookup(
            df.drop(SLOT), keys_df.select(self.keys).distinct(), self.keys, "left_semi"
        )

    def _near(self, keys_df: DataFrame) -> DataFrame:
        """Prefilter rows by slot and key hash, allowing false positives.

        Hashes can fit in a broadcast even when the keys themselves are far too large.
        """
        df = self._rows.filter(build_slot_filter(keys_df, self.keys))
        key_hash = F.hash(*self.keys)
        hashes = materialize(keys_df.select(key_hash.alias("_hash")).distinct())
        if not fits_broadcast(hashes):
            return df
        return df.join(broadcast(hashes), key_hash == col("_hash"), "left_semi")
