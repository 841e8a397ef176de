"""Skew-resistant equi-joins that split hot keys across multiple tasks."""

from collections.abc import Sequence
from contextvars import copy_context
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from platewise import settings
from platewise.plans.scratch import materialize, materialize_with
from platewise.plans.sizing import (
    fits_broadcast,
    is_small,
    shared,
    stored_bytes,
    task_count,
)

# Caps the broadcast list of salted keys. Any key beyond the cap is joined unsalted
# and accounts for less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000
# Hash buckets for hot key detection. Only buckets with enough rows to hold a hot key are searched.
KEY_BUCKETS = 4_096
# Estimated broadcast size of a row with one word and a few numeric columns.
WORD_ROW_BYTES = 100


def explode_range(count: Column | str) -> Column:
    """Generate one row for each integer from 0 to `count` - 1."""
    count = col(count) if isinstance(count, str) else count
    return explode(sequence(lit(0).cast("long"), count - 1))


class SkewedFacts:
    """A fact table with possibly skewed keys. Hot keys are counted once and reused across joins."""

    def __init__(self, df: DataFrame, on: str | Sequence[str]):
        self.rows = df
        self.keys = [on] if isinstance(on, str) else list(on)
        # Write the counts to the current scratch directory, not that of a later loop iteration.
        self._context = copy_context()

    @cached_property
    def _hot_keys(self) -> DataFrame | None:
        df = self.rows.select(self.keys)
        num_salts = ceil(F.count("*") / settings.ROWS_PER_TASK.of(df)).alias("_lanes")
        if stored_bytes(df) > settings.EXPANDING_BYTES.of(df):
            df = df.withColumn("_bucket", pmod(xxhash64(*self.keys), lit(KEY_BUCKETS)))
            hot_buckets = df.groupBy("_bucket").agg(num_salts).filter("_lanes > 1")
            df = df.join(broadcast(hot_buckets), "_bucket", "left_semi")
        salt_counts = df.groupBy(self.keys).agg(num_salts).filter("_lanes > 1")
        top_keys = salt_counts.orderBy(desc("_lanes")).limit(MAX_HOT_KEYS)
        hot_keys, metrics = self._context.run(
            materialize_with, top_keys, keys=F.count("*")
        )
        return hot_keys if metrics["keys"] else None

    def join(self, table: DataFrame, how: str = "inner") -> DataFrame:
        """Join to `table`, salting hot keys. Supports inner, left, left_semi and left_anti joins.

        Each hot key gets one salt value per task it needs, and the matching rows of `table` are
        replicated for every salt. Other keys have a single salt, so the table barely grows.
        Salting is skipped if the fact table is small or Spark can broadcast `table`.
        """
        keys = self.keys
        if is_small(self.rows) or fits_broadcast(table) or self._hot_keys is None:
            return self.rows.join(table, keys, how)
        hot_keys = broadcast(self._hot_keys)
        facts, table = (df.join(hot_keys, keys, "left") for df in (self.rows, table))

        num_salts = coalesce("_lanes", lit(1))
        # Salting by input partition also splits identical rows, and is stable across task
        # retries. Rows with a null key never match, so they can take any salt.
        partition_id = spark_partition_id().cast("long")
        has_null_key = reduce(or_, (col(key).isNull() for key in keys))
        salted = facts.withColumn(
            "_lane",
            when(has_null_key, partition_id).otherwise(partition_id % num_salts),
        )
        replicated = table.withColumn("_lane", explode_range(num_salts))
        return (
            salted.drop("_lanes")
            .join(replicated.drop("_lanes"), [*keys, "_lane"], how)
            .drop("_lane")
        )

    def join_stored(self, table: DataFrame, how: str = "inner") -> DataFrame:
        """Join to a table read directly from files, broadcasting it if the files are small."""
        if fits_broadcast(table):
            return self.rows.join(broadcast(table), self.keys, how)
        return self.join(table, how)


def lookup(
    facts: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `facts` to `table` with a one-off `SkewedFacts.join`."""
    return SkewedFacts(facts, on).join(table, how)


def lookup_stored(
    facts: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `facts` to `table` with a one-off `SkewedFacts.join_stored`."""
    return SkewedFacts(facts, on).join_stored(table, how)


def lookup_words(
    facts: DataFrame, vocabulary: DataFrame, on: str, frequency: Column
) -> DataFrame:
    """Left join two materialized tables. `vocabulary` has one row per word, with its `frequency`.

    A few frequent words dominate any text, so those are broadcast and only the rest are shuffled.
    """
    if fits_broadcast(vocabulary):
        return lookup_stored(facts, vocabulary, on, "left")
    max_rows = settings.BROADCAST_BYTES.of(vocabulary) // WORD_ROW_BYTES
    frequent_words = broadcast(
        materialize(vocabulary.orderBy(frequency.desc()).limit(max_rows))
    )
    rare_joined = lookup(
        facts.join(frequent_words, on, "left_anti"), vocabulary, on, "left"
    )
    return facts.join(frequent_words, on).unionByName(rare_joined)


def fan_out_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join. For large inputs, tasks are sized by their output."""
    if is_small(left) and is_small(right):
        return left.join(right, list(on))
    return tiled_join(left, right, on)


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform an inner join on keys that may be skewed on both sides.

    The cross product of each hot key is split into tiles of bounded size, and each tile gets
    its own join key. Both inputs are read twice, so they should be materialized.
    """
    keys = list(on)
    tile_size = settings.PAIR_TILE_SIDE.of(left)
    num_partitions = task_count(right)
    tagged_keys = left.select(*keys, lit(True).alias("_left")).unionByName(
        right.select(*keys, lit(False).alias("_left"))
    )
    grid_sizes = shared(
        tagged_keys.groupBy(keys)
        .agg(
            expr(f"greatest(ceil(count_if(_left) / {tile_size}), 1) AS _rows"),
            expr(f"greatest(ceil(count_if(NOT _left) / {tile_size}), 1) AS _columns"),
        )
        .filter("_rows > 1 OR _columns > 1")
    )
    tile_keys = [*keys, "_row", "_column"]

    def assign_tiles(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        return (
            lookup(df, grid_sizes, keys, "left")
            .fillna(1, ["_rows", "_columns"])
            .withColumn(hash_axis, pmod(xxhash64(*df.columns), col(f"{hash_axis}s")))
            .withColumn(replicate_axis, explode_range(f"{replicate_axis}s"))
            .drop("_rows", "_columns")
            .repartition(num_partitions, *tile_keys)
        )

    left_tiles = assign_tiles(left, "_row", "_column")
    right_tiles = assign_tiles(right, "_column", "_row")
    return left_tiles.join(right_tiles.hint("merge"), tile_keys).drop("_row", "_column")
