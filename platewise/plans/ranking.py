"""Ranking and row numbering without sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from platewise.plans.joins import SkewedFacts
from platewise.plans.scratch import materialize
from platewise.plans.sizing import shared

_PARTIAL_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def check_limit(k: int) -> None:
    if k < 0:
        raise ValueError(f"the number of results must not be negative, got {k}")


def top_n(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group by `order`, with a 1-based `rank`.

    Up to the window group limit threshold, Spark limits each input partition to `n` rows per group
    before the shuffle, which mitigates skew. A larger `n` uses distributed row numbering instead.
    """
    check_limit(n)
    if n <= int(df.sparkSession.conf.get(_PARTIAL_LIMIT_SETTING)):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumn("rank", row_number).filter(col("rank") <= n)
    ranked = with_row_number(df, keys, order, "rank").filter(col("rank") <= n)
    return ranked.withColumn("rank", col("rank").cast("int"))


def top_n_with_group_limits(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limits: DataFrame,
    max_k: int,
) -> DataFrame:
    """Apply `top_n`, keeping enough rows per group to cover every `k` requested in `limits`.

    `max_k` is an upper bound on `k`. Only groups with a `k` above Spark's window group limit
    threshold use a distributed sort.
    """
    threshold = int(df.sparkSession.conf.get(_PARTIAL_LIMIT_SETTING))
    if max_k <= threshold:
        return top_n(df, keys, order, max_k)
    high_k_keys = materialize(
        limits.filter(col("k") > threshold).select(*keys).distinct()
    )
    facts = SkewedFacts(shared(df), keys)
    low_k = top_n(facts.join_stored(high_k_keys, "left_anti"), keys, order, threshold)
    return low_k.unionByName(
        top_n(facts.join_stored(high_k_keys, "left_semi"), keys, order, max_k)
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    """Add a 1-based row number by `order` within each group, or globally if `keys` is empty.

    Rows are sorted into range partitions and materialized to keep the boundaries stable. A row's
    number is its position within its group and partition plus the group's row count in preceding
    partitions. The only window runs over those counts, at most one row per partition per group.
    """
    sorted_df = materialize(
        df.orderBy(*keys, *order).withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_df.groupBy(*keys, "_range").agg(
        F.min("_serial").alias("_first"), count("*").alias("_size")
    )
    prior_count = F.sum("_size").over(
        Window.partitionBy(*keys).orderBy("_range")
    ) - col("_size")
    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct(*keys, "_range").alias("_span")
    offsets = partition_stats.select(
        join_key, (prior_count - col("_first") + 1).alias("_shift")
    )
    if not keys:
        # Broadcast explicitly: Spark cannot tell before the shuffle that there is only one row
        # per partition.
        offsets = broadcast(offsets)
    row_number = (col("_serial") + col("_shift")).alias(output_column)
    return (
        sorted_df.select("*", join_key)
        .join(offsets, "_span")
        .select(*df.columns, row_number)
    )


def page_number(row_number_column: str, page_size: int) -> Column:
    """Compute the 1-based `page_no` from a column added by `with_row_number`."""
    return expr(f"int(({row_number_column} - 1) div {page_size} + 1) AS page_no")
