"""Materialize corpus-sized intermediate tables with minimal disk usage."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.plans.scratch import PLAIN_ENCODING, scratch_path, scratch_scope, store

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows can reach a megabyte, so check page sizes early and keep row groups small enough to split.
_WRITE_OPTIONS = PLAIN_ENCODING | {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` to `path` (shared scratch space by default) with shuffle file cleanup enabled."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        return store(df, path or scratch_path(spark, "table"), **_WRITE_OPTIONS)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build`, then delete the intermediate scratch tables it created."""
    path = scratch_path(spark, "table")
    with scratch_scope(spark):
        return materialize(build(), path)


def total(df: DataFrame, column: str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def tasks_for(df: DataFrame, n_groups: int) -> int:
    """Return a partition count for `n_groups` compute-heavy groups.

    Without an explicit count, Spark would coalesce the partitions because they hold little data.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        1, min(n_groups, max(shuffle_partitions, spark.sparkContext.defaultParallelism))
    )
