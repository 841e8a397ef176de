"""Partitioning, broadcast and materialization heuristics based on a DataFrame's input size."""

from pyspark.sql import DataFrame

from platewise import settings
from platewise.plans.scratch import materialize


def stored_bytes(frame: DataFrame) -> int:
    """Return the total size in bytes of a DataFrame's distinct file sources, or 0 if it has none.

    Uses the sizes Spark cached during file listing, so the cost does not grow with the file count.
    """
    leaf_seq = frame._jdf.queryExecution().analyzed().collectLeaves()
    leaves = (leaf_seq.apply(i) for i in range(leaf_seq.size()))
    relations = {
        leaf.relation() for leaf in leaves if leaf.nodeName() == "LogicalRelation"
    }
    return sum(relation.sizeInBytes() for relation in relations)


def _input_size_at_most(frame: DataFrame, max_bytes: int) -> bool:
    """Return whether the source files total at most `max_bytes`; False if the size is unknown."""
    return 0 < stored_bytes(frame) <= max_bytes


def is_small(frame: DataFrame) -> bool:
    return _input_size_at_most(frame, settings.SMALL_INPUT_BYTES.of(frame))


def fits_broadcast(frame: DataFrame) -> bool:
    return _input_size_at_most(frame, settings.BROADCAST_BYTES.of(frame))


def task_count(frame: DataFrame) -> int:
    """Return the partition count for a stage that is compute-heavy relative to its input size."""
    spark = frame.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    if is_small(frame):
        return parallelism
    return max(parallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def expanding_task_count(frame: DataFrame) -> int:
    """Return the partition count for a high-fan-out stage, bounding the input size per task."""
    return max(
        task_count(frame), stored_bytes(frame) // settings.EXPANDING_BYTES.of(frame)
    )


def needs_more_partitions(frame: DataFrame) -> bool:
    """Return whether a high-fan-out stage needs more partitions than the default parallelism."""
    return (
        expanding_task_count(frame) > frame.sparkSession.sparkContext.defaultParallelism
    )


def repartition_if_small(frame: DataFrame) -> DataFrame:
    """Repartition a small input across all cores. Large inputs already have enough splits."""
    if frame.isStreaming or not is_small(frame):
        return frame
    return frame.repartition(frame.sparkSession.sparkContext.defaultParallelism)


def shared(frame: DataFrame) -> DataFrame:
    """Materialize a cheap DataFrame for reuse, unless it is small enough to recompute each time."""
    return frame if is_small(frame) else materialize(frame)
