"""Build hash-partitioned count tables of hashed n-grams and join n-grams to them.

The three relational steps are explode, group-by count, and join. A corpus has as many n-grams as
words, so all n-grams for a (block, partition) pair are shuffled as one row of packed columns.
Counts are pre-aggregated within each block, which reduces skew from hot keys.
Tasks stream these rows and hold at most one table partition in memory.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from platewise.llm import settings
from platewise.llm.arrays import pack, run_offsets, sorted_groups, unpack
from platewise.llm.blocks import Blocks
from platewise.llm.storage import tasks_for

# Entries to buffer, on top of twice a partition's distinct key count, before aggregating them.
_BACKLOG = 1 << 20


@dataclass(frozen=True)
class PartitionedCounts:
    """Rows of sorted `keys` and their `counts`, split across `partitions` equal hash ranges."""

    frame: DataFrame
    partitions: int


def partitions_for(df: DataFrame, n_keys: float) -> int:
    return max(1, math.ceil(n_keys / settings.PARTITION_KEYS.of(df)))


def explode_keys(
    blocks: Blocks, key_func: Callable[[pa.Table], np.ndarray], num_partitions: int
) -> PartitionedCounts:
    """Return the distinct keys that `key_func` extracts from each `block`, with per-block counts."""

    def explode_block(block_id: int, rows: pa.Table) -> pa.RecordBatch:
        keys, counts = np.unique(key_func(rows), return_counts=True)
        partition_ids = ((keys >> 32) * num_partitions >> 32).astype(np.int32)
        offsets = run_offsets(partition_ids)
        return pa.record_batch(
            {
                "partition": partition_ids[offsets[:-1]],
                "block": np.full(len(offsets) - 1, block_id),
                "keys": pack(keys, offsets),
                "counts": pack(counts.astype(np.int32), offsets),
            }
        )

    exploded_df = blocks.map(
        explode_block, "partition int, block long, keys binary, counts binary"
    )
    return PartitionedCounts(
        _shuffle_by_partition(exploded_df, num_partitions), num_partitions
    )


def count_table(exploded: PartitionedCounts, min_count: int = 1) -> PartitionedCounts:
    """Sum counts by key and drop keys below `min_count`. Returns one row per partition."""

    def aggregate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_id, group in sorted_groups(batches, "partition"):
            buffer = []
            for rows in group:
                buffer.append(_unpack_entries(rows, np.int32))
                if (
                    sum(len(keys) for keys, _ in buffer)
                    > 2 * len(buffer[0][0]) + _BACKLOG
                ):
                    buffer = [_sum_by_key(buffer)]
            keys, counts = _sum_by_key(buffer)
            is_frequent = counts >= min_count
            offsets = np.array([0, is_frequent.sum()])
            packed = {
                "keys": pack(keys[is_frequent], offsets),
                "counts": pack(counts[is_frequent], offsets),
            }
            yield pa.record_batch(
                {"partition": pa.array([partition_id], pa.int32())} | packed
            )

    sorted_df = exploded.frame.sortWithinPartitions("partition")
    counts_df = sorted_df.mapInArrow(
        aggregate_counts, "partition int, keys binary, counts binary"
    )
    return PartitionedCounts(counts_df, exploded.partitions)


def join_counts(exploded: PartitionedCounts, table: PartitionedCounts) -> DataFrame:
    """Left join keys to `table`, returning `block`, `partition` and `counts` (0 if unmatched)."""

    def join_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in sorted_groups(batches, "partition"):
            table_keys = np.empty(0, np.uint64)
            counts = np.empty(0, np.int64)
            for rows in group:
                # The count table's row has a null block, so it sorts first.
                if rows["block"].null_count:
                    (table_keys, counts), rows = (
                        _unpack_entries(rows[:1], np.int64),
                        rows[1:],
                    )
                keys, offsets = unpack(rows["keys"], np.uint64)
                packed_counts = pack(_lookup_counts(keys, table_keys, counts), offsets)
                yield rows.select(["partition", "block"]).append_column(
                    "counts", packed_counts
                )

    # Both sides are co-partitioned, so Spark unions them without shuffling the keys again.
    union_df = exploded.frame.unionByName(
        _shuffle_by_partition(table.frame, table.partitions), allowMissingColumns=True
    )
    sorted_df = _shuffle_by_partition(union_df, table.partitions).sortWithinPartitions(
        "partition", "block"
    )
    return sorted_df.mapInArrow(
        join_batches, "partition int, block long, counts binary"
    )


def count_repeated_keys(
    blocks: Blocks, key_func: Callable[[pa.Table], np.ndarray], n_keys: float
) -> DataFrame:
    """Join a corpus of about `n_keys` keys to its own counts. Keys that occur only once get 0."""
    exploded = explode_keys(blocks, key_func, partitions_for(blocks.frame, n_keys))
    return join_counts(exploded, count_table(exploded, min_count=2))


def unpack_joined_counts(joined: pa.Table) -> np.ndarray:
    """Unpack one block's joined counts in the order of its sorted distinct keys."""
    return unpack(joined.sort_by("partition")["counts"], np.int64)[0]


def _shuffle_by_partition(df: DataFrame, num_partitions: int) -> DataFrame:
    return df.repartition(tasks_for(df, num_partitions), "partition")


def _unpack_entries(
    batch: pa.RecordBatch, count_dtype
) -> tuple[np.ndarray, np.ndarray]:
    return unpack(batch["keys"], np.uint64)[0], unpack(batch["counts"], count_dtype)[0]


def _sum_by_key(
    entries: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*entries))
    order = np.argsort(keys)
    keys = keys[order]
    run_starts = run_offsets(keys)[:-1]
    return keys[run_starts], np.add.reduceat(counts[order], run_starts, dtype=np.int64)


def _lookup_counts(
    keys: np.ndarray, table_keys: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    if not len(table_keys):
        return np.zeros(len(keys), np.int64)
    idx = np.minimum(np.searchsorted(table_keys, keys), len(table_keys) - 1)
    return counts[idx] * (table_keys[idx] == keys)
