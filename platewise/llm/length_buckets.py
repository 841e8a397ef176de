"""Build training batches using length buckets that minimise padding."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, expr, greatest, lit, xxhash64

from platewise.llm.arrays import lengths_to_offsets
from platewise.llm.storage import materialize
from platewise.plans.joins import explode_range
from platewise.plans.ranking import with_row_number

MAX_LENGTH = 4096
BUCKETS = 16
TOKEN_BUDGET = 65_536


def optimal_boundaries(
    lengths: Sequence[int], counts: Sequence[int], buckets: int
) -> list[int]:
    """Return up to `buckets` ascending bucket lengths that minimise padding for a length histogram.

    Uses dynamic programming: the minimum cost of the first `stop` lengths with one more bucket is
    the minimum over `start` of the cost of the first `start` lengths plus one bucket for the rest.
    The optimal `start` is non-decreasing in `stop`, so each layer is computed by divide and
    conquer. Ties go to the smaller `start`.
    """
    if not len(lengths):
        return []
    cum_counts = lengths_to_offsets(counts)
    cost = cum_counts * np.append(0, lengths)
    backpointers = []
    for _ in range(min(buckets, len(lengths)) - 1):
        prev_cost, cost, starts = cost, cost.copy(), np.zeros(len(cost), np.int64)
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low <= high:
                stop = (low + high) // 2
                candidates = slice(min_start, min(max_start, stop - 1) + 1)
                costs = (
                    prev_cost[candidates]
                    + (cum_counts[stop] - cum_counts[candidates]) * lengths[stop - 1]
                )
                cost[stop], starts[stop] = costs.min(), min_start + costs.argmin()
                stack.append((low, stop - 1, min_start, starts[stop]))
                stack.append((stop + 1, high, starts[stop], max_start))
        backpointers.append(starts)
    stops = [len(lengths)]
    for starts in reversed(backpointers):
        stops.append(starts[stops[-1]])
    return [int(lengths[stop - 1]) for stop in reversed(stops) if stop]


def pack_batches(
    docs: DataFrame,
    length: Column,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    seed: int = 0,
) -> DataFrame:
    """Assign all tokens in `docs` to padded batches, given each row's token count in `length`.

    Documents are split into sequences of at most `max_length` tokens rather than truncated.
    Returns one row per sequence with `doc_id`, its `start` offset in the document, `n_tokens`, the
    `bucket_length` it is padded to, its `padding`, its `batch` within the bucket and its `slot`
    within the batch (both zero-based). Each batch holds as many padded sequences as fit in
    `token_budget`; only the last batch of a bucket may hold fewer. Sequences are assigned in a
    seeded pseudorandom order, with ties broken by id and start.

    Rows with a null or non-positive length are returned with 0 tokens and a null batch. Duplicate
    rows and rows with a null id are batched normally. Other columns are ignored, and empty input
    yields empty output. Only the histogram (at most `max_length` rows) is collected to the driver.
    """
    if buckets < 1 or not 1 <= max_length <= token_budget:
        raise ValueError(
            "there must be a bucket, and the budget must hold the longest sequence"
        )
    sequences = materialize(
        docs.select("doc_id", greatest(length.cast("long"), lit(0)).alias("length"))
        .withColumn(
            "piece",
            explode_range(expr(f"greatest(length - 1, 0) div {max_length} + 1")),
        )
        .selectExpr(
            "doc_id",
            f"piece * {max_length} AS start",
            f"least(length - piece * {max_length}, {max_length}) AS n_tokens",
        )
    )
    non_empty = sequences.filter("n_tokens > 0")
    histogram = non_empty.groupBy("n_tokens").count().toArrow().sort_by("n_tokens")
    boundaries = optimal_boundaries(
        *(column.to_numpy() for column in histogram.columns), buckets
    )

    eligible_buckets = F.filter(
        lit(boundaries).cast("array<long>"), lambda b: b >= col("n_tokens")
    )
    sort_keys = [xxhash64(lit(seed), "doc_id", "start"), "doc_id", "start", "n_tokens"]
    bucketed = non_empty.withColumn("bucket_length", array_min(eligible_buckets))
    batch_size = f"({token_budget} div bucket_length)"
    batched = with_row_number(
        bucketed, ["bucket_length"], sort_keys, "place"
    ).selectExpr(
        *bucketed.columns,
        "bucket_length - n_tokens AS padding",
        f"(place - 1) div {batch_size} AS batch",
        f"(place - 1) % {batch_size} AS slot",
    )
    return batched.unionByName(
        sequences.filter("n_tokens = 0"), allowMissingColumns=True
    )
