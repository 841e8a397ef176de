"""Exact substring deduplication: remove long repeated passages using one FM-index per shard.

Matching every document against every shard would be quadratic, so data is sharded by content. Each
window of words has an *anchor* (minimizer): its short n-gram with the smallest hash. Identical
windows have identical anchors. Documents are split into *passages*, runs of windows that share an
anchor, and each passage is shuffled to its anchor's shard. Each shard indexes its passages,
computes their matching statistics and reports matches at least one window long. Hashes are used
only for partitioning; the index compares the actual words.

A passage with a unique anchor cannot match and is filtered out before the shuffle. Identical
passages are indexed once. To avoid skew, the windows of a very frequent anchor are distributed
individually, each as its own anchor.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from platewise.llm import settings
from platewise.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    pack,
    concat_ranges,
    row_sums,
    run_offsets,
)
from platewise.llm.blocks import Blocks
from platewise.llm.counting import unpack_joined_counts, count_repeated_keys
from platewise.llm.fm_index import FMIndex
from platewise.llm.storage import (
    materialize,
    materialize_and_clean_up,
    tasks_for,
    total,
)
from platewise.llm.words import Words
from platewise.plans.joins import lookup

WINDOW = 35

_PASSAGE_SCHEMA = "anchor long, passage binary, n_words long, block long, places array<int>, copies long"
_ADDED_COLUMNS_SCHEMA = (
    "n_words long, n_removed long, removed_spans array<struct<start: long, stop: long>>"
)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that occurs more than once.

    All occurrences are removed, including repeats within a document, and all matching is done on
    the original input. Returns every row of `docs` with the remaining `text`, the original
    `n_words`, `n_removed` and `removed_spans` (zero-based word offsets `start` and exclusive
    `stop`). These overwrite columns of the same name; other columns pass through. Each word is
    removed with its trailing whitespace, and the rest of the text is unchanged.

    Null text stays null and has no words. Ids are unused and may be null. Duplicate rows match each
    other like any other copies. Text is never truncated, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError(f"the window must be at least one word, got {window}")
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    docs = docs.drop(*added_schema.names)
    blocks = Blocks.of(docs)
    intervals = materialize_and_clean_up(
        docs.sparkSession, lambda: _repeated_intervals(blocks, window)
    )
    return blocks.revisit(
        intervals, _remove_intervals, StructType([*docs.schema, *added_schema])
    )


def _repeated_intervals(blocks: Blocks, window: int) -> DataFrame:
    """Find the repeated word intervals in each `block`.

    `start` and `stop` are word offsets relative to each passage position in `places`.
    """

    def extract_anchors(rows: pa.Table) -> np.ndarray:
        return _anchored_runs(Words(rows["text"]), window)[0]

    n_anchors = 2 * blocks.n_words / (window - _anchor_length(window) + 2)
    anchor_counts = materialize(count_repeated_keys(blocks, extract_anchors, n_anchors))
    extract_passages = partial(
        _extract_passages, window, settings.COMMON_ANCHOR.of(anchor_counts)
    )
    passages = blocks.revisit(anchor_counts, extract_passages, _PASSAGE_SCHEMA)
    passages = materialize(passages.withColumn("hash", xxhash64("passage")))
    intervals = materialize(_search_shards(passages, window))
    join_keys = ["anchor", "hash"]
    return lookup(
        passages.select(*join_keys, "block", "places"), intervals, join_keys
    ).drop(*join_keys)


def _anchor_length(window: int) -> int:
    """Return the anchor length in words.

    It is long enough to avoid chance matches and short enough for many windows to share an anchor.
    """
    return math.ceil(window / 3)


def _anchored_runs(
    words: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor, first word index and window count of each run that shares an anchor.

    Each run belongs to a single occurrence of its anchor. An anchor that repeats within a window,
    as in periodic text, therefore produces several short runs, and no run has duplicate windows.
    """
    anchor_length = _anchor_length(window)
    ngram_hashes = words.grams(words.hashes(), anchor_length)[anchor_length - 1 :]
    min_hashes = ngram_hashes
    min_indices = np.arange(len(ngram_hashes), dtype=np.int32)
    n_covered = 1
    ngrams_per_window = window - anchor_length + 1
    while n_covered < ngrams_per_window:
        step = min(n_covered, ngrams_per_window - n_covered)
        right_is_smaller = min_hashes[step:] < min_hashes[:-step]
        min_indices = min_indices[:-step] + right_is_smaller * (
            min_indices[step:] - min_indices[:-step]
        )
        min_hashes = np.minimum(min_hashes[step:], min_hashes[:-step])
        n_covered += step
    starts = concat_ranges(words.offsets[:-1], np.maximum(words.counts - window + 1, 0))
    runs = run_offsets(min_indices[starts])
    starts = starts[runs[:-1]]
    return min_hashes[starts], starts, np.diff(runs)


def _extract_passages(
    window: int, common: int, block: int, rows: pa.Table, joined: pa.Table
) -> pa.Table:
    """Return a block's distinct candidate passages, with their word offsets in `places`."""
    words = Words(rows["text"])
    anchors, starts, n_windows = _anchored_runs(words, window)
    counts = unpack_joined_counts(joined)[np.unique(anchors, return_inverse=True)[1]]
    skewed_starts = concat_ranges(starts[counts > common], n_windows[counts > common])
    keep_run = (counts > 1) & (counts <= common)
    anchors = anchors[keep_run]
    starts = starts[keep_run]
    lengths = n_windows[keep_run] + window - 1
    if len(skewed_starts):
        anchors = np.append(
            anchors, words.grams(words.hashes(), window)[skewed_starts + window - 1]
        )
        starts = np.append(starts, skewed_starts)
        lengths = np.append(lengths, np.full(len(skewed_starts), window))

    data = words.data.tobytes()
    byte_ranges = zip(
        words.starts[starts].tolist(), words.ends[starts + lengths - 1].tolist()
    )
    encoded = pa.array(
        [data[start:stop] for start, stop in byte_ranges], pa.binary()
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    offsets = run_offsets(codes[order])
    first_indices = order[offsets[:-1]]
    return pa.table(
        {
            "anchor": anchors[first_indices].view(np.int64),
            "passage": encoded.dictionary,
            "n_words": lengths[first_indices],
            "block": np.full(len(first_indices), block),
            "places": pa.ListArray.from_arrays(offsets, starts[order].astype(np.int32)),
            "copies": np.diff(offsets),
        }
    )


def _search_shards(passages: DataFrame, window: int) -> DataFrame:
    """Find the repeated intervals of each distinct passage, as `start` and `stop` word offsets."""
    n_shards = max(
        1, math.ceil(total(passages, "n_words") / settings.SHARD_WORDS.of(passages))
    )

    def search_shard(shard: pa.Table) -> pa.Table:
        tokens = pc.ascii_split_whitespace(
            shard["passage"].combine_chunks().view(pa.string())
        )
        symbols = tokens.values.dictionary_encode().indices.to_numpy() + 1
        offsets = tokens.offsets.to_numpy().astype(np.int64)
        # A passage always matches itself, which counts as a repeat only if it has multiple copies.
        min_occurrences = np.where(shard["copies"].to_numpy() > 1, 1, 2)
        match_lengths = FMIndex(symbols, offsets).matching_statistics(
            symbols, offsets, min_occurrences
        )
        starts = np.flatnonzero(match_lengths >= window)
        passage_indices, start, stop = _merge(
            starts, starts + match_lengths[starts], offsets
        )
        matches = shard.select(["anchor", "hash"]).take(passage_indices)
        return matches.append_column("start", [start]).append_column("stop", [stop])

    return (
        passages.groupBy("anchor", "hash", "passage")
        .agg(F.sum("copies").alias("copies"))
        .withColumn("shard", pmod(xxhash64("anchor"), lit(n_shards)))
        .repartition(tasks_for(passages, n_shards), "shard")
        .groupBy("shard")
        .applyInArrow(search_shard, "anchor long, hash long, start long, stop long")
    )


def _merge(
    starts: np.ndarray, stops: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent flat intervals into (row, start, stop), relative to each row."""
    order = np.argsort(starts)
    starts = starts[order]
    stops = np.maximum.accumulate(stops[order])
    row = np.searchsorted(offsets, starts, "right") - 1
    runs = run_offsets(row, np.cumsum(starts > np.roll(stops, 1)))
    row = row[runs[:-1]]
    return row, starts[runs[:-1]] - offsets[row], stops[runs[1:] - 1] - offsets[row]


def _remove_intervals(_: int, rows: pa.Table, found: pa.Table) -> pa.Table:
    words = Words(rows["text"])
    passage_starts = pc.list_flatten(found["places"]).to_numpy()
    interval_indices = parent_indices(
        lengths_to_offsets(pc.list_value_length(found["places"]).to_numpy())
    )
    starts, stops = (
        passage_starts + found[column].to_numpy()[interval_indices]
        for column in ("start", "stop")
    )
    row, start, stop = _merge(starts, stops, words.offsets)
    span_offsets = np.searchsorted(row, np.arange(len(rows) + 1))

    word_starts = np.append(words.starts, len(words.data))
    byte_starts = word_starts[words.offsets[row] + start]
    byte_lengths = (
        np.minimum(word_starts[words.offsets[row] + stop], words.bounds[row + 1])
        - byte_starts
    )
    remaining_bytes = np.delete(words.data, concat_ranges(byte_starts, byte_lengths))
    texts = pack(
        remaining_bytes, words.bounds - lengths_to_offsets(byte_lengths)[span_offsets]
    ).view(pa.string())
    texts = pc.if_else(rows["text"].is_valid(), texts, None)

    spans = pa.StructArray.from_arrays([start, stop], ["start", "stop"])
    return (
        rows.set_column(rows.schema.get_field_index("text"), "text", texts)
        .append_column("n_words", [words.counts])
        .append_column("n_removed", [row_sums(stop - start, span_offsets)])
        .append_column("removed_spans", pa.ListArray.from_arrays(span_offsets, spans))
    )
