"""Quality filtering with thresholds that adapt to each language and source.

Each *signal*, such as the symbol ratio, is summarised per language and source by a quantile sketch.
A document fails a signal if its value lies far outside the interquartile range (IQR) of its group.
This allows for symbol-heavy code sources and languages with long words. Unlike a fixed quantile
cutoff, it drops nothing from a group that has no outliers.

The sketch counts values in logarithmic buckets (Masson, Rim and Lee, VLDB 2019). Summing the counts
merges sketches exactly across tasks, groups and runs. All steps run in Spark SQL.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    create_map,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    map_from_entries,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from platewise.llm.storage import materialize
from platewise.llm.words import has_word, let, split_words
from platewise.plans.joins import lookup

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
# Ratio between adjacent buckets, which bounds the relative error of a quantile at 0.5%.
BUCKET_RATIO = 1.01
# Smaller values are clamped to the lowest bucket.
MIN_SKETCH_VALUE = 1e-4
IQR_MULTIPLIER = 3.0
MIN_GROUP_SIZE = 50

METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Signal:
    """A quality signal, defined as a non-negative SQL expression over the document metrics.

    `least_spread` is a lower bound on the IQR. Without it, a single symbol would make a document
    an outlier in a group where most documents have none.
    """

    name: str
    expression: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return expr(self.expression)


SIGNALS = (
    Signal("word_length", "try_divide(word_chars, n_words)", 0.5, two_sided=True),
    Signal("symbol_share", "try_divide(n_symbols, word_chars)", 0.01),
    Signal("capital_share", "try_divide(n_capitals, word_chars)", 0.05),
    Signal("duplicate_line_share", "try_divide(n_dup_lines, n_lines)", 0.1),
    Signal("repeat_share", "try_divide(n_repeat_words, n_words)", 0.05),
)


def evaluate_quality(
    docs: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    fence: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Apply the quality rules to each row of `docs` (`doc_id`, `text`, `lang`, `source`).

    Returns `doc_id`, the `METRICS` columns, `base_failed`, `kept` and `failed_signals`. A document
    fails the base rules if it is too short or too repetitive, regardless of group. Such documents
    are never kept and do not affect the thresholds. A value equal to a threshold passes.

    Null or blank text has all metrics equal to 0 and fails the base rules. A null language or
    source forms its own group. Ids may be null, and duplicate rows are each counted and returned.
    Text is never truncated, other columns are ignored, and empty input produces empty output.
    """
    metrics_df = materialize(compute_metrics(docs))
    thresholds = compute_thresholds(
        materialize(build_sketches(metrics_df, signals)), signals, fence, min_group_size
    )
    return apply_thresholds(metrics_df, materialize(thresholds), signals)


def compute_metrics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `lang`, `source`, `base_failed` and the following counts for each row.

    n_words: words.
    word_chars: code points in those words.
    n_symbols: characters from `#*$%&|<>`.
    n_capitals: upper-case letters.
    n_lines: non-blank lines.
    n_dup_lines: non-blank lines that duplicate an earlier line.
    n_repeat_words: words covered by a five-word window that occurs more than once in the text.
    """
    text = coalesce("text", lit(""))
    tokenized_df = docs.select(
        "doc_id",
        "lang",
        "source",
        split_words("text").alias("words"),
        F.filter(split(text, "\n"), has_word).alias("lines"),
        regexp_count(text, lit("[#*$%&|<>]")).alias("n_symbols"),
        regexp_count(text, lit(r"\p{Lu}")).alias("n_capitals"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("n_symbols"),
        "n_capitals": col("n_capitals"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _repeated_words(col("words")),
    }
    columns = (count.cast("long").alias(name) for name, count in counts.items())
    base_failed_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    metrics_df = tokenized_df.select("doc_id", "lang", "source", *columns)
    return metrics_df.withColumn("base_failed", expr(base_failed_expr))


def _repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    Hashing filters out most windows. Only those with a duplicate hash are compared word by word.
    """
    n_windows = size(words) - REPEAT_WINDOW + 1
    starts = sequence(lit(0), n_windows - 1)

    def hash_windows(word_hashes: Column) -> Column:
        return transform(
            starts,
            lambda i: xxhash64(
                *(word_hashes[i + offset] for offset in range(REPEAT_WINDOW))
            ),
        )

    def find_duplicates(rows: Column, key) -> Column:
        def filter_adjacent_matches(sorted_rows: Column) -> Column:
            return F.filter(
                sorted_rows,
                lambda row, i: (key(row) == key(get(sorted_rows, i - 1)))
                | (key(row) == key(get(sorted_rows, i + 1))),
            )

        return let(sort_array(rows), filter_adjacent_matches)

    def extract_window(packed_hash: Column) -> Column:
        start = packed_hash.bitwiseAND(0x7FFFFFFF).cast("int")
        window = concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))
        return struct(window.alias("window"), start.alias("start"))

    def count_covered_words(sorted_starts: Column) -> Column:
        window_size = lit(REPEAT_WINDOW)
        increments = transform(
            sorted_starts,
            lambda start, i: least(start - get(sorted_starts, i - 1), window_size),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    hashes = let(transform(words, lambda word: xxhash64(word)), hash_windows)
    # Pack the start index into the low bits, so each value sorts as a plain integer and still
    # identifies its window.
    packed_hashes = transform(hashes, lambda h, i: shiftleft(h, 31).bitwiseOR(i))
    candidates = find_duplicates(packed_hashes, lambda value: shiftright(value, 31))
    duplicates = find_duplicates(
        transform(candidates, extract_window), lambda row: row["window"]
    )
    return when(
        n_windows > 1, let(sort_array(duplicates["start"]), count_covered_words)
    ).otherwise(0)


def build_sketches(
    metrics_df: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Build quantile sketches as rows of `lang`, `source`, `signal`, `bucket` and a count `n`."""

    def bucketize(signal: Signal) -> Column:
        bucket = F.round(
            log(BUCKET_RATIO, greatest(signal.value(), lit(MIN_SKETCH_VALUE)))
        )
        return struct(
            lit(signal.name).alias("signal"), bucket.cast("int").alias("bucket")
        )

    entries = inline(array(*map(bucketize, signals)))
    buckets_df = metrics_df.filter("NOT base_failed").select("lang", "source", entries)
    return buckets_df.groupBy(buckets_df.columns).agg(F.count("*").alias("n"))


def merge_sketches(
    *sketches: DataFrame, by: Sequence[str] = ("lang", "source")
) -> DataFrame:
    """Merge sketches by summing counts across runs, or across groups with fewer `by` columns."""
    combined_df = reduce(DataFrame.unionByName, sketches)
    return combined_df.groupBy(*by, "signal", "bucket").agg(F.sum("n").alias("n"))


def compute_thresholds(
    sketches: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    fence: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return a `limits` map from signal to `low` and `high` thresholds per `lang` and `source`.

    Thresholds lie `fence` times the IQR beyond the quartiles. A group with fewer than
    `min_group_size` documents falls back to the merged sketch for its language, and has no
    thresholds if that is also too small.
    """
    group_quartiles = _quartiles(sketches, ["lang", "source"], min_group_size, "own")
    lang_quartiles = _quartiles(
        merge_sketches(sketches, by=["lang"]), ["lang"], min_group_size, "language"
    )
    join_key = struct("lang", "signal").alias("key")
    joined_df = lookup(
        group_quartiles.select("*", join_key),
        lang_quartiles.select(join_key, "language"),
        "key",
    )

    def get_signal_field(field: str) -> Column:
        entries = (
            lit(x) for signal in signals for x in (signal.name, getattr(signal, field))
        )
        return create_map(*entries)[col("signal")]

    quartiles = coalesce("own", "language")
    margin = fence * greatest(
        quartiles["upper"] - quartiles["lower"], get_signal_field("least_spread")
    )
    thresholds = struct(
        when(get_signal_field("two_sided"), quartiles["lower"] - margin).alias("low"),
        (quartiles["upper"] + margin).alias("high"),
    )
    entries = collect_list(struct("signal", thresholds))
    return joined_df.groupBy("lang", "source").agg(
        map_from_entries(entries).alias("limits")
    )


def _quartiles(
    sketches: DataFrame, by: list[str], min_group_size: int, output_col: str
) -> DataFrame:
    """Estimate the lower and upper quartiles of each sketch, or null if its group is too small.

    Each window partition holds the buckets of one sketch, so it has a few thousand rows at most.
    """
    window = Window.partitionBy(*by, "signal")
    cumulative_share = F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(
        window
    )

    def estimate_quantile(probability: float) -> Column:
        return F.pow(
            BUCKET_RATIO, F.min(when(col("share") >= probability, col("bucket")))
        )

    quartiles = struct(
        estimate_quantile(0.25).alias("lower"), estimate_quantile(0.75).alias("upper")
    )
    valid_quartiles = when(F.sum("n") >= min_group_size, quartiles).alias(output_col)
    return (
        sketches.withColumn("share", cumulative_share)
        .groupBy(*by, "signal")
        .agg(valid_quartiles)
    )


def apply_thresholds(
    metrics_df: DataFrame, thresholds: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Join document metrics to their group's thresholds and return the pass/fail results."""

    def flag_outlier(signal: Signal) -> Column:
        bounds = try_element_at("limits", lit(signal.name))
        value = signal.value()
        return when((value < bounds["low"]) | (value > bounds["high"]), signal.name)

    join_key = struct("lang", "source").alias("group")
    joined_df = lookup(
        metrics_df.select("*", join_key),
        thresholds.select(join_key, "limits"),
        "group",
        "left",
    )
    failed_signals = array_compact(array(*map(flag_outlier, signals)))
    passed = ~col("base_failed") & (size(failed_signals) == 0)
    return joined_df.select(
        "doc_id",
        *METRICS,
        "base_failed",
        passed.alias("kept"),
        failed_signals.alias("failed_signals"),
    )
