"""Language model scoring with Stupid Backoff (Brants et al., EMNLP 2007).

A word's score is `count(n-gram) / count(its first n - 1 words)` for the longest n-gram ending in
that word that the model has seen, multiplied by `alpha` for each backoff from the highest order
available at that position. Unigram counts are divided by the corpus word count, and an
out-of-vocabulary word gets a pseudo-count of `alpha`.

There is one hash-partitioned count table per order. Documents are exploded into n-grams and joined
to these tables, and the log scores are summed per document. Nothing is sampled, pruned or
broadcast. N-grams are identified by a 64-bit hash.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from platewise.llm.blocks import Blocks
from platewise.llm.counting import (
    PartitionedCounts,
    count_table,
    explode_keys,
    join_counts,
    unpack_joined_counts,
    partitions_for,
    count_repeated_keys,
)
from platewise.llm.storage import materialize
from platewise.llm.words import Words

ORDER = 3
ALPHA = 0.4


@dataclass(frozen=True)
class BackoffModel:
    """Materialized n-gram count tables for orders 1, 2, ... and the training corpus word count."""

    tables: list[PartitionedCounts]
    n_words: int

    @classmethod
    def fit(cls, docs: DataFrame, order: int = ORDER) -> "BackoffModel":
        """Count all n-grams up to `order` in the documents, lowercasing ASCII letters only."""
        blocks = Blocks.of(docs.select("text"))
        num_partitions = partitions_for(docs, blocks.n_words)
        tables = []
        for n in _orders(order):
            exploded = explode_keys(blocks, partial(_ngrams, n), num_partitions)
            counts_df = materialize(count_table(exploded).frame)
            tables.append(PartitionedCounts(counts_df, num_partitions))
        return cls(tables, blocks.n_words)

    def score(self, docs: DataFrame, alpha: float = ALPHA) -> DataFrame:
        """Score documents against the fitted model. See `score_leave_one_out` for the output."""
        blocks = Blocks.of(docs.select("doc_id", "text"))
        joined_dfs = []
        for n, table in enumerate(self.tables, 1):
            exploded = explode_keys(blocks, partial(_ngrams, n), table.partitions)
            joined_dfs.append(join_counts(exploded, table))
        return _sum_per_document(
            blocks, joined_dfs, self.n_words, alpha, leave_own_out=False
        )


def score_leave_one_out(
    docs: DataFrame, order: int = ORDER, alpha: float = ALPHA
) -> DataFrame:
    """Score each document against all the others, so its own n-grams cannot inflate its score.

    Returns one row per input row with `doc_id`, `n_words`, `log10_score`, `n_backoffs` (words whose
    highest-order n-gram is unseen) and `perplexity`. IDs are passed through and may be null or
    duplicated; duplicate rows count as separate documents. Null or blank text scores 0 with a null
    perplexity. Text is never truncated, other columns are ignored, and empty input returns an empty
    DataFrame.
    """
    blocks = Blocks.of(docs.select("doc_id", "text"))
    # The tables omit singleton n-grams, which are unseen once their own document is excluded.
    joined_dfs = [
        count_repeated_keys(blocks, partial(_ngrams, n), blocks.n_words)
        for n in _orders(order)
    ]
    return _sum_per_document(
        blocks, joined_dfs, blocks.n_words, alpha, leave_own_out=True
    )


def _orders(order: int) -> range:
    if order < 1:
        raise ValueError(f"the order must be at least 1, got {order}")
    return range(1, order + 1)


def _ngrams(n: int, rows: pa.Table) -> np.ndarray:
    words = Words(rows["text"])
    return words.grams(words.hashes(lower=True), n)[words.places() >= n - 1]


def _sum_per_document(
    blocks: Blocks,
    joined_dfs: list[DataFrame],
    total_words: int,
    alpha: float,
    leave_own_out: bool,
) -> DataFrame:
    if not 0 < alpha <= 1:
        raise ValueError(f"alpha must be above 0 and at most 1, got {alpha}")
    order = len(joined_dfs)

    def score_block(_: int, rows: pa.Table, counts: pa.Table) -> pa.Table:
        words = Words(rows["text"])
        hashes = words.hashes(lower=True)
        doc_idx = words.texts()
        positions = words.places()

        def get_ngram_counts(n: int) -> np.ndarray:
            has_context = positions >= n - 1
            distinct, ngram_idx = np.unique(
                words.grams(hashes, n)[has_context], return_inverse=True
            )
            result = np.zeros(len(words), np.int64)
            result[has_context] = unpack_joined_counts(
                counts.filter(pc.equal(counts["n"], n))
            )[ngram_idx]
            if leave_own_out:
                result[has_context] -= _occurrence_counts(
                    doc_idx[has_context] * len(distinct) + ngram_idx
                )
            return result

        ngram_counts = get_ngram_counts(1)
        corpus_sizes = np.maximum(total_words - leave_own_out * words.counts, 1)
        scores = np.maximum(ngram_counts, alpha) / corpus_sizes[doc_idx]
        backed_off = ngram_counts <= 0
        for n in range(2, order + 1):
            context_counts = np.maximum(np.roll(ngram_counts, 1), 1)
            ngram_counts = get_ngram_counts(n)
            has_context = positions >= n - 1
            scores = np.where(
                ngram_counts > 0,
                ngram_counts / context_counts,
                np.where(has_context, alpha, 1) * scores,
            )
            backed_off = np.where(has_context, ngram_counts <= 0, backed_off)
        return pa.table(
            {
                "doc_id": rows["doc_id"].cast(pa.int64()),
                "n_words": words.counts,
                "log10_score": np.bincount(doc_idx, np.log10(scores), len(rows)).astype(
                    np.float64
                ),
                "n_backoffs": np.bincount(doc_idx[backed_off], minlength=len(rows)),
            }
        )

    # Materialize one order at a time so that only one order's shuffle files are on disk at once.
    count_dfs = (
        materialize(df).withColumn("n", lit(n)) for n, df in enumerate(joined_dfs, 1)
    )
    schema = "doc_id long, n_words long, log10_score double, n_backoffs long"
    scored_df = blocks.revisit(
        reduce(DataFrame.unionByName, count_dfs), score_block, schema
    )
    return scored_df.withColumn(
        "perplexity", expr("pow(10, try_divide(-log10_score, n_words))")
    )


def _occurrence_counts(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]
