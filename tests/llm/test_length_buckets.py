import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from platewise.llm import queries
from platewise.llm.length_buckets import optimal_boundaries, pack_batches
from tests.llm.corpora import with_clashing_columns, words
from tests.support import collect_sorted_rows


def pack_rows(spark, rows, **options):
    docs = with_clashing_columns(spark.createDataFrame(rows, "doc_id long, size long"))
    return pack_batches(docs, col("size"), **options)


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 50), max_size=10),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimise_padding(histogram, buckets):
    def total_padding(boundaries) -> int:
        return sum(
            n * (min(b for b in boundaries if b >= x) - x) for x, n in histogram.items()
        )

    lengths = sorted(histogram)
    actual = optimal_boundaries(
        lengths, [histogram[length] for length in lengths], buckets
    )
    candidates = (
        c for size in range(buckets) for c in combinations(lengths[:-1], size)
    )
    assert len(actual) <= buckets and actual == sorted(set(actual))
    assert total_padding(actual) == min(
        total_padding([*candidate, *lengths[-1:]]) for candidate in candidates
    )


def test_packing_matches_expected_for_edge_case_rows(spark):
    rows = [(1, 23), (2, 2), (2, 2), (None, 9), (4, 0), (5, None), (6, -1)]
    result = pack_rows(spark, rows, max_length=10, buckets=2, token_budget=20)
    assert collect_sorted_rows(
        result, "doc_id", "start", "n_tokens", "bucket_length", "padding"
    ) == [
        (None, 0, 9, 10, 1),
        (1, 0, 10, 10, 0),
        (1, 10, 10, 10, 0),
        (1, 20, 3, 3, 0),
        *[(2, 0, 2, 3, 1)] * 2,
        *[(doc_id, 0, 0, None, None) for doc_id in (4, 5, 6)],
    ]
    assignments = collect_sorted_rows(
        result.filter("n_tokens > 0"), "bucket_length", "batch", "slot"
    )
    assert assignments == [
        (3, 0, 0),
        (3, 0, 1),
        (3, 0, 2),
        (10, 0, 0),
        (10, 0, 1),
        (10, 1, 0),
    ]


def test_batches_are_full_and_independent_of_order_and_partitioning(spark, tight_spark):
    rng = random.Random(0)
    rows = [(doc_id, rng.choice([40, rng.randint(1, 300)])) for doc_id in range(600)]
    options = {"max_length": 128, "buckets": 5, "token_budget": 512}
    result = collect_sorted_rows(pack_rows(spark, rows, **options))
    assert result == collect_sorted_rows(pack_rows(tight_spark, rows[::-1], **options))
    assert sum(row[2] for row in result) == sum(size for _, size in rows)
    for bucket, count in Counter(row[3] for row in result).items():
        assignments = sorted(row[5:] for row in result if row[3] == bucket)
        assert assignments == [divmod(i, 512 // bucket) for i in range(count)]


def test_packing_preserves_word_counts_on_sample(spark, sample_dir):
    docs = collect_sorted_rows(
        queries.read_documents(spark, sample_dir), "doc_id", "text"
    )
    token_totals_df = (
        queries.length_batches(spark, sample_dir).groupBy("doc_id").sum("n_tokens")
    )
    assert collect_sorted_rows(token_totals_df) == [
        (doc_id, len(words(text))) for doc_id, text in docs
    ]


def test_handles_empty_input_and_rejects_budget_below_max_length(spark):
    assert pack_rows(spark, []).count() == 0
    with pytest.raises(ValueError):
        pack_rows(spark, [], max_length=100, token_budget=99)
