"""Tests for building topic model documents from large inputs and partitioning them for training."""

import pytest

from platewise import settings
from platewise.operators import words
from platewise.operators.learning import topics
from platewise.plans.scratch import materialize
from platewise.plans.sizing import stored_bytes
from tests.support import make_review, collect_sorted_rows, table
from tests.test_data_movement import shuffled_columns

BUSINESSES = [
    {"business_id": f"b{i:02d}", "categories": "Restaurants" if i < 30 else "Shopping"}
    for i in range(32)
]
# The review texts are synthetic test data.
TEXTS = ["The good good soup", "sushi, ramen", "the pizza pasta pizza", None, "?"]
REVIEWS = [make_review("u", f"b{i % 33:02d}", 4, TEXTS[i % 5]) for i in range(99)]
REVIEWS += [make_review("u", "b00", 4, TEXTS[0]) for _ in range(30)] + [
    make_review("u", None, 4, "soup")
]


def input_tables(spark, in_shares: bool):
    session = spark.newSession()
    rows_by_table = {
        "reviews": REVIEWS * 2,
        "businesses": BUSINESSES,
        "stop_words": [{"word": "the"}],
    }
    tables = [materialize(table(session, *entry)) for entry in rows_by_table.items()]
    if in_shares:
        session.conf.set(settings.EXPANDING_BYTES.key, stored_bytes(tables[0]) // 30)
        session.conf.set(settings.GATHERED_ROWS.key, 20)
    return tables


def test_word_counts_on_large_input_do_not_shuffle_word_column(spark):
    tables = input_tables(spark, in_shares=True)
    tables[0].sparkSession.conf.unset(settings.GATHERED_ROWS.key)
    counts_df = words.restaurant_word_counts(*tables)
    assert "word" not in shuffled_columns(counts_df)
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(
        words.restaurant_word_counts(*input_tables(spark, in_shares=False))
    )


def test_lda_fit_receives_same_documents_in_one_partition_per_core(spark, monkeypatch):
    fit_inputs, original_fit = [], topics.LDA.fit

    def fit_spy(lda, vectors_df):
        fit_inputs.append(vectors_df)
        return original_fit(lda, vectors_df)

    def collect_term_weights(vectors_df) -> dict:
        rows = vectors_df.collect()
        return {
            (doc_id, index): weight
            for doc_id, vector in rows
            for index, weight in zip(vector.indices, vector.values)
        }

    monkeypatch.setattr(topics.LDA, "fit", fit_spy)
    for in_shares in (False, True):
        assert topics.review_topics(*input_tables(spark, in_shares)).count() == 300
    assert collect_term_weights(fit_inputs[1]) == pytest.approx(
        collect_term_weights(fit_inputs[0]), rel=1e-12
    )
    assert fit_inputs[1].rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
