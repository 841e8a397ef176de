import math
import random
from collections import Counter
from functools import partial

import pytest

from platewise.llm import backoff_scoring, counting, queries
from platewise.llm.backoff_scoring import BackoffModel, score_leave_one_out
from platewise.llm.blocks import Blocks
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    lower_words,
    random_words,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


def count_ngrams(texts: list, order: int) -> Counter:
    counts = Counter()
    for words in map(lower_words, texts):
        counts[()] += len(words)
        for n in range(1, order + 1):
            counts.update(zip(*(words[i:] for i in range(n))))
    return counts


def reference_score(text, counts: Counter, order: int, leave_one_out: bool) -> tuple:
    held_out_counts = count_ngrams([text] if leave_one_out else [], order)

    def count(ngram: tuple) -> int:
        return counts[ngram] - held_out_counts[ngram]

    def score(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (count(ngram) or 0.4) / max(count(()), 1)
        return (
            count(ngram) / count(ngram[:-1]) if count(ngram) else 0.4 * score(ngram[1:])
        )

    words = lower_words(text)
    ngrams = [tuple(words[max(0, i - order + 1) : i + 1]) for i in range(len(words))]
    log10_score = sum(math.log10(score(ngram)) for ngram in ngrams)
    perplexity = pytest.approx(10 ** (-log10_score / len(words))) if words else None
    return (
        len(words),
        pytest.approx(log10_score),
        sum(not count(ngram) for ngram in ngrams),
        perplexity,
    )


def make_random_texts(seed: int) -> list:
    rng = random.Random(seed)
    vocabulary = ["the"] * 8 + [
        "The",
        "of",
        "of",
        "a",
        "b",
        "c",
        "d",
        *random_words(rng, 12),
    ]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 90))) for _ in range(50)]
    return [*texts, texts[0], *EDGE_CASE_TEXTS]


def test_score_matches_hand_computed_value(spark):
    model = BackoffModel.fit(make_documents(spark, ["a b c", "a b d", "b c"]))
    row = model.score(make_documents(spark, ["a b c z"])).first()
    assert 10**row.log10_score == pytest.approx(
        2 / 8 * 2 / 2 * 1 / 2 * (0.4 * 0.4 * 0.4 / 8)
    )
    assert (row.n_words, row.n_backoffs) == (4, 1)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_leave_one_out_scores_match_brute_force(any_spark, order):
    texts = make_random_texts(order)
    counts = count_ngrams(texts, order)
    result = score_leave_one_out(
        with_clashing_columns(make_documents(any_spark, texts)), order
    )
    assert collect_sorted_rows(result) == [
        (i, *reference_score(t, counts, order, True)) for i, t in enumerate(texts)
    ]


def test_fitted_model_scores_a_different_corpus(tight_spark, monkeypatch):
    monkeypatch.setattr(counting, "_BACKLOG", 0)
    train_texts = make_random_texts(0)
    texts = make_random_texts(1)
    counts = count_ngrams(train_texts, 3)
    result = BackoffModel.fit(make_documents(tight_spark, train_texts)).score(
        make_documents(tight_spark, texts)
    )
    assert collect_sorted_rows(result) == [
        (i, *reference_score(t, counts, 3, False)) for i, t in enumerate(texts)
    ]


def test_sample_scores_match_brute_force(spark, sample_dir):
    docs = collect_sorted_rows(
        queries.read_documents(spark, sample_dir), "doc_id", "text"
    )
    counts = count_ngrams([text for _, text in docs], 3)
    expected = [
        (doc_id, *reference_score(text, counts, 3, True)) for doc_id, text in docs
    ]
    assert collect_sorted_rows(queries.backoff_scores(spark, sample_dir)) == expected


def test_long_duplicates_with_null_ids_are_scored_against_each_other(spark):
    text = " ".join(map(str, range(100_000)))
    result = score_leave_one_out(make_documents(spark, [(None, text)] * 2)).drop(
        "perplexity"
    )
    assert collect_sorted_rows(result) == [(None, 100_000, pytest.approx(-5), 0)] * 2


def test_handles_empty_input(spark):
    empty_df = make_documents(spark, [])
    assert score_leave_one_out(empty_df).count() == 0
    assert (
        BackoffModel.fit(empty_df, 2)
        .score(make_documents(spark, ["a b"]))
        .first()
        .n_backoffs
        == 2
    )


def test_ngram_count_and_join_reuse_one_shuffle(tight_spark):
    blocks = Blocks.of(make_documents(tight_spark, make_random_texts(0)))
    extract_bigrams = partial(backoff_scoring._ngrams, 2)
    joined = counting.count_repeated_keys(blocks, extract_bigrams, blocks.n_words)
    joined.collect()
    plan = (
        joined._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )
    assert (plan.count("- Exchange"), plan.count("- ReusedExchange")) == (2, 1)
