import random
from collections import Counter

import numpy as np
import pytest

from platewise.llm import quality_rules, queries
from platewise.llm.quality_rules import METRICS, evaluate_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    with_clashing_columns,
    words,
)
from tests.support import collect_sorted_rows


def reference_quality_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = list(zip(*(tokens[i:] for i in range(5))))
    counts = Counter(ngrams)
    n_repeated = len(
        {i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)}
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 10 or 100 * n_repeated > 20 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def make_document_group(
    first_id: int, count: int, lang, source, suffix: str = ""
) -> list[tuple]:
    rng = random.Random(first_id)
    texts = (
        " ".join(word + suffix for word in random_words(rng, 50)) for _ in range(count)
    )
    return [(doc_id, text, lang, source) for doc_id, text in enumerate(texts, first_id)]


def test_metrics_match_reference(spark):
    rng = random.Random(0)
    long_doc = random_words(rng, 60_000)
    short_doc = random_words(rng, 45)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(["a ", "b ", "# ", "\n", "\r"], k=n))
            for n in range(0, 150, 3)
        ),
        *(
            " ".join(tokens)
            for tokens in (
                ["x"] * 5,
                ["x"] * 6,
                long_doc + long_doc[:7],
                short_doc + short_doc[:5],
            )
        ),
    ]
    result = evaluate_quality(with_clashing_columns(make_documents(spark, texts)))
    expected = [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(result, "doc_id", *METRICS, "base_failed") == expected


def test_thresholds_adapt_to_language_and_source(any_spark):
    inliers = [
        *make_document_group(0, 200, "en", "news"),
        *make_document_group(200, 55, "en", "code", "<>"),
        *make_document_group(300, 55, None, None, "ungsgesellschaft"),
        *make_document_group(400, 3, "en", "small"),
        *make_document_group(410, 3, "rare", "small", "$$$"),
    ]
    outliers = [
        *make_document_group(500, 1, "en", "news", "#"),
        *make_document_group(501, 1, "en", "news", "ungsgesellschaft"),
        *make_document_group(502, 1, None, None),
        (503, inliers[0][1].upper(), "en", "small"),
        (504, "merely several letters", "en", "news"),
    ]
    duplicates = [(None, *inliers[0][1:])] * 2
    result = evaluate_quality(
        make_documents(any_spark, inliers + outliers + duplicates)
    )
    assert result.filter("kept").count() == len(inliers) + 2
    assert collect_sorted_rows(
        result.filter("NOT kept"), "doc_id", "failed_signals"
    ) == [
        (500, ["symbol_share"]),
        (501, ["word_length"]),
        (502, ["word_length"]),
        (503, ["capital_share"]),
        (504, []),
    ]


def test_sketches_merge_exactly_and_approximate_quartiles(spark):
    metrics_df = quality_rules.compute_metrics(
        make_documents(spark, make_document_group(0, 300, "en", "news"))
    )
    partial_sketches = [
        quality_rules.build_sketches(metrics_df.filter(f"doc_id % 2 = {parity}"))
        for parity in (0, 1)
    ]
    merged = quality_rules.merge_sketches(*partial_sketches)
    assert collect_sorted_rows(merged) == collect_sorted_rows(
        quality_rules.build_sketches(metrics_df)
    )
    lengths = [row.word_chars / row.n_words for row in metrics_df.collect()]
    quartiles = (
        quality_rules.compute_thresholds(merged, fence=0).first().limits["word_length"]
    )
    exact = np.quantile(lengths, [0.25, 0.75], method="inverted_cdf")
    assert list(quartiles) == pytest.approx(exact, rel=0.005)


def test_keeps_high_quality_and_drops_low_quality_documents_on_sample(
    spark, sample_dir
):
    labels = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id", "quality"
        )
    )
    texts = dict(
        collect_sorted_rows(queries.read_documents(spark, sample_dir), "doc_id", "text")
    )
    rows = queries.quality_results(spark, sample_dir).collect()
    assert {row.doc_id: row[1:7] for row in rows} == {
        i: reference_quality_metrics(t) for i, t in texts.items()
    }
    base_passed_rows = [row for row in rows if not row.base_failed]
    assert (
        np.mean([row.kept for row in base_passed_rows if labels.get(row.doc_id) == 1])
        > 0.95
    )
    assert (
        np.mean([row.kept for row in base_passed_rows if labels.get(row.doc_id) == 0])
        < 0.3
    )


def test_empty_input(spark):
    assert evaluate_quality(make_documents(spark, [])).count() == 0
