import random

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    with_clashing_columns,
    words,
)
from tests.support import collect_sorted_rows


def make_stage_cases() -> tuple[list[tuple], dict]:
    """Return rows with one test case per stage, and the expected output word count per `doc_id`."""
    rng = random.Random(0)
    bodies = [" ".join(random_words(rng, 120, "aeimnst")) for _ in range(17)]
    shared_passage = " ".join(random_words(rng, 60, "aeimnst"))
    texts = [f"{text}\nSee item {i} in the menu" for i, text in enumerate(bodies[:12])]
    texts += [
        bodies[12],
        bodies[12],
        bodies[12] + " tame",
        f"{bodies[13]} {shared_passage}",
        f"{shared_passage} {bodies[14]}",
    ]
    texts += ["12 34", None, "καλημέρα κόσμε"]
    rows = [
        (doc_id, text, "en" if doc_id < 17 else None)
        for doc_id, text in enumerate(texts)
    ]
    rows += [(None, bodies[15]), (30, bodies[16]), (30, bodies[16])]
    return rows, dict.fromkeys([None, *range(13), 15, 16, 30], 120) | {0: 126}


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    rows, expected = make_stage_cases()
    docs = with_clashing_columns(make_documents(spark, rows))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result = collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "n_tokens"
    )
    assert dict(result) == expected and len(result) == len(expected)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_cases_and_preserves_schema(spark, name, stage):
    long_text = " ".join(random_words(random.Random(1), 80_000, "aeimnst"))
    rows = [*make_stage_cases()[0], *enumerate([long_text, *EDGE_CASE_TEXTS], 100)]
    docs = with_clashing_columns(make_documents(spark, rows))
    result = stage(spark, docs, "")
    assert result.dtypes == docs.dtypes
    output_rows = result.collect()
    assert all(row.text is None or row.n_chars == len(row.text) for row in output_rows)
    assert [row[5:] for row in output_rows] == [docs.first()[5:]] * len(output_rows)
    assert long_text in [row.text for row in output_rows]
    assert sum(len(words(row.text)) for row in output_rows) < sum(
        len(words(row[1])) for row in rows
    )


def test_handles_empty_input(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
