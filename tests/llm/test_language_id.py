import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platewise.llm import language_id, queries
from platewise.llm.language_id import Encoder, LanguageProfiles, filter_known_languages
from tests.llm.corpora import make_documents, random_words, with_clashing_columns

ALPHABETS = {"aa": "aeimnst", "bb": "aeoklru", "ru": "авеинот"}


def make_labelled_rows(count: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = enumerate(rng.choices(list(ALPHABETS), k=count))
    return [
        (i, " ".join(random_words(rng, 60, ALPHABETS[lang])), lang)
        for i, lang in languages
    ]


def predict_languages(profiles, docs):
    return [tuple(row[0]) for row in docs.select(profiles.predict("text")).collect()]


@pytest.fixture(scope="module")
def profiles(spark):
    edge_cases = [(None, None, "aa"), (1, "123", "digits"), (2, "zzz", None)]
    return LanguageProfiles.fit(
        with_clashing_columns(
            make_documents(spark, make_labelled_rows(60, 0) + edge_cases)
        )
    )


def reference_encoding(encoder: Encoder, text: str) -> np.ndarray:
    tokens = "".join(c.lower()[0] if c.isalpha() else " " for c in text).split()
    letters = encoder._letter_vectors(
        np.array([ord(c) for c in "\0".join(["", *tokens, ""])])
    )
    trigram_vectors = (
        np.roll(letters[:-2], 2, axis=1)
        * np.roll(letters[1:-1], 1, axis=1)
        * letters[2:]
    )
    return trigram_vectors.sum(axis=0)


@settings(deadline=None)
@given(st.lists(st.text("abÉé語İ 1.\n", max_size=12), min_size=1, max_size=6))
def test_profile_is_sum_of_trigram_vectors(texts):
    encoder = Encoder(dimensions=100)
    expected = [reference_encoding(encoder, text) for text in texts]
    assert np.array_equal(
        encoder.bundle(texts, np.arange(len(texts)), len(texts)), expected
    )


def test_bundle_matches_reference_for_large_alphabet():
    encoder = Encoder(dimensions=64)
    rng = random.Random(0)
    texts = [
        "".join(chr(0x4E00 + rng.randrange(9000)) for _ in range(3000))
        for _ in range(2)
    ]
    expected = sum(reference_encoding(encoder, text) for text in texts)
    assert np.array_equal(encoder.bundle(texts, np.zeros(2), 1)[0], expected)


def test_predicts_language_of_unseen_texts(any_spark, profiles):
    rows = make_labelled_rows(40, 1)
    assert profiles.languages == sorted(ALPHABETS)
    predictions = predict_languages(profiles, make_documents(any_spark, rows))
    assert [lang for lang, _ in predictions] == [lang for _, _, lang in rows]
    assert all(0.3 < score <= 1 for _, score in predictions)


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    predictions = predict_languages(
        profiles, make_documents(spark, [None, "", "12 ½ ... 🙂", "a", "7 語"])
    )
    assert predictions[:3] == [("und", 0.0)] * 3
    assert all(lang in ALPHABETS for lang, _ in predictions[3:])


def test_prediction_does_not_truncate_long_text(spark, profiles):
    rng = random.Random(3)
    text = " ".join(
        random_words(rng, 30_000, ALPHABETS["aa"])
        + random_words(rng, 90_000, ALPHABETS["bb"])
    )
    assert predict_languages(profiles, make_documents(spark, [text]))[0][0] == "bb"


def test_breaks_ties_alphabetically(spark):
    docs = make_documents(spark, [(1, "same text", "zz"), (1, "same text", "mm")])
    assert [
        lang for lang, _ in predict_languages(LanguageProfiles.fit(docs), docs)
    ] == ["mm", "mm"]


def test_fit_and_predict_handle_empty_input(spark, profiles):
    empty_df = make_documents(spark, [])
    assert predict_languages(
        LanguageProfiles.fit(empty_df), make_documents(spark, ["text"])
    ) == [("und", 0.0)]
    assert predict_languages(profiles, empty_df) == []


def test_fit_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MOST_LANGUAGES", 2)
    with pytest.raises(Exception, match="more than 2 languages"):
        LanguageProfiles.fit(make_documents(spark, make_labelled_rows(30, 0)))


def test_filter_drops_unknown_scripts_and_preserves_other_rows(spark, profiles):
    rows = [
        *make_labelled_rows(5, 4),
        (5, "καλημέρα κόσμε, τι κάνεις σήμερα"),
        (6, None),
        (7, "42"),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    assert filter_known_languages(docs, profiles).collect() == docs.collect()[:5]


def test_held_out_accuracy_on_sample(spark, sample_dir):
    labels_df = queries.read_documents(spark, sample_dir).select("doc_id", "lang")
    rows = (
        queries.document_languages(spark, sample_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) > 0.95


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (i, text, "leaked" if zlib.crc32(b"%d" % i) % 5 == 0 else lang)
        for i, text, lang in make_labelled_rows(40, 5)
    ]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.document_languages(spark, str(tmp_path))
    assert {row.lang_pred for row in result.collect()} == set(ALPHABETS)
