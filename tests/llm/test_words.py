import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from platewise.llm.arrays import pack, text_slices, unpack
from platewise.llm.words import Words, split_words
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, lower_words, words

TEXTS = st.lists(st.none() | st.text("aAZ[é \t\n\x00\x0e", max_size=40), max_size=8)


@given(TEXTS)
def test_splits_words_in_sliced_arrow_array(texts):
    parsed = Words(pa.array(["not part", *texts], pa.string())[1:])
    decoded = [
        parsed.data[start:end].tobytes().decode()
        for start, end in zip(parsed.starts, parsed.ends)
    ]
    assert decoded == [word for text in texts for word in words(text)]
    assert parsed.counts.tolist() == [len(words(text)) for text in texts]


@given(TEXTS, st.integers(1, 5))
def test_hashes_match_iff_ngrams_are_equal(texts, n):
    parsed = Words(pa.array(texts, pa.string()))
    hashes = parsed.grams(parsed.hashes(lower=True), n).tolist()
    doc_tokens = map(lower_words, texts)
    ngrams = [
        tuple(tokens[max(0, i - n + 1) : i + 1])
        for tokens in doc_tokens
        for i in range(len(tokens))
    ]
    assert (
        len(set(hashes))
        == len(set(ngrams))
        == len(set(zip(hashes, ngrams, strict=True)))
    )


def test_spark_split_words_matches_reference(spark):
    rows = make_documents(spark, EDGE_CASE_TEXTS).select(split_words("text")).collect()
    assert [row[0] for row in rows] == [words(text) for text in EDGE_CASE_TEXTS]


def test_slices_align_with_text_boundaries():
    texts = pa.array(["aaaa", None, "b", "c" * 20, "dd", "ee", "ff"])
    assert [(part.start, part.stop) for part in text_slices(texts, 5)] == [
        (0, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]


def test_pack_unpack_round_trip():
    values, offsets = unpack(pack(np.arange(5), np.array([0, 2, 2, 5]))[1:], np.int64)
    assert (values.tolist(), offsets.tolist()) == ([2, 3, 4], [0, 0, 3])
