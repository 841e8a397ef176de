import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platewise.llm import queries
from platewise.llm.arrays import lengths_to_offsets
from platewise.llm.fm_index import FMIndex, WaveletTree
from platewise.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    with_clashing_columns,
    words,
)
from tests.support import collect_sorted_rows


def reference_deduplicate(texts: list, window: int) -> list[list[str]]:
    doc_tokens = [words(text) for text in texts]
    doc_ngrams = [
        list(zip(*(tokens[i:] for i in range(window)))) for tokens in doc_tokens
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    deduplicated = []
    for tokens, ngrams in zip(doc_tokens, doc_ngrams):
        starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
        duplicate_positions = {
            start + offset for start in starts for offset in range(window)
        }
        deduplicated.append(
            [word for pos, word in enumerate(tokens) if pos not in duplicate_positions]
        )
    return deduplicated


def make_overlapping_texts(window: int) -> list:
    """Build texts with overlaps near the window size, a common passage, periodic runs and duplicates."""
    rng = random.Random(window)
    source = random_words(rng, 12 * window)
    common = random_words(rng, window + 3)
    texts = [source, ["la"] * (window + 1), ["lo"] * window, ["a", "b", "c"] * window]
    for _ in range(40):
        start = rng.randrange(10 * window)
        length = window + rng.choice([-1, -1, 0, 1, window])
        middle = rng.choice(
            [source[start : start + length], common, common[: window - 1]]
        )
        texts.append(
            random_words(rng, rng.randrange(30))
            + middle
            + random_words(rng, rng.randrange(30))
        )
    texts += [rng.choices("pq", k=150), rng.choices("pppppppppppq", k=400), texts[-1]]
    return [
        "".join(word + rng.choice("    \n\t") for word in tokens) for tokens in texts
    ] + EDGE_CASE_TEXTS


@pytest.mark.parametrize("window", [1, 2, 7, 35])
def test_deduplication_matches_reference(any_spark, window):
    texts = make_overlapping_texts(window)
    result = remove_repeated_passages(
        with_clashing_columns(make_documents(any_spark, texts)), window
    )
    rows = result.orderBy("doc_id").collect()
    for row, text, expected in zip(
        rows, texts, reference_deduplicate(texts, window), strict=True
    ):
        assert words(row.text) == expected
        assert (row.n_words, row.n_removed) == (
            len(words(text)),
            len(words(text)) - len(expected),
        )
        removed_positions = {
            pos for start, stop in row.removed_spans for pos in range(start, stop)
        }
        assert [
            word for pos, word in enumerate(words(text)) if pos not in removed_positions
        ] == expected
        assert row.block == "block" and (row.n_removed or row.text == text)


def test_matches_reference_on_sample(spark, sample_dir, sample_texts):
    deduplicated = reference_deduplicate(sample_texts, 35)
    digests = [
        hashlib.sha256(" ".join(tokens).encode()).hexdigest() for tokens in deduplicated
    ]
    result = queries.repeated_passages(spark, sample_dir)
    assert collect_sorted_rows(result, "doc_id", "kept_sha256") == list(
        enumerate(digests)
    )


def test_handles_whitespace_null_ids_and_duplicate_rows(spark):
    rows = [
        (None, " keep\n\na b\tc  this\n"),
        (1, "a b c"),
        *[(2, "x y z w")] * 2,
        (3, None),
    ]
    assert collect_sorted_rows(
        remove_repeated_passages(make_documents(spark, rows), 3), "doc_id", "text"
    ) == [
        (None, " keep\n\nthis\n"),
        (1, ""),
        (2, ""),
        (2, ""),
        (3, None),
    ]


def test_windows_do_not_cross_document_boundaries(spark):
    docs = make_documents(spark, ["a b", "c d", "a b c d"]).coalesce(1)
    assert (
        collect_sorted_rows(remove_repeated_passages(docs, 3), "n_removed")
        == [(0,)] * 3
    )


def test_detects_duplicate_passage_at_end_of_long_text(spark):
    tokens = [str(number) for number in range(200_000)]
    row = remove_repeated_passages(
        make_documents(spark, [" ".join(tokens + tokens[5:45])])
    ).first()
    assert row.removed_spans == [(5, 45), (200_000, 200_040)]


def test_empty_input(spark):
    assert remove_repeated_passages(make_documents(spark, [])).count() == 0


@given(st.lists(st.integers(0, 40), min_size=1, max_size=200))
def test_wavelet_tree_ranks_symbols(symbols):
    tree = WaveletTree(np.array([*symbols, 41]))
    positions = np.arange(len(symbols) + 1)
    n_smaller = sum(symbol < symbols[0] for symbol in symbols)
    ranks = tree.sorted_rank(np.full(len(positions), symbols[0]), positions)
    assert ranks.tolist() == [
        n_smaller + symbols[:pos].count(symbols[0]) for pos in positions
    ]


SEQUENCES = st.lists(st.text("abc", min_size=1, max_size=25), min_size=1, max_size=5)


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES, st.integers(1, 3))
def test_matching_statistics_equal_brute_force(indexed, unindexed, min_count):
    def flatten(sequences: list[str]) -> tuple:
        symbols = np.array(
            [ord(letter) - ord("a") + 1 for letter in "".join(sequences)]
        )
        return symbols, lengths_to_offsets([len(sequence) for sequence in sequences])

    indexed, query_sequences = [*indexed, "c"], indexed + unindexed
    counts = Counter(
        s[i:j] for s in indexed for j in range(len(s) + 1) for i in range(j)
    )
    expected = [
        sum(counts[s[i:j]] >= min_count for j in range(i + 1, len(s) + 1))
        for s in query_sequences
        for i in range(len(s))
    ]
    index = FMIndex(*flatten(indexed))
    actual = index.matching_statistics(
        *flatten(query_sequences), np.full(len(query_sequences), min_count)
    )
    assert actual.tolist() == expected
