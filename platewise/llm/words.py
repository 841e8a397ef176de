"""Whitespace tokenization, as Spark expressions and as NumPy arrays over a text column."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    lit,
    rlike,
    size,
    split,
    transform,
)

from platewise.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    unpack,
)


def split_words(text: Column | str) -> Column:
    """Split text into words on whitespace. Null text produces an empty array."""
    return array_remove(split(coalesce(text, lit("")), r"\s"), "")


def word_count(text: Column | str) -> Column:
    return size(split_words(text)).cast("long")


def has_word(text: Column | str) -> Column:
    return coalesce(rlike(text, lit(r"\S")), lit(False))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a loop."""
    return transform(array(value), body)[0]


class Words:
    """The words of every text in a column, flattened and indexed from 0.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` spans words `offsets[t]:offsets[t + 1]` and
    bytes `bounds[t]:bounds[t + 1]`.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.bounds = unpack(texts)
        is_word_byte = (self.data != ord(" ")) & (
            self.data - ord("\t") > ord("\r") - ord("\t")
        )
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def texts(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return parent_indices(self.offsets)

    def places(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return concat_ranges(0, self.counts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """Return a 64-bit hash of each word, lowercasing ASCII letters first if `lower` is set."""
        data = np.concatenate([self.data, np.zeros(8, np.uint8)])
        if lower:
            data |= (data - ord("A") < 26).view(np.uint8) * 32
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", data, strides=(1,))

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            n_remaining = (ends - starts).view(np.uint64)
            chunks = uint64_view[starts] << (64 - 8 * np.minimum(n_remaining, 8))
            return mix64(chunks + n_remaining * GOLDEN_GAMMA)

        hashes = hash_chunks(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        starts = self.starts[long_words]
        ends = self.ends[long_words]
        n_tail_chunks = (ends - starts - 1) // 8
        tail_hashes = hash_chunks(
            np.repeat(starts, n_tail_chunks) + 8 * concat_ranges(1, n_tail_chunks),
            np.repeat(ends, n_tail_chunks),
        )
        hashes[long_words] += np.add.reduceat(
            mix64(tail_hashes), lengths_to_offsets(n_tail_chunks)[:-1]
        )
        return mix64(hashes)

    def grams(self, hashes: np.ndarray, n: int) -> np.ndarray:
        """Hash the n-gram ending at each word, using fewer than `n` words at the start of a text."""
        ngram_hashes = hashes.copy()
        factor = 1
        for lag in range(1, min(n, len(hashes))):
            factor = factor * GOLDEN_GAMMA % 2**64
            lagged_hashes = hashes[:-lag] * factor
            cross_text_indices = (
                concat_ranges(self.offsets[:-1], np.minimum(self.counts, lag)) - lag
            )
            lagged_hashes[cross_text_indices[cross_text_indices >= 0]] = 0
            ngram_hashes[lag:] += lagged_hashes
        return mix64(ngram_hashes)
