"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. An n-gram vector *binds* its letters: it is the
product of their vectors, each rotated by its position. A text profile *bundles* its n-grams by
summing their vectors, and a language prototype bundles all training text for that language. A text
is assigned the language whose prototype has the highest cosine similarity to its profile.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, make_valid_utf8, posexplode

from platewise.llm.arrays import (
    GOLDEN_GAMMA,
    code_points,
    mix64,
    lengths_to_offsets,
    run_offsets,
    text_slices,
)

UNKNOWN = "und"
# Unrelated vectors of the default size have a cosine similarity of about 0 +/- 0.02.
MIN_SCORE = 0.1
# Limits the size of the prototype matrix, which is sent to every task.
MOST_LANGUAGES = 1_000

_CHUNK_BYTES = 1 << 19
_CHUNK_TEXTS = 256
_CHUNK_NGRAMS = 512


@dataclass(frozen=True)
class Encoder:
    """Encodes letter trigrams as vectors of size `dimensions`. Case is ignored, and runs of
    non-letters collapse to one space. Vectors derive from code points, so all scripts are covered.
    """

    dimensions: int = 2048
    seed: int = 0

    def bundle(self, texts: list[str], group_ids: np.ndarray, count: int) -> np.ndarray:
        """Sum the trigram vectors of `texts` by group id, returning `count` vectors."""
        alphabet, letters, offsets = _encode_letters(texts)
        letter_bits = (len(alphabet) - 1).bit_length()
        group_bits = count.bit_length()
        key_type = np.uint32 if 3 * letter_bits + group_bits <= 32 else np.uint64
        letters = letters.astype(key_type)
        keys = (
            (letters[:-2] << letter_bits | letters[1:-1]) << letter_bits | letters[2:]
        ) << group_bits
        groups = np.repeat(group_ids.astype(key_type), np.diff(offsets))
        # Trigrams that span two texts go to an extra group, which is discarded.
        groups[offsets[:-1][np.diff(offsets) > 0]] = count
        keys |= groups[1 : len(keys) + 1]
        keys.sort()
        key_offsets = run_offsets(keys)
        keys = keys[key_offsets[:-1]].astype(np.int64)
        counts = np.diff(key_offsets)
        trigrams = keys >> group_bits
        groups = keys & (1 << group_bits) - 1

        rotated = [
            np.roll(self._letter_vectors(alphabet), position, axis=1)
            for position in range(3)
        ]
        sums = np.zeros((count + 1, self.dimensions), np.float32)
        trigram_offsets = run_offsets(trigrams)
        for start in range(0, len(trigram_offsets) - 1, _CHUNK_NGRAMS):
            chunk_offsets = trigram_offsets[start : start + _CHUNK_NGRAMS + 1]
            chunk = slice(chunk_offsets[0], chunk_offsets[-1])
            chunk_trigrams = trigrams[chunk_offsets[:-1]]
            trigram_vectors = np.ones((len(chunk_trigrams), self.dimensions), np.int8)
            for position, vectors in enumerate(rotated):
                trigram_vectors *= vectors[
                    chunk_trigrams >> position * letter_bits & (1 << letter_bits) - 1
                ]
            weights = np.zeros((count + 1, len(chunk_trigrams)), np.float32)
            weights[
                groups[chunk],
                np.repeat(np.arange(len(chunk_trigrams)), np.diff(chunk_offsets)),
            ] = counts[chunk]
            sums += weights @ trigram_vectors.astype(np.float32)
        return sums[:count].astype(np.int64)

    def _letter_vectors(self, alphabet: np.ndarray) -> np.ndarray:
        seeds = mix64(alphabet.astype(np.uint64) + self.seed * GOLDEN_GAMMA % 2**64)
        steps = np.arange(1, self.dimensions // 64 + 2, dtype=np.uint64) * GOLDEN_GAMMA
        bits = np.unpackbits(mix64(seeds[:, None] + steps).view(np.uint8), axis=1)
        return 1 - 2 * bits[:, : self.dimensions].view(np.int8)


def _encode_letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the alphabet (space at index 0), the texts as alphabet indices, and their offsets.

    Each word is preceded by one space, and a trailing space follows the last text.
    """
    points = code_points(" " + " ".join(texts) + " ")
    letter_index = np.zeros(int(points.max()) + 1, np.int32)
    letter_index[points] = 1
    unique_points = np.flatnonzero(letter_index)
    normalized = [
        ord(c.lower()[0]) if c.isalpha() else 0 for c in map(chr, unique_points)
    ]
    alphabet, letter_index[unique_points] = np.unique(normalized, return_inverse=True)
    letters = letter_index[points]
    extra_spaces = np.flatnonzero((letters[:-1] == 0) & (letters[1:] == 0))
    offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    return (
        alphabet,
        np.delete(letters, extra_spaces),
        offsets - np.searchsorted(extra_spaces, offsets),
    )


@dataclass(frozen=True)
class LanguageProfiles:
    """A language classifier holding the sorted `languages` and a unit-norm prototype for each."""

    encoder: Encoder
    languages: list[str]
    prototypes: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, encoder: Encoder = Encoder()) -> "LanguageProfiles":
        """Fit prototypes on the full `text` of every row with a `lang`, including duplicate rows.

        Languages whose texts contain no letters are skipped. Empty input yields no languages.
        """

        def sum_by_language(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums: dict[str, np.ndarray] = {}
            for batch in batches:
                for chunk in text_slices(batch["text"], _CHUNK_BYTES, _CHUNK_TEXTS):
                    encoded_langs = batch["lang"][chunk].dictionary_encode()
                    texts = batch["text"][chunk].to_pylist()
                    langs = encoded_langs.dictionary.to_pylist()
                    vectors = encoder.bundle(
                        texts, encoded_langs.indices.to_numpy(), len(langs)
                    )
                    for lang, vector in zip(langs, vectors):
                        sums[lang] = sums.get(lang, 0) + vector
                    _check_language_count(len(sums))
            if sums:
                yield pa.record_batch(
                    {"lang": list(sums), "vector": list(sums.values())}
                )

        labelled = docs.select("lang", make_valid_utf8("text").alias("text")).dropna()
        component_sums = (
            labelled.mapInArrow(sum_by_language, "lang string, vector array<long>")
            .select("lang", posexplode("vector"))
            .groupBy("lang", "pos")
            .agg(F.sum("col").alias("sum"))
            .limit((MOST_LANGUAGES + 1) * encoder.dimensions)
            .toArrow()
            .sort_by([("lang", "ascending"), ("pos", "ascending")])
        )
        _check_language_count(len(component_sums) // encoder.dimensions)
        vectors = component_sums["sum"].to_numpy().reshape(-1, encoder.dimensions)
        is_nonzero = vectors.any(axis=1)
        languages = component_sums["lang"].unique().filter(is_nonzero).to_pylist()
        return cls(encoder, languages, _l2_normalize(vectors[is_nonzero]))

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the nearest language (`lang_pred`) and its cosine similarity (`score`).

        Scores are clipped to [0, 1], and ties go to the first language in sorted order. The result
        is `und` with score 0 if the text is null or has no letters, or if the model has no
        languages. Long texts are not truncated.
        """

        def nearest(texts: pa.Array) -> pa.Array:
            chunks = text_slices(texts, _CHUNK_BYTES, _CHUNK_TEXTS)
            return pa.concat_arrays(
                [self._nearest(texts[chunk].fill_null("")) for chunk in chunks]
            )

        return arrow_udf(nearest, "lang_pred string, score double")(
            make_valid_utf8(text)
        )

    def _nearest(self, texts: pa.Array) -> pa.StructArray:
        profiles = self.encoder.bundle(
            texts.to_pylist(), np.arange(len(texts)), len(texts)
        )
        best_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = profiles.any(axis=1)
            similarities = np.einsum(
                "td,ld->tl", _l2_normalize(profiles[has_letters]), self.prototypes
            )
            best_indices[has_letters], scores[has_letters] = similarities.argmax(
                axis=1
            ), similarities.max(axis=1)
        predictions = pa.array([*self.languages, UNKNOWN]).take(best_indices)
        return pa.StructArray.from_arrays(
            [predictions, scores.clip(0, 1)], ["lang_pred", "score"]
        )


def filter_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows whose best language score exceeds `min_score`, with columns unchanged."""
    return docs.filter(profiles.predict("text")["score"] > min_score)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _check_language_count(count: int) -> None:
    if count > MOST_LANGUAGES:
        raise ValueError(f"the labels name more than {MOST_LANGUAGES} languages")
