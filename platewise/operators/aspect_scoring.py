"""Map-side scoring of review texts, for a lexicon small enough to ship with each task.

Implements the pairing of `aspects._pair_mentions` with per-batch arrays instead of windows.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, coalesce, col, expr, lit

from platewise.operators.lexicon import ADJECTIVE, OTHER
from platewise.sources.schemas import ASPECTS

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def score_positivity_map_side(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Replace `text` with each aspect's mean positivity, dropping rows with no lexicon match.

    The caller must check that the stored lexicon is small.
    """
    aspect_index = array_position(lit(list(ASPECTS)), col("aspect")) - 1
    lexicon_table = lexicon.select(
        "word",
        expr(f"role != '{OTHER}' AS counted"),
        expr(f"role = '{ADJECTIVE}' AS adjective"),
        coalesce(aspect_index, lit(-1)).alias("aspect"),
        expr("coalesce(pos_score, 0) AS pos_score"),
    ).toArrow()

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            review_idx, lexicon_idx = _match_known_words(
                batch["text"], lexicon_table["word"]
            )
            means = _mean_positivity(review_idx, lexicon_idx, lexicon_table, len(batch))
            scored = batch.drop_columns("text")
            for name, column in zip(ASPECTS, means.T):
                scored = scored.append_column(name, pa.array(column))
            yield scored.filter(np.bincount(review_idx, minlength=len(batch)) > 0)

    texts = reviews.filter("text IS NOT NULL")
    output_template = texts.drop("text").withColumns(dict.fromkeys(ASPECTS, lit(0.0)))
    return texts.mapInArrow(score_batches, output_template.schema)


def _match_known_words(
    texts: pa.Array, vocab: pa.ChunkedArray
) -> tuple[np.ndarray, pa.Array]:
    """Tokenize like `tokenize_letters` and return the text and `vocab` indices of each match."""
    byte_map = bytes(
        byte if ord("a") <= byte <= ord("z") else ord(" ") for byte in range(256)
    )
    decoded = (
        text.decode(errors="replace") for text in texts.cast(pa.binary()).to_pylist()
    )
    cleaned = pa.array(
        [text.lower().encode().translate(byte_map) for text in decoded], pa.string()
    )
    tokens = pc.ascii_split_whitespace(cleaned)
    indices = pc.index_in(tokens.values, vocab)
    return (
        tokens.value_parent_indices().filter(indices.is_valid()).to_numpy(),
        indices.drop_null(),
    )


def _mean_positivity(
    review_idx: np.ndarray,
    lexicon_idx: pa.Array,
    lexicon_table: pa.Table,
    num_reviews: int,
) -> np.ndarray:
    """Return a review-by-aspect matrix of the mean positivity of paired adjectives."""
    tokens = (
        lexicon_table.drop_columns("word")
        .take(lexicon_idx)
        .append_column("review", [review_idx])
    )
    tokens = tokens.filter(tokens["counted"])
    pos = np.flatnonzero(
        tokens["adjective"].to_numpy() | (tokens["aspect"].to_numpy() >= 0)
    )
    review_idx, is_adjective, aspect_idx, scores = (
        tokens[name].to_numpy()[pos]
        for name in ("review", "adjective", "aspect", "pos_score")
    )
    mention_idx = np.flatnonzero(aspect_idx >= 0)

    def has_neighbor(offset: int, mask: np.ndarray) -> np.ndarray:
        idx = (mention_idx + offset).clip(0, len(pos) - 1)
        return (
            (idx == mention_idx + offset)
            & (review_idx[idx] == review_idx[mention_idx])
            & mask[idx]
        )

    has_left = has_neighbor(-1, is_adjective)
    has_right = has_neighbor(1, is_adjective)
    left_contested = has_neighbor(-2, aspect_idx >= 0)
    right_is_nearer = (
        pos.take(mention_idx + 1, mode="clip") + pos[mention_idx - 1]
        <= 2 * pos[mention_idx]
    )
    pairs_right = has_right & (~has_left | right_is_nearer)
    inherits_direction = has_right & left_contested & ~pairs_right
    pairs_right = pairs_right[
        np.maximum.accumulate(
            np.where(inherits_direction, 0, np.arange(len(mention_idx)))
        )
    ]
    is_paired = pairs_right | (has_left & ~(left_contested & np.roll(pairs_right, 1)))

    flat_idx = (review_idx * len(ASPECTS) + aspect_idx)[mention_idx[is_paired]]
    adjective_idx = np.where(pairs_right, mention_idx + 1, mention_idx - 1)[is_paired]
    sums = np.bincount(flat_idx, scores[adjective_idx], num_reviews * len(ASPECTS))
    counts = np.bincount(flat_idx, minlength=len(sums))
    return (sums / np.maximum(counts, 1)).reshape(num_reviews, len(ASPECTS))
