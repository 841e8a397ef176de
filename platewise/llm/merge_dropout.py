"""SentencePiece BPE encoding with seeded BPE-dropout (Provilkov et al., ACL 2020), and decoding.

Encoding processes a priority queue of mergeable adjacent pieces, highest score first and leftmost
on ties. A popped candidate is skipped if a hash of the seed, the row's key, its position and its
two pieces falls below the dropout rate. The same seed therefore yields the same ids on any cluster
and after any retry, while a different seed yields a different segmentation.

No piece spans two characters that are never adjacent in the vocabulary. Texts are split at these
boundaries into short *segments*, whose queues are independent and processed in vectorised batches.
"""

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from platewise.llm.arrays import (
    GOLDEN_GAMMA,
    MIX_MULTIPLIER_1,
    code_points,
    mix64,
    lengths_to_offsets,
    pack,
    concat_ranges,
    text_slices,
    unpack,
)

MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"

_CHUNK_BYTES = 1 << 19
_CHUNK_ROWS = 64
# Segments are padded to one of these lengths. Longer segments are merged individually with a heap.
_WIDTHS = (4, 8, 16, 64)
_NO_MERGE = 1 << 30
_ABSORBED = -1
_NEIGHBOUR_SLOTS = 1 << 20


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary of a BPE model with byte fallback. Its size does not depend on the corpus.

    Texts are not normalised, since that would be lossy. The standard leading space is prepended.
    """

    surfaces: pa.Array
    char_ids: np.ndarray
    byte_ids: np.ndarray
    neighbours: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    priorities: np.ndarray

    @classmethod
    def load(cls, model_file: str | None = None) -> "PieceModel":
        """Load a SentencePiece model, defaulting to `MODEL_FILE` in `$TOKENIZER_DIR`."""
        model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        unknown_id = model.get_piece_size()
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{model_file} has no byte fallback, so it cannot be lossless"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        vocab = {
            model.id_to_piece(piece).replace(SPACE_MARK, " "): piece
            for piece in range(unknown_id)
            if not any(is_special(piece) for is_special in special_checks)
        }
        surfaces = {piece: text.encode() for text, piece in vocab.items()}
        surfaces |= {piece: bytes([byte]) for byte, piece in enumerate(byte_ids)}

        chars = {ord(text): piece for text, piece in vocab.items() if len(text) == 1}
        char_ids = np.full(max(chars) + 2, unknown_id, np.int32)
        char_ids[list(chars)] = list(chars.values())
        splits = [(text[:i], text[i:]) for text in vocab for i in range(1, len(text))]
        adjacent_chars = code_points(
            "".join(left[-1] + right[0] for left, right in splits)
        )
        merges = [
            (vocab[a], vocab[b], vocab[a + b])
            for a, b in splits
            if a in vocab and b in vocab
        ]
        left, right, merged = np.array(merges).T
        rank = np.unique(
            [-model.get_score(int(piece)) for piece in merged], return_inverse=True
        )[1]
        return cls(
            surfaces=pa.array(
                [surfaces.get(piece, b"") for piece in range(unknown_id)], pa.binary()
            ),
            char_ids=char_ids,
            byte_ids=np.array(byte_ids, np.int32),
            neighbours=np.unique(
                _neighbour_slots(adjacent_chars[::2], adjacent_chars[1::2])
            ),
            pairs=pd.Index(left * (unknown_id + 1) + right),
            merged=merged.astype(np.int32),
            priorities=np.append(rank * _WIDTHS[-1], _NO_MERGE).astype(np.int32),
        )

    def encode(
        self, docs: DataFrame, dropout: float = 0.1, seed: int = 0, verify: bool = False
    ) -> DataFrame:
        """Tokenize each text without truncation, returning `doc_id` and the piece `ids`.

        Without dropout, the ids match SentencePiece's. With `verify`, a `lossless` column reports
        whether the ids decode to the original text. Out-of-vocabulary characters use byte
        fallback, as does a literal space marker, which would otherwise decode to a space.

        A null text yields null and an empty text yields an empty array. Rows with the same text
        and `doc_id` (which may be null) get the same ids. Other columns are ignored, and empty
        input yields empty output.
        """
        if not 0 <= dropout <= 1:
            raise ValueError(f"the dropout rate must be from 0 to 1, got {dropout}")

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in text_slices(batch["text"], _CHUNK_BYTES):
                    doc_ids, texts, keys = batch[chunk].columns
                    columns = {
                        "doc_id": doc_ids,
                        "ids": _Merger(self, texts, keys, dropout).run(),
                    }
                    if verify:
                        decoded = _decode_pieces(self.surfaces, columns["ids"])
                        columns["lossless"] = pc.equal(decoded, texts).fill_null(True)
                    yield pa.record_batch(columns)

        keyed_docs = docs.selectExpr(
            "bigint(doc_id) AS doc_id",
            "make_valid_utf8(text) AS text",
            f"xxhash64({seed}L, bigint(doc_id)) AS key",
        )
        schema = "doc_id long, ids array<int>" + (
            ", lossless boolean" if verify else ""
        )
        return keyed_docs.mapInArrow(encode_batches, schema)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode each row's `ids`, returning `doc_id` and `text` (null if `ids` is null). Control,
        null and out-of-vocabulary ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        surfaces = self.surfaces

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _CHUNK_ROWS):
                    doc_ids, ids = batch.slice(start, _CHUNK_ROWS).columns
                    yield pa.record_batch(
                        {"doc_id": doc_ids, "text": _decode_pieces(surfaces, ids)}
                    )

        df = encoded.selectExpr("bigint(doc_id) AS doc_id", "ids")
        return df.mapInArrow(decode_batches, "doc_id long, text string")

    def pair_numbers(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge table index for each pair of pieces, or -1 if the pair cannot merge."""
        return self.pairs.get_indexer(
            left.astype(np.int64) * (len(self.surfaces) + 1) + right
        )

    def pair_number(self, left: int, right: int) -> int:
        key = int(left) * (len(self.surfaces) + 1) + int(right)
        return self.pairs.get_loc(key) if key in self.pairs else -1


def _neighbour_slots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash pairs of code points. A collision is harmless: it only prevents a segment split."""
    return (left * 1021 + right) & (_NEIGHBOUR_SLOTS - 1)


def _decode_pieces(surfaces: pa.Array, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    data, offsets = unpack(
        surfaces.take(pa.array(ids, mask=(ids < 0) | (ids >= len(surfaces))))
    )
    text_bytes = pack(
        data,
        offsets[lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())],
    )
    texts = [
        text.decode(errors="replace").removeprefix(" ")
        for text in text_bytes.to_pylist()
    ]
    return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)


class _Merger:
    """Applies BPE merges to texts stored as one linked list of pieces, indexed by start position."""

    def __init__(
        self, model: PieceModel, texts: pa.Array, keys: pa.Array, dropout: float
    ):
        self.model = model
        self.missing = pc.is_null(texts)
        self.threshold = round(dropout * 2**32)
        # No piece contains the space marker, so it prevents merges across texts.
        delimited = [
            f" {text}{SPACE_MARK}" if text else SPACE_MARK for text in texts.to_pylist()
        ]
        lengths = np.array([len(text) for text in delimited])
        self.offsets = lengths_to_offsets(lengths)
        self.points = code_points("".join(delimited))
        self.salts = concat_ranges(keys.to_numpy(), lengths).view(np.uint64)
        self.pieces = model.char_ids.take(self.points, mode="clip")
        self.pair = np.append(model.pair_numbers(self.pieces[:-1], self.pieces[1:]), -1)
        self.next = np.arange(1, len(self.points) + 1)
        self.previous = self.next - 2

    def run(self) -> pa.Array:
        mergeable = np.zeros(_NEIGHBOUR_SLOTS, bool)
        mergeable[self.model.neighbours] = True
        is_boundary = ~mergeable[_neighbour_slots(self.points[:-1], self.points[1:])]
        bounds = np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))
        starts, lengths = bounds[:-1], np.diff(bounds)
        for prev_width, width in zip((1, *_WIDTHS), _WIDTHS):
            bucket = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            self._merge_side_by_side(starts[bucket], lengths[bucket], width)
        for segment in np.flatnonzero(lengths > _WIDTHS[-1]):
            self._merge_alone(bounds[segment], bounds[segment + 1])
        return self._ids()

    def _is_taken(self, left: np.ndarray | int) -> np.ndarray:
        """Return whether the merge candidate at position `left` is retained after dropout."""
        hash_input = (
            self.salts[left] * GOLDEN_GAMMA
            + self.pair[left].view(np.uint64) * MIX_MULTIPLIER_1
        )
        return mix64(hash_input) >> 32 >= self.threshold

    def _join(self, left: np.ndarray | int) -> None:
        right = self.next[left]
        self.pieces[left], self.pieces[right] = (
            self.model.merged[self.pair[left]],
            _ABSORBED,
        )
        self.next[left] = successor = self.next[right]
        self.previous[successor] = left

    def _merge_side_by_side(
        self, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> None:
        """Merge a batch of segments, popping every queue's best candidate until all are empty.

        Each queue is a matrix column with one entry per position: its priority plus the position.
        """
        model, n_segments = self.model, len(starts)
        positions = np.arange(width, dtype=np.int32)[:, None]
        queues = (
            model.priorities[self.pair.take(starts + positions, mode="clip")]
            + positions
        )
        queues[positions >= lengths - 1] = _NO_MERGE
        entries = queues.reshape(-1)

        def update_candidates(segment: np.ndarray, left: np.ndarray) -> None:
            pair = model.pair_numbers(self.pieces[left], self.pieces[self.next[left]])
            position = left - starts[segment]
            self.pair[left], entries[position * n_segments + segment] = (
                pair,
                model.priorities[pair] + position,
            )

        while len(segment := np.flatnonzero((best := queues.min(axis=0)) < _NO_MERGE)):
            position = (best[segment] & _WIDTHS[-1] - 1).astype(np.int64)
            entries[position * n_segments + segment] = _NO_MERGE
            left = starts[segment] + position
            accepted = np.flatnonzero(self._is_taken(left))
            segment, left, position = (
                segment[accepted],
                left[accepted],
                position[accepted],
            )
            entries[(position + self.next[left] - left) * n_segments + segment] = (
                _NO_MERGE
            )
            self._join(left)
            update_candidates(segment, left)
            non_initial = np.flatnonzero(position)
            update_candidates(segment[non_initial], self.previous[left[non_initial]])

    def _merge_alone(self, start: int, stop: int) -> None:
        """Merge a single long segment, using a heap as its priority queue."""
        model = self.model

        def make_entry(left: int) -> tuple[int, int, int]:
            return (
                int(model.priorities[self.pair[left]]),
                int(left),
                int(self.pair[left]),
            )

        heap = sorted(
            make_entry(left) for left in range(start, stop - 1) if self.pair[left] >= 0
        )
        with np.errstate(over="ignore"):
            while heap:
                _, left, pair = heapq.heappop(heap)
                is_stale = self.pieces[left] == _ABSORBED or self.pair[left] != pair
                if is_stale or not self._is_taken(left):
                    continue
                self._join(left)
                for pos in (left, self.previous[left]) if left > start else (left,):
                    self.pair[pos] = model.pair_number(
                        self.pieces[pos], self.pieces[self.next[pos]]
                    )
                    if self.pair[pos] >= 0:
                        heapq.heappush(heap, make_entry(pos))

    def _ids(self) -> pa.Array:
        self.pieces[self.offsets[1:] - 1] = _ABSORBED
        positions = np.flatnonzero(self.pieces != _ABSORBED)
        pieces = self.pieces[positions]
        unknown_id = len(self.model.surfaces)
        oov_points = self.points[positions[pieces == unknown_id]]
        sizes = np.ones(len(positions), np.int64)
        sizes[pieces == unknown_id] += np.searchsorted(
            [0x7F, 0x7FF, 0xFFFF], oov_points
        )
        ids = np.repeat(pieces, sizes)
        oov_bytes = oov_points.tobytes().decode("utf-32-le").encode()
        ids[ids == unknown_id] = self.model.byte_ids[np.frombuffer(oov_bytes, np.uint8)]
        offsets = lengths_to_offsets(sizes)[np.searchsorted(positions, self.offsets)]
        return pa.ListArray.from_arrays(offsets, ids, mask=self.missing)
