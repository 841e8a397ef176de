"""Process one tile of the Jaccard join: bitmap filtering, then exact verification."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from platewise.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    pack,
    concat_ranges,
    unpack,
)

# Number of elements to intersect per chunk. Small enough for float32 counts to be exact.
_ELEMENTS_PER_CHUNK = 4_096


@dataclass(frozen=True)
class SortedSets:
    values: np.ndarray
    offsets: np.ndarray

    def signatures(self) -> np.ndarray:
        """Build an XOR bitmap signature per set, where each element flips the bit it hashes to.

        Shared elements cancel, so the Hamming distance between two signatures is a lower bound on
        the size of the symmetric difference (Sandes, Teodoro and Melo, Information Systems 2020).
        """
        num_sets = len(self.offsets) - 1
        num_bits = 64 * (int(np.diff(self.offsets).max()) // 32 + 1)
        bit_idx = parent_indices(self.offsets) * num_bits + (
            self.values % num_bits
        ).view(np.int64)
        parity = np.bincount(bit_idx, minlength=num_sets * num_bits) & 1
        return np.packbits(parity.astype(bool)).view(np.uint64).reshape(num_sets, -1)

    def core(self) -> np.ndarray:
        """Return the elements that occur in more than half of the sets."""
        distinct, counts = np.unique(self.values, return_counts=True)
        return distinct[2 * counts > len(self.offsets) - 1]

    def deviations(self, core: np.ndarray | None = None) -> "SortedSets":
        """Return each set's symmetric difference with `core` (default: `self.core()`). These deltas
        preserve pairwise differences and, for near duplicates, are much smaller than the sets.
        """
        core = self.core() if core is None else core
        if not len(core):
            return self
        distinct, element_idx = np.unique(
            np.append(core, self.values), return_inverse=True
        )
        key_offsets = np.arange(len(self.offsets)) * len(distinct)
        core_keys = key_offsets[:-1, None] + element_idx[: len(core)]
        set_keys = key_offsets[parent_indices(self.offsets)] + element_idx[len(core) :]
        delta_keys = np.setxor1d(set_keys, core_keys.ravel(), True)
        return SortedSets(
            distinct[delta_keys % len(distinct)],
            np.searchsorted(delta_keys, key_offsets),
        )

    def followed_by(self, other: "SortedSets") -> "SortedSets":
        offsets = np.append(self.offsets, len(self.values) + other.offsets[1:])
        return SortedSets(np.append(self.values, other.values), offsets)

    def differences(
        self, left_idx: np.ndarray | int, right_idx: np.ndarray
    ) -> np.ndarray:
        """Return the exact symmetric difference size for every (`left_idx`, `right_idx`) pair."""
        left = self._take(np.atleast_1d(left_idx))
        right = self._take(right_idx)
        common = np.intersect1d(left.values, right.values)
        distances = np.diff(left.offsets)[:, None] + np.diff(right.offsets)
        for start in range(0, len(common), _ELEMENTS_PER_CHUNK):
            elements = common[start : start + _ELEMENTS_PER_CHUNK]
            distances -= 2 * (
                left._holding(elements) @ right._holding(elements).T
            ).astype(np.int64)
        return distances.reshape(*np.shape(left_idx), len(right_idx))

    def _take(self, indices: np.ndarray) -> "SortedSets":
        sizes = np.diff(self.offsets)[indices]
        return SortedSets(
            self.values[concat_ranges(self.offsets[indices], sizes)],
            lengths_to_offsets(sizes),
        )

    def _holding(self, elements: np.ndarray) -> np.ndarray:
        """Build a 0/1 membership matrix of sets (rows) by sorted `elements` (columns)."""
        in_range_idx = np.flatnonzero(
            (elements[0] <= self.values) & (self.values <= elements[-1])
        )
        column_idx = np.searchsorted(elements, self.values[in_range_idx])
        is_member = elements[column_idx] == self.values[in_range_idx]
        matrix = np.zeros((len(self.offsets) - 1, len(elements)), np.float32)
        matrix[
            parent_indices(self.offsets)[in_range_idx[is_member]], column_idx[is_member]
        ] = 1
        return matrix


@dataclass(frozen=True)
class Cell:
    """Sets delta-encoded against a shared `core`, with each delta in the member's `shingles` field.

    A set has `n_shingles` elements. Only the `n_shared` that may occur in other sets are encoded.
    """

    members: pa.StructArray
    core: np.ndarray

    @classmethod
    def of(cls, members: pa.StructArray) -> "Cell":
        """Build a cell from members whose `shingles` are not yet delta-encoded."""
        sets = _unpack_shingles(members)
        core = sets.core()
        deltas = sets.deviations(core)
        fields = {field.name: members.field(field.name) for field in members.type}
        fields["shingles"] = pack(deltas.values, deltas.offsets)
        return cls(
            pa.StructArray.from_arrays(fields.values(), fields=list(members.type)), core
        )


def _unpack_shingles(members: pa.StructArray) -> SortedSets:
    return SortedSets(*unpack(members.field("shingles"), np.uint64))


def link_tile(left: Cell, right: Cell | None, percent: int) -> np.ndarray:
    """Find similar sets across two cells, or within `left` if `right` is None.

    Returns a three-row array with one column per linked set: its node ID, the smallest node ID in
    its connected component within the tile, and the number of documents it links to in the tile.
    Individual pairs are never emitted from the task.
    """
    members, sets = left.members, _unpack_shingles(left.members)
    left_idx = right_idx = np.arange(len(members))
    if right is not None:
        right_idx = len(members) + np.arange(len(right.members))
        members = pa.concat_arrays([members, right.members])
        core_delta = np.setxor1d(left.core, right.core, True)
        sets = sets.followed_by(_unpack_shingles(right.members).deviations(core_delta))
    nodes, copies, sizes, n_shared = (
        members.field(name).to_numpy()
        for name in ("node", "copies", "n_shingles", "n_shared")
    )

    def is_similar(
        left_idx: np.ndarray, right_idx: np.ndarray, distances: np.ndarray
    ) -> np.ndarray:
        overlap = (n_shared[left_idx, None] + n_shared[right_idx] - distances) // 2
        meets_threshold = 100 * overlap >= percent * (
            sizes[left_idx, None] + sizes[right_idx] - overlap
        )
        return meets_threshold & (left_idx[:, None] < right_idx)

    signatures = sets.signatures()
    differing_bits = np.bitwise_count(
        signatures[left_idx, None] ^ signatures[right_idx]
    )
    is_candidate = is_similar(
        left_idx, right_idx, differing_bits.sum(axis=2, dtype=np.int64)
    )
    left_idx, right_idx = (
        left_idx[is_candidate.any(axis=1)],
        right_idx[is_candidate.any(axis=0)],
    )
    adjacency = is_similar(left_idx, right_idx, sets.differences(left_idx, right_idx))

    roots = nodes.copy()
    link_counts = np.zeros(len(nodes), np.int64)
    link_counts[left_idx] += adjacency @ copies[right_idx]
    link_counts[right_idx] += copies[left_idx] @ adjacency
    for i, is_neighbor in zip(left_idx, adjacency):
        neighbor_roots = roots[right_idx[is_neighbor]]
        if (neighbor_roots != roots[i]).any():
            roots_to_merge = np.append(neighbor_roots, roots[i])
            min_root = roots_to_merge.min()
            roots[
                np.isin(roots, roots_to_merge[roots_to_merge != min_root], kind="sort")
            ] = min_root
    return np.stack([nodes, roots, link_counts])[:, link_counts > 0]
