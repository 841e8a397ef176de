"""Dense numeric kernels for one matrix tile. Spark partitions, shuffles and merges the tiles."""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matrix cells processed per step, sized to keep intermediate arrays in the CPU cache.
CELLS_PER_STEP = 1 << 16
# Cell budget for a panel, a dense slice of a column block. More features mean narrower panels.
PANEL_CELLS = 12_800_000

MATCH_SCHEMA = pa.schema(
    [
        ("city", pa.string()),
        ("state", pa.string()),
        ("subject", pa.string()),
        ("business_id", pa.string()),
        ("position", pa.int64()),
        ("product", pa.float64()),
        ("score", pa.float64()),
    ]
)


def normalised(product, subject_norm, target_norm):
    """Divide the dot product by both norms. Similarity measures accept arrays or Spark columns."""
    return product / (subject_norm * target_norm)


def jaccard(product, subject_norm, target_norm):
    """Compute Jaccard similarity from the intersection size (`product`) and set sizes (norms)."""
    return product / (subject_norm + target_norm - product)


def score_tile(
    block: pa.Table,
    traits: pa.Table,
    shelf_width: int,
    panel_width: int,
    k: int | None,
    measure: Callable,
) -> Iterator[pa.RecordBatch]:
    """Multiply a subject row block by a business column block and yield each subject's top `k`.

    The column block is converted to dense form one panel at a time. If `k` is None, all matches
    are streamed out without buffering.
    """
    metadata = traits.filter(traits["labels"].is_valid())
    traits = traits.filter(traits["labels"].is_null())
    if not (len(block) and len(traits) and len(metadata)):
        return
    slots = metadata["slots"][0].values.to_numpy()
    positions = metadata["shelf"][0].as_py() * shelf_width + slots.astype(np.int64)
    target_norm = metadata["values"][0].values.to_numpy()
    features = traits["feature"].combine_chunks().dictionary_encode()

    subject_rows = pa.Table.from_struct_array(block["tastes"][0].values)
    names = features.dictionary
    feature_idx = (
        pc.index_in(subject_rows["feature"], names).fill_null(len(names)).to_numpy()
    )
    excluded = (
        pc.index_in(subject_rows["own_position"], pa.array(positions))
        .fill_null(-1)
        .to_numpy()
    )
    weight = subject_rows["weight"].to_numpy()
    subject_norm = subject_rows["subject_norm"].to_numpy()

    def to_record_batches(entry, column, product, score) -> list[pa.RecordBatch]:
        location = [
            pa.repeat(metadata[name][0], len(entry)) for name in ("city", "state")
        ]
        pairs = [
            subject_rows["subject"].take(entry),
            metadata["labels"][0].values.take(column),
        ]
        columns = [*location, *pairs, positions[column], product, score]
        return pa.table(columns, schema=MATCH_SCHEMA).to_batches()

    panel_width = min(panel_width, max(1, PANEL_CELLS // len(names)))
    candidates = []
    for start, panel in _trait_panels(traits, features, slots, panel_width):
        end = start + panel.shape[1]
        for entries in _iter_subject_batches(
            subject_rows["subject"], CELLS_PER_STEP // (end - start)
        ):
            products, matched = _multiply(weight[entries], panel[feature_idx[entries]])
            row, entry = np.nonzero(
                (start <= excluded[entries]) & (excluded[entries] < end)
            )
            matched[row, excluded[entries[row, entry]] - start] = False
            scores = measure(
                products, subject_norm[entries[:, :1]], target_norm[start:end]
            )
            row, column = top_idx = _top_k_matches(scores, matched, k)
            matches = (
                entries[row, 0],
                start + column,
                products[top_idx],
                scores[top_idx],
            )
            if k is None:
                yield from to_record_batches(*matches)
            else:
                candidates.append(matches)
        if candidates:
            entry, column, product, score = map(np.concatenate, zip(*candidates))
            top_k = _merge_panel_top_k(entry, column, score, k)
            candidates = [(entry[top_k], column[top_k], product[top_k], score[top_k])]
    if candidates:
        yield from to_record_batches(*candidates[0])


def _trait_panels(
    traits: pa.Table, features: pa.DictionaryArray, slots: np.ndarray, panel_width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each panel's offset in `slots` and dense matrix: a row per feature, then a zero row."""
    slot_to_column = np.zeros(slots.max() + 1, np.int32)
    slot_to_column[slots] = np.arange(len(slots))
    row = np.repeat(
        features.indices.to_numpy(), pc.list_value_length(traits["slots"]).to_numpy()
    )
    column = slot_to_column[pc.list_flatten(traits["slots"]).to_numpy()]
    value = pc.list_flatten(traits["values"]).to_numpy()
    for start in range(0, len(slots), panel_width):
        width = min(panel_width, len(slots) - start)
        mask = (start <= column) & (column < start + width)
        flat_idx = row[mask].astype(np.int64) * width + column[mask] - start
        sums = np.bincount(
            flat_idx, value[mask], minlength=(len(features.dictionary) + 1) * width
        )
        yield start, sums.reshape(-1, width)


def _merge_panel_top_k(
    subject: np.ndarray, column: np.ndarray, score: np.ndarray, k: int
):
    """Return the indices of each subject's top `k` matches, breaking ties by highest column."""
    order = np.lexsort((-column, -score, subject))
    sorted_subjects = subject[order]
    return order[
        np.arange(len(order)) - np.searchsorted(sorted_subjects, sorted_subjects) < k
    ]


def _iter_subject_batches(
    subjects: pa.ChunkedArray, batch_entries: int
) -> Iterator[np.ndarray]:
    """Yield 2D arrays of about `batch_entries` indices, with each subject's indices in one row."""
    subject_idx = subjects.combine_chunks().dictionary_encode().indices.to_numpy()
    sizes = np.bincount(subject_idx)
    order = np.argsort(subject_idx, kind="stable")
    offsets = np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        entries = order[offsets[sizes == size, None] + np.arange(size)]
        batch_rows = max(1, batch_entries // size)
        yield from np.split(entries, range(batch_rows, len(entries), batch_rows))


def _multiply(weights: np.ndarray, traits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each subject's weighted sum of feature rows and a mask of where any row is nonzero."""
    products = np.einsum("sf,sfb->sb", weights, traits)
    matched = products != 0
    # A shared feature counts as a match even if its weight is zero or the terms cancel out.
    needs_recheck = (weights <= 0).any(axis=1) & ~matched.all(axis=1)
    matched[needs_recheck] = traits[needs_recheck].any(axis=1)
    return products, matched


def _top_k_matches(scores: np.ndarray, matched: np.ndarray, k: int | None) -> tuple:
    """Return (rows, columns) of the top `k` matches per row, breaking ties by highest column."""
    height, width = scores.shape
    if k is None or k >= width:
        return np.nonzero(matched)
    remaining = np.ascontiguousarray(np.where(matched, scores, -np.inf)[:, ::-1])
    rows = np.arange(height)
    top_columns = np.empty((height, k), np.int64)
    for rank in range(k):
        max_idx = remaining.argmax(axis=1)
        top_columns[:, rank] = np.where(
            remaining[rows, max_idx] > -np.inf, width - 1 - max_idx, -1
        )
        remaining[rows, max_idx] = -np.inf
    row, rank = np.nonzero(top_columns >= 0)
    return row, top_columns[row, rank]


def sum_strips(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum sparse vectors (`slots`, `values`) within each batch, grouping by all other columns.

    The last group is carried over to the next batch, so sorted input is fully aggregated.
    """
    carryover = []
    for batch in batches:
        rows = (
            pa.Table.from_batches([*carryover, batch]).combine_chunks().to_batches()[0]
        )
        keys = rows.drop_columns(["slots", "values"])
        group_ids = np.zeros(len(rows), np.int64)
        for column in keys.columns:
            group_ids = _factorize(pa.array(group_ids * len(rows) + _factorize(column)))
        cell_groups = group_ids[rows["slots"].value_parent_indices().to_numpy()]
        cells = pa.array(
            cell_groups << 32 | rows["slots"].flatten().to_numpy()
        ).dictionary_encode()
        sums = np.bincount(
            cells.indices.to_numpy(), rows["values"].flatten().to_numpy()
        )
        order = np.argsort(cells.dictionary.to_numpy())
        cells, first_idx = (
            cells.dictionary.to_numpy()[order],
            np.unique(group_ids, return_index=True)[1],
        )
        offsets = np.searchsorted(cells >> 32, np.arange(len(first_idx) + 1))
        lists = (
            pa.ListArray.from_arrays(offsets, x)
            for x in (cells.astype("i4"), sums[order])
        )
        summed = pa.record_batch(
            [*keys.take(first_idx).columns, *lists], schema=batch.schema
        )
        carryover = [summed[-1:]]
        yield summed[:-1]
    yield from carryover


def _factorize(column: pa.Array) -> np.ndarray:
    """Encode distinct values as integers, in order of first appearance."""
    return column.dictionary_encode().indices.to_numpy().astype(np.int64)
