"""Random walk with restart on a sparse ratings graph, solved for one column block of businesses."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Cell limits for a task's dense buffers and for the arrays gathered in one multiplication step.
MAX_BUFFER_CELLS = 1 << 20
MAX_GATHER_CELLS = 1 << 16


class SparseMatrix:
    """Sparse matrix that pads rows of similar length to one size and multiplies them in batches."""

    def __init__(
        self, row: np.ndarray, column: np.ndarray, value: np.ndarray, batch_entries: int
    ):
        sizes = np.bincount(row)
        order = np.argsort(row, kind="stable")
        offsets = np.cumsum(sizes) - sizes
        padded_sizes = 1 << np.frexp(sizes - 1)[1]
        self.height, self.rectangles = len(sizes), []
        for size in np.unique(padded_sizes):
            bucket = np.flatnonzero(padded_sizes == size)
            batch_rows = max(1, batch_entries // size)
            for rows in np.split(bucket, range(batch_rows, len(bucket), batch_rows)):
                entries = order.take(offsets[rows, None] + np.arange(size), mode="clip")
                values = value[entries] * (np.arange(size) < sizes[rows, None])
                self.rectangles.append((rows, column[entries], values))

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        result = np.empty((self.height, dense.shape[1]))
        for rows, columns, values in self.rectangles:
            result[rows] = np.einsum("re,rec->rc", values, dense.take(columns, axis=0))
        return result


def score_column_block(
    tile: pa.Table, k: int, restart: float, tolerance: float
) -> pa.Table:
    """Return each resident's top `k` unvisited businesses in the column block (`on_shelf`)."""
    users, businesses = (
        tile[name].combine_chunks().dictionary_encode()
        for name in ("user_id", "business_id")
    )
    user_idx = users.indices.to_numpy()
    business_idx = businesses.indices.to_numpy()
    n = tile["n"].to_numpy().astype(float)
    user_degrees = np.bincount(user_idx, n)
    degrees = np.bincount(business_idx, n * user_degrees[user_idx])[:, None]
    residents = np.unique(user_idx[tile["at_home"].to_numpy()])
    column_block = np.unique(business_idx[tile["on_shelf"].to_numpy()])
    width = int(
        np.clip(MAX_BUFFER_CELLS // max(len(user_degrees), len(degrees)), 1, 64)
    )
    to_users = SparseMatrix(user_idx, business_idx, n, MAX_GATHER_CELLS // width)
    to_businesses = SparseMatrix(
        business_idx, user_idx, (1 - restart) * n, MAX_GATHER_CELLS // width
    )

    top_idx, scores = np.empty((len(residents), 0), np.int64), np.empty(
        (len(residents), 0)
    )
    for targets in np.split(column_block, range(width, len(column_block), width)):
        is_target = (np.arange(len(degrees))[:, None] == targets).astype(float)
        visit_probs = _solve(
            lambda x: degrees * x - to_businesses @ (to_users @ x),
            restart * degrees * is_target,
            degrees,
            restart * tolerance,
        )
        batch_scores = (to_users @ visit_probs)[residents].clip(0) / user_degrees[
            residents, None
        ]
        batch_scores[(to_users @ is_target)[residents] > 0] = -1
        top_idx = np.hstack([top_idx, np.broadcast_to(targets, batch_scores.shape)])
        scores = np.hstack([scores, batch_scores])
        if scores.shape[1] > k:
            top_k = np.argpartition(-scores, k, axis=1)[:, :k]
            top_idx, scores = (
                np.take_along_axis(arr, top_k, axis=1) for arr in (top_idx, scores)
            )

    row, col = np.nonzero(scores >= 0)
    pairs = [
        users.dictionary.take(residents[row]),
        businesses.dictionary.take(top_idx[row, col]),
    ]
    return pa.table([*pairs, scores[row, col]], ["user_id", "business_id", "score"])


def _solve(
    matmul, residual: np.ndarray, diagonal: np.ndarray, tolerance: float
) -> np.ndarray:
    """Run conjugate gradient per column until all `abs(residual / diagonal) <= tolerance`."""
    solution, direction, prev_rho = 0 * residual, 0, 1
    tiny = np.finfo(float).tiny
    while np.abs(preconditioned := residual / diagonal).max() > tolerance:
        rho = (residual * preconditioned).sum(axis=0)
        direction = preconditioned + rho / (prev_rho + tiny) * direction
        product = matmul(direction)
        step_size = rho / ((direction * product).sum(axis=0) + tiny)
        solution += step_size * direction
        residual = residual - step_size * product
        prev_rho = rho
    return solution
