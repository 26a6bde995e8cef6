"""NumPy helpers for processing Arrow batches inside Spark tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedlake.functions.numbers import SCORE_DECIMALS


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def top_k_per_row(
    scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, column index and rank of each row's top `k` scores, excluding -inf.

    Scores are ordered as in `score_desc`, with ties broken by the lowest column index.
    """
    rounded = scores.round(SCORE_DECIMALS)
    effective_k = min(k, scores.shape[1])
    kth_score = np.partition(rounded, -effective_k, axis=1)[:, -effective_k, None]
    is_candidate = (rounded >= kth_score) & (rounded > -np.inf)
    # In rows with many ties at the k-th score, only the first k ties need to be sorted.
    tie_heavy_rows = np.flatnonzero(np.count_nonzero(is_candidate, axis=1) > 2 * k)
    is_tied = rounded[tie_heavy_rows] == kth_score[tie_heavy_rows]
    is_candidate[tie_heavy_rows] &= ~is_tied | (
        is_tied.cumsum(axis=1, dtype=np.int32) <= k
    )

    rows, columns = np.nonzero(is_candidate)
    order = np.lexsort((-rounded[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    ranks = np.arange(1, len(rows) + 1) - np.searchsorted(rows, rows)
    is_top_k = ranks <= k
    return rows[is_top_k], columns[is_top_k], ranks[is_top_k].astype(np.int32)
