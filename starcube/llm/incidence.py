"""Sparse binary matrix products for a single tile, run inside executor tasks."""

import numpy as np
import pyarrow as pa

from starcube.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    find_runs,
)

# Dense multiplication is cheaper for columns that contribute to over 1 in this many output cells.
DENSE_THRESHOLD = 256
PANEL_COLUMNS = 4096
PAIRS_PER_BATCH = 1 << 21


def count_overlaps(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the matrix of intersection sizes between the `left` and `right` rows of `sets`."""
    left_rows, left_values = _sort_entries_by_column(sets.take(left))
    right_rows, right_values = _sort_entries_by_column(sets.take(right))
    left_starts, left_ends = find_runs(left_values)
    right_starts = np.searchsorted(right_values, left_values[left_starts], "left")
    right_ends = np.searchsorted(right_values, left_values[left_starts], "right")
    n_left = left_ends - left_starts
    n_right = right_ends - right_starts

    product = np.zeros((len(left), len(right)), np.int64)
    is_dense = n_left * n_right * DENSE_THRESHOLD > product.size

    sparse_columns = np.flatnonzero(~is_dense & (n_right > 0))
    pair_offsets = lengths_to_offsets(n_left[sparse_columns] * n_right[sparse_columns])[
        :-1
    ]
    for start, end in zip(*find_runs(pair_offsets // PAIRS_PER_BATCH), strict=True):
        columns = sparse_columns[start:end]
        pair_left = left_rows[ranges(left_starts[columns], n_left[columns])]
        columns = np.repeat(columns, n_left[columns])
        pair_right = right_rows[ranges(right_starts[columns], n_right[columns])]
        flat_indices = np.repeat(pair_left, n_right[columns]) * len(right) + pair_right
        product += np.bincount(flat_indices, minlength=product.size).reshape(
            product.shape
        )

    dense_columns = np.flatnonzero(is_dense)
    for start in range(0, len(dense_columns), PANEL_COLUMNS):
        columns = dense_columns[start : start + PANEL_COLUMNS]
        left_panel = _build_dense_panel(
            len(left), left_rows, left_starts[columns], n_left[columns]
        )
        right_panel = _build_dense_panel(
            len(right), right_rows, right_starts[columns], n_right[columns]
        )
        product += (left_panel @ right_panel.T).astype(np.int64)
    return product


def label_components(n_rows: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each row with the smallest index in its component, given edges `(src[i], dst[i])`."""
    labels = np.arange(n_rows)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
        src, dst = labels[src], labels[dst]
        src, dst = src[src != dst], dst[src != dst]
    return labels


def _sort_entries_by_column(sets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of every entry, sorted by value."""
    values = sets.flatten().to_numpy()
    order = np.argsort(values)
    return offsets_to_segment_ids(sets.offsets.to_numpy())[order], values[order]


def _build_dense_panel(
    n_rows: int, rows: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    panel = np.zeros((n_rows, len(starts)), np.float32)
    panel[rows[ranges(starts, counts)], np.repeat(np.arange(len(starts)), counts)] = 1
    return panel
