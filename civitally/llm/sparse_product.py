"""Multiply one block of a sparse binary matrix by the transpose of another."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from civitally.llm.words import concat_ranges

_STRIP_COLUMNS = 1024

# Approximate number of dense multiply-adds that cost as much as one scatter-add.
_DENSE_SPEEDUP = 256


def overlap_counts(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Count the values shared by each pair of left and right lists. Lists must have no duplicates.

    Columns are processed in strips, densest first. Dense strips use matrix multiplication, and
    sparse strips scatter-add the outer products of their columns.
    """
    counts = np.zeros((len(left), len(right)), np.int64)
    encoded = pa.concat_arrays([left.flatten(), right.flatten()]).dictionary_encode()
    codes = np.split(encoded.indices.to_numpy(), [len(left.flatten())])
    n_cols = len(encoded.dictionary)
    pair_counts = np.bincount(codes[0], minlength=n_cols) * np.bincount(
        codes[1], minlength=n_cols
    )
    order = np.argsort(-pair_counts)
    ranks = np.argsort(order)
    left_entries = _sort_entries_by_column(left, ranks[codes[0]])
    right_entries = _sort_entries_by_column(right, ranks[codes[1]])

    for first_col in range(0, np.count_nonzero(pair_counts), _STRIP_COLUMNS):
        (left_rows, left_cols), (right_rows, right_cols) = _slice_strip(
            left_entries, first_col
        ), _slice_strip(right_entries, first_col)
        n_pairs = pair_counts[order[first_col : first_col + _STRIP_COLUMNS]].sum()
        if n_pairs * _DENSE_SPEEDUP > counts.size * _STRIP_COLUMNS:
            right_dense = _to_dense(right_rows, right_cols, len(right))
            counts += (
                _to_dense(left_rows, left_cols, len(left)) @ right_dense.T
            ).astype(np.int64)
        else:
            starts = np.searchsorted(right_cols, left_cols)
            n_matches = np.searchsorted(right_cols, left_cols, "right") - starts
            flat_indices = (
                np.repeat(left_rows, n_matches) * len(right)
                + right_rows[concat_ranges(starts, n_matches)]
            )
            np.add.at(counts.reshape(-1), flat_indices, 1)
    return counts


def _sort_entries_by_column(
    lists: pa.ListArray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of a block's entries, sorted by column."""
    order = np.argsort(columns)
    return pc.list_parent_indices(lists).to_numpy()[order], columns[order]


def _slice_strip(
    entries: tuple[np.ndarray, np.ndarray], first_col: int
) -> tuple[np.ndarray, np.ndarray]:
    rows, columns = entries
    start, end = np.searchsorted(columns, [first_col, first_col + _STRIP_COLUMNS])
    return rows[start:end], columns[start:end] - first_col


def _to_dense(rows: np.ndarray, columns: np.ndarray, n_rows: int) -> np.ndarray:
    strip = np.zeros((n_rows, _STRIP_COLUMNS), np.float32)
    strip[rows, columns] = 1
    return strip
