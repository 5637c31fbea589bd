"""NumPy helpers for sorting and grouping records inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_KEY_LIMIT = 2**63


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to 64 well-mixed bits using the SplitMix64 finalizer."""
    hashes = values.astype(np.uint64)
    hashes ^= hashes >> 30
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> 27
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> 31
    return hashes


def sort_key(*columns: np.ndarray) -> np.ndarray:
    """Combine integer ``columns`` into one order-preserving key per row, which sorts much faster."""
    key = np.zeros(len(columns[0]), np.int64)
    key_range = 1
    for column in columns if len(key) else ():
        column_range = int(column.max()) - int(column.min()) + 1
        if key_range * column_range >= _KEY_LIMIT and key_range > len(key):
            key, key_range = _dense_ranks(key)
        if key_range * column_range >= _KEY_LIMIT:
            column, column_range = _dense_ranks(column)
        key = key * column_range + (column - column.min()).astype(np.int64)
        key_range = key_range * column_range
    return key


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any of ``columns``."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def reduce_over_runs(
    reducer: np.ufunc, values: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Aggregate ``values`` over each run and return the result per row, like a window function."""
    return reducer.reduceat(values, np.flatnonzero(is_start))[np.cumsum(is_start) - 1]


def running_sums(values: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    """Return the inclusive cumulative sum of ``values`` within each run."""
    sums = np.cumsum(values)
    return sums - (sums - values)[is_start][np.cumsum(is_start) - 1]


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def records(dtype: np.dtype, **columns: np.ndarray) -> np.ndarray:
    """Build a structured array from the given columns, filling any other fields with zeros."""
    rows = np.zeros(len(next(iter(columns.values()))), dtype)
    for name, column in columns.items():
        rows[name] = column
    return rows


def coalesce_arrays(
    arrays: Iterable[np.ndarray], target_rows: int
) -> Iterator[np.ndarray]:
    """Concatenate small arrays into non-empty arrays of about ``target_rows`` rows."""
    buffer, num_rows = [], 0
    for array in arrays:
        buffer.append(array)
        num_rows += len(array)
        if num_rows >= target_rows:
            yield np.concatenate(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield np.concatenate(buffer)


def _dense_ranks(values: np.ndarray) -> tuple[np.ndarray, int]:
    distinct, ranks = np.unique(values, return_inverse=True)
    return ranks, len(distinct)
