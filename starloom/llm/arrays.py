"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

_MULTIPLIER = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ngram_hashes(values: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash each sliding window of ``width`` values."""
    base = _MULTIPLIER + 8 * seed
    for step in _doubling_steps(width):
        values = values[:-step] * np.uint64(pow(base, step, 2**64)) + values[step:]
    return mix64(values)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split items into slices that each total under ``target_size``, excluding their last item."""
    starts = np.flatnonzero(
        run_start_mask(counts_to_offsets(sizes)[:-1] // target_size)
    ).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Mark the first element of each run of equal values across all ``columns``."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_starts_and_lengths(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run."""
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def non_singleton_mask(is_start: np.ndarray) -> np.ndarray:
    """Mark the elements that belong to runs longer than one."""
    mask = ~is_start
    mask[:-1] |= ~is_start[1:]
    return mask


def split_runs(items: np.ndarray, is_start: np.ndarray, keys: np.ndarray) -> None:
    """Sort each run by ``keys`` and split it on key changes. Modifies all three arrays in place."""
    key_changed = (keys[1:] != keys[:-1]) & ~is_start[1:]
    if not key_changed.any():
        return
    run_ids = np.cumsum(is_start, dtype=np.int32)
    needs_split = np.zeros(run_ids[-1] + 1, bool)
    needs_split[run_ids[1:][key_changed]] = True
    indices = np.flatnonzero(needs_split[run_ids])
    order = indices[np.lexsort((keys[indices], run_ids[indices]))]
    items[indices], keys[indices] = items[order], keys[order]
    is_start[1:] |= keys[1:] != keys[:-1]


def drop_run_minimums(items: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    """Return the items that are greater than the minimum of their run."""
    starts, lengths = run_starts_and_lengths(is_start)
    return items[items != np.repeat(np.minimum.reduceat(items, starts), lengths)]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def sliding_uint64_view(data: bytes, byte_order: str) -> np.ndarray:
    """Return a view of ``data`` where element i is bytes i to i + 7 read as a uint64."""
    return np.ndarray(len(data) - 7, f"{byte_order}u8", data, strides=(1,))


def _doubling_steps(width: int) -> list[int]:
    window_sizes = [2**power for power in range((width - 1).bit_length())]
    return [min(size, width - size) for size in window_sizes]
