"""NumPy helpers for the segmented arrays (flat arrays of consecutive segments) used by search tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted values and their original indices.

    Packing the indices into spare low bits is much faster than ``argsort``.
    """
    index_bits = len(values).bit_length()
    packed = np.sort(
        values.astype(np.int64, copy=False) << index_bits | np.arange(len(values))
    )
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.append(0, lengths.cumsum(dtype=np.int64))


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start.nonzero()[0]


def sum_runs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum the values in each run, given the runs' start indices."""
    return np.diff(np.append(0, values.cumsum())[np.append(starts, len(values))])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    shifts = (starts + lengths - lengths.cumsum()).repeat(lengths)
    return shifts + np.arange(len(shifts))


def first_k_mask(sorted_values: np.ndarray, k: int) -> np.ndarray:
    """Return a boolean mask selecting the first ``k`` values of each run."""
    return np.arange(len(sorted_values)) - sorted_values.searchsorted(sorted_values) < k


def batches(
    starts: np.ndarray, end: int, costs: np.ndarray, limit: int
) -> Iterator[slice]:
    """Batch whole segments into slices. Excluding its last segment, each slice's total cost is below ``limit``."""
    boundaries = starts[
        find_run_starts(lengths_to_offsets(costs)[:-1] // limit)
    ].tolist()
    return (slice(start, stop) for start, stop in pairwise([*boundaries, end]))
