"""Array utilities shared by the operators' executor-side code."""

import numpy as np
import pandas as pd

ValueCounts = tuple[np.ndarray, np.ndarray]


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def count_values(values: np.ndarray) -> ValueCounts:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    starts, lengths = find_runs(sorted_values)
    return sorted_values[starts], lengths


def added(first: ValueCounts, second: ValueCounts) -> ValueCounts:
    """Merge two sets of value counts, summing the counts of equal values."""
    values = np.append(first[0], second[0])
    counts = np.append(first[1], second[1])
    order = values.argsort(kind="stable")
    starts, _ = find_runs(values[order])
    return values[order[starts]], np.add.reduceat(counts[order], starts)


def find_sorted_indices(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in an ascending array, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = sorted_keys.searchsorted(values)
    return np.where(sorted_keys.take(indices, mode="clip") == values, indices, -1)


class HashIndex:
    """Hash-based ``find_sorted_indices`` for bulk lookups. Keys must be unique, in any order."""

    def __init__(self, keys: np.ndarray):
        self._index = pd.Index(keys)

    def places(self, values: np.ndarray) -> np.ndarray:
        return self._index.get_indexer(values)
