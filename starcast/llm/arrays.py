"""NumPy helpers for operators that hash text on executors."""

import numpy as np

# The odd integer closest to 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_VALUES_PER_BATCH = 2**19


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is much faster than `np.unique`."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]


class ValueCounter:
    """Counts occurrences of 64-bit values, merging small buffered batches into a sorted array."""

    def __init__(self) -> None:
        self.values = np.zeros(0, np.int64)
        self._counts = np.zeros(0, np.int32)
        self._buffer: list[np.ndarray] = []
        self._buffered = 0

    def add(self, values: np.ndarray) -> None:
        """Increment the count for each given value."""
        self._buffer.append(values)
        self._buffered += len(values)
        if self._buffered >= _VALUES_PER_BATCH:
            self._merge()

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct values seen so far and their counts."""
        if self._buffer:
            self._merge()
        return self.values, self._counts

    def _merge(self) -> None:
        values, counts = np.unique(np.concatenate(self._buffer), return_counts=True)
        self._buffer, self._buffered = [], 0
        indices = np.searchsorted(self.values, values)
        exists = indices < len(self.values)
        exists[exists] = self.values[indices[exists]] == values[exists]
        self._counts[indices[exists]] += counts[exists]
        self.values = np.insert(self.values, indices[~exists], values[~exists])
        self._counts = np.insert(self._counts, indices[~exists], counts[~exists])
