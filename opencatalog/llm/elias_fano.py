"""Sorted integers in about 2 + log2(range / count) bits each, searched by value."""

from __future__ import annotations

import numpy as np

from opencatalog.session import ship_with_tasks

ONE = np.uint64(1)


class EliasFano:
    """A strictly increasing sequence of unsigned 64-bit integers below ``top``.

    The low bits of each number are packed side by side. The high bits say how
    many numbers each bucket holds, in unary: a 1 for every number, then a 0. All
    data is in flat arrays, which may be views of a mapped file.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, zeros: np.ndarray, n: int, width: int):
        self.low, self.high, self.zeros, self.n, self.width = low, high, zeros, n, width

    @classmethod
    def build(cls, values: np.ndarray, top: int) -> EliasFano:
        values, n = values.astype(np.uint64), len(values)
        width = max(0, (max(top, 1) // max(n, 1)).bit_length() - 1)
        low = np.zeros(n * width // 64 + 2, np.uint64)
        if width and n:
            part = values & np.uint64((1 << width) - 1)
            at = np.arange(n, dtype=np.uint64) * np.uint64(width)
            word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            first = np.flatnonzero(np.diff(word, prepend=-1))
            low[word[first]] = np.bitwise_or.reduceat(part << shift, first)
            # shifting twice keeps the amount under 64 where nothing spills over
            low[word[first] + 1] |= np.bitwise_or.reduceat(part >> (np.uint64(63) - shift) >> ONE, first)
        bucket = (values >> np.uint64(width)).astype(np.int64)
        bits = np.zeros((((top - 1 if top else 0) >> width) + n + 2) // 64 * 64 + 64, np.uint8)
        bits[bucket + np.arange(n)] = 1
        high = np.packbits(bits, bitorder="little").view(np.uint64)
        zeros = np.concatenate(([0], np.cumsum(64 - np.bitwise_count(high).astype(np.int64))))
        return cls(low, high, zeros.astype(np.uint32 if zeros[-1] < 1 << 32 else np.uint64), n, width)

    def _low(self, index: np.ndarray) -> np.ndarray:
        at = index.astype(np.uint64) * np.uint64(self.width)
        word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        both = self.low[word] >> shift | self.low[word + 1] << (np.uint64(63) - shift) << ONE
        return both & np.uint64((1 << self.width) - 1)

    def values(self) -> np.ndarray:
        """All numbers of the sequence."""
        index = np.arange(self.n)
        bucket = np.flatnonzero(np.unpackbits(self.high.view(np.uint8), bitorder="little")) - index
        return bucket.astype(np.uint64) << np.uint64(self.width) | self._low(index)

    def _before(self, bucket: np.ndarray) -> np.ndarray:
        """How many numbers lie in earlier buckets: the 1s before the zero that ends the last of them."""
        word = np.searchsorted(self.zeros, bucket, "left") - 1
        word = np.maximum(word, 0)
        left, bits = bucket - self.zeros[word].astype(np.int64), ~self.high[word]
        place = word * 64
        for step in (32, 16, 8, 4, 2, 1):
            lower = bits & np.uint64((1 << step) - 1)
            count = np.bitwise_count(lower).astype(np.int64)
            beyond = left > count
            left = left - np.where(beyond, count, 0)
            bits = np.where(beyond, bits >> np.uint64(step), lower)
            place = place + np.where(beyond, step, 0)
        return np.where(bucket > 0, place - bucket + 1, 0)

    def _search(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first number that is at least each value, and where the value's bucket ends."""
        bucket = (values >> np.uint64(self.width)).astype(np.int64)
        first, end = self._before(bucket), self._before(bucket + 1)
        part, last = values & np.uint64((1 << self.width) - 1), end.copy()
        while len(open_ := np.flatnonzero(first < last)):
            middle = (first[open_] + last[open_]) // 2
            less = self._low(middle) < part[open_]
            first[open_] = np.where(less, middle + 1, first[open_])
            last[open_] = np.where(less, last[open_], middle)
        return first, end

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Index of the first number that is at least each value (below ``top``)."""
        return self._search(values.astype(np.uint64))[0]

    def find(self, values: np.ndarray) -> np.ndarray:
        """Index of each value, -1 for those that aren't in the sequence."""
        if not self.n or not len(values):
            return np.full(len(values), -1)
        values = values.astype(np.uint64)
        index, end = self._search(values)
        same = self._low(np.minimum(index, self.n - 1)) == values & np.uint64((1 << self.width) - 1)
        return np.where((index < end) & same, index, -1)


ship_with_tasks(__name__)
