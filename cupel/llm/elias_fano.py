"""Elias-Fano encoding of non-decreasing integers, with vectorized queries on the compressed data.

The low bits of each value are bit-packed. Its high part h sets bit h + i of a bit vector, where i
is its index. This takes about 2 + log2(universe / n) bits per value. Rank directories count the
ones and zeros before each word of the vector, so a query batch decodes only the range it needs.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence. `shape` holds the value count, the low-bit count and the last value."""

    shape: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    ones_before: np.ndarray
    zeros_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        count = len(values)
        max_value = int(values[-1]) if len(values) else -1
        low_bits = max(((max_value + 1) // max(count, 1)).bit_length() - 1, 0)
        low = (values & ((1 << low_bits) - 1)).astype(np.uint64)
        offsets = np.arange(count) * low_bits
        shifts = (offsets & 63).astype(np.uint64)
        lower = np.zeros(count * low_bits // 64 + 2, np.uint64)
        np.add.at(lower, offsets >> 6, low << shifts)
        np.add.at(lower, (offsets >> 6) + 1, low >> 1 >> (63 - shifts))
        bits = np.zeros(
            (((max(max_value, 0) >> low_bits) + count) // 64 + 2) * 64, bool
        )
        bits[(values >> low_bits) + np.arange(count)] = True
        upper = np.packbits(bits, bitorder="little").view(np.uint64)
        popcounts = np.bitwise_count(upper).astype(np.int64)
        ones_before = np.cumsum(popcounts) - popcounts
        directories = (
            d.astype(np.int32)
            for d in (ones_before, 64 * np.arange(len(upper)) - ones_before)
        )
        return cls(
            np.array([count, low_bits, max_value], np.int64), lower, upper, *directories
        )

    def __len__(self) -> int:
        return int(self.shape[0])

    def access(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        return (
            (self._select(indices, ones=True) - indices) << self.shape[1]
        ) | self._low(indices)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and whether it is an exact match."""
        _, low_bits, max_value = self.shape
        exceeds_max = values > max_value
        values = np.where(exceeds_max, 0, values)
        high = values >> low_bits
        low = values & ((1 << low_bits) - 1)
        # Values with high part h lie between the (h - 1)-th and h-th zeros of the bit vector.
        bucket_end = self._select(high, ones=False) - high
        left = np.where(
            high > 0, self._select(np.maximum(high - 1, 0), ones=False) - high + 1, 0
        )
        right = bucket_end
        is_match = np.zeros(len(values), bool)
        active = np.flatnonzero((left < right) & ~exceeds_max)
        while len(active):
            middle = (left[active] + right[active]) >> 1
            difference = self._low(middle) - low[active]
            is_less = difference < 0
            left[active[is_less]] = middle[is_less] + 1
            right[active[~is_less]] = middle[~is_less]
            is_match[active[difference == 0]] = True
            active = active[left[active] < right[active]]
        return np.where(exceeds_max, len(self), left), is_match

    def _low(self, indices: np.ndarray) -> np.ndarray:
        offsets = indices * self.shape[1]
        word_indices = offsets >> 6
        shifts = (offsets & 63).view(np.uint64)
        combined = (self.lower[word_indices] >> shifts) | (
            self.lower[word_indices + 1] << 1 << (63 - shifts)
        )
        return combined.view(np.int64) & ((1 << self.shape[1]) - 1)

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the positions of the ones (select1) or zeros (select0) at the zero-based `ranks`."""
        directory = self.ones_before if ones else self.zeros_before
        if not len(ranks):
            return ranks
        first_word, last_word = (
            np.searchsorted(directory, np.int32([ranks.min(), ranks.max()]), "right")
            - 1
        )
        words = (
            self.upper[first_word : last_word + 1]
            if ones
            else ~self.upper[first_word : last_word + 1]
        )
        bits = np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)
        return np.flatnonzero(bits)[ranks - directory[first_word]] + 64 * first_word
