"""Shingle sets and their parity sketches, computed per batch of texts within a task.

A parity sketch XORs each token into one of its cells. Tokens shared by two sets cancel out, so the
number of differing cells is at most the size of the sets' symmetric difference. Sketches have two
cell widths: 64-bit cells, called segments, are used as join keys, and 1-bit cells form a compact
bitmap for fast Hamming distance checks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cupel.llm.words import (
    run_start_mask,
    mixed,
    positions_within_segments,
    split_words,
    start_offsets,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle width in `words`, and the minimum Jaccard similarity of a match in `percent`."""

    words: int = 5
    percent: int = 80

    def slack(self, size):
        """Return the maximum symmetric difference between a set of this size and any match."""
        return size * (100 - self.percent) // self.percent

    def segments(self, band: np.ndarray) -> np.ndarray:
        """Return a band's segments per sketch: a third more than can differ, plus a spare."""
        return self.slack(1 << band) * 4 // 3 + 2


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingle hashes of each text, concatenated, and the size of each set."""

    tokens: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        words = split_words(pc.ascii_lower(texts))
        # Zero-pad each text so that one shorter than `width` still produces a single shingle.
        padded_lengths = words.lengths + width
        padded = np.zeros(padded_lengths.sum() + width, np.uint64)
        padded[np.arange(len(words.codes)) + words.owners * width] = words.hashes()[
            words.codes
        ]
        hashes = np.zeros(padded_lengths.sum(), np.uint64)
        for offset in range(width):
            hashes = (hashes ^ hashes >> 29) * _HASH_MULTIPLIER + padded[
                offset : offset + len(hashes)
            ]
        counts = np.where(
            words.lengths > 0, np.maximum(words.lengths - width + 1, 1), 0
        )
        tokens = mixed(
            hashes[
                np.repeat(start_offsets(padded_lengths), counts)
                + positions_within_segments(counts)
            ]
        )
        for start, count in zip(
            start_offsets(counts).tolist(), counts.tolist(), strict=True
        ):
            tokens[start : start + count].sort()
        text_idx = np.repeat(np.arange(len(counts)), counts)
        is_first = run_start_mask(tokens, text_idx)
        return cls(
            tokens[is_first], np.bincount(text_idx[is_first], minlength=len(counts))
        )

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a 128-bit fingerprint per set as two columns. Equal sets get equal values."""
        set_idx = np.repeat(np.arange(len(self.sizes)), self.sizes)
        halves = (self.tokens, mixed(self.tokens + _HASH_MULTIPLIER))
        return tuple(
            _scatter_xor(len(self.sizes), set_idx, half).view(np.int64)
            for half in halves
        )


@dataclass(frozen=True)
class Sketches:
    """One sketch for each set and each size band in which that set could have a match.

    Band b covers sizes in (2^(b-1), 2^b]. A pair is compared in the band of its smaller set, so
    each set is also replicated to lower bands, down to that of its smallest possible match.
    """

    sets: np.ndarray
    bands: np.ndarray
    tokens: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, shingles: ShingleSets, similarity: SimilarityConfig) -> "Sketches":
        sizes = shingles.sizes
        max_band = _size_band(sizes)
        min_band = _size_band(-(-sizes * similarity.percent // 100))
        counts = np.where(sizes > 0, max_band - min_band + 1, 0)
        set_idx = np.repeat(np.arange(len(sizes)), counts)
        token_idx = np.repeat(
            start_offsets(sizes)[set_idx], sizes[set_idx]
        ) + positions_within_segments(sizes[set_idx])
        return cls(
            set_idx,
            min_band[set_idx] + positions_within_segments(counts),
            shingles.tokens[token_idx],
            sizes[set_idx],
        )

    def segment_keys(
        self, similarity: SimilarityConfig
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's join key (band, position, parity) and the key count per sketch."""
        counts = similarity.segments(self.bands)
        segment_idx = (self.tokens >> 32) * np.repeat(counts, self.sizes).astype(
            np.uint64
        ) >> 32
        cells = np.repeat(start_offsets(counts), self.sizes) + segment_idx.astype(
            np.int64
        )
        segment_tags = positions_within_segments(counts) << 6 | np.repeat(
            self.bands, counts
        )
        parities = _scatter_xor(counts.sum(), cells, self.tokens)
        return (
            mixed(
                parities + (segment_tags.astype(np.uint64) + 1) * _HASH_MULTIPLIER
            ).view(np.int64),
            counts,
        )

    def bitmaps(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the 1-bit sketches packed into 64-bit words, and the word count per sketch.

        Each bitmap has twice as many bits as its band's maximum set size, and at least 64.
        """
        counts = np.maximum((2 << self.bands) // 64, 1)
        word_idx = (self.tokens >> 6).view(np.int64) & np.repeat(counts - 1, self.sizes)
        cells = np.repeat(start_offsets(counts), self.sizes) + word_idx
        bits = np.uint64(1) << (self.tokens & 63)
        return _scatter_xor(counts.sum(), cells, bits).view(np.int64), counts


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the unhashed shingles, for exact verification of a candidate pair."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(np.maximum(sizes, 1) - 1)[1].astype(np.int64)


def _scatter_xor(size: int, cells: np.ndarray, values: np.ndarray) -> np.ndarray:
    parities = np.zeros(size, np.uint64)
    np.bitwise_xor.at(parities, cells, values)
    return parities
