"""Tokenisation and array helpers for processing Arrow batches of text within a Spark task."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

# Approximate amount of text a task processes at a time, regardless of Spark's batch size.
CHUNK_BYTES = 4 * 2**20


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of several texts, so expensive work runs once per distinct word."""

    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, word_lists: pa.Array, keep_empty: bool = False) -> "Words":
        """Build from one word list per text. `codes` are indices into `distinct`, in text order."""
        words = pc.list_flatten(word_lists)
        text_indices = pc.list_parent_indices(word_lists).to_numpy()
        if not keep_empty:
            non_empty = pc.greater(pc.binary_length(words), 0)
            words = words.filter(non_empty)
            text_indices = text_indices[non_empty.to_numpy(zero_copy_only=False)]
        encoded = words.dictionary_encode()
        lengths = np.bincount(text_indices, minlength=len(word_lists))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), lengths)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def counts(self) -> np.ndarray:
        """Count the occurrences of each distinct word."""
        return np.bincount(self.codes, minlength=len(self.distinct))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        words = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, which has one entry per distinct word, over the words of each text."""
        return segment_sums(values[self.codes], self.lengths)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. A null text yields no words."""
    return Words.of(pc.ascii_split_whitespace(texts.fill_null("")))


def chunk_ranges(
    texts: pa.Array, target_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Return (offset, length) slices of about `target_bytes` each, without splitting any text."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    splits = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
    return (
        (start, end - start)
        for start, end in pairwise([0, *splits, len(texts)])
        if end > start
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `target_bytes` or less in its `text` column."""
    for batch in batches:
        yield from (
            batch.slice(*span) for span in chunk_ranges(batch["text"], target_bytes)
        )


def apply_text_udf(
    text: Column, schema: str, make_processor: Callable[[], Callable[[pa.Array], dict]]
) -> Column:
    """Compute a struct for each text with an Arrow UDF, repairing invalid UTF-8 first.

    `make_processor` runs once per task. It returns a function that maps a chunk of texts to one
    array per field of `schema`.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process = make_processor()
        for texts in batches:
            results = [
                struct_array(process(texts.slice(*span)))
                for span in chunk_ranges(texts)
            ]
            yield pa.concat_arrays(results)

    # Mark as nondeterministic so the optimizer does not re-evaluate the UDF to filter its result.
    return arrow_udf(apply, schema).asNondeterministic()(make_valid_utf8(text))


def struct_array(columns: dict) -> pa.StructArray:
    """Combine named NumPy or Arrow columns into an Arrow struct array."""
    return pa.record_batch(columns).to_struct_array()


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment."""
    return np.cumsum(lengths) - lengths


def positions_within_segments(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment."""
    return np.arange(lengths.sum()) - np.repeat(start_offsets(lengths), lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of rows. An empty segment sums to 0."""
    sums = np.zeros((len(lengths), *values.shape[1:]), np.result_type(values, np.int32))
    non_empty = lengths > 0
    if non_empty.any():
        sums[non_empty] = np.add.reduceat(
            values, start_offsets(lengths)[non_empty], dtype=sums.dtype
        )
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows in sorted columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def stable_lexsort(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows by columns of non-negative integers.

    NumPy's sort is several times faster than argsort, so this runs an LSD radix sort. Each pass
    packs as many column bits as fit into an int64 together with the row index.
    """
    indices = np.arange(len(columns[0]))
    index_bits = len(indices).bit_length()
    keys = [np.zeros_like(indices)]
    used_bits = index_bits
    for column in reversed(columns):
        column, bits = (
            column.astype(np.int64, copy=False),
            int(column.max(initial=0)).bit_length(),
        )
        while bits > (free_bits := 63 - used_bits):
            keys[-1] |= (column & ((1 << free_bits) - 1)) << used_bits
            keys.append(np.zeros_like(indices))
            column = column >> free_bits
            bits = bits - free_bits
            used_bits = index_bits
        keys[-1] |= column << used_bits
        used_bits += bits
    order = None
    for key in keys:
        pass_order = (key if order is None else key[order]) | indices
        pass_order.sort()
        pass_order &= (1 << index_bits) - 1
        order = pass_order if order is None else order[pass_order]
    return order


def mixed(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers bijectively with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
