"""One partition of an n-gram model: an Elias-Fano trie stored in a memory-mapped Arrow file.

The layout follows Pibiri and Venturini, "Efficient data structures for massive n-gram datasets"
(2017). Each level lists the children of all nodes in the parent level, and monotone pointers mark
where each node's children start. A child's word id is offset by the last key before its sibling
group. This keeps the keys monotone too, so a lookup is a successor search relative to its context.
Each node has a one-byte code that indexes its level's table of quantised values.
"""

import shutil
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, fields
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs

from cupel.llm.elias_fano import EliasFano
from cupel.llm.words import run_start_mask, stable_lexsort

QUANTISATION_STEPS = 256

# Lookups run in batches small enough to fit in the CPU cache.
_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class Level:
    pointers: EliasFano
    keys: EliasFano
    codes: np.ndarray
    values: np.ndarray

    @classmethod
    def build(
        cls,
        parents: np.ndarray,
        words: np.ndarray,
        values: np.ndarray,
        num_parents: int,
    ) -> "Level":
        """Build a level from nodes sorted by parent and word, under `num_parents` parent nodes."""
        deltas = np.where(run_start_mask(parents), words + 1, np.diff(words, prepend=0))
        pointers = np.append(0, np.cumsum(np.bincount(parents, minlength=num_parents)))
        keys = np.append(0, np.cumsum(deltas))
        return cls(
            EliasFano.encode(pointers), EliasFano.encode(keys), *quantise(values)
        )

    def find(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child index for each (parent, word), or -1. Sorted input is fastest."""
        children = np.empty(len(words), np.int64)
        for start in range(0, len(words), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            is_new = run_start_mask(parents[batch])
            contexts = parents[batch][is_new]
            context_idx = np.cumsum(is_new) - 1
            base = self.keys.access(self.pointers.access(contexts))[context_idx]
            index, is_match = self.keys.successor(base + words[batch] + 1)
            in_range = index <= self.pointers.access(contexts + 1)[context_idx]
            children[batch] = np.where(is_match & in_range, index - 1, -1)
        return children


def path_sums(levels: Sequence[Level], paths: Sequence[np.ndarray]) -> np.ndarray:
    """Sum the node values along the longest matching prefix of each path of word ids."""
    order = stable_lexsort(*paths)
    sums = np.zeros(len(order))
    active = np.arange(len(order))
    nodes = np.zeros(len(order), np.int64)
    for level, words in zip(levels, paths, strict=True):
        query_words = words[order[active]]
        is_new = run_start_mask(nodes, query_words)
        nodes = level.find(nodes[is_new], query_words[is_new])[np.cumsum(is_new) - 1]
        active = active[nodes >= 0]
        nodes = nodes[nodes >= 0]
        sums[active] += level.values[level.codes[nodes]]
    sums[order] = sums.copy()
    return sums


def quantise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Quantise values into equal-width bins, returning one-byte codes and each bin's mean."""
    low = values.min(initial=0)
    high = values.max(initial=0)
    scale = (QUANTISATION_STEPS - 1) / (high - low or 1)
    codes = np.rint((values - low) * scale).astype(np.uint8)
    counts = np.bincount(codes, minlength=QUANTISATION_STEPS)
    return codes, np.bincount(codes, values, QUANTISATION_STEPS) / np.maximum(counts, 1)


def write_trie(levels: Sequence[Level], uri: str) -> int:
    """Write one row per level to an uncompressed Arrow file, and return its size in bytes."""
    rows = [
        {
            "codes": level.codes,
            "values": level.values,
            **{
                f"pointers.{name}": array
                for name, array in vars(level.pointers).items()
            },
            **{f"keys.{name}": array for name, array in vars(level.keys).items()},
        }
        for level in levels
    ]
    batches = [
        pa.record_batch(
            {n: pa.LargeListArray.from_arrays([0, len(a)], a) for n, a in row.items()}
        )
        for row in rows
    ]
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_output_stream(path) as sink:
        with pa.ipc.new_file(sink, batches[0].schema) as writer:
            for batch in batches:
                writer.write_batch(batch)
        return sink.tell()


@contextmanager
def mapped_trie(uri: str) -> Iterator[list[Level]]:
    """Yield the levels as memory-mapped views. A remote file is first copied to a temp file."""
    filesystem, path = _resolve_filesystem(uri)
    if isinstance(filesystem, fs.LocalFileSystem):
        yield _memory_map_trie(path)
        return
    with tempfile.NamedTemporaryFile() as local_copy, filesystem.open_input_stream(
        path
    ) as source:
        shutil.copyfileobj(source, local_copy)
        local_copy.flush()
        yield _memory_map_trie(local_copy.name)


def _memory_map_trie(path: str) -> list[Level]:
    levels = []
    for batch in pa.ipc.open_file(pa.memory_map(path)).read_all().to_batches():
        arrays = {name: batch[name].values.to_numpy() for name in batch.schema.names}
        pointers, keys = (
            EliasFano(
                *(arrays[f"{prefix}.{field.name}"] for field in fields(EliasFano))
            )
            for prefix in ("pointers", "keys")
        )
        levels.append(Level(pointers, keys, arrays["codes"], arrays["values"]))
    return levels


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    scheme = urlsplit(uri).scheme
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(
        "s3" + uri.removeprefix("s3a") if scheme == "s3a" else uri
    )
