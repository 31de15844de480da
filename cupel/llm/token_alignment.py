"""Align the output of two tokenizers by divide and conquer on their shared token boundaries.

Both token sequences decode to the same bytes. Within an interval, the A token end offsets nearest
the midpoint are looked up among the B token end offsets by binary search. The first shared boundary
splits the interval, and both halves are processed the same way. An interval with no shared interior
boundary is a group. Each step is vectorized over all intervals at one depth, across a whole chunk.

The last A and B tokens of a group end at the same offset and form a link. Link counts over a corpus
give the best mapping from the tokens of one vocabulary to the other, as needed for distillation.
"""

import hashlib
import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    explode_outer,
    make_valid_utf8,
    monotonically_increasing_id,
    shiftright,
    size,
    struct,
)

from cupel.errors import SettingError
from cupel.llm.tables import broadcast_if_small, flatten_struct
from cupel.llm.tokenizing import (
    JointEncoder,
    Tokens,
    Vocabulary,
    load_byte_level_bpe,
    load_sentencepiece,
)
from cupel.llm.words import rebatch_by_size, list_array, start_offsets
from cupel.operators.frames import repartition_small_input, total
from cupel.sources.files import read_input
from cupel.sources.scratch import materialize, release_materialized

DEFAULT_A = "byte_bpe_50k.json"
DEFAULT_B = "piece_bpe_32k.model"

# A link is packed into one integer: the A id in the high bits, the B id in this many low bits.
_ID_BITS = 32
_CHUNK_BYTES = 2**20
_LIST_COLUMNS = ("a_ids", "b_ids", "a_ends", "b_ends")
_SUMMARY_SCHEMA = (
    "doc_id long, n_a long, n_b long, links array<long>, groups_sha256 string"
)


def align_tokens(
    docs: DataFrame,
    a: Vocabulary,
    b: Vocabulary,
    transform_batch: Callable[
        [pa.RecordBatch], pa.RecordBatch
    ] = lambda alignments: alignments,
    schema: str = ", ".join(
        ["doc_id long", *(f"{name} array<int>" for name in _LIST_COLUMNS)]
    ),
) -> DataFrame:
    """Encode each full `text`, prefixed with a space, with both vocabularies and align the tokens.

    Returns `doc_id`, the token ids `a_ids` and `b_ids`, and `a_ends` and `b_ends`, which hold each
    group's exclusive end index on that side. These arrays are several times larger than the text,
    so `transform_batch` can convert each batch to a different `schema` within the task.

    All four arrays are empty if the text is null or empty, or if either side's tokens do not decode
    back to its bytes. Rows with a null or duplicate id are aligned like any other. Other columns
    are ignored, and empty input produces empty output.
    """

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = JointEncoder([a, b])
        for chunk in rebatch_by_size(batches, _CHUNK_BYTES):
            columns = _build_alignment_columns(*encoder.encode(chunk["text"]))
            yield transform_batch(
                pa.record_batch({"doc_id": chunk["doc_id"], **columns})
            )
        # The Python worker outlives the task and would otherwise retain the word cache's memory.
        del encoder
        pa.default_memory_pool().release_unused()

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    return repartition_small_input(texts).mapInArrow(align_partition, schema)


def find_shared_boundaries(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the last A and last B token of every group, in order across texts."""
    a_last, b_last = (
        np.cumsum(tokens.lengths)[tokens.lengths > 0] - 1 for tokens in (a, b)
    )
    a_to_b = np.full(len(a.ids), -1)
    a_to_b[a_last] = b_last
    # Each interval covers the A token indices (left, right] between two shared boundaries.
    left, right = np.append(-1, a_last)[:-1], a_last
    while (splittable := right - left > 1).any():
        left, right = left[splittable], right[splittable]
        a_split, b_split = _find_middle_boundaries(a.ends, b.ends, left + 1, right - 1)
        found = a_split >= 0
        left = left[found]
        a_split = a_split[found]
        right = right[found]
        a_to_b[a_split] = b_split[found]
        left = _interleave(left, a_split)
        right = _interleave(a_split, right)
    boundaries = np.flatnonzero(a_to_b >= 0)
    return boundaries, a_to_b[boundaries]


def count_links(df: DataFrame, links_col: str = "links") -> DataFrame:
    """Return each `link` with `a_id`, `b_id`, `count` and `is_best` (most frequent for its B id).

    All links tied for the highest count are marked best. When two tokens end at the same offset,
    one is a suffix of the other, so the result size is bounded by the vocabularies, not the corpus.
    """
    link = col("link")
    link_counts = df.select(explode(links_col).alias("link")).groupBy(link).count()
    unpacked = link_counts.withColumns(
        {"a_id": shiftright(link, _ID_BITS), "b_id": link % 2**_ID_BITS}
    )
    max_count = F.max("count").over(Window.partitionBy("b_id"))
    return unpacked.withColumn("is_best", col("count") == max_count)


def alignment_report(docs: DataFrame, a: Vocabulary, b: Vocabulary) -> DataFrame:
    """Summarise the alignment of each row's `text` and the corpus frequency of its links.

    `n_best` is the number of links that are best for their B id, and `count_sum` is the sum of the
    links' counts. `groups_sha256` is the digest of the groups serialized as `a1,a2|b1;a3|b2,b3`.
    Texts with no tokens get zeros and an empty digest. Rows with a null or duplicate `doc_id` are
    all kept and counted. Other columns are ignored, and empty input produces empty output.
    """
    n_links = size("links").cast("long")
    size_cols = ["n_a", "n_b", n_links.alias("n_groups"), n_links.alias("n_links")]
    summaries = materialize(
        align_tokens(docs, a, b, _summarise_alignments, _SUMMARY_SCHEMA).select(
            monotonically_increasing_id().alias("row"),
            struct("doc_id", *size_cols).alias("sizes"),
            "links",
            "groups_sha256",
        )
    )
    link_counts = materialize(count_links(summaries).select("link", "count", "is_best"))
    links = summaries.select("row", explode_outer("links").alias("link"))
    link_stats = (
        links.join(broadcast_if_small(link_counts), "link", "left")
        .groupBy("row")
        .agg(count_if("is_best").alias("n_best"), total("count").alias("count_sum"))
    )
    result_cols = {name: col(name) for name in ("n_best", "count_sum", "groups_sha256")}
    report = materialize(
        flatten_struct(summaries.join(link_stats, "row"), "sizes", result_cols)
    )
    release_materialized(summaries, link_counts)
    return report


def document_alignments(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report how a byte-level tokenizer and a SentencePiece tokenizer align on every document.

    Tokenizer files are read from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`.
    """
    model_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not model_dir:
        raise SettingError("give the folder of the tokenizers, or set TOKENIZER_DIR")
    a = load_byte_level_bpe(Path(model_dir) / DEFAULT_A)
    b = load_sentencepiece(Path(model_dir) / DEFAULT_B)
    return alignment_report(
        read_input(spark, data_dir, "documents", ["doc_id", "text"]), a, b
    )


def _find_middle_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the A and B token indices of the shared boundary nearest the middle of each A range.

    Both are -1 if the range has none. The search radius doubles, so long groups take few steps.
    """
    middle = (first + last) // 2
    b_split = np.searchsorted(b_ends, a_ends[middle])
    pending = np.flatnonzero(b_ends[b_split] != a_ends[middle])
    a_split = middle.copy()
    a_split[pending] = b_split[pending] = -1
    radius = 1
    while len(pending := pending[last[pending] - middle[pending] >= radius]):
        offsets = np.arange(radius, 2 * radius)
        a_candidates = middle[pending, None] + _interleave(offsets, -offsets)
        a_candidates = a_candidates.clip(first[pending, None], last[pending, None])
        b_candidates = np.searchsorted(b_ends, a_ends[a_candidates])
        is_shared = b_ends[b_candidates] == a_ends[a_candidates]
        found = is_shared.any(axis=1)
        nearest = found, is_shared[found].argmax(axis=1)
        a_split[pending[found]], b_split[pending[found]] = (
            a_candidates[nearest],
            b_candidates[nearest],
        )
        pending, radius = pending[~found], 2 * radius
    return a_split, b_split


def _build_alignment_columns(a: Tokens, b: Tokens) -> dict:
    a_boundaries, b_boundaries = find_shared_boundaries(a, b)
    group_counts = np.diff(
        np.searchsorted(a_boundaries, np.cumsum(a.lengths)), prepend=0
    )

    def to_relative_ends(boundaries: np.ndarray, tokens: Tokens) -> pa.Array:
        ends = boundaries + 1 - np.repeat(start_offsets(tokens.lengths), group_counts)
        return list_array(ends.astype(np.int32), group_counts)

    return {
        "a_ids": list_array(a.ids, a.lengths),
        "b_ids": list_array(b.ids, b.lengths),
        "a_ends": to_relative_ends(a_boundaries, a),
        "b_ends": to_relative_ends(b_boundaries, b),
    }


def _summarise_alignments(alignments: pa.RecordBatch) -> pa.RecordBatch:
    a_ids, b_ids, a_ends, b_ends = (
        alignments[name].flatten().to_numpy() for name in _LIST_COLUMNS
    )
    n_a, n_b, group_counts, _ = (
        np.int64(alignments[name].value_lengths()) for name in _LIST_COLUMNS
    )
    a_ends = a_ends + np.repeat(start_offsets(n_a), group_counts)
    b_ends = b_ends + np.repeat(start_offsets(n_b), group_counts)
    links = (a_ids[a_ends - 1].astype(np.int64) << _ID_BITS) | b_ids[b_ends - 1]

    # Interleave runs of A and B ids. Each id is followed by a comma, or by its run's terminator.
    run_lengths = _interleave(np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0))
    is_b = np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)
    ids = np.empty(len(is_b), np.int32)
    delimiter_indices = np.zeros(len(is_b), np.int32)
    ids[~is_b], ids[is_b] = a_ids, b_ids
    run_ends = np.cumsum(run_lengths) - 1
    delimiter_indices[run_ends[0::2]], delimiter_indices[run_ends[1::2]] = 1, 2
    digests = _sha256_by_group(_format_ids(ids, delimiter_indices, ",|;"), n_a + n_b)
    size_cols = {"doc_id": alignments["doc_id"], "n_a": n_a, "n_b": n_b}
    return pa.record_batch(
        {
            **size_cols,
            "links": list_array(links, group_counts),
            "groups_sha256": digests,
        }
    )


def _format_ids(
    ids: np.ndarray, delimiter_indices: np.ndarray, delimiters: str
) -> pa.Array:
    """Format each id as a decimal string followed by the delimiter at its delimiter index."""
    is_used = np.bincount(ids) > 0
    id_strings = pa.array(np.flatnonzero(is_used)).cast(pa.string())
    lookup = pa.concat_arrays(
        [pc.binary_join_element_wise(id_strings, d, "") for d in delimiters]
    )
    return lookup.take(
        delimiter_indices * len(id_strings) + (np.cumsum(is_used) - 1)[ids]
    )


def _sha256_by_group(strings: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Return the SHA-256 of each run of strings, concatenated without the trailing delimiter."""
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int32)[np.append(0, np.cumsum(lengths))].tolist()
    return pa.array(
        hashlib.sha256(data[start : end - 1]).hexdigest() if end > start else ""
        for start, end in pairwise(bounds)
    )


def _interleave(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.stack([first, second], axis=1).ravel()
