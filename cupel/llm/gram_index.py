"""Find all word pairs at edit distance 1 using an inverted index of variable-length grams.

Based on VGRAM (Li, Wang and Yang, 2007). Frequent grams are pruned from the dictionary and replaced
by their extensions, which keeps every posting list short. Each word is decomposed into dictionary
grams, with a bound on how many of them a single edit can affect. Two words are compared only if
they share enough posting lists to satisfy both bounds (count filtering).

With long grams, short words would have no usable bound, because one edit could affect all their
grams. Each word is therefore treated as a circular string with an end marker, and shares a
dictionary with the words one character longer. Together they form a length `band`. Wherever an edit
occurs, the circular substring (`arc`) starting right after it is unchanged for the full band
length, and so is the gram at that position. No word requires a full scan of the others.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    levenshtein,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from cupel.errors import SettingError
from cupel.llm.words import positions_within_segments, segment_sums, stable_lexsort
from cupel.operators.frames import total, union_all
from cupel.operators.skew import broadcast_or_skew_join
from cupel.session import estimate_task_count
from cupel.sources.scratch import materialize, release_materialized

GRAM_SIZES = (6, 8, 10, 14, 32)
MAX_POSTING_LIST_SIZE = 8

_POSTINGS_SCHEMA = (
    "id long, is_longer boolean, unaffected int, start int, size int, gram long"
)
_END_MARKER = " "
# Base and Mersenne prime modulus of the polynomial rolling hash used for long substrings.
_BASE, _PRIME = 0x9E3779B97F4A7C15, 2**61 - 1


def find_one_edit_pairs(
    words: DataFrame,
    max_list_size: int = MAX_POSTING_LIST_SIZE,
    gram_sizes: Sequence[int] = GRAM_SIZES,
) -> DataFrame:
    """Return each (`word`, `other`) pair at Levenshtein distance 1, in code points, exactly once.

    The result is exact; `max_list_size` and `gram_sizes` only affect performance. Null and empty
    values of `word` never match, duplicates count once, and other columns are ignored.
    """
    distinct_words = words.select("word").filter(col("word") != "").distinct()
    words_with_id = materialize(
        distinct_words.withColumn("id", monotonically_increasing_id())
    )
    postings = build_gram_index(words_with_id, max_list_size, gram_sizes)
    candidates = materialize(merge_posting_lists(postings))
    release_materialized(postings)
    other_words = words_with_id.toDF("other", "other_id").hint("shuffle_hash")
    joined = candidates.join(words_with_id.hint("shuffle_hash"), "id").join(
        other_words, "other_id"
    )
    pairs = materialize(
        joined.filter(levenshtein("word", "other", 1) == 1).select("word", "other")
    )
    release_materialized(words_with_id, candidates)
    return pairs


def build_gram_index(
    words: DataFrame,
    max_list_size: int = MAX_POSTING_LIST_SIZE,
    gram_sizes: Sequence[int] = GRAM_SIZES,
) -> DataFrame:
    """Build and materialize the posting lists for distinct `word` values, each with an `id`.

    Each row records that word `id` contains `gram` at offset `start`. `is_longer` is true if the
    word is longer than the gram's band, and `unaffected` is a lower bound on how many of its grams
    in that band are unchanged by any single edit. A posting list has at most `max_list_size` rows
    unless its gram spans the full band length. In that case its words differ in at most two
    characters, so the alphabet size bounds the list.
    """
    if max_list_size < 1 or not gram_sizes or min(gram_sizes) < 1:
        raise SettingError("lists and grams must have a size of at least 1")
    min_length, total_chars = words.agg(
        F.min(F.length("word")), total(F.length("word") + 1)
    ).first()
    num_tasks = estimate_task_count(words.sparkSession, 2 * total_chars)
    substrings = _build_circular_substrings(
        words.repartition(num_tasks, "id"), max(gram_sizes)
    )
    # Skip the band below the minimum length, since it has no shorter words to pair with.
    levels = _select_variable_length_grams(
        substrings.filter(col("band") >= (min_length or 0)), max_list_size, gram_sizes
    )
    grams = union_all(levels).filter(col("arc").isNull()).drop("arc")
    partitioned = grams.withColumn(
        "task", pmod(F.hash("id"), num_tasks)
    ).repartitionById(num_tasks, "task")
    postings = materialize(
        partitioned.groupBy("task").applyInArrow(
            _build_postings_with_bounds, _POSTINGS_SCHEMA
        )
    )
    release_materialized(*levels)
    return postings


def merge_posting_lists(postings: DataFrame) -> DataFrame:
    """Return (`id`, `other_id`) pairs sharing enough position-aligned grams to meet both bounds."""
    posting_lists = postings.repartition(
        estimate_task_count(postings.sparkSession, postings.count()), "gram"
    )
    other_postings = posting_lists.select(
        "gram", struct(*postings.drop("gram", "size").columns).alias("other")
    )
    joined = (
        posting_lists.filter(~col("is_longer"))
        .hint("shuffle_hash")
        .join(other_postings, "gram")
    )
    shift = col("other.start") - col("start")
    is_substitution = (shift == 0) & (col("id") < col("other.id"))
    aligned = joined.filter(
        when(col("other.is_longer"), shift.isin(0, 1)).otherwise(is_substitution)
    )
    min_overlap = greatest("unaffected", "other.unaffected").alias("demanded")
    overlap_counts = aligned.groupBy(
        "id", col("other.id").alias("other_id"), min_overlap
    ).count()
    return overlap_counts.filter(col("count") >= col("demanded")).select(
        "id", "other_id"
    )


def _build_circular_substrings(words: DataFrame, max_prefix_length: int) -> DataFrame:
    """Emit the band-length circular substring (`arc`) at each `start`, for both bands of each word."""

    def explode_substrings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terminated_words = [
                word + _END_MARKER for word in batch["word"].to_pylist()
            ]
            lengths = np.array([len(word) for word in terminated_words], np.int32)
            for band_offset in (1, 2):
                substrings = [
                    s
                    for w in terminated_words
                    for s in _circular_substrings(
                        w, len(w) - band_offset, max_prefix_length
                    )
                ]
                yield pa.record_batch(
                    {
                        "id": np.repeat(batch["id"].to_numpy(), lengths),
                        "band": np.repeat(lengths - band_offset, lengths),
                        "start": positions_within_segments(lengths).astype(np.int32),
                        "arc": pa.array(substrings, pa.string()),
                    }
                )

    return words.mapInArrow(
        explode_substrings, "id long, band int, start int, arc string"
    )


def _circular_substrings(text: str, length: int, max_prefix_length: int) -> list[str]:
    """Return the circular substring of `length` characters at each offset.

    Substrings longer than `max_prefix_length` are truncated and suffixed with their full hash.
    """
    doubled = text + text
    substrings = [
        doubled[start : start + min(length, max_prefix_length)]
        for start in range(len(text))
    ]
    if length <= max_prefix_length:
        return substrings
    prefix_hashes = [0]
    power = pow(_BASE, length, _PRIME)
    for char in doubled:
        prefix_hashes.append((prefix_hashes[-1] * _BASE + ord(char)) % _PRIME)
    return [
        f"{substring}{(prefix_hashes[start + length] - prefix_hashes[start] * power) % _PRIME:x}"
        for start, substring in enumerate(substrings)
    ]


def _select_variable_length_grams(
    substrings: DataFrame, max_list_size: int, gram_sizes: Sequence[int]
) -> list[DataFrame]:
    """Prune the gram trie level by level, reducing each substring to its shortest rare gram.

    Each row of a materialized level has either its final dictionary `gram` or the `arc` to extend
    at the next level.
    """
    levels = []
    substring = col("arc")
    band = col("band")
    for size in sorted(gram_sizes):
        gram = xxhash64(band, F.substring(substring, 1, size))
        grams = substrings.withColumns({"size": least(lit(size), band), "gram": gram})
        gram_counts = grams.filter(band > size).groupBy("gram").count()
        frequent_grams = materialize(gram_counts.filter(col("count") > max_list_size))
        is_rare = col("count").isNull()
        level_columns = {
            "gram": when(is_rare, col("gram")),
            "arc": when(~is_rare, substring),
        }
        level = broadcast_or_skew_join(grams, frequent_grams, ["gram"]).withColumns(
            level_columns
        )
        levels.append(materialize(level.drop("count")))
        substrings = levels[-1].filter(substring.isNotNull())
        is_done = frequent_grams.isEmpty()
        release_materialized(frequent_grams)
        if is_done:
            return levels
    full_length_columns = {
        "size": band,
        "gram": xxhash64(band, substring),
        "arc": lit(None).cast("string"),
    }
    return [*levels, substrings.withColumns(full_length_columns)]


def _build_postings_with_bounds(grams: pa.Table) -> pa.Table:
    """Build postings and `unaffected` bounds for a batch of words from the gram at every offset."""
    columns = [
        grams[name].to_numpy() for name in ("id", "band", "start", "size", "gram")
    ]
    order = stable_lexsort(*columns[:3])
    word_id, band, start, size, gram = (column[order] for column in columns)
    segment_starts = np.flatnonzero(start == 0)
    lengths = np.diff(segment_starts, append=len(start))
    segment_start = np.repeat(segment_starts, lengths)
    length = np.repeat(lengths, lengths)
    end = start + size
    # Drop a gram that contains either of the next two: any edit that preserves it also preserves
    # the contained gram, so it is redundant.
    keep_mask = np.all(
        [
            step + size[segment_start + (start + step) % length] > size
            for step in (1, 2)
        ],
        axis=0,
    )
    # An edit affects the grams that cover its position. Grams that wrap around are included in the
    # initial coverage count.
    end_counts = np.bincount(
        (segment_start + end % length)[keep_mask], minlength=len(start)
    )
    wrap_counts = segment_sums(keep_mask & (end >= length), lengths)
    max_affected = wrap_counts + np.maximum.reduceat(
        np.cumsum(keep_mask - end_counts), segment_starts
    )
    unaffected = np.repeat(
        segment_sums(keep_mask, lengths) - max_affected, lengths
    ).astype(np.int32)
    bounds = {"id": word_id, "is_longer": length > band + 1, "unaffected": unaffected}
    return pa.table({**bounds, "start": start, "size": size, "gram": gram}).filter(
        keep_mask
    )
