"""Near-duplicate text detection using MinHash locality-sensitive hashing (LSH) over trigrams.

Texts that match on every hash in at least one band become candidate pairs, which are then verified
with exact Jaccard similarity. There are no false positives, and the false negative rate is small
and known.

Each text has a bounded number of bands, and each band row carries a bit sketch of its trigrams.
Within a bucket, the sketches prune nearly all pairs that cannot reach the threshold, and never one
that can. Shuffle volume therefore scales with the number of texts rather than the number of pairs.

Texts with a long common substring, such as different people at the same address, produce oversized
buckets and have similar sketches. These buckets skip pairwise comparison and use prefix filtering
instead: their members are joined on their rarest trigrams, or on combinations of them when single
trigrams are too frequent. This fallback has no false negatives among those members.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from cupel.errors import SettingError
from cupel.functions.randomness import DEFAULT_SEED
from cupel.functions.text import trigrams
from cupel.operators.frames import repartition_small_input, total, union_all
from cupel.operators.skew import broadcast_or_skew_join, skew_aware_join
from cupel.session import ROWS_PER_TASK, estimate_task_count
from cupel.sources.scratch import materialize, release_materialized

# Probability of missing a pair exactly at the threshold. It is lower for more similar pairs.
FALSE_NEGATIVE_RATE = 0.02

# Expected similarity of unrelated records that share, for example, a city and a street type.
BACKGROUND_SIMILARITY = 0.15

# The band layout is fixed above this many texts. Buckets grow, and the sketches prune their pairs.
MAX_LAYOUT_TEXTS = 500_000

# A bucket above this size is oversized if it has more pairs than texts after sketch pruning.
MAX_PAIRED_BUCKET = 16

# A bucket above this size is always oversized, regardless of its sketches.
MAX_SKETCHED_BUCKET = 8192

_TILE_ROWS = 256
_CHUNK_ROWS = 1000
_BLOCK_GRAMS = 4_000_000

_BAND_SCHEMA = "bucket bigint, low bigint, high bigint, n int, text_id bigint"
_CANDIDATE_SCHEMA = "a_text_id bigint, b_text_id bigint, crowded boolean"
_SIMILAR_PAIR_SCHEMA = "a_text_id bigint, a_copies bigint, b_text_id bigint, b_copies bigint, similarity double"


def find_similar_pairs(
    rows: DataFrame, threshold: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Find pairs of rows whose `text` has a trigram Jaccard similarity of at least `threshold`.

    `rows` must have a bigint `id`. Returns `left_id`, `right_id` (with `left_id < right_id`) and
    the exact `similarity`. Identical texts are deduplicated before hashing and comparison, and are
    always reported as pairs.
    """
    if not BACKGROUND_SIMILARITY < threshold < 1:
        raise SettingError(
            f"the threshold must lie between {BACKGROUND_SIMILARITY} and 1"
        )
    texts = materialize(
        rows.groupBy("text").agg(
            F.min("id").alias("text_id"), F.count("*").alias("copies")
        )
    )
    text_count = texts.count()
    candidates = materialize(
        _generate_candidate_pairs(texts, text_count, threshold, seed)
    )
    candidate_ids = candidates.select(
        explode(array("a_text_id", "b_text_id")).alias("text_id")
    )
    similar_pairs = _measured(
        candidates, _materialize_trigrams(texts, candidate_ids), threshold
    )
    exact_matches = texts.filter(col("copies") > 1).select(
        *(
            col(name).alias(f"{side}_{name}")
            for side in "ab"
            for name in ("text_id", "copies")
        ),
        lit(1.0).alias("similarity"),
    )
    pairs = similar_pairs.unionByName(exact_matches)
    id_map = skew_aware_join(rows, texts, ["text"], "inner").drop("text")
    id_map = materialize(id_map)
    for side in "ab":
        side_df = id_map.select(
            *(col(name).alias(f"{side}_{name}") for name in id_map.columns)
        )
        join_key, size_col, id_col = (
            f"{side}_{name}" for name in ("text_id", "copies", "id")
        )
        pairs = _tiled_join(pairs, side_df, join_key, size_col, id_col, text_count)
    a, b = col("a_id"), col("b_id")
    return pairs.filter((col("a_text_id") != col("b_text_id")) | (a < b)).select(
        least(a, b).alias("left_id"), greatest(a, b).alias("right_id"), "similarity"
    )


def choose_band_layout(texts: int, threshold: float) -> tuple[int, int]:
    """Return the number of LSH bands and the number of hashes per band.

    The band size grows with the table so that each text collides with about one unrelated text per
    band. The number of bands grows with it to maintain `FALSE_NEGATIVE_RATE`.
    """
    band_size = max(
        3, math.ceil(math.log(max(texts, 1)) / -math.log(BACKGROUND_SIMILARITY))
    )
    return (
        math.ceil(math.log(FALSE_NEGATIVE_RATE) / math.log1p(-(threshold**band_size))),
        band_size,
    )


def _hashed_trigrams() -> Column:
    """Return the distinct trigrams of `text` as 64-bit hashes, which intersect much faster."""
    return array_distinct(transform(trigrams(col("text")), lambda gram: xxhash64(gram)))


def _materialize_trigrams(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Materialize the texts whose `text_id` is in `ids`, replacing `text` with hashed `grams`."""
    ids = materialize(ids.distinct())
    matched_df = repartition_small_input(
        materialize(broadcast_or_skew_join(texts, ids, ["text_id"], "left_semi"))
    )
    return materialize(
        matched_df.select("text_id", "copies", _hashed_trigrams().alias("grams"))
    )


def _generate_candidate_pairs(
    texts: DataFrame, count: int, threshold: float, seed: int
) -> DataFrame:
    num_bands, band_size = choose_band_layout(min(count, MAX_LAYOUT_TEXTS), threshold)
    num_tasks = estimate_task_count(texts.sparkSession, count * num_bands)
    bands_df = (
        texts.filter(F.length("text") >= 3)
        .repartition(num_tasks, "text")
        .select("text_id", _hashed_trigrams().alias("grams"))
        .mapInArrow(_make_band_hasher(num_bands, band_size, seed), _BAND_SCHEMA)
    )
    collisions = materialize(
        bands_df.repartition(num_tasks, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_make_bucket_pair_generator(threshold), _CANDIDATE_SCHEMA)
    )
    pairs = collisions.filter(
        ~col("crowded") & (col("a_text_id") < col("b_text_id"))
    ).drop("crowded")
    fallback_ids = collisions.filter("crowded").select(
        col("a_text_id").alias("text_id")
    )
    if not fallback_ids.isEmpty():
        pairs = pairs.union(
            _find_prefix_filter_candidates(
                _materialize_trigrams(texts, fallback_ids), threshold
            )
        )
    return pairs.distinct()


def _find_prefix_filter_candidates(texts: DataFrame, threshold: float) -> DataFrame:
    """Find all pairs that can reach the threshold by prefix filtering (Xiao, Wang, Lin, Yu, 2008).

    With trigrams sorted by ascending frequency, the first one that two texts share must be followed
    by enough trigrams in both to reach the threshold. The shorter text therefore only indexes a
    short prefix, and the longer text probes with a slightly longer one.
    """
    prefix_keys = _build_prefix_keys(_sort_trigrams_by_frequency(texts), threshold)
    probe_df, index_df = (
        df.withColumnsRenamed(
            {name: f"{side}_{name}" for name in ("text_id", "n", "overlap")}
        )
        for side, df in (
            ("a", prefix_keys),
            ("b", prefix_keys.filter("is_offered").drop("is_offered")),
        )
    )
    joined_df = _tiled_join(
        probe_df, index_df, "key", "offers", "b_text_id", prefix_keys.count()
    )
    is_longer = struct("a_n", "a_text_id") > struct("b_n", "b_text_id")
    can_match = _meets_threshold(
        least("a_overlap", "b_overlap"), col("a_n") + col("b_n"), threshold
    )
    id_cols = ("a_text_id", "b_text_id")
    return joined_df.filter(is_longer & can_match).select(
        least(*id_cols), greatest(*id_cols)
    )


def _sort_trigrams_by_frequency(texts: DataFrame) -> DataFrame:
    grams_df = materialize(texts.select("text_id", explode("grams").alias("gram")))
    counts_df = materialize(grams_df.groupBy("gram").count())
    sorted_grams = sort_array(collect_list(struct("count", "gram")))["gram"].alias(
        "grams"
    )
    sorted_df = materialize(
        broadcast_or_skew_join(grams_df, counts_df, ["gram"])
        .groupBy("text_id")
        .agg(sorted_grams)
    )
    release_materialized(grams_df, counts_df)
    return sorted_df


def _build_prefix_keys(sorted_df: DataFrame, threshold: float) -> DataFrame:
    """Build each text's join keys from the first trigram, or first few, it could share with a match.

    A `key` is extended by the next shared trigram as long as that reduces the number of candidate
    pairs. For truly similar texts it does not, and extending would only multiply their keys.
    """
    size, zero = F.size("grams"), lit(0)
    empty_key = {"n": size, "overlap": size, "at": zero, "key": zero, "pairs": zero}
    frontier = _extend_prefix_keys(sorted_df.withColumns(empty_key), 1, threshold)
    finalized = []
    while not frontier.filter("may_grow").isEmpty():
        extendable = repartition_small_input(frontier.filter("may_grow")).join(
            sorted_df, "text_id"
        )
        extended = _extend_prefix_keys(extendable, len(finalized) + 2, threshold)
        match_count = col("offers") - col("is_offered").cast("int")
        costs = extended.groupBy("stem", "stem_pairs").agg(
            F.sum(match_count).alias("pairs")
        )
        unimproved = materialize(
            costs.filter(col("pairs") >= col("stem_pairs")).select("stem")
        )
        unextended = frontier.join(unimproved.toDF("key"), "key", "left_semi")
        finalized.append(frontier.filter(~col("may_grow")).unionByName(unextended))
        frontier = extended.join(unimproved, "stem", "left_anti")
    release_materialized(sorted_df)
    return union_all([*finalized, frontier]).select(
        "key", "offers", "text_id", "n", "overlap", "is_offered"
    )


def _extend_prefix_keys(
    prefixes: DataFrame, length: int, threshold: float
) -> DataFrame:
    """Extend the prefixes to keys of `length` trigrams, and materialize those that yield `pairs`.

    `overlap` is an upper bound on how many of a text's `n` trigrams it can share with a match on
    that key. `at` is the position of the key's last trigram.
    """
    n, position, overlap, skipped = map(col, ("n", "at", "overlap", "skipped"))
    min_overlap = ceil(n * threshold - 1e-9).cast("int")
    num_extensions = overlap - min_overlap + 1
    next_grams = posexplode(F.slice("grams", position + 1, num_extensions)).alias(
        "skipped", "gram"
    )
    keys_df = materialize(
        prefixes.select("*", next_grams).select(
            "text_id",
            n,
            col("key").alias("stem"),
            col("pairs").alias("stem_pairs"),
            xxhash64("key", "gram").alias("key"),
            (position + skipped + 1).alias("at"),
            (overlap - skipped).alias("overlap"),
            _meets_threshold(overlap - skipped, 2 * n, threshold).alias("is_offered"),
        )
    )
    pair_count = (F.count("*") - 1) * count_if("is_offered")
    key_stats = keys_df.groupBy("key").agg(
        count_if("is_offered").alias("offers"),
        pair_count.alias("pairs"),
        ((F.min(min_overlap) > length) & (F.sum(num_extensions) < pair_count)).alias(
            "may_grow"
        ),
    )
    key_stats = materialize(key_stats.filter(col("pairs") > 0))
    joined_df = materialize(
        broadcast_or_skew_join(keys_df, key_stats, ["key"], "inner")
    )
    release_materialized(keys_df, key_stats)
    return joined_df


def _meets_threshold(overlap: Column, total_size: Column, threshold: float) -> Column:
    return overlap * (1 + threshold) >= total_size * threshold - 1e-9


def _measured(candidates: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Compute each candidate's exact `similarity` and keep the pairs that meet the threshold.

    Texts are hash-partitioned into blocks, and a tile holds the pairs between two blocks. A text's
    trigrams are shuffled once per tile that needs them, regardless of its number of pairs there.
    """
    num_tasks = estimate_task_count(
        texts.sparkSession, pair_count := candidates.count()
    )
    gram_count = texts.agg(total(F.size("grams"))).first()[0]
    target_tiles = max(num_tasks, pair_count // ROWS_PER_TASK)
    num_blocks = max(
        math.ceil(math.sqrt(target_tiles)), math.ceil(gram_count / _BLOCK_GRAMS)
    )
    id_cols = ("a_text_id", "b_text_id")
    a_block, b_block = (pmod(xxhash64(name), lit(num_blocks)) for name in id_cols)
    tile_texts = candidates.select(
        (a_block * num_blocks + b_block).alias("tile"), explode(array(*id_cols))
    )
    tile_texts = tile_texts.toDF("tile", "text_id").distinct().join(texts, "text_id")
    tile_pairs = candidates.withColumn("tile", a_block * num_blocks + b_block)
    tile_pairs, tile_texts = (
        df.repartition(num_tasks, "tile").groupBy("tile")
        for df in (tile_pairs, tile_texts)
    )
    return tile_pairs.cogroup(tile_texts).applyInArrow(
        _make_tile_scorer(threshold), _SIMILAR_PAIR_SCHEMA
    )


def _tiled_join(
    left: DataFrame, right: DataFrame, key: str, size: str, id_col: str, rows: int
) -> DataFrame:
    """Join on `key`, salting large groups in `right` to spread them across tasks.

    Both sides need the `size` column, which holds the row count of `right` for that key. `id_col`
    distinguishes those rows and is hashed to get the salt. `rows` estimates the total row count of
    `right`.
    """
    num_tiles = ceil(col(size) / _TILE_ROWS)
    num_tasks = estimate_task_count(left.sparkSession, rows)
    left = left.withColumn(
        "tile", explode(sequence(lit(0).cast("bigint"), num_tiles - 1))
    )
    right = right.withColumn("tile", pmod(xxhash64(id_col), num_tiles)).drop(size)
    left, right = (df.repartition(num_tasks, key, "tile") for df in (left, right))
    return left.hint("merge").join(right, [key, "tile"]).drop("tile")


def _make_band_hasher(
    num_bands: int, band_size: int, seed: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the `mapInArrow` function that hashes each text into one bucket per band.

    The function is a closure over plain values, so executors do not need to import this module.
    Each of a text's `n` trigrams flips one bit of its 128-bit sketch, stored in `low` and `high`.
    """
    rng = np.random.default_rng(seed)
    chunk_rows = _CHUNK_ROWS
    # Trigrams are already hashed, so multiplying by an odd factor acts as a random permutation.
    factors = rng.integers(0, 2**32, (num_bands, band_size, 1), np.uint32) | 1
    weights = rng.integers(0, 2**64, (num_bands, band_size, 1), np.uint64)

    def hash_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_rows):
                chunk = batch.slice(start, chunk_rows)
                grams64 = chunk["grams"].flatten().to_numpy()
                grams32 = grams64.astype(np.uint32)
                offsets = chunk["grams"].offsets.to_numpy()
                row_starts = offsets[:-1] - offsets[0]
                buckets = [
                    (
                        np.minimum.reduceat(factor * grams32, row_starts, axis=1)
                        * weight
                    ).sum(axis=0)
                    for factor, weight in zip(factors, weights, strict=True)
                ]
                bits = np.int64(1) << (grams64 >> 32 & 63)
                text_cols = {
                    "low": np.bitwise_xor.reduceat(bits * (grams64 < 0), row_starts),
                    "high": np.bitwise_xor.reduceat(bits * (grams64 >= 0), row_starts),
                    "n": np.diff(offsets).astype(np.int32),
                    "text_id": chunk["text_id"].to_numpy(),
                }
                bucket_keys = np.concatenate(buckets).view(np.int64)
                repeated = {
                    name: np.tile(values, num_bands)
                    for name, values in text_cols.items()
                }
                yield pa.record_batch({"bucket": bucket_keys, **repeated})

    return hash_bands


def _make_bucket_pair_generator(
    threshold: float,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the `mapInArrow` function that emits candidate pairs from rows sorted by `bucket`.

    It emits the pairs in each bucket that can reach the threshold, using the Hamming distance of
    two sketches as a lower bound on the number of differing trigrams. For an oversized bucket, it
    emits each member flagged as `crowded` instead. See `_make_band_hasher` for why it is a closure.
    """
    max_paired = MAX_PAIRED_BUCKET
    max_sketched = MAX_SKETCHED_BUCKET

    def build_pair_batch(rows: np.ndarray) -> pa.RecordBatch:
        bucket, low, high, n, text_id = rows
        _, group, sizes = np.unique(bucket, return_inverse=True, return_counts=True)
        group_end = np.cumsum(sizes)[group]
        pair_budget = np.select(
            [sizes <= max_paired, sizes <= max_sketched], [sizes**2, sizes], -1
        )
        a, offset, pair_chunks = np.arange(len(bucket)), 1, [np.empty((2, 0), np.int64)]
        while len(a := a[(a + offset < group_end[a]) & (pair_budget[group[a]] >= 0)]):
            b = a + offset
            hamming = sum(
                np.bitwise_count((w[a] ^ w[b]).view(np.uint64)) for w in (low, high)
            )
            matches = a[
                hamming * (1 + threshold) <= (n[a] + n[b]) * (1 - threshold) + 1e-6
            ]
            np.subtract.at(pair_budget, group[matches], 1)
            pair_chunks.append(np.stack([matches, matches + offset]))
            offset += 1
        is_oversized = pair_budget[group] < 0
        pairs = np.hstack(pair_chunks)
        oversized_idx = np.flatnonzero(is_oversized)
        output_idx = np.hstack(
            [pairs[:, ~is_oversized[pairs[0]]], [oversized_idx, oversized_idx]]
        )
        a_id, b_id = np.sort(text_id[output_idx], axis=0)
        oversized_flags = is_oversized[output_idx[0]]
        return pa.record_batch(
            {"a_text_id": a_id, "b_text_id": b_id, "crowded": oversized_flags}
        )

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = np.empty((5, 0), np.int64)
        for batch in filter(len, batches):
            rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
            # The last bucket may span batches. Buffer just enough rows to tell if it is oversized.
            last_start = np.searchsorted(rows[0], rows[0, -1])
            pending = rows[:, last_start:][:, : max_sketched + 1]
            yield build_pair_batch(
                rows if pending.shape[1] > max_sketched else rows[:, :last_start]
            )
        yield build_pair_batch(pending)

    return generate_pairs


def _make_tile_scorer(threshold: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the `applyInArrow` function that scores a tile, a closure as in `_make_band_hasher`."""
    int_fields = [
        (f"{side}_{name}", pa.int64())
        for side in "ab"
        for name in ("text_id", "copies")
    ]
    schema = pa.schema([*int_fields, ("similarity", pa.float64())])

    def score_pairs(pairs: pa.Table, texts: pa.Table) -> pa.Table:
        texts_by_id, matches = defaultdict(list), []
        ids, copies = (texts[name].to_pylist() for name in ("text_id", "copies"))
        for text_id, count, grams in zip(
            ids, copies, texts["grams"].to_numpy(), strict=True
        ):
            texts_by_id[text_id].append((count, grams))
        for a_id, b_id in zip(
            pairs["a_text_id"].to_pylist(), pairs["b_text_id"].to_pylist()
        ):
            for (a_copies, a), (b_copies, b) in product(
                texts_by_id[a_id], texts_by_id[b_id]
            ):
                overlap = len(np.intersect1d(a, b, assume_unique=True))
                if (similarity := overlap / (len(a) + len(b) - overlap)) >= threshold:
                    matches.append((a_id, a_copies, b_id, b_copies, similarity))
        return (
            pa.table([*zip(*matches)], schema=schema)
            if matches
            else schema.empty_table()
        )

    return score_pairs
