"""An exact Jaccard self-join on word shingles, using parity sketches and the pigeonhole principle.

Two matching sets differ in at most `slack` tokens, hence in at most `slack` segments of their
sketches. They must therefore share at least one of any `slack + 1` segments of either set. The join
builds on this in three stages:

1. A set with more than `slack` unique segments cannot have a match. This filters out most
   documents with a shuffle of packed keys.
2. The remaining sets are joined on their `slack + 1` rarest segments (prefix filtering), which
   avoids joining on common passages.
3. Each set is compared with the most central set (the leader) of each of its buckets. After that,
   only sets that share a bucket but not yet a group are compared, so a large group of near
   duplicates takes linear work.

Pages from one site share most of their segments without matching, which produces large buckets.
Sets in those buckets are filtered again at the token level, and are pruned unless the tokens
outside their common core allow a match. A pair must pass the Hamming distance bound on its bitmaps
before its texts are compared.
"""

from collections.abc import Iterator
from functools import partial
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from cupel.errors import SettingError
from cupel.llm.parity_sketch import ShingleSets, SimilarityConfig, Sketches, shingle_set
from cupel.llm.tables import broadcast_if_small, flatten_struct
from cupel.llm.words import (
    run_start_mask,
    rebatch_by_size,
    list_array,
    stable_lexsort,
    start_offsets,
)
from cupel.operators.frames import total
from cupel.operators.graph import connected_components
from cupel.operators.skew import broadcast_or_skew_join
from cupel.session import get_parallelism, estimate_task_count
from cupel.sources.files import read_input
from cupel.sources.scratch import materialize, release_materialized

# Segment keys a map task buffers before partitioning them. Each reducer receives about as many.
KEYS_PER_TASK = 1_500_000
# Sketches are indexed within a batch by a smallint.
SKETCHES_PER_BATCH = 2**15

# Members of a bucket are compared in tiles of TILE x TILE.
TILE = 512
# A bucket counts as large if more than this many of its sets are outside the leader's group.
CROWD = 64

_FINGERPRINT_COLUMNS = ["high", "low"]


def jaccard_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its group.

    Matches are transitive. Words are split on ASCII whitespace, and A to Z are lowercased. A text
    with too few words forms a single shingle; a null or wordless text has none and matches nothing.
    Rows with a null id are dropped. Rows that share an id each get the result for their own text,
    distinguished by `text_hash`. Columns other than `doc_id` and `text` are ignored, and empty
    input gives empty output.
    """
    return _assign_groups(docs, similarity).drop("is_first")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group, with all its columns.

    Rows with a null id are dropped. Ties between near duplicates that share the smallest id are
    broken by a hash of the text.
    """
    groups = _assign_groups(docs, similarity)
    keys = ["doc_id", "text_hash"]
    key_counts = groups.groupBy(*keys, "is_first").count()
    is_first = col("is_first")
    duplicate_keys = materialize(key_counts.filter(~is_first | (col("count") > 1)))
    release_materialized(groups)
    rows = docs.filter(col("doc_id").isNotNull()).select(
        struct("*").alias("row"), "doc_id", xxhash64("text").alias("text_hash")
    )
    lookup = broadcast_if_small(duplicate_keys)
    deduplicated = rows.join(lookup, keys, "left_anti")
    if not duplicate_keys.filter(is_first).isEmpty():
        representatives = rows.join(
            lookup.filter(is_first), keys, "left_semi"
        ).dropDuplicates(keys)
        deduplicated = deduplicated.unionByName(representatives)
    return flatten_struct(deduplicated, "row", {})


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group, using five-word shingles and a similarity threshold of 0.8."""
    docs = read_input(spark, data_dir, "documents", ["doc_id", "text"])
    return jaccard_groups(docs).drop("text_hash")


def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Materialize `jaccard_groups`, with `is_first` marking each group's first id and text hash."""
    if similarity.words < 1 or not 0 < similarity.percent <= 100:
        raise SettingError(
            "shingles need a word or more, and a similarity from 1 to 100 percent"
        )
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )
    fingerprints = materialize(_compute_fingerprints(texts, similarity))
    row_key = struct("doc_id", "text_hash")
    min_key = F.min(row_key).alias("first")
    group_key = coalesce("first", row_key)
    copies = count("*").alias("copies")
    sets = (
        fingerprints.filter(col("size") > 0)
        .groupBy(*_FINGERPRINT_COLUMNS, "size")
        .agg(min_key, copies)
    )
    sets = sets.select(
        *_FINGERPRINT_COLUMNS,
        "size",
        "copies",
        "first.*",
        monotonically_increasing_id().alias("node"),
    )
    sets = materialize(sets)

    candidates = materialize(_not_alone(texts, sets, similarity))
    node_texts = texts.join(broadcast_if_small(candidates), ["doc_id", "text_hash"])
    node_texts = node_texts.dropDuplicates(["node"]).select("node", "text")
    node_texts = materialize(
        node_texts.repartition(get_parallelism(docs.sparkSession), "node")
    )
    components = _find_similar_components(node_texts, similarity)

    labelled = sets.join(components, "node")
    representatives = materialize(labelled.groupBy("component").agg(min_key))
    labels = sets.join(components.join(representatives, "component"), "node", "left")
    labels = materialize(labels.select(*_FINGERPRINT_COLUMNS, group_key.alias("first")))
    groups = fingerprints.join(labels, _FINGERPRINT_COLUMNS, "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        group_key["doc_id"].alias("component_id"),
        "text_hash",
        (group_key == row_key).alias("is_first"),
    )
    groups = materialize(groups)
    release_materialized(
        fingerprints, sets, candidates, node_texts, components, representatives, labels
    )
    return groups


def _compute_fingerprints(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches):
            sets = ShingleSets.of(chunk["text"], similarity.words)
            columns = [
                chunk["doc_id"],
                chunk["text_hash"],
                sets.sizes,
                *sets.fingerprints(),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "text_hash", "size", *_FINGERPRINT_COLUMNS]
            )

    return texts.mapInArrow(
        fingerprint_batches,
        "doc_id long, text_hash long, size long, high long, low long",
    )


def _not_alone(
    texts: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate sets: those with too few unique segments in a band to rule out a match.

    A segment is unique to a set if it occurs in no more rows than the set has `copies`. Keys are
    truncated to 32 bits within a partition; a collision only keeps an extra candidate.

    The partition count grows with the corpus, and so would any data a sketch sent to every
    partition. Its keys therefore go only to its band's partitions, tagged with its index in the map
    task's batch. Its id, the set's fingerprint XOR the band, is shuffled once, in the batch's
    `roster` column.
    """
    min_match_size = ceil(col("size") * similarity.percent / 100)
    banded = sets.withColumn(
        "band", explode(sequence(_size_band(min_match_size), _size_band("size")))
    )
    num_tokens = sets.agg(total("size")).first()[0]
    num_cores = texts.sparkSession.sparkContext.defaultParallelism
    # A set has two or three keys per token of slack.
    num_partitions = max(
        3 * similarity.slack(num_tokens) // KEYS_PER_TASK + 1, num_cores
    )
    bounds = _band_partition_bounds(banded, num_partitions, similarity)

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from starmap(
            partial(_partition_keys, bounds=bounds),
            _batch_sketches(batches, similarity),
        )

    base_schema = "batch long, roster array<long>, owners array<short>"
    packed_keys = texts.select("text").mapInArrow(
        partition_batches,
        f"{base_schema}, holders array<int>, keys array<int>, part int",
    )
    partial_counts = packed_keys.repartitionById(num_partitions, col("part")).groupBy(
        "part"
    )
    partial_counts = partial_counts.applyInArrow(
        _count_key_frequencies,
        f"{base_schema}, holders array<long>, segments array<int>",
    )
    segment_counts = partial_counts.repartition(num_partitions, "batch").groupBy(
        "batch"
    )
    segment_counts = segment_counts.applyInArrow(
        _merge_partition_counts, "sketch long, holders long, segments long"
    )

    cannot_match = [
        col("high").bitwiseXOR(col("band")) == col("sketch"),
        col("copies") == col("holders"),
        col("segments") > _slack(similarity),
    ]
    candidate_bands = banded.join(segment_counts, cannot_match, "left_anti")
    return candidate_bands.select("doc_id", "text_hash", "node").distinct()


def _band_partition_bounds(
    banded: DataFrame, parts: int, similarity: SimilarityConfig
) -> np.ndarray:
    """Return the bounds of each band's partition range, sized in proportion to its key count."""
    sketch_counts = dict(banded.groupBy("band").count().collect())
    bands = range(max(sketch_counts, default=0) + 1)
    cumulative_keys = np.cumsum(
        [0, *(sketch_counts.get(band, 0) * similarity.segments(band) for band in bands)]
    )
    return cumulative_keys / max(cumulative_keys[-1], 1) * parts


def _batch_sketches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of sketches as their segment keys plus each sketch's key count, id and band."""

    def sketch_chunk(chunk: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        shingles = ShingleSets.of(chunk["text"], similarity.words)
        sketches = Sketches.of(shingles, similarity)
        sketch_ids = shingles.fingerprints()[0][sketches.sets] ^ sketches.bands
        return *sketches.segment_keys(similarity), sketch_ids, sketches.bands

    def flush() -> Iterator[tuple[np.ndarray, ...]]:
        keys, counts, sketch_ids, bands = map(np.concatenate, zip(*pending))
        pending.clear()
        for start in range(0, len(sketch_ids), SKETCHES_PER_BATCH):
            batch_slice = slice(start, start + SKETCHES_PER_BATCH)
            batch_keys, keys = np.split(keys, [counts[batch_slice].sum()])
            yield batch_keys, counts[batch_slice], sketch_ids[batch_slice], bands[
                batch_slice
            ]

    pending = []
    for chunk in rebatch_by_size(batches):
        pending.append(sketch_chunk(chunk))
        if sum(len(keys) for keys, *_ in pending) >= KEYS_PER_TASK:
            yield from flush()
    if pending:
        yield from flush()


def _partition_keys(
    keys: np.ndarray,
    counts: np.ndarray,
    names: np.ndarray,
    bands: np.ndarray,
    bounds: np.ndarray,
) -> pa.RecordBatch:
    """Deduplicate a batch's keys and group them by partition, with frequencies in `holders`."""
    first_indices, frequencies = _sum_by_key(keys, np.ones(len(keys), np.int32))
    keys = keys[first_indices]
    sketch_indices = np.repeat(np.arange(len(names), dtype=np.int16), counts)[
        first_indices
    ]
    partition_ids = _assign_partitions(keys, bands[sketch_indices], bounds)
    order = stable_lexsort(partition_ids, sketch_indices)
    lengths = np.bincount(partition_ids)
    nonempty_partitions = np.flatnonzero(lengths)
    # Derive the batch id from its sketch ids so that a task retry cannot mix up different batches.
    batch_id = (
        xxhash.xxh3_64_intdigest(names.tobytes(), TaskContext.get().partitionId()) // 2
    )
    has_sketch_ids = np.arange(len(nonempty_partitions)) == batch_id % len(
        nonempty_partitions
    )
    columns = {
        "owners": sketch_indices,
        "holders": frequencies.astype(np.int32),
        "keys": keys.astype(np.int32),
    }
    return pa.record_batch(
        {
            "batch": np.full(len(nonempty_partitions), batch_id),
            "roster": list_array(names, has_sketch_ids * len(names)),
            **{
                name: list_array(x[order], lengths[nonempty_partitions])
                for name, x in columns.items()
            },
            "part": nonempty_partitions.astype(np.int32),
        }
    )


def _assign_partitions(
    keys: np.ndarray, bands: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Map each key to a partition within its band's range, using the key's high bits."""
    offsets = (keys.view(np.uint64) >> 32) / 2**32 * np.diff(bounds)[bands]
    return (bounds[bands] + offsets).astype(np.int32)


def _count_key_frequencies(part: pa.Table) -> pa.Table:
    """Count `segments` by batch, sketch index (`owners`) and total key frequency (`holders`).

    A key is attributed to the smallest batch id that contains it, so all of a set's unique keys go
    to the same batch.
    """
    part = part.sort_by("batch")
    keys, sketch_indices, frequencies = _flatten_list_columns(
        part, "keys", "owners", "holders"
    )
    first_indices, frequencies = _sum_by_key(keys, frequencies)
    row_indices = np.repeat(
        np.arange(len(part), dtype=np.int32), pc.list_value_length(part["keys"])
    )
    distinct_keys = pa.table(
        {
            "row": row_indices[first_indices],
            "owners": sketch_indices[first_indices],
            "holders": frequencies,
        }
    )
    histogram = distinct_keys.group_by(
        distinct_keys.column_names, use_threads=False
    ).aggregate([([], "count_all")])
    histogram = histogram.sort_by([("row", "ascending"), ("owners", "ascending")])
    row_indices, sketch_indices, frequencies, segment_counts = (
        column.to_numpy() for column in histogram.columns
    )
    lengths = np.bincount(row_indices, minlength=len(part))
    columns = {
        "owners": sketch_indices,
        "holders": frequencies,
        "segments": segment_counts.astype(np.int32),
    }
    list_columns = {
        name: list_array(values, lengths) for name, values in columns.items()
    }
    return pa.table({"batch": part["batch"], "roster": part["roster"], **list_columns})


def _merge_partition_counts(batch: pa.Table) -> pa.Table:
    """Sum one batch's segment counts across partitions, by sketch id and key frequency."""
    (sketch_ids,) = _flatten_list_columns(batch, "roster")
    # A retried map task may have formed different batches. Lost counts only keep extra candidates.
    batch = batch if len(sketch_ids) else batch.slice(0, 0)
    sketch_indices, frequencies, segment_counts = _flatten_list_columns(
        batch, "owners", "holders", "segments"
    )
    counts = pa.table(
        {
            "sketch": sketch_ids[sketch_indices],
            "holders": frequencies,
            "n": segment_counts,
        }
    )
    sums = counts.group_by(["sketch", "holders"], use_threads=False).aggregate(
        [("n", "sum")]
    )
    return sums.rename_columns({"n_sum": "segments"})


def _flatten_list_columns(rows: pa.Table, *names: str) -> list[np.ndarray]:
    return [pc.list_flatten(rows[name]).to_numpy() for name in names]


def _sum_by_key(keys: np.ndarray, holders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each distinct key's first occurrence and the sum of its `holders`."""
    order = np.argsort(keys).astype(np.int32)
    starts = np.flatnonzero(run_start_mask(keys[order]))
    sums = np.add.reduceat(holders[order], starts)
    return np.minimum.reduceat(order, starts), sums


def _find_similar_components(
    node_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected `component` of each `node` that matches at least one other node."""
    sketches = materialize(_compute_sketches(node_texts, similarity))
    postings = _select_prefix_segments(sketches, similarity)
    bitmaps = sketches.select("node", "band", "size", "bitmap")

    leader = min_by("node", "rarity").alias("other")
    leaders = postings.groupBy("key").agg(leader, count("*").alias("members"))
    leaders = materialize(leaders.filter(col("members") > 1).drop("members"))
    leader_pairs = postings.join(leaders, "key").filter(col("node") != col("other"))
    leader_pairs = leader_pairs.select("node", "other", "band").distinct()
    leader_pairs = leader_pairs.join(bitmaps, ["node", "band"]).join(
        _rename_as_other(bitmaps), ["other", "band"]
    )
    edges = materialize(
        _verify_pairs(
            leader_pairs.filter(_passes_similarity_bound(similarity)),
            node_texts,
            similarity,
        )
    )
    components = connected_components(edges)

    followers = _prune_large_buckets(
        _get_follower_postings(postings, leaders, components), node_texts, similarity
    )
    multi_group_postings = _find_multi_group_buckets(followers, bitmaps)
    candidate_pairs = materialize(
        _tiled_pairs(multi_group_postings)
        .filter(_passes_similarity_bound(similarity))
        .select("node", "other")
        .distinct()
    )
    release_materialized(followers, multi_group_postings)
    extra_edges = materialize(_verify_pairs(candidate_pairs, node_texts, similarity))
    if not extra_edges.isEmpty():
        initial_components = components
        components = connected_components(initial_components.union(extra_edges))
        release_materialized(initial_components)
    release_materialized(
        sketches, postings, leaders, edges, candidate_pairs, extra_edges
    )
    return components


def _compute_sketches(node_texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches):
            sketches = Sketches.of(
                ShingleSets.of(chunk["text"], similarity.words), similarity
            )
            yield pa.record_batch(
                {
                    "node": chunk["node"].take(sketches.sets),
                    "band": sketches.bands,
                    "size": sketches.sizes,
                    "keys": list_array(*sketches.segment_keys(similarity)),
                    "bitmap": list_array(*sketches.bitmaps()),
                }
            )

    schema = "node long, band long, size long, keys array<long>, bitmap array<long>"
    return node_texts.mapInArrow(sketch_batches, schema)


def _select_prefix_segments(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return postings for each sketch's `slack + 1` rarest segments, omitting those unique to it.

    For two matching sets, the first common segment in this order falls within both prefixes.
    `rarity` is low for a set that shares many segments with others.
    """
    spark = sketches.sparkSession
    num_tasks = estimate_task_count(
        spark, sketches.agg(F.sum(F.size("keys"))).first()[0] or 0
    )
    exploded = sketches.repartition(num_tasks, "node").select(
        "node",
        "band",
        _slack(similarity).cast("int").alias("slack"),
        F.size("keys").alias("segments"),
        explode("keys").alias("key"),
    )
    shared_keys = materialize(exploded.groupBy("key").count().filter(col("count") > 1))
    with_counts = exploded.join(shared_keys.hint("shuffle_hash"), "key")
    ranked = with_counts.groupBy("node", "band", "slack", "segments").agg(
        sort_array(collect_list(struct("count", "key"))).alias("ranked"),
        F.sum(1 / col("count")).alias("rarity"),
    )
    num_unique = col("segments") - F.size("ranked")
    prefix_keys = F.slice("ranked", 1, greatest(col("slack") + 1 - num_unique, lit(0)))[
        "key"
    ]
    rarity = (
        ((num_unique + col("rarity")) / col("segments")).cast("float").alias("rarity")
    )
    postings = materialize(
        ranked.select("node", "band", rarity, explode(prefix_keys).alias("key"))
    )
    release_materialized(shared_keys)
    return postings


def _get_follower_postings(
    postings: DataFrame, leaders: DataFrame, components: DataFrame
) -> DataFrame:
    """Return non-leader postings with their `group` and whether it is `outside` the leader's."""

    def with_group(df: DataFrame, node_col: str, group_col: str) -> DataFrame:
        labelled = df.join(
            broadcast_if_small(components).toDF(node_col, group_col), node_col, "left"
        )
        return labelled.withColumn(group_col, coalesce(group_col, node_col))

    leader_groups = with_group(leaders, "other", "leading")
    followers = postings.join(leader_groups, "key").filter(col("node") != col("other"))
    followers = with_group(followers, "node", "group")
    is_outside = (col("group") != col("leading")).alias("outside")
    return materialize(followers.select("key", "node", "band", "group", is_outside))


def _prune_large_buckets(
    followers: DataFrame, node_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Remove from large buckets the sets that cannot have a match in them."""
    outside_counts = followers.filter("outside").groupBy("key").count()
    large_buckets = materialize(
        outside_counts.filter(col("count") > CROWD).select("key")
    )
    if large_buckets.isEmpty():
        return followers
    hot_keys = broadcast_if_small(large_buckets)
    hot_postings = followers.join(hot_keys, "key", "left_semi")
    candidates = _apply_token_prefix_filter(
        node_texts.join(hot_postings.select("node", "group").distinct(), "node"),
        similarity,
    )
    candidate_postings = hot_postings.join(candidates, "node", "left_semi")
    pruned = materialize(
        followers.join(hot_keys, "key", "left_anti").unionByName(candidate_postings)
    )
    release_materialized(followers, large_buckets, candidates)
    return pruned


def _apply_token_prefix_filter(
    node_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the nodes whose tokens still allow a match with a set from another `group`.

    Tokens are ordered rarest first. From their first common token onward, both sets must have
    enough tokens `left` to reach the required overlap. Each set is tested against the best case
    among the sets that contain each token. That is an aggregate, so no pairs are generated.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches):
            sets = ShingleSets.of(chunk["text"], similarity.words)
            tokens = list_array(sets.tokens.view(np.int64), sets.sizes)
            yield chunk.select(["node", "group"]).append_column("tokens", tokens)

    spark = node_texts.sparkSession
    size = col("size")
    remaining = col("left")
    sets = materialize(
        node_texts.mapInArrow(
            shingle_batches, "node long, group long, tokens array<long>"
        )
    )
    with_size = sets.withColumn("size", F.size("tokens").cast("long"))
    num_tasks = estimate_task_count(spark, with_size.agg(total(size)).first()[0])
    token = explode("tokens").alias("token")
    exploded = with_size.repartition(num_tasks, "node").select(
        "node", "group", size, token
    )
    shared_tokens = materialize(
        exploded.groupBy("token").count().filter(col("count") > 1)
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "token")
    ranked = broadcast_or_skew_join(
        exploded, shared_tokens, ["token"], "inner"
    ).repartition(num_tasks, "node")
    ranked = ranked.withColumn("left", row_number().over(frequency_window).cast("long"))
    prefix_tokens = materialize(
        ranked.filter(100 * remaining >= similarity.percent * size)
    )
    # Upper bound on a matching set's size multiplied by the similarity percentage.
    size_bound = remaining * (100 + similarity.percent) - size * similarity.percent
    token_stats = prefix_tokens.groupBy("token").agg(
        F.max(size_bound).alias("most_room"),
        F.min(size).alias("least_size"),
        (F.min("group") != F.max("group")).alias("mixed"),
    )
    token_bounds = materialize(token_stats.filter("mixed"))
    other_within_bound = col("least_size") * similarity.percent <= size_bound
    within_other_bound = size * similarity.percent <= col("most_room")
    with_bounds = broadcast_or_skew_join(
        prefix_tokens, token_bounds, ["token"], "inner"
    )
    candidates = materialize(
        with_bounds.filter(other_within_bound & within_other_bound)
        .select("node")
        .distinct()
    )
    release_materialized(sets, shared_tokens, prefix_tokens, token_bounds)
    return candidates


def _find_multi_group_buckets(followers: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return the postings of multi-group buckets, deduplicating buckets with the same members."""
    buckets = followers.groupBy("key", "band").agg(
        count("*").alias("members"),
        count_if("outside").alias("outsiders"),
        bit_xor(xxhash64("node", "outside")).alias("membership"),
        (F.min("group") != F.max("group")).alias("mixed"),
    )
    buckets = buckets.filter("mixed").groupBy(
        "band", "members", "outsiders", "membership"
    )
    buckets = materialize(
        buckets.agg(F.min("key").alias("key")).drop("band", "membership")
    )
    postings = materialize(
        followers.join(broadcast_if_small(buckets), "key").join(
            bitmaps, ["node", "band"]
        )
    )
    release_materialized(buckets)
    return postings


def _tiled_pairs(listed: DataFrame) -> DataFrame:
    """Return the pairs that share a bucket but not a group, with their bitmaps.

    At least one set in each pair is outside the leader's group, so those sets are joined with all
    members of the bucket, tile by tile.
    """

    def tile_index(count_col: str) -> Column:
        return pmod(xxhash64("node"), ceil(col(count_col) / TILE))

    def explode_tiles(count_col: str) -> Column:
        return explode(sequence(lit(0).cast("long"), ceil(col(count_col) / TILE) - 1))

    common_cols = ["key", "node", "group", "size", "bitmap"]
    outside_members = listed.filter("outside").select(
        *common_cols,
        tile_index("outsiders").alias("row"),
        explode_tiles("members").alias("column"),
    )
    all_members = listed.select(
        *common_cols,
        "outside",
        explode_tiles("outsiders").alias("row"),
        tile_index("members").alias("column"),
    )
    all_members = _rename_as_other(all_members).withColumnRenamed(
        "group", "other_group"
    )
    join_keys = ["key", "row", "column"]
    num_tasks = get_parallelism(listed.sparkSession)
    pairs = outside_members.repartition(num_tasks, *join_keys).join(
        all_members.repartition(num_tasks, *join_keys), join_keys
    )
    is_canonical_pair = ~col("outside") | (col("node") < col("other"))
    is_cross_group = col("group") != col("other_group")
    return pairs.filter(is_cross_group & is_canonical_pair)


def _passes_similarity_bound(similarity: SimilarityConfig) -> Column:
    """Check whether the set sizes and the bitmaps' Hamming distance still allow a match."""
    differing_bits = zip_with(
        "bitmap", "other_bitmap", lambda a, b: bit_count(a.bitwiseXOR(b))
    )
    hamming = aggregate(differing_bits, lit(0), lambda acc, x: acc + x).cast("long")
    size = col("size")
    other_size = col("other_size")
    bound = (size + other_size) * (100 - similarity.percent)
    weight = 100 + similarity.percent
    return (F.abs(size - other_size) * weight <= bound) & (hamming * weight <= bound)


def _verify_pairs(
    pairs: DataFrame, node_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity on unhashed shingles meets the threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            match_mask = []
            cached_text = None
            other_shingles = set()
            for text, other_text in zip(
                batch["text"], batch["other_text"], strict=True
            ):
                if other_text != cached_text:
                    cached_text = other_text
                    other_shingles = shingle_set(other_text.as_py(), similarity.words)
                shingles = shingle_set(text.as_py(), similarity.words)
                overlap = len(shingles & other_shingles)
                match_mask.append(
                    100 * overlap
                    >= similarity.percent
                    * (len(shingles) + len(other_shingles) - overlap)
                )
            yield batch.select(["node", "other"]).filter(
                pa.array(match_mask, pa.bool_())
            )

    texts = node_texts.select("node", col("text").cast("binary"))
    text_pairs = pairs.select("node", "other").distinct().join(texts, "node")
    text_pairs = text_pairs.join(texts.toDF("other", "other_text"), "other")
    return text_pairs.mapInArrow(verify_batches, "node long, other long")


def _rename_as_other(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {"node": "other", "size": "other_size", "bitmap": "other_bitmap"}
    )


def _size_band(size: Column | str) -> Column:
    """Return the bit length of `size - 1`, matching the bands used by `Sketches`."""
    size_minus_one = (col(size) if isinstance(size, str) else size) - 1
    return (
        when(size_minus_one > 0, length(F.bin(size_minus_one)))
        .otherwise(0)
        .cast("long")
    )


def _slack(similarity: SimilarityConfig) -> Column:
    """Return a set's slack within a band, where a pair's smaller set has size at most `2**band`."""
    smaller_size = least("size", F.pow(2, "band").cast("long"))
    return floor(smaller_size * (100 - similarity.percent) / similarity.percent)
