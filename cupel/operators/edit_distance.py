"""Exact similarity search within Levenshtein distance 2, without an all-pairs comparison.

An edit inserts, deletes or substitutes one code point. Inputs have the columns `block` (the
blocking key) and `text`, and only texts in the same block are compared.
"""

from functools import reduce
from itertools import combinations, count, pairwise, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    overlay,
    sequence,
    sha2,
    struct,
    substr,
    to_json,
    when,
    xxhash64,
)

from cupel.operators.frames import symmetrize_pairs, total, union_all
from cupel.operators.skew import (
    MIN_PORTION_ROWS,
    HotKeys,
    fingerprint,
    broadcast_or_skew_join,
    sample_for_skew,
)
from cupel.session import estimate_task_count
from cupel.sources.scratch import materialize, release_materialized

MAX_DISTANCE = 2

# The cost of wildcard matching is quadratic in text length; that of segment matching is not.
MAX_WILDCARD_TEXT_LENGTH = 32
LONG_TEXT_SEGMENTS = 6

# Long texts that differ only within two segments are compared pairwise up to this group size.
MAX_COMPARED_TEXTS = 64

# Deletion variants are partitioned by block and prefix (the `head` column). A prefix is extended to
# the next of these lengths while its variant count exceeds one portion of a task's workload.
PREFIX_LENGTHS = (1, 2, 3, 4, 6, 8, 12, 16, 24, MAX_WILDCARD_TEXT_LENGTH)
HEAD_PORTIONS_PER_TASK = 6

_NO_GAP = -1

# Length changes that up to two edits can cause in a pair of segments.
_ZERO_SHIFTS = [(0, 0)]
_SHIFTS = [
    (a, b)
    for a, b in product(range(-2, 3), repeat=2)
    if abs(a) + abs(b) <= MAX_DISTANCE
]

# Start of the Unicode noncharacters, reserved for internal use and assumed absent from the input.
_FIRST_NONCHARACTER = 0xFDD0


def find_nearest_texts(texts: DataFrame) -> DataFrame:
    """Return the nearest other text within two edits for each `id`, as `match_id` and `distance`.

    Ties go to the smallest id. Texts must be distinct within a block. The input is scanned several
    times.

    Short texts are matched by wildcard patterns and long texts by segment signatures. When many
    long texts share a signature, such as boilerplate followed by a number, they form a new block
    that keeps only the two differing segments, and the search is repeated on that block.
    """
    length, matches = F.length("text"), []
    for depth in count():
        matches.append(
            _find_wildcard_matches(texts.filter(length <= MAX_WILDCARD_TEXT_LENGTH))
        )
        long_texts = texts.filter(length > MAX_WILDCARD_TEXT_LENGTH)
        candidate_texts = texts.filter(length > MAX_WILDCARD_TEXT_LENGTH - MAX_DISTANCE)
        unshifted = _build_signatures(long_texts, LONG_TEXT_SEGMENTS, _ZERO_SHIFTS)
        shifted = _build_signatures(candidate_texts, LONG_TEXT_SEGMENTS, _SHIFTS)
        hot_signatures = (
            unshifted.groupBy("signature")
            .count()
            .filter(col("count") > MAX_COMPARED_TEXTS)
        )
        is_last_pass = hot_signatures.isEmpty()
        if not is_last_pass:
            hot_signatures = materialize(hot_signatures.select("signature"))
            hot_rows = broadcast_or_skew_join(
                shifted, hot_signatures, ["signature"], "left_semi"
            )
            texts = materialize(_extract_differing_segments(hot_rows, depth))
            unshifted = broadcast_or_skew_join(
                unshifted, hot_signatures, ["signature"], "left_anti"
            )
            shifted = broadcast_or_skew_join(
                shifted, hot_signatures, ["signature"], "left_anti"
            )
        pairs = _verify_candidates(unshifted, shifted).filter(
            col("id") != col("match_id")
        )
        matches.append(symmetrize_pairs(pairs, "id", "match_id"))
        if is_last_pass:
            break
    return select_best_match(union_all(matches))


def select_best_match(matches: DataFrame) -> DataFrame:
    """Keep the match with the lowest `distance` per `id`, breaking ties by smallest `match_id`."""
    best = matches.groupBy("id").agg(
        F.min(struct("distance", "match_id")).alias("best")
    )
    return best.select("id", "best.match_id", "best.distance")


def find_pairs_within_distance(
    left: DataFrame, right: DataFrame, segments: int
) -> DataFrame:
    """Return all pairs within two edits: `id` from `left`, `match_id` from `right`, `distance`.

    Each text is split into `segments` parts. Two edits affect at most two of them, so the rest
    appear unchanged in the matching text, offset by at most a few positions. Texts are joined on
    those parts and then verified. More segments mean fewer false positives but more join keys.
    `right` generates 13 times as many keys per row as `left`, so it should be the smaller side.
    """
    unshifted = _build_signatures(left, segments, _ZERO_SHIFTS)
    shifted = _build_signatures(right, segments, _SHIFTS)
    return _verify_candidates(unshifted, shifted).distinct()


def _build_signatures(
    texts: DataFrame, segments: int, shifts: list[tuple[int, int]]
) -> DataFrame:
    """For each segment pair and shift, split each text into those segments and the rest (`kept`).

    A shift is the assumed length change of the two segments. `signature` is a hash of `kept`.
    """
    layouts = ", ".join(
        f"struct({first} AS first, {second} AS second, {first_shift} AS grown, {second_shift} AS also_grown)"
        for first, second in combinations(range(segments), 2)
        for first_shift, second_shift in shifts
    )
    text = col("text")
    first = col("first")
    second = col("second")
    first_shift = col("grown")
    total_shift = col("grown") + col("also_grown")
    original_length = F.length(text) - total_shift

    def start_offset(segment: Column) -> Column:
        return floor(segment * original_length / segments).cast("int")

    boundaries = [
        start_offset(first),
        start_offset(first + 1) + first_shift,
        start_offset(second) + first_shift,
    ]
    boundaries += [start_offset(second + 1) + total_shift, F.length(text)]
    prefix, first_segment, middle, second_segment, suffix = (
        substr(text, begin + 1, end - begin)
        for begin, end in pairwise([lit(0), *boundaries])
    )
    unchanged = struct("block", original_length, first, second, prefix, middle, suffix)
    return (
        texts.select("*", expr(f"inline(array({layouts}))"))
        .filter(original_length >= 0)
        .withColumns(
            {
                "kept": unchanged,
                "one": first_segment,
                "other": second_segment,
                "signature": xxhash64(unchanged),
            }
        )
    )


def _verify_candidates(unshifted: DataFrame, shifted: DataFrame) -> DataFrame:
    join_keys = ["signature", "block"]
    right = shifted.select(*join_keys, "id", "text").toDF(
        *join_keys, "match_id", "match_text"
    )
    # Force a sort-merge join: Spark would use the pre-explode size estimates and broadcast.
    candidates = unshifted.hint("merge").join(right, join_keys)
    distance = levenshtein("text", "match_text", MAX_DISTANCE).alias("distance")
    return candidates.select("id", "match_id", distance).filter(col("distance") >= 0)


def _extract_differing_segments(signed: DataFrame, depth: int) -> DataFrame:
    """Reduce texts to their two differing segments, preserving distances within each new block.

    The segments are joined by two separator characters. Two edits cannot shift both, so no
    character can move from one segment to the other at no cost.
    """
    separator = "".join(
        chr(_FIRST_NONCHARACTER + 2 * depth + offset) for offset in (0, 1)
    )
    block = sha2(to_json("kept"), 256).alias("block")
    text = concat("one", lit(separator), "other").alias("text")
    return signed.select(block, text, "id").distinct()


def _find_wildcard_matches(texts: DataFrame) -> DataFrame:
    """Return candidate matches that include each text's best match, without a pairwise join.

    A wildcard either replaces a character or is inserted between two. Two texts are within d edits
    if and only if placing d wildcards in each can produce the same pattern. All texts that share a
    pattern therefore match each other, and each needs only the smallest other id in the group.
    """
    # A pattern is the text without its wildcarded characters (`remainder`), plus the two gaps in it
    # that hold the wildcards. A deleted character fixes a gap; any other gap can be anywhere.
    first, second = col("first"), col("second")
    all_gaps = sequence(lit(_NO_GAP), F.length("remainder"))
    first_gaps = when(first > 0, array(first - 1)).otherwise(all_gaps)
    second_gaps = when(second > 0, array(second - 1)).otherwise(all_gaps)
    first_gap = col("one")
    second_gap = col("other")
    keyed_texts = texts.withColumn("entry", xxhash64("block", "text"))
    patterns = (
        _find_shared_deletion_variants(keyed_texts)
        .hint("merge")
        .join(keyed_texts, "entry")
        .withColumn(
            "remainder", _delete_char_at(_delete_char_at(col("text"), first), second)
        )
        .withColumn("one", explode(first_gaps))
        .withColumn("other", explode(second_gaps))
        .filter((first > 0) | (first_gap <= second_gap))
        .withColumns(
            {
                "low": least(first_gap, second_gap),
                "high": greatest(first_gap, second_gap),
            }
        )
    )
    text_id, min_id = col("id"), col("smallest")
    pattern_window = Window.partitionBy("block", "remainder", "low", "high")
    second_min_id = F.min(when(text_id > min_id, text_id)).over(pattern_window)
    return (
        patterns.withColumn("smallest", F.min(text_id).over(pattern_window))
        .select(
            "id",
            when(text_id > min_id, min_id).otherwise(second_min_id).alias("match_id"),
            when(col("low") == _NO_GAP, 1).otherwise(2).alias("distance"),
        )
        .filter(col("match_id").isNotNull())
    )


def _find_shared_deletion_variants(texts: DataFrame) -> DataFrame:
    """Return the deletions of up to two characters whose result is shared with another text.

    `first` is a position in the text and `second` a position after the first deletion. Both are
    1-based, with 0 for no deletion. Most variants have no match and are pruned here on narrow rows.

    Equal variants have equal prefixes, so only deletions within the prefix are generated before the
    shuffle. A small block uses the empty prefix, so each of its texts is shuffled once. In the
    worst case the prefix is the whole variant, and the number of texts that can produce it depends
    on the alphabet size, not the block size.
    """
    rows = texts.select(xxhash64("block").alias("block"), "text", "entry").withColumns(
        {"first": lit(0), "second": lit(0), "reach": lit(0), "head": lit("")}
    )
    variant_window = Window.partitionBy("signature", "route")
    is_shared = F.min("entry").over(variant_window) != F.max("entry").over(
        variant_window
    )
    return (
        _expand_deletion_variants(_repartition_by_prefix(rows), F.length("text"))
        .select(
            xxhash64("route", "text").alias("signature"),
            "route",
            "entry",
            "first",
            "second",
        )
        .withColumn("is_shared", is_shared)
        .filter("is_shared")
        .select("entry", "first", "second")
    )


def _repartition_by_prefix(rows: DataFrame) -> DataFrame:
    """Extend prefixes until none is hot, then repartition by `route`, a hash of block and prefix.

    Hot prefixes are detected from a sample, which affects only the partitioning, not the result.
    """
    num_texts, num_variants = rows.agg(
        F.count("*"), total(_remaining_variant_count())
    ).first()
    # A prefix cannot be split across tasks, so load is uneven. Size tasks at a third of capacity.
    num_tasks = 3 * estimate_task_count(rows.sparkSession, num_variants)
    portion_rows = max(
        MIN_PORTION_ROWS, num_texts // (num_tasks * HEAD_PORTIONS_PER_TASK)
    )
    sample, samples_per_portion = sample_for_skew(rows, num_texts, portion_rows)
    expanded_sample = sample = materialize(sample)
    length_exprs = []
    for length in PREFIX_LENGTHS:
        hot_prefixes = _find_hot_prefixes(
            expanded_sample, samples_per_portion * num_variants // max(num_texts, 1)
        )
        if not hot_prefixes.fingerprints:
            break
        length_exprs.append(
            when(hot_prefixes.holds(expanded_sample), length).otherwise(col("reach"))
        )
        expanded_sample = _expand_deletion_variants(expanded_sample, length_exprs[-1])
    if length_exprs:
        # Long prefixes multiply rows before the shuffle. Use enough map tasks that none writes more
        # rows than a reduce task processes.
        num_shuffle_rows = num_texts * expanded_sample.count() // sample.count()
        if (
            num_map_tasks := num_tasks * num_shuffle_rows // num_variants
        ) > rows.rdd.getNumPartitions():
            rows = rows.repartition(num_map_tasks, "entry")
    release_materialized(sample)
    routed = reduce(_expand_deletion_variants, length_exprs, rows).withColumn(
        "route", F.hash("block", "head")
    )
    return routed.repartition(num_tasks, "route")


def _find_hot_prefixes(rows: DataFrame, threshold: int) -> HotKeys:
    """Return the prefixes with more than `threshold` variants.

    The number of collected rows is bounded by the total variant count divided by `threshold`.
    """
    keys = ("block", "head")
    variant_counts = rows.groupBy(fingerprint(rows, keys)).agg(
        F.sum(_remaining_variant_count()).alias("ways")
    )
    hot_prefixes = variant_counts.filter(col("ways") > threshold).collect()
    return HotKeys(keys, tuple(sorted(row[0] for row in hot_prefixes)))


def _remaining_variant_count() -> Column:
    """Return how many variants a row produces when expanded to the end of its text."""
    remaining_chars = greatest(F.length("text") - col("reach"), lit(0))
    single_deletions = when(col("second") == 0, remaining_chars).otherwise(0)
    double_deletions = when(
        col("first") == 0, floor(remaining_chars * (remaining_chars - 1) / 2)
    ).otherwise(0)
    return 1 + single_deletions + double_deletions


def _expand_deletion_variants(rows: DataFrame, reach: Column) -> DataFrame:
    """Extend each prefix to length `reach`, with one row per deletion variant of the added part."""
    text, first, second, position = map(col, ("text", "first", "second", "place"))
    start = greatest(col("reach") + 1, first)
    stop = least("new_reach", F.length(text))
    no_deletion = array(lit(0))
    rows = rows.withColumn("new_reach", reach)
    for name, can_delete in (
        ("first", first == 0),
        ("second", (first > 0) & (second == 0)),
    ):
        positions = when(
            can_delete & (start <= stop), concat(no_deletion, sequence(start, stop))
        )
        rows = rows.withColumn("place", explode(positions.otherwise(no_deletion)))
        rows = rows.withColumns(
            {name: greatest(name, position), "text": _delete_char_at(text, position)}
        )
    rows = rows.drop("place", "reach").withColumnRenamed("new_reach", "reach")
    return rows.withColumn("head", F.left(text, col("reach")))


def _delete_char_at(text: Column, place: Column) -> Column:
    """Delete the character at the 1-based position `place`. Position 0 deletes nothing."""
    return overlay(text, lit(""), place, lit(1))
