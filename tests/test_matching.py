"""Tests for fuzzy text matching against brute-force comparison. All texts are synthetic."""

import random
import zlib
from itertools import combinations
from string import ascii_lowercase

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from cupel.operators import edit_distance, similarity
from cupel.operators.edit_distance import (
    MAX_WILDCARD_TEXT_LENGTH,
    find_pairs_within_distance,
    find_nearest_texts,
)
from cupel.operators.similarity import (
    FALSE_NEGATIVE_RATE,
    choose_band_layout,
    find_similar_pairs,
)
from cupel.plans.identity.fuzzy import approx_similar_records, find_nearest_names
from cupel.sources.files import read_input
from tests.support import (
    data_dir,
    make_df,
    measure_stage_metrics,
    records,
    collect_sorted,
)

TEXT_SCHEMA = "block int, text string, id bigint"
LETTERS = "ab\xe9\N{GRINNING FACE}"


def levenshtein(a, b):
    if abs(len(a) - len(b)) > 2:
        return 3
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (x != y)
            )
    return row[-1]


def apply_random_edits(rng, text, num_edits, alphabet=LETTERS):
    for _ in range(num_edits):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randrange(2) :]
        )
    return text


def generate_text_clusters(seed, lengths, cluster_size):
    """Generate distinct texts in two blocks, each within a few edits of a random base text."""
    rng = random.Random(seed)
    base_texts = ["".join(rng.choices(LETTERS, k=length)) for length in lengths]
    texts = sorted(
        {
            (rng.randrange(2), apply_random_edits(rng, base, rng.randrange(4)))
            for base in base_texts * cluster_size
        }
    )
    return [(*text, n) for text, n in zip(texts, rng.sample(range(10_000), len(texts)))]


def assert_nearest_are_found(spark, texts):
    expected = []
    for block, text, text_id in texts:
        candidates = [
            (levenshtein(text, t), n)
            for b, t, n in texts
            if b == block and n != text_id
        ]
        distance, match_id = min(candidates)
        if distance <= 2:
            expected.append((text_id, match_id, distance))
    assert collect_sorted(
        find_nearest_texts(make_df(spark, texts, TEXT_SCHEMA))
    ) == sorted(expected)


def test_finds_nearest_texts_across_lengths(spark):
    boundary_lengths = range(MAX_WILDCARD_TEXT_LENGTH - 2, MAX_WILDCARD_TEXT_LENGTH + 3)
    assert_nearest_are_found(
        spark,
        generate_text_clusters(1, [0, 2, 6, 9, 14, 20, *boundary_lengths, 90], 14),
    )


def test_finds_nearest_texts_in_oversized_buckets_of_long_texts(spark, monkeypatch):
    monkeypatch.setattr("cupel.operators.edit_distance.MAX_COMPARED_TEXTS", 1)
    # Moving these characters across the common substring takes more than two edits.
    shifted_texts = [
        "abcd" + "x" * 40 + "efgh",
        "a" + "x" * 40 + "bcdefgh",
        "abcd" + "x" * 40 + "ef11",
    ]
    texts = generate_text_clusters(3, [MAX_WILDCARD_TEXT_LENGTH + 1, 45, 110], 24)
    assert_nearest_are_found(
        spark, texts + [(2, text, -n) for n, text in enumerate(shifted_texts, 1)]
    )


def test_finds_nearest_texts_with_skewed_prefixes_of_every_length(spark, monkeypatch):
    monkeypatch.setattr(edit_distance, "MIN_PORTION_ROWS", 1)
    monkeypatch.setattr(edit_distance, "HEAD_PORTIONS_PER_TASK", 1_000)
    assert_nearest_are_found(
        spark,
        generate_text_clusters(6, [0, 1, 3, 7, 13, 25, MAX_WILDCARD_TEXT_LENGTH], 24),
    )


@pytest.mark.parametrize("segments", [3, 4, 6])
def test_finds_all_pairs_within_edit_distance(spark, segments):
    texts = generate_text_clusters(2, [0, 1, 3, 5, 8, 13, 25], 14)
    expected = [
        (text_id, other_id, distance)
        for block, text, text_id in texts
        for other_block, other_text, other_id in texts
        if block == other_block and (distance := levenshtein(text, other_text)) <= 2
    ]
    df = make_df(spark, texts, TEXT_SCHEMA)
    assert collect_sorted(find_pairs_within_distance(df, df, segments)) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "wording", ["Guest", "Walk-in customer of the shop at the station"]
)
def test_matches_duplicate_and_numbered_names_in_one_city(spark, wording):
    names = dict.fromkeys(range(1, 3001), "Same Name")
    names |= {10_000 + n: f"{wording} {n:03d}" for n in range(1000)}
    rows = [
        {"customer_id": key, "city": "Big", "full_name": name}
        for key, name in names.items()
    ]
    matches_df = find_nearest_names(make_df(spark, rows, "prior_silver"))
    matches = {row[0]: row[1:] for row in collect_sorted(matches_df)}
    assert len(matches) == 4000
    assert (matches[1], matches[2], matches[3000]) == ((2, 0), (1, 0), (1, 0))
    assert (matches[10_000], matches[10_999]) == ((10_001, 1), (10_099, 1))


def random_names(count, prefix=""):
    rng = random.Random(4)
    return [prefix + "".join(rng.choices(ascii_lowercase, k=14)) for _ in range(count)]


@pytest.mark.parametrize("blocks", [1, 200])
def test_shuffles_names_instead_of_deletion_variants(spark, blocks):
    texts = [(n % blocks, name, n) for n, name in enumerate(random_names(4_000))]
    metrics = measure_stage_metrics(
        spark, lambda: find_nearest_texts(make_df(spark, texts, TEXT_SCHEMA)).collect()
    )
    assert metrics.shuffled_bytes < 600 * len(texts)


def test_block_with_common_prefix_is_spread_across_partitions(spark):
    names = [name + suffix for name in random_names(2_000, "guest ") for suffix in "12"]
    texts_df = make_df(
        spark, [(0, name, n) for n, name in enumerate(names)], TEXT_SCHEMA
    )
    variants_df = edit_distance._find_shared_deletion_variants(
        texts_df.withColumnRenamed("id", "entry")
    )
    partition_sizes = [
        size
        for _, size in collect_sorted(variants_df.groupBy(spark_partition_id()).count())
    ]
    assert len(partition_sizes) >= 3 and max(partition_sizes) < sum(partition_sizes) / 2


def test_name_matching_handles_nulls_and_duplicate_ids(spark):
    rows = [
        *[(1, "Oslo", "Anna Berg")] * 2,
        (2, "OSLO", "Anna Borg"),
        (3, "Oslo", "Carl Dahl"),
        (3, "Oslo", "Karl Dahl"),
        (4, None, "Anna Berg"),
        (5, None, "Anna Borg"),
        (6, "Oslo", None),
        (7, "Oslo", ""),
        (None, "Oslo", "Anna Burg"),
    ]
    schema = "customer_id bigint, city string, full_name string"
    assert collect_sorted(find_nearest_names(make_df(spark, rows, schema))) == [
        (None, 2, 1),
        (1, 2, 1),
        (2, 1, 1),
    ]
    assert collect_sorted(find_nearest_names(make_df(spark, [], schema))) == []


def all_similar_pairs(texts, threshold):
    trigrams = {
        n: {text[i : i + 3] for i in range(len(text) - 2)} for n, text in texts.items()
    }
    jaccard_scores = (
        (
            (a, b),
            (
                1.0
                if texts[a] == texts[b]
                else len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b])
            ),
        )
        for a, b in combinations(sorted(trigrams), 2)
    )
    return {pair: score for pair, score in jaccard_scores if score >= threshold}


def assert_precision_and_recall(actual_rows, texts):
    expected = all_similar_pairs(texts, 0.7)
    actual = {(a, b): score for a, b, score in actual_rows}
    assert len(actual) == len(actual_rows)
    assert actual.items() <= expected.items()
    assert all(pair in actual for pair in expected if texts[pair[0]] == texts[pair[1]])
    near_duplicates = [pair for pair in expected if texts[pair[0]] != texts[pair[1]]]
    assert (
        sum(pair in actual for pair in near_duplicates)
        >= 0.95 * len(near_duplicates)
        > 0
    )


def test_finds_similar_pairs_with_exact_duplicates_and_long_text(spark):
    rng = random.Random(6)
    alphabet = "abcdefgh \n" + LETTERS
    base_texts = [
        "".join(rng.choices(alphabet, k=length)) for length in [45] * 150 + [5000]
    ]
    texts = [
        apply_random_edits(rng, base, rng.randrange(4), alphabet)
        for base in base_texts * 4
    ]
    texts = dict(enumerate([*texts, *[base_texts[0]] * 300, "ab", "ab"]))
    pairs_df = find_similar_pairs(
        make_df(spark, texts.items(), "id bigint, text string"), 0.7
    )
    assert_precision_and_recall(collect_sorted(pairs_df), texts)


def test_finds_similar_records_in_sample_dataset(spark):
    input_dir = data_dir("sf0.01")
    texts = {
        row["customer_id"]: f"{row['full_name']} {row['address']} {row['city']}".lower()
        for row in records(read_input(spark, input_dir, "prior_silver"))
        if row["address"] not in ("", "Unknown")
    }
    assert_precision_and_recall(
        collect_sorted(approx_similar_records(spark, input_dir)), texts
    )


@pytest.mark.parametrize("size", [0, 10**3, 10**7, 10**11])
def test_band_layout_bounds_false_negative_rate_at_any_size(size):
    num_bands, hashes_per_band = choose_band_layout(size, 0.7)
    assert (1 - 0.7**hashes_per_band) ** num_bands <= FALSE_NEGATIVE_RATE


def test_prunes_candidate_pairs_for_distinct_customers_at_shared_address(
    spark, monkeypatch
):
    rng = random.Random(8)
    score_pairs = similarity._measured
    candidate_counts = []

    def count_and_score(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return score_pairs(candidates_df, *args)

    monkeypatch.setattr(similarity, "_measured", count_and_score)
    # The names and address are synthetic.
    words = ["".join(rng.choices(ascii_lowercase, k=7)) for _ in range(2_000)]
    names = [f"{first} {last}" for first, last in zip(words[::2], words[1::2])]
    names[:50] = [name[:-1] + "x" for name in names[50:100]]
    address = "14 harbour mill road, unit 7 port elsewhere"
    texts = {n: f"{name} {address}" for n, name in enumerate(names)}
    pairs_df = find_similar_pairs(
        make_df(spark, texts.items(), "id bigint, text string"), 0.7
    )
    assert_precision_and_recall(collect_sorted(pairs_df), texts)
    assert candidate_counts[0] < 0.02 * len(texts) ** 2 / 2


def test_candidates_at_shared_address_scale_linearly_with_full_recall(spark):
    def find_candidates(texts):
        rows = [
            (n, list({zlib.crc32(g.encode()) for g in extract_trigrams(t)}))
            for n, t in texts.items()
        ]
        trigrams_df = make_df(spark, rows, "text_id bigint, grams array<bigint>")
        return set(
            collect_sorted(similarity._find_prefix_filter_candidates(trigrams_df, 0.7))
        )

    def extract_trigrams(text):
        return [text[start : start + 3] for start in range(len(text) - 2)]

    def generate_texts(count):
        # The names and address are synthetic. Each name has a near-duplicate with one typo.
        rng = random.Random(count)
        names = ["".join(rng.choices("abcdefghijkl", k=15)) for _ in range(count // 2)]
        names += [name[:-1] + "x" for name in names]
        return dict(
            enumerate(f"{name} 14 MILL ROAD, UNIT 7 PORT ELSEWHERE" for name in names)
        )

    baseline_texts = generate_texts(1_500)
    baseline_candidates = find_candidates(baseline_texts)
    assert baseline_candidates >= all_similar_pairs(baseline_texts, 0.7).keys()
    assert len(find_candidates(generate_texts(3_000))) <= 2.5 * len(baseline_candidates)


def test_prefix_keys_are_not_extended_for_near_duplicates(spark):
    rows = [(n, [-n, *range(50)]) for n in range(1, 301)]
    keys_df = similarity._build_prefix_keys(
        make_df(spark, rows, "text_id bigint, grams array<bigint>"), 0.7
    )
    # Each prefix holds the first 10 of 51 trigrams. The first is unique to its text, leaving 9 keys.
    assert keys_df.count() == 9 * len(rows)


def test_long_text_is_not_shuffled_once_per_candidate_pair(spark):
    rng = random.Random(9)
    texts = [
        (n, 1, [*range(900), *(rng.getrandbits(62) for _ in range(100))])
        for n in range(120)
    ]
    trigrams_df = make_df(
        spark, texts, "text_id bigint, copies bigint, grams array<bigint>"
    )
    pairs_df = make_df(
        spark, combinations(range(120), 2), "a_text_id bigint, b_text_id bigint"
    )
    actual = []
    scored_df = similarity._measured(pairs_df, trigrams_df, 0.7)
    metrics = measure_stage_metrics(
        spark, lambda: actual.extend(collect_sorted(scored_df))
    )
    assert actual == [(a, 1, b, 1, 900 / 1100) for a, b in combinations(range(120), 2)]
    assert metrics.shuffled_bytes < 20 * len(texts) * 8 * 1000


@pytest.mark.parametrize("batch_rows", [1, 7, 1000])
def test_pair_generator_emits_pairs_or_flags_hot_buckets_across_batches(
    monkeypatch, batch_rows
):
    monkeypatch.setattr(similarity, "MAX_SKETCHED_BUCKET", 40)
    rng = random.Random(10)

    def make_row(bucket, text_id, sketch=None):
        low, high = sketch or (rng.getrandbits(64) - 2**63 for _ in range(2))
        return {"bucket": bucket, "low": low, "high": high, "n": 40, "text_id": text_id}

    single_pair_bucket = [
        make_row(1, 0, (-1, 5)),
        *(make_row(1, n) for n in range(1, 30)),
        make_row(1, 30, (-2, 5)),
    ]
    identical_bucket = [make_row(2, n, (3, 3)) for n in range(100, 120)]
    oversized_bucket = [make_row(3, n) for n in range(200, 290)]
    table = pa.Table.from_pylist(
        [*single_pair_bucket, *identical_bucket, *oversized_bucket, make_row(4, 300)]
    )
    output_batches = similarity._make_bucket_pair_generator(0.7)(
        iter(table.to_batches(batch_rows))
    )
    actual = {
        tuple(row.values()) for batch in output_batches for row in batch.to_pylist()
    }
    expected_flagged = {
        (row["text_id"], row["text_id"], True)
        for row in (*identical_bucket, *oversized_bucket)
    }
    assert actual == {(0, 30, False), *expected_flagged}
