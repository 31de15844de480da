"""Tests for the parity-sketch Jaccard join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cupel.llm import jaccard_join, tables
from cupel.llm.jaccard_join import drop_near_duplicates, jaccard_groups
from cupel.llm.parity_sketch import ShingleSets, SimilarityConfig, Sketches
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
)
from tests.support import SimulatedCrash, make_df, measure_stage_metrics, collect_sorted


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def brute_force_groups(texts, width=5, threshold_pct=80):
    shingle_sets = [shingles(text, width) for text in texts]
    groups = list(range(len(shingle_sets)))
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if (
                groups[i] != groups[j]
                and left
                and 100 * len(left & right) >= threshold_pct * len(left | right)
            ):
                low, high = sorted((groups[i], groups[j]))
                groups = [low if group == high else group for group in groups]
    return [(i, len(shingle_sets[i]), groups[i]) for i in range(len(shingle_sets))]


def run_jaccard_groups(spark, texts, *similarity):
    docs = make_df(spark, list(enumerate(texts)), "doc_id bigint, text string")
    docs = docs.withColumns({"size": lit("x"), "node": lit("x")}).repartition(3)
    return collect_sorted(jaccard_groups(docs, *similarity).drop("text_hash"))


@for_all(
    st.lists(
        st.lists(st.sampled_from("abcA"), max_size=40).map(" ".join),
        min_size=2,
        max_size=2,
    )
)
def test_hamming_distances_never_exceed_the_symmetric_difference(texts):
    shingle_sets = ShingleSets.of(pa.array(texts), 5)
    assert list(shingle_sets.sizes) == [len(shingles(text)) for text in texts]
    sketches = Sketches.of(shingle_sets, SimilarityConfig())
    keys, bitmaps = (
        np.split(values, np.cumsum(counts))
        for values, counts in (
            sketches.segment_keys(SimilarityConfig()),
            sketches.bitmaps(),
        )
    )
    difference = len(shingles(texts[0]) ^ shingles(texts[1]))
    for i, j in zip(*np.nonzero(sketches.bands[:, None] == sketches.bands)):
        assert (keys[i] != keys[j]).sum() <= difference
        assert (
            np.bitwise_count((bitmaps[i] ^ bitmaps[j]).view(np.uint64)).sum()
            <= difference
        )


def test_groups_match_brute_force_near_threshold_with_skew_chains_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "TILE", 8)
    monkeypatch.setattr(jaccard_join, "CROWD", 3)
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b",
        "A\tB",
        "a b c",
        "É b",
        "é b",
        EDGE_CASE_TEXTS[-2] + "z",
    ]
    for size in (4, 5, 8, 16, 20, 64, 65, 128, 160, 1_000):
        match_words = generate_text(size, size * 5 // 4 + 6).split()
        texts += [
            " ".join(match_words[: size + 4]),
            " ".join(match_words[: size * 5 // 4 + 4]),
        ]
        miss_words = generate_text(size + 7_000, size * 5 // 4 + 6).split()
        texts += [
            " ".join(miss_words[: size + 4]),
            " ".join(miss_words[: size * 5 // 4 + 5]),
        ]
    original = generate_text(1, 150)
    passage = generate_text(2, 100)
    chain = generate_text(3, 600).split()
    texts += [
        replace_random_words(original, n, rng.randrange(1, 5)) for n in range(120)
    ]
    texts += [
        f"{passage} {generate_text(n + 10_000, rng.randrange(8, 40))}"
        for n in range(120)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 400, 8)]
    texts += [generate_text(n + 20_000, 30) for n in range(50)] + [original] * 60
    rng.shuffle(texts)
    assert run_jaccard_groups(spark, texts) == brute_force_groups(texts)


def test_custom_config_on_small_vocabulary_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(jaccard_join, "CROWD", 1)
    texts = [generate_text(n, n % 12, vocabulary=45) for n in range(200)]
    assert run_jaccard_groups(
        spark, texts, SimilarityConfig(1, 45)
    ) == brute_force_groups(texts, 1, 45)


def test_pages_sharing_boilerplate_match_only_their_near_duplicates(spark, monkeypatch):
    pair_counts = []
    original_tiled_pairs = jaccard_join._tiled_pairs

    def spy_tiled_pairs(df):
        pair_counts.append(original_tiled_pairs(df).count())
        return original_tiled_pairs(df)

    monkeypatch.setattr(jaccard_join, "_tiled_pairs", spy_tiled_pairs)
    boilerplate = generate_text(0, 160)
    pages = [f"{boilerplate} {generate_text(n, 40)}" for n in range(1, 2_001)]
    rows = run_jaccard_groups(
        spark, [*pages, f"{pages[5]} more", f"{boilerplate} {generate_text(-1, 3, 9)}"]
    )
    assert [(n, group) for n, _, group in rows if n != group] == [(2_000, 5)]
    assert pair_counts[0] < len(pages)


def run_segment_filter(spark, monkeypatch, rows):
    """Return the candidate IDs that pass the unique-segment filter and the bytes it shuffles."""
    captured = {}
    original_filter = jaccard_join._not_alone

    def measure_and_abort(*args):
        metrics = measure_stage_metrics(
            spark, lambda: captured.update(rows=collect_sorted(original_filter(*args)))
        )
        captured.update(bytes=metrics.shuffled_bytes)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(jaccard_join, "_not_alone", measure_and_abort)
        jaccard_groups(make_df(spark, rows, "doc_id bigint, text string").coalesce(2))
    return [row[0] for row in captured["rows"]], captured["bytes"]


def test_shuffle_overhead_stays_small_with_many_partitions(spark, monkeypatch):
    rows = [(n, generate_text(n, 25 << n % 6)) for n in range(4_200)]
    _, few_partitions_bytes = run_segment_filter(spark, monkeypatch, rows)
    monkeypatch.setattr(jaccard_join, "KEYS_PER_TASK", 12_000)
    _, many_partitions_bytes = run_segment_filter(spark, monkeypatch, rows)
    assert many_partitions_bytes < 1.4 * few_partitions_bytes


def test_segment_filter_prunes_exact_duplicates_and_edge_case_rows(spark, monkeypatch):
    unrelated_text = generate_text(1, 200)
    similar_text = generate_text(2, 200)
    edge_rows = [
        (None, replace_random_words(unrelated_text, 1, 1)),
        (6, None),
        (7, ""),
        (8, generate_text(3, 90)),
    ]
    rows = [
        (1, unrelated_text),
        (2, unrelated_text),
        (3, similar_text),
        *edge_rows,
        *edge_rows,
        (1, unrelated_text),
        (4, similar_text),
        (5, f"{similar_text} z"),
    ]
    assert run_segment_filter(spark, monkeypatch, rows)[0] == [3, 5]
    assert run_segment_filter(spark, monkeypatch, [(1, None), (2, " ")])[0] == []


def test_sketches_per_task_can_exceed_batch_index_range(spark, monkeypatch):
    similar_text = generate_text(2, 200)
    rows = [
        *((n, f"word{n}") for n in range(80_000)),
        (-1, similar_text),
        (-2, f"{similar_text} z"),
    ]
    candidate_ids, _ = run_segment_filter(spark, monkeypatch, rows)
    assert candidate_ids[:2] == [-2, -1] and len(candidate_ids) < 10


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(1, 80)
    first_row = (3, text, None, "s")
    null_text_row = (7, None, "en", None)
    rows = [
        first_row,
        first_row,
        (4, replace_random_words(text, 1, 1), "en", "t"),
        *((9, f"{generate_text(2, 80)} {word}", "en", "t") for word in "abc"),
        null_text_row,
        (8, None, None, None),
        (None, "a", None, None),
    ]
    docs = make_df(spark, rows, DOCUMENT_SCHEMA).withColumn("row", lit(1))
    *other_rows, tied_row = collect_sorted(drop_near_duplicates(docs))
    assert (
        other_rows == [(*first_row, 1), (*null_text_row, 1), (8, None, None, None, 1)]
        and tied_row[0] == 9
    )


def test_empty_input_returns_no_groups(spark):
    assert run_jaccard_groups(spark, []) == []
