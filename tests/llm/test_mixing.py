"""Tests for source mixing: target sizes, sampling rates and rounding to copy counts."""

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cupel.errors import ConvergenceError
from cupel.llm import mixing
from cupel.llm.mixing import (
    assign_cyclic_weights,
    document_mix,
    mix_sources,
    resample_documents,
    word_count,
)
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, given
from tests.support import data_dir, make_df, records, collect_sorted

WEIGHT_SCHEMA = "source string, weight double"


def expected_targets(sizes):
    """Allocate 150% of the total size to the sources using cyclic weights 5, 2, 1.

    Each target is capped at twice the source's size, and the excess is redistributed.
    """
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = dict(zip(sources, itertools.cycle((5, 2, 1)))), set()
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped
        )
        scale = remaining / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        over_cap = {
            source for source in sources if weights[source] * scale > 2 * sizes[source]
        }
        if over_cap <= capped:
            return {
                source: min(2 * sizes[source], weights[source] * scale)
                for source in sources
            }
        capped |= over_cap


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row["source"]].append(row)
    return groups


def test_source_totals_approximate_targets_on_sample_data(spark):
    docs = {doc["doc_id"]: doc for doc in given("documents")}
    rows = [
        row | docs[row["doc_id"]]
        for row in records(document_mix(spark, data_dir("sf0.01")))
    ]
    assert len(rows) == len(docs)
    assert all(row["size"] == len(row["text"].encode().split()) for row in rows)
    assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in rows)
    groups = group_by_source(rows)
    sizes = {
        source: sum(row["size"] for row in group) for source, group in groups.items()
    }
    for source, target in expected_targets(sizes).items():
        group = groups[source]
        assert all(
            r["source_size"] == sizes[source] and r["target"] == pytest.approx(target)
            for r in group
        )
        assert (
            abs(sum(row["taken"] for row in group) - target)
            <= max(row["size"] for row in group) / 2
        )


def test_rates_are_exponentially_tilted_and_mix_is_independent_of_partitioning(spark):
    rng = random.Random(3)
    sources = ["a"] * 300 + ["hot"] * 3_000 + ["Z", "é", None] * 400 + ["empty"] * 3
    rows = [
        (n, s, 0 if s == "empty" else int(rng.lognormvariate(4, 1)))
        for n, s in enumerate(sources)
    ]
    rows += [rows[400], (None, "hot", 9), (9_999, "hot", None)]
    docs = make_df(spark, rows, "doc_id bigint, source string, n bigint")
    docs = docs.withColumns({"rate": lit("x"), "row": lit(7), "cut": lit(8)})
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    mixed_df = mix_sources(docs, weights, col("n"))
    assert mixed_df.columns == [
        *"doc_id source n row cut size source_size target rate copies".split()
    ]
    groups = group_by_source(records(mixed_df))
    sizes = {
        source: sum(row["size"] for row in group) for source, group in groups.items()
    }
    for source, target in expected_targets(sizes).items():
        group = groups[source]
        assert all(
            math.floor(r["rate"]) <= r["copies"] <= math.ceil(r["rate"]) <= 2
            for r in group
        )
        assert sum(r["rate"] * r["size"] for r in group) == pytest.approx(
            target, rel=2e-4
        )
        assert sum(r["copies"] * r["size"] for r in group) == pytest.approx(
            target, rel=0.01
        )
        tilts = [
            math.log(r["rate"]) / r["size"]
            for r in group
            if r["size"] and r["rate"] < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
    assert [row["copies"] for row in groups["empty"]] == [1, 1, 1]

    resampled_df = resample_documents(docs.repartition(5), weights, col("n"))
    assert resampled_df.columns == docs.columns
    expected = Counter(
        r["doc_id"] for g in groups.values() for r in g for _ in range(r["copies"])
    )
    assert Counter(row["doc_id"] for row in records(resampled_df)) == expected


def test_zero_tilt_gives_uniform_rates_and_unweighted_source_gets_zero_rate(spark):
    rows = [(n, "w " * (n % 9 + 1), None, "abc"[n % 3]) for n in range(270)]
    weights = make_df(
        spark, [("a", 1.0), ("b", 1.0), ("b", None), ("x", 4.0)], WEIGHT_SCHEMA
    )
    size = word_count(col("text"))
    mixed_df = mix_sources(
        make_df(spark, rows, DOCUMENT_SCHEMA), weights, size, budget=0.4, size_tilt=0
    )
    rates = collect_sorted(mixed_df.select("source", F.round("rate", 3)).distinct())
    assert rates == [("a", 0.75), ("b", 0.6), ("c", 0.0)]


def test_rates_match_bisection_and_duplicate_rows_meet_their_target(spark, monkeypatch):
    def solve_rates_by_bisection(sizes, target):
        low, high = -20.0, 1.0
        for _ in range(60):
            mid = (low + high) / 2
            rates = [min(math.exp(mid * size), 2) for size in sizes]
            low, high = (
                (mid, high) if math.sumprod(rates, sizes) < target else (low, mid)
            )
        return rates

    rows = [(1, "same", 3)] * 100 + [(n, "ab"[n % 2], n % 17 + 1) for n in range(66)]
    docs = make_df(spark, rows, "doc_id bigint, source string, n bigint")
    weights = make_df(spark, [("same", 3.0), ("a", 1.0), ("b", 3.0)], WEIGHT_SCHEMA)
    for group in group_by_source(
        records(mix_sources(docs, weights, col("n"), budget=1.2))
    ).values():
        sizes, target = [row["size"] for row in group], group[0]["target"]
        assert [row["rate"] for row in group] == pytest.approx(
            solve_rates_by_bisection(sizes, target), rel=0.01
        )
        assert (
            abs(sum(r["copies"] * r["size"] for r in group) - target) <= max(sizes) / 2
        )
    monkeypatch.setattr(mixing, "MAX_NEWTON_STEPS", 1)
    with pytest.raises(ConvergenceError):
        mix_sources(docs.distinct(), weights, col("n"), budget=1.0)


def test_edge_case_word_counts_and_empty_input(spark):
    docs = make_df(
        spark,
        [(n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)],
        DOCUMENT_SCHEMA,
    )
    size = word_count(col("text"))
    assert [n for _, n in collect_sorted(docs.select("doc_id", size))] == [
        0,
        0,
        0,
        3,
        3,
        150_000,
        1,
    ]
    assert mix_sources(
        docs.limit(0), assign_cyclic_weights(docs.limit(0), (1,)), size
    ).isEmpty()
