"""Tests for functional dependency profiling against a Python reference. All data is synthetic."""

import random
from collections import Counter
from itertools import permutations

import pytest

from cupel.plans.profiling.columns import measure_functional_dependencies
from tests.support import make_df, measure_stage_metrics, collect_sorted

COLUMN_NAMES = ("customer_id", "email", "phone", "city", "country")
SCHEMA = "customer_id bigint, email string, phone string, city string, country string"


def reference_dependency_report(rows):
    report = []
    for x, y in permutations(range(len(COLUMN_NAMES)), 2):
        pair_counts = Counter(
            (row[x], row[y]) for row in rows if None not in (row[x], row[y])
        )
        mode_counts = Counter()
        for (value, _), count in pair_counts.items():
            mode_counts[value] = max(mode_counts[value], count)
        violations = pair_counts.total() - mode_counts.total()
        strength = 1 - violations / pair_counts.total() if pair_counts else None
        report.append(
            (
                COLUMN_NAMES[x],
                COLUMN_NAMES[y],
                pair_counts.total(),
                violations,
                strength,
            )
        )
    return sorted(report)


def customers(count):
    rng = random.Random(1)
    return [
        (
            n,
            f"{rng.getrandbits(64):x}@mail.test",
            f"+{rng.getrandbits(40)}",
            f"city {n % 9}",
            "X",
        )
        for n in range(count)
    ]


def test_matches_reference_with_skew_nulls_ties_and_duplicates(spark):
    rng = random.Random(2)

    def random_value(cast, hot_value):
        return rng.choice(
            [None, hot_value, cast(rng.randrange(12)), cast(rng.randrange(900))]
        )

    rows = [
        (
            random_value(int, 0),
            *(random_value(str, hot_value) for hot_value in ("", "0", "a", "A")),
        )
        for _ in range(3000)
    ]
    rows += rows[:500]
    assert collect_sorted(
        measure_functional_dependencies(make_df(spark, rows, SCHEMA).repartition(3))
    ) == reference_dependency_report(rows)


@pytest.mark.parametrize("rows", [[], [(None,) * 5], [(1, None, "1", "", None)] * 2])
def test_reports_column_pairs_without_non_null_rows(spark, rows):
    assert collect_sorted(
        measure_functional_dependencies(make_df(spark, rows, SCHEMA))
    ) == reference_dependency_report(rows)


def test_values_are_not_shuffled_once_per_column_pair(spark):
    df = make_df(spark, customers(20_000), SCHEMA)
    metrics = measure_stage_metrics(
        spark, lambda: measure_functional_dependencies(df).collect()
    )
    assert metrics.shuffled_bytes < 300 * 20_000


def test_hot_values_are_aggregated_before_shuffle(spark):
    df = make_df(spark, customers(4) * 25_000, SCHEMA)
    metrics = measure_stage_metrics(
        spark, lambda: measure_functional_dependencies(df).collect()
    )
    assert metrics.rows_per_task < 1_000
