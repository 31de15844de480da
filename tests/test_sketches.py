"""Tests comparing sketch-based estimates with exact counts."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from cupel.plans.profiling import sketches
from cupel.sources.files import read_input
from tests.support import data_dir, records, collect_sorted


@pytest.fixture(params=["given", "odd"])
def folder(request, odd_dir):
    return data_dir("sf0.1") if request.param == "given" else odd_dir


@pytest.fixture
def raw(spark, folder):
    return records(read_input(spark, folder, "raw_customer"))


def assert_close(estimate, exact):
    assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_approx_distinct_counts_are_within_tolerance(spark, folder, raw):
    profile = collect_sorted(sketches.approx_distinct_profile(spark, folder))
    assert {row[0] for row in profile} == raw[0].keys()
    for column, non_null_count, estimate in profile:
        values = [row[column] for row in raw if row[column] is not None]
        assert non_null_count == len(values)
        assert_close(estimate, len(set(values)))


def test_empty_columns_have_zero_distinct_count(spark, empty_dir):
    profile = collect_sorted(sketches.approx_distinct_profile(spark, empty_dir))
    assert {row[1:] for row in profile} == {(0, 0)}


def test_approx_hot_keys_are_within_tolerance(spark, folder, raw):
    normalizers = {
        "customer_id": str,
        "email": lambda email: email.strip(" ").lower(),
        "phone": lambda phone: "".join(c for c in phone if c in "0123456789+"),
    }
    exact_counts = Counter(
        (column, normalize(row[column]))
        for row in raw
        for column, normalize in normalizers.items()
        if row[column] is not None
    )
    estimates = {
        (column, value): count
        for column, value, count in collect_sorted(
            sketches.approx_hot_keys(spark, folder)
        )
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * len(raw)
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert (
            exact_counts[key] >= 0.0025 * len(raw) >= abs(estimate - exact_counts[key])
        )


def test_finds_all_frequent_values_at_threshold_among_rare_values(spark):
    row_id = col("id")
    value = when(row_id % 200 < 190, row_id % 200).otherwise(row_id + 200)
    frequent_df = sketches.find_frequent_values(
        spark.range(0, 1_000_000, 1, 20), {"value": value}
    )
    assert {int(row[1]) for row in collect_sorted(frequent_df)} == set(range(190))


def assert_balanced(bounds, keys):
    keys = sorted(keys)
    assert [index for index, _ in bounds] == list(range(1, 8))
    for index, bound in bounds:
        lower_rank = bisect_left(keys, bound)
        upper_rank = bisect_right(keys, bound)
        assert lower_rank < upper_rank
        assert lower_rank <= (index / 8 + 0.005) * len(keys) + 1
        assert upper_rank >= (index / 8 - 0.005) * len(keys) - 1


def test_split_bounds_are_balanced(spark, folder, raw):
    keys = [row["customer_id"] for row in raw if row["customer_id"] is not None]
    assert_balanced(collect_sorted(sketches.approx_split_bounds(spark, folder)), keys)


@pytest.mark.parametrize("size", [1, 3, 300_000])
def test_split_bounds_are_existing_keys_beyond_double_precision(spark, size):
    keys = range(2**62 + 1, 2**62 + 1 + 2 * size, 2)
    bounds_df = sketches.compute_quantile_bounds(
        spark.range(keys.start, keys.stop, keys.step, 16), "id", 8
    )
    assert_balanced(collect_sorted(bounds_df), keys)


def test_approx_silver_growth_is_within_tolerance_after_rerun(
    spark, store, folder, raw
):
    ids_by_month = defaultdict(list)
    for row in raw + records(read_input(spark, folder, "customer_feed")):
        if None not in (row["customer_id"], row["created_at"], row["phone"]):
            ids_by_month[row["created_at"].date().replace(day=1)].append(
                row["customer_id"]
            )
    for _ in range(2):
        growth = collect_sorted(
            sketches.approx_silver_growth(spark, folder, warehouse=store.storage.root)
        )
    assert [row[0] for row in growth] == sorted(ids_by_month)
    cumulative_ids = set()
    for month, row_count, active_estimate, silver_estimate in growth:
        cumulative_ids.update(ids_by_month[month])
        assert row_count == len(ids_by_month[month])
        assert_close(active_estimate, len(set(ids_by_month[month])))
        assert_close(silver_estimate, len(cumulative_ids))
