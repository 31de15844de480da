"""Tests for synthetic data: exact where deterministic, within five standard deviations otherwise."""

import re
from collections import Counter
from datetime import timedelta
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, substring, when

from cupel.errors import LoadCheckError
from cupel.operators.cleansing import cleanse
from cupel.plans.customers import RAW_TABLE, SILVER_CUSTOMER, SILVER_TABLE
from cupel.plans.synthetic import columns, generate
from cupel.plans.synthetic.customers import (
    CITIES,
    COUNTRIES,
    NULL_RATES,
    generate_raw_customers,
)
from cupel.plans.synthetic.inject import SILVER_NULL_RATES, inject_nulls, with_nulls
from cupel.plans.synthetic.lookalike import generate_lookalike_table
from cupel.schemas import BUSINESS_COLUMNS
from cupel.sources.files import read_input
from tests.support import (
    SimulatedCrash,
    assert_binomial,
    assert_same_rows,
    at,
    data_dir,
    records,
    stop_at_publish,
)

AS_OF = at("2026-01-01")


def number(row):
    return int(row["address"].removeprefix("Address "))


def assert_independent_nulls(rows, null_rates):
    for size in (1, 2):
        for names in combinations(null_rates, size):
            probability = null_rates[names[0]] * (
                null_rates[names[1]] if size == 2 else 1
            )
            assert_binomial(
                sum(all(row[name] is None for name in names) for row in rows),
                len(rows),
                probability,
            )


@pytest.fixture(scope="module")
def generated(spark):
    return sorted(
        records(generate.generate_raw_customer(spark, data_dir("sf0.1"))), key=number
    )


def test_generated_values_are_derived_from_row_number(generated):
    dirty_count = 60_000 - 60_000 // 320
    assert [number(row) for row in generated] == list(range(1, 60_001))
    for n, row in enumerate(generated, start=1):
        pii_values = [
            f"First{n}",
            f"Last{n}",
            f"user{n}@example.com",
            f"+1-555-{n % 10_000:04d}",
        ]
        for name, value in zip(NULL_RATES, pii_values):
            assert row[name] == value or (row[name] is None and n <= dirty_count)
        assert row["customer_id"] == (n - 1 if n % 7 == 0 and n <= dirty_count else n)
        assert re.fullmatch("[0-9a-f]{96}", row["padding"])
    assert len({row["padding"] for row in generated}) == len(generated)
    clean_values = {
        (row["city"], row["country"], row["created_at"])
        for row in generated[dirty_count:]
    }
    assert clean_values == {("London", "UK", AS_OF)}


def test_dirty_rows_are_sampled_uniformly_and_independently(generated):
    dirty_rows = generated[: 60_000 - 60_000 // 320]
    assert_independent_nulls(dirty_rows, NULL_RATES)
    location_counts = Counter((row["city"], row["country"]) for row in dirty_rows)
    assert set(location_counts) == {
        (city, country) for city in CITIES for country in COUNTRIES
    }
    age_counts = Counter(
        (AS_OF - row["created_at"]) // timedelta(days=365) for row in dirty_rows
    )
    assert set(age_counts) == set(range(10))
    for counts in (location_counts, age_counts):
        for count in counts.values():
            assert_binomial(count, len(dirty_rows), 1 / len(counts))


def test_generation_is_deterministic_for_a_given_seed(spark):
    chunked_df = generate_raw_customers(spark, 700, seed=1).union(
        generate_raw_customers(spark, 300, first=701, seed=1)
    )
    assert_same_rows(chunked_df, generate_raw_customers(spark, 1000, seed=1))
    assert chunked_df.intersect(generate_raw_customers(spark, 1000, seed=2)).isEmpty()


def test_column_generators_match_full_table(spark):
    input_dir = data_dir("sf0.001")
    full_df = generate_raw_customers(
        spark, read_input(spark, input_dir, "raw_customer").count()
    )
    for job in (columns.random_places, columns.random_times, columns.random_padding):
        columns_df = job(spark, input_dir).drop("row_id")
        assert_same_rows(columns_df, full_df.select(*columns_df.columns))
    assert (
        cleanse(columns.clean_customers(spark, input_dir), SILVER_CUSTOMER).count()
        == full_df.count()
    )


@pytest.mark.parametrize("target", [0, 1, 146_400, 3_000_000, 40_000_000])
def test_fill_to_size_reaches_target_within_tolerance(store, target):
    (report,) = records(generate.fill_to_size(store, target))
    table = store.table(RAW_TABLE)
    files = Path(table.data.root.removeprefix("file:")).glob("*/part-*.parquet")
    assert report["table_bytes"] == sum(path.stat().st_size for path in files)
    assert abs(report["table_bytes"] - target) <= max(0.02 * target, 32 * 1024)
    assert report["total_relation_bytes"] > report["table_bytes"]

    row_count = report["total_rows"]
    row_id = substring("address", 9, 20).cast("bigint")
    is_clean = col("created_at") == lit("2026-01-01").cast("timestamp_ntz")
    distinct_count, max_id, clean_count, first_clean_id = (
        table.read()
        .agg(
            count_distinct(row_id),
            F.max(row_id),
            count_if(is_clean),
            F.min(when(is_clean, row_id)),
        )
        .first()
    )
    assert distinct_count == (max_id or 0) == row_count
    assert clean_count <= row_count / 320
    assert first_clean_id in (None, row_count - clean_count + 1)


def test_failed_size_check_preserves_existing_table(store, monkeypatch):
    generate.generate_rows(store, 10)
    monkeypatch.setattr(generate, "SIZE_TOLERANCE_BYTES", 0)
    with pytest.raises(LoadCheckError):
        generate.fill_to_size(store, 100, tolerance=0)
    assert store.table(RAW_TABLE).read().count() == 10


def test_generate_and_cleanse_retains_about_78_percent_of_rows(store):
    row_count = 70_000
    (counts,) = records(generate.generate_and_cleanse(store, row_count))
    assert (counts["raw_rows"], counts["distinct_keys"]) == (row_count, 60_000)
    assert_binomial(counts["null_phones"], row_count, 0.1)
    assert_binomial(60_000 - counts["silver_rows"], 60_000, (5 * 0.1 + 0.01) / 6)


def test_silver_is_not_written_if_generation_fails(store, monkeypatch):
    stop_at_publish(monkeypatch)
    with pytest.raises(SimulatedCrash):
        generate.generate_and_cleanse(store, 10)
    assert not store.table(SILVER_TABLE).exists()


@pytest.mark.parametrize("tables", ["given", "odd"])
def test_null_injection_is_deterministic_by_key_and_preserves_other_values(
    spark, odd_dir, tables
):
    input_dir = data_dir("sf0.1") if tables == "given" else odd_dir
    silver_df = read_input(spark, input_dir, "prior_silver")
    injected_df = inject_nulls(spark, input_dir)
    rows = records(injected_df)
    originals = {row["customer_id"]: row for row in records(silver_df)}
    assert len(rows) == len(originals)
    assert_independent_nulls(rows, SILVER_NULL_RATES)
    for row in rows:
        changed_columns = {
            name
            for name, value in row.items()
            if value != originals[row["customer_id"]][name]
        }
        assert changed_columns <= SILVER_NULL_RATES.keys() and all(
            row[name] is None for name in changed_columns
        )
    subset_filter = col("city") < "M"
    assert_same_rows(
        with_nulls(
            silver_df.filter(subset_filter).repartition(3),
            "customer_id",
            SILVER_NULL_RATES,
        ),
        injected_df.filter(subset_filter),
    )


def test_lookalike_preserves_null_patterns_locations_and_years_without_pii(
    spark, settings, odd_dir, store
):
    def get_profile_key(row):
        null_mask = tuple(row[name] is None for name in BUSINESS_COLUMNS)
        return (
            null_mask,
            row["city"],
            row["country"],
            row["created_at"] and row["created_at"].year,
        )

    lookalike_df = generate_lookalike_table(
        spark, odd_dir, warehouse=store.storage.root
    )
    rows = records(lookalike_df)
    source_rows = records(read_input(spark, odd_dir, "raw_customer"))
    assert Counter(map(get_profile_key, rows)) == Counter(
        map(get_profile_key, source_rows)
    )
    assert sorted(row["row_id"] for row in rows) == list(range(1, len(source_rows) + 1))
    for row in rows:
        n = row["row_id"]
        assert row["customer_id"] in (n, None) and row["email"] in (
            f"user{n}@example.com",
            None,
        )
    profile_df = store.table("test.customer_profile").read()
    assert [name for name, dtype in profile_df.dtypes if dtype == "string"] == [
        "city",
        "country",
    ]

    settings({"spark.sql.shuffle.partitions": "3"})
    assert_same_rows(generate_lookalike_table(spark, odd_dir), lookalike_df)
