"""Tests for data masking and sampling. All secrets are dummy values."""

import hashlib
import re

import pytest
from pyspark.sql.functions import col, floor

from cupel.errors import SettingError
from cupel.plans.privacy import copies
from cupel.sources.files import read_input
from tests.support import (
    assert_binomial,
    assert_same_rows,
    data_dir,
    records,
    collect_sorted,
)

VALUE_PATTERNS = {
    "email": r"user[0-9]+@example\.com",
    "phone": r"\+1555[0-9]+",
    "address": "Address [0-9]+",
    "full_name": r"First([0-9]+) Last\1",
}


def test_masking_maps_values_one_to_one(spark, monkeypatch, odd_dir):
    monkeypatch.setenv(copies.SECRET_VARIABLE, "made-up secret")
    originals_by_id = {
        row["customer_id"]: row
        for row in records(read_input(spark, odd_dir, "prior_silver"))
    }
    masked_rows = records(copies.masked_test_copy(spark, odd_dir))
    assert len(masked_rows) == len(originals_by_id)
    for column in masked_rows[0]:
        pairs = {
            (originals_by_id[row["customer_id"]][column], row[column])
            for row in masked_rows
        }
        assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
        for original, masked in pairs:
            if column in VALUE_PATTERNS and original not in (
                "",
                "Unknown",
                "Unknown Unknown",
            ):
                assert re.fullmatch(VALUE_PATTERNS[column], masked)
            else:
                assert masked == original


def test_tokens_depend_on_secret_without_leaking_it_in_query_plans(spark, odd_dir):
    silver_df = read_input(spark, odd_dir, "prior_silver").filter(
        col("email").contains("@")
    )
    masked_df, other_masked_df = (
        copies.mask_customers(silver_df, secret)
        for secret in ("made-up one", "made-up two")
    )
    assert_same_rows(
        copies.mask_customers(silver_df.repartition(3), "made-up one"), masked_df
    )
    assert (
        masked_df.select("email").intersect(other_masked_df.select("email")).isEmpty()
    )
    plans = masked_df._jdf.queryExecution().toString()
    assert "made-up one" not in plans
    assert hashlib.sha256(b"made-up one").hexdigest() not in plans


def test_masking_fails_without_secret(spark, monkeypatch, odd_dir):
    monkeypatch.delenv(copies.SECRET_VARIABLE, raising=False)
    with pytest.raises(SettingError):
        copies.masked_test_copy(spark, odd_dir)


@pytest.mark.parametrize("tables", ["given", "odd"])
def test_sample_includes_all_rows_for_sampled_customers_in_both_tables(
    spark, store, odd_dir, tables
):
    input_dir = data_dir("sf0.01") if tables == "given" else odd_dir
    sample_df = copies.sample_whole_customers(
        spark, input_dir, warehouse=store.storage.root
    )
    customer_ids = set()
    for table_name, count_column in (
        ("raw_customer", "raw_rows"),
        ("customer_feed", "feed_rows"),
    ):
        source_df = read_input(spark, input_dir, table_name)
        expected_df = source_df.join(sample_df, "customer_id", "left_semi").select(
            *source_df.columns
        )
        assert_same_rows(store.table(f"test.sampled_{table_name}").read(), expected_df)
        counts_df = sample_df.filter(col(count_column) > 0).select(
            "customer_id", count_column
        )
        assert collect_sorted(counts_df) == collect_sorted(
            expected_df.groupBy("customer_id").count()
        )
        customer_ids |= {
            key for (key,) in collect_sorted(source_df.select("customer_id").dropna())
        }
    assert_binomial(sample_df.count(), len(customer_ids), 0.1)


def test_sampling_is_uniform_over_ids_and_independent_across_seeds(spark):
    ids_df = spark.range(200_000)
    sample_df, other_sample_df = (
        copies.sample_by_key(ids_df, "id", 0.1, seed) for seed in (1, 2)
    )
    for bucket in (col("id") % 10, floor(col("id") / 20_000)):
        for _, count in collect_sorted(sample_df.groupBy(bucket).count()):
            assert_binomial(count, 20_000, 0.1)
    assert_binomial(sample_df.intersect(other_sample_df).count(), 200_000, 0.01)
