"""Tests that key lookups on a sorted table find all matches, skip stale rows and scan few rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cupel.sources.table import SORTED_PAGE_ROWS
from cupel.streaming.state import MAX_RANGES, lookup_by_keys
from tests.support import make_df, collect_sorted

INTERVAL_SCHEMA = "id bigint, since bigint, until bigint"
HOT_KEY = 100


@pytest.fixture
def table(store):
    interval_table = store.table("stream.stretches")
    interval_table.sorted_by = ["id", "since"]
    return interval_table


def make_interval_history(spark, row_count):
    """Return unordered ten-second intervals, a third of which belong to the hot key."""
    row_id = col("id")
    return (
        spark.range(row_count)
        .orderBy(F.hash(row_id))
        .select(
            when(row_id % 3 == 0, HOT_KEY).otherwise(row_id).alias("id"),
            (row_id * 10).alias("since"),
            (row_id * 10 + 9).alias("until"),
        )
    )


def count_scanned_rows(df):
    """Execute `df` and count the rows its Parquet scans output. AQE must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    metrics = (
        s.metrics().apply("numOutputRows") for s in scans if "parquet" in s.nodeName()
    )
    return sum(metric.value() for metric in metrics)


@pytest.mark.parametrize("rows", [30_000, 300_000])
def test_small_lookup_scans_few_pages_regardless_of_table_size(
    spark, settings, table, rows
):
    table.replace(make_interval_history(spark, rows))
    table.upsert(
        make_interval_history(spark, rows).filter("since % 70 = 0"), table.sorted_by
    )
    assert table.version().changes
    settings({"spark.sql.adaptive.enabled": "false"})
    key_ranges = [(HOT_KEY, 150_005, 150_005), (2000, 0, 10**9), (29_000, 0, 10**9)]
    result_df = lookup_by_keys(table, make_df(spark, key_ranges, INTERVAL_SCHEMA))
    assert 0 < count_scanned_rows(result_df) <= 12 * SORTED_PAGE_ROWS
    assert collect_sorted(result_df.drop("until")) == [
        (HOT_KEY, 150_000),
        (2000, 20_000),
        (29_000, 290_000),
    ]


def test_pending_upserts_cause_bounded_read_amplification(spark, settings, table):
    def make_intervals(step):
        ids_df = spark.range(0, 120_000, step)
        return ids_df.selectExpr("id", "id AS since", f"id + {step} AS until")

    keys_df = make_df(spark, [(key,) for key in range(7, 120_000, 20_000)], "id bigint")
    table.replace(make_intervals(1))
    before_df = lookup_by_keys(table, keys_df)
    for step in (16, 50, 200):
        table.upsert(make_intervals(step), table.sorted_by)
    assert len(table.version().changes) == 3
    settings({"spark.sql.adaptive.enabled": "false"})
    after_df = lookup_by_keys(table, keys_df)
    assert 0 < count_scanned_rows(after_df) <= 2 * count_scanned_rows(before_df)
    assert collect_sorted(after_df) == collect_sorted(before_df)


def test_lookup_finds_all_rows_when_key_count_exceeds_max_ranges(spark, table):
    table.replace(make_interval_history(spark, 9000))
    keys_df = spark.range(0, 9000, 9000 // (5 * MAX_RANGES))
    assert collect_sorted(lookup_by_keys(table, keys_df)) == collect_sorted(
        table.read().join(keys_df, "id", "left_semi")
    )
    assert lookup_by_keys(table, keys_df.limit(0)).isEmpty()


def test_lookup_excludes_stale_and_deleted_rows(spark, table):
    table.replace(make_interval_history(spark, 9000))
    deletes_df = make_df(spark, [(2, 20, 29)], INTERVAL_SCHEMA)
    table.upsert(
        make_df(spark, [(1, 10, 12), (1, 13, 19)], INTERVAL_SCHEMA),
        table.sorted_by,
        delete=deletes_df,
    )
    matches = set(
        collect_sorted(
            lookup_by_keys(
                table, make_df(spark, [(1, 15, 15), (2, 25, 25)], INTERVAL_SCHEMA)
            )
        )
    )
    assert {(1, 13, 19)} <= matches <= {(1, 10, 12), (1, 13, 19)}


def test_small_upserts_are_compacted(spark, table):
    table.replace(make_interval_history(spark, 30_000))
    for i in range(8):
        version = table.upsert(
            make_df(spark, [(-1, i % 5, i)], INTERVAL_SCHEMA), table.sorted_by
        )
        assert 1 <= len(version.changes) <= 4
    result_df = lookup_by_keys(table, make_df(spark, [(-1,)], "id bigint"))
    assert collect_sorted(result_df.select("until")) == [(3,), (4,), (5,), (6,), (7,)]
