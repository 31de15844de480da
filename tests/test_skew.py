"""Tests comparing skew-aware windows and joins with Spark's native equivalents."""

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, last, lead, lit, spark_partition_id

from cupel.operators import slices as slicing
from cupel.operators.latest import keep_first
from cupel.operators.skew import HotKeys, broadcast_or_skew_join
from cupel.operators.slices import (
    SLICE,
    Slices,
    next_value,
    group_sum,
    nulls_last,
    add_row_numbers,
    previous_non_null,
    running_sum,
    explode_range,
)
from cupel.plans.versions.history import validity_periods
from cupel.plans.versions.raw_rows import number_versions
from cupel.sources.files import read_input
from tests.support import (
    assert_same_rows,
    data_dir,
    make_df,
    physical_plan,
    collect_sorted,
)

ROW_COUNT = 3000


@pytest.fixture(scope="module")
def rows(spark):
    """Return rows with two hot keys (one null), edge-case sort strings and mostly null values."""
    rng = random.Random(5)
    texts = [
        None,
        "",
        '"',
        "\\",
        "a",
        "\N{GRINNING FACE}",
        "\N{HALFWIDTH WHITE CIRCLE}",
    ]
    data = [
        (
            rng.choice([7, None, rng.randrange(400)]),
            rng.choice(texts),
            n,
            rng.choice([n, *[None] * 60]),
        )
        for n in rng.sample(range(-(2**62), 2**62, 2**40 + 1), ROW_COUNT)
    ]
    schema = "key bigint, text string, id bigint, value bigint"
    return make_df(spark, data, schema).repartition(5, "id")


@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "whole table"])
@pytest.mark.parametrize("slice_rows", [7, 300, 10**6])
def test_sliced_window_functions_match_native_window(rows, keys, slice_rows):
    order_by = [*nulls_last(col("text")), col("id")]
    weight = col("id") % 10
    value = col("value")
    row_id = col("id")
    sliced_df = Slices.fit(rows, keys, order_by, slice_rows).measure(
        rows,
        so_far=running_sum(weight),
        in_all=group_sum(weight),
        before=previous_non_null(value),
        after=next_value(row_id),
    )
    window = Window.partitionBy(*keys).orderBy(*order_by)
    expected_df = rows.withColumns(
        {
            "so_far": F.sum(weight).over(window),
            "in_all": F.sum(weight).over(Window.partitionBy(*keys)),
            "before": last(value, True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "after": lead(row_id).over(window),
        }
    )
    assert_same_rows(sliced_df.drop(SLICE), expected_df)


def test_slice_size_is_bounded_for_hot_keys(rows):
    sliced_df = Slices.fit(rows, ["key"], ["id"], 100).measure(
        rows, place=running_sum(lit(1))
    )
    assert sliced_df.groupBy("key", SLICE).count().agg(F.max("count")).first()[0] < 250


def test_slice_bounds_fitted_on_another_table_give_same_result(rows):
    unrelated_df = rows.withColumn("id", col("id") % 1000).filter(col("key") == 7)
    results = [
        Slices.fit(df, ["key"], ["id"], 50)
        .measure(rows, n=running_sum(lit(1)))
        .drop(SLICE)
        for df in (rows, unrelated_df)
    ]
    assert_same_rows(*results)


@pytest.mark.parametrize("slice_rows", [20, 10**6])
def test_duplicate_rows_get_consecutive_row_numbers(rows, slice_rows):
    duplicates_df = rows.select("key", "text")
    row_number = (
        F.row_number().over(Window.partitionBy("key").orderBy("text")).cast("bigint")
    )
    assert_same_rows(
        add_row_numbers(duplicates_df, ["key"], ["text"], "n", slice_rows),
        duplicates_df.withColumn("n", row_number),
    )


@pytest.mark.parametrize("slice_rows", [20, 10**6])
def test_deduplicates_tied_rows(rows, slice_rows):
    slices = Slices.fit(rows, ["key"], ["text"], slice_rows)
    tiebreakers = [desc("id")]
    expected_df = keep_first(rows, ["key", "text"], tiebreakers)
    assert_same_rows(
        slices.without_ties(rows.union(rows), tiebreakers).drop(SLICE), expected_df
    )


def test_large_range_is_fully_exploded_across_partitions(spark):
    ranges_df = make_df(
        spark, [(5, 4), (0, 0), (3, 20_000_002)], "low bigint, high bigint"
    )
    exploded_df = explode_range(
        ranges_df, col("low"), col("high"), "n", rows=20_000_001
    )
    summary_df = exploded_df.groupBy("low").agg(count("*"), F.sum("n"))
    assert collect_sorted(summary_df) == [
        (0, 1, 0),
        (3, 20_000_000, sum(range(3, 20_000_003))),
    ]
    partition_counts_df = exploded_df.groupBy(spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 5_000_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_joins_match_native_join(spark, settings, rows, how):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookup_df = make_df(
        spark,
        [(key, f"#{key}") for key in [None, *range(1, 400, 2)]],
        "key int, label string",
    )
    hot_keys = HotKeys.find(rows, ["key"])
    assert len(hot_keys.fingerprints) == 2
    expected_df = rows.join(lookup_df, "key", how)
    assert_same_rows(hot_keys.join(rows, lookup_df, how), expected_df)
    assert_same_rows(broadcast_or_skew_join(rows, lookup_df, ["key"], how), expected_df)
    assert_same_rows(
        broadcast_or_skew_join(rows, lookup_df, ["key"], how, max_bytes=100),
        expected_df,
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, settings, rows):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookup_df = make_df(spark, [(1, "x" * 500)], "key bigint, label string")
    assert "SortMergeJoin" not in physical_plan(
        broadcast_or_skew_join(rows, lookup_df, ["key"], max_bytes=1000)
    )
    assert "SortMergeJoin" in physical_plan(
        broadcast_or_skew_join(rows, lookup_df, ["key"], max_bytes=100)
    )


@pytest.mark.parametrize("compute", [number_versions, validity_periods])
def test_versioning_uses_two_wide_scans_and_keeps_emails_out_of_plan(
    spark, monkeypatch, compute
):
    materialized = []
    materialize = slicing.materialize
    monkeypatch.setattr(
        slicing, "materialize", lambda df: materialized.append(df) or materialize(df)
    )
    result_df = compute(read_input(spark, data_dir("sf0.01"), "raw_customer"))
    (hot_rows_df,) = materialized
    assert re.search(
        r"PushedFilters: \[.*(In|EqualTo)\(customer_id", physical_plan(hot_rows_df)
    )
    result_df.write.format("noop").mode("overwrite").save()
    assert physical_plan(result_df).count("raw_customer.parquet") == 1
    assert not re.search(
        r"\w@\w+\.\w",
        result_df._jdf.queryExecution().toString().replace("org.apache", ""),
    )
