"""Customer ID distribution profiles: duplicates, gaps and skew across parallel reads."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, size, when

from cupel.operators.frames import literal_frame, share
from cupel.operators.slices import Slices, previous_non_null
from cupel.plans.silver.refresh import DEFAULT_SPLIT
from cupel.sources.files import read_input


def versions_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of rows per customer to quantify duplicates and key skew."""
    return rows_per_key_histogram(
        read_input(spark, data_dir, "raw_customer"), "customer_id"
    )


def rows_per_key_histogram(df: DataFrame, key: str) -> DataFrame:
    """Return a histogram of the number of rows per non-null key."""
    keys_df = df.select(key).filter(col(key).isNotNull())
    versions = col("versions")
    customers = col("customers")
    return (
        keys_df.groupBy(key)
        .agg(count("*").alias("versions"))
        .groupBy(versions)
        .agg(count("*").alias("customers"), F.min(key).alias("smallest_key"))
        .withColumn("surplus_rows", customers * (versions - 1))
        .withColumn(
            "row_share", share(customers * versions, keys_df.agg(count("*")).scalar())
        )
    )


def key_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customer ID ranges missing from the raw table, between 1 and the maximum ID."""
    return find_missing_key_ranges(
        read_input(spark, data_dir, "raw_customer"), "customer_id"
    )


def find_missing_key_ranges(df: DataFrame, key: str) -> DataFrame:
    """Return one row per contiguous range of missing positive keys, with inclusive bounds."""
    positive_keys_df = df.select(col(key).cast("bigint").alias("key")).filter(
        col("key") > 0
    )
    lagged_df = Slices.fit(positive_keys_df, [], ["key"]).measure(
        positive_keys_df.distinct(), before=previous_non_null(col("key"))
    )
    start = coalesce("before", lit(0)) + 1
    end = col("key") - 1
    return lagged_df.filter(start <= end).select(
        start.alias("gap_start"),
        end.alias("gap_end"),
        (end - start + 1).alias("missing_keys"),
    )


def read_range_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the skew across parallel reads of the raw table under the default key bounds."""
    raw_df = read_input(spark, data_dir, "raw_customer")
    return measure_range_balance(
        raw_df, DEFAULT_SPLIT.column, DEFAULT_SPLIT.cut_points()
    )


def measure_range_balance(
    df: DataFrame, key: str, cut_points: Sequence[int]
) -> DataFrame:
    """Count rows per key range defined by ascending `cut_points`, including empty ranges.

    Null keys are assigned to the first range. `top_key_rows` is the row count of the range's most
    frequent key, which no choice of cut points can split.
    """
    bounds = enumerate(pairwise([None, *cut_points, None]), start=1)
    ranges_df = literal_frame(
        df.sparkSession,
        [(range_no, lower, upper) for range_no, (lower, upper) in bounds],
        "range_no int, lower_bound bigint, upper_bound bigint",
    )
    cut_array = lit(list(cut_points)).cast("array<bigint>")
    range_index = size(F.filter(cut_array, lambda cut: cut <= col(key)))
    range_counts_df = (
        df.groupBy(key)
        .count()
        .groupBy((range_index + 1).alias("range_no"))
        .agg(
            F.sum("count").alias("row_count"),
            F.max(when(col(key).isNotNull(), col("count"))).alias("top_key_rows"),
        )
    )
    return (
        ranges_df.join(range_counts_df, "range_no", "left")
        .fillna(0, ["row_count", "top_key_rows"])
        .withColumn("share", share("row_count", df.agg(count("*")).scalar()))
        .select(*ranges_df.columns, "row_count", "share", "top_key_rows")
    )
