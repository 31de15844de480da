"""Merge new rows into an existing silver table, and preview the changes of a full refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cupel.functions.text import join_matching_names
from cupel.operators.cleansing import cleanse, convert_types
from cupel.plans.customers import (
    SILVER_COLUMNS,
    SILVER_TABLE,
    SILVER_VALUE_COLUMNS,
    WIDE_KEY_SILVER,
)
from cupel.sources.files import read_input
from cupel.sources.table import Table
from cupel.sources.warehouse import Warehouse


def silver_incremental_merge(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Merge the feed into the silver table without rebuilding it.

    If the silver table does not exist, it is initialized from `prior_silver`. Returns the merged
    table, with `action` indicating whether this merge `inserted`, `updated` or `kept` the row.
    """
    target = Warehouse(spark, warehouse).table(SILVER_TABLE)
    with target.writing():
        if not target.exists():
            target.replace(read_input(spark, data_dir, "prior_silver", SILVER_COLUMNS))
        return merge_into_silver(target, read_input(spark, data_dir, "customer_feed"))


def merge_into_silver(target: Table, incoming_df: DataFrame) -> DataFrame:
    """Upsert each customer's latest incoming record if it is strictly newer than the stored row.

    Reads only the target's keys and timestamps, and writes only the changed rows in one atomic
    commit. The merge is idempotent: replaying the same rows changes nothing.
    """
    with target.writing():
        before_df = target.read()
        stored_df = before_df.select(
            "customer_id", col("created_at").alias("stored_at")
        )
        is_new = col("stored_at").isNull()
        is_newer = col("created_at") > col("stored_at")
        key_type = {"customer_id": dict(before_df.dtypes)["customer_id"]}
        latest_df = convert_types(cleanse(incoming_df, WIDE_KEY_SILVER), key_type)
        changes_df = latest_df.join(stored_df, "customer_id", "left").filter(
            is_new | is_newer
        )
        after_df = target.read(target.upsert(changes_df, ["customer_id"]))
    action = when(is_new, "inserted").when(is_newer, "updated").otherwise("kept")
    return after_df.join(stored_df, "customer_id", "left").select(
        *after_df.columns, action.alias("action")
    )


def silver_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which customers a full refresh would add to, remove from or change in silver."""
    refreshed_df = cleanse(read_input(spark, data_dir, "raw_customer"), WIDE_KEY_SILVER)
    return compare_silver(
        read_input(spark, data_dir, "prior_silver", SILVER_COLUMNS), refreshed_df
    )


def compare_silver(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per added, removed or changed customer, ignoring timestamp-only changes."""
    old_at = col("old.created_at")
    new_at = col("new.created_at")
    changed_columns = join_matching_names(
        {
            name: col(f"old.{name}") != col(f"new.{name}")
            for name in SILVER_VALUE_COLUMNS
        }
    )
    change_type = (
        when(old_at.isNull(), "added")
        .when(new_at.isNull(), "removed")
        .when(changed_columns != "", "changed")
    )
    return (
        old_df.alias("old")
        .join(new_df.alias("new"), "customer_id", "full")
        .select(
            "customer_id",
            change_type.alias("change"),
            when(change_type == "changed", changed_columns).alias("changed_columns"),
            old_at.alias("old_at"),
            new_at.alias("new_at"),
        )
        .filter(col("change").isNotNull())
    )
