"""Audit the rows that cleansing drops or selects by tie-break."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from cupel.functions.text import join_matching_names
from cupel.operators.cleansing import apply_row_rules
from cupel.operators.frames import share
from cupel.operators.latest import keep_latest
from cupel.operators.skew import skew_aware_join
from cupel.plans.customers import REQUIRED_COLUMNS, WIDE_KEY_SILVER, is_eligible
from cupel.schemas import BUSINESS_COLUMNS, CONTACT_COLUMNS, RAW_COLUMNS
from cupel.sources.files import read_input
from cupel.sources.warehouse import Warehouse


def row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and silver row counts, broken down by the rule that drops each row."""
    return reconcile_row_counts(
        read_input(spark, data_dir, "raw_customer", REQUIRED_COLUMNS)
    )


def reconcile_row_counts(raw_df: DataFrame) -> DataFrame:
    """Return one row of counts. A rejected row counts once, under its first null column."""
    has_key = col("customer_id").isNotNull()
    has_timestamp = col("created_at").isNotNull()
    counts_df = raw_df.agg(
        count("*").alias("raw_rows"),
        count_if(~has_key).alias("null_key"),
        count_if(has_key & ~has_timestamp).alias("null_created_at"),
        count_if(has_key & has_timestamp & col("phone").isNull()).alias("null_phone"),
        count_if(is_eligible()).alias("eligible_rows"),
        count_distinct(when(is_eligible(), col("customer_id"))).alias("silver_rows"),
    )
    return counts_df.select(
        *counts_df.columns[:-1],
        (col("eligible_rows") - col("silver_rows")).alias("superseded_rows"),
        "silver_rows",
        share("silver_rows", "raw_rows").alias("kept_share"),
    )


def quarantine_rejected_rows(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Quarantine the raw rows that fail the null rule, and store the accepted rows separately.

    Returns the quarantine table, in which `missing` lists the required columns that are null.
    """
    store = Warehouse(spark, warehouse)
    accepted_df, rejected_df = split_rejected(
        read_input(spark, data_dir, "raw_customer", RAW_COLUMNS)
    )
    quarantine_table = store.table("quarantine.rejected_customer")
    with quarantine_table.writing(), store.table(
        "raw.accepted_customer"
    ).writing() as accepted_table:
        staged_rejected = quarantine_table.stage(rejected_df)
        staged_accepted = accepted_table.stage(accepted_df)
        quarantine_table.publish(staged_rejected)
        accepted_table.publish(staged_accepted)
    return quarantine_table.read()


def split_rejected(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows by the null rule into (accepted, rejected), adding `missing` to the rejected."""
    missing_columns = join_matching_names(
        {name: col(name).isNull() for name in REQUIRED_COLUMNS}
    )
    return raw_df.filter(is_eligible()), raw_df.filter(~is_eligible()).withColumn(
        "missing", missing_columns
    )


def null_rule_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers that are missing or stale in silver because of the null rule."""
    return find_null_rule_losses(
        read_input(spark, data_dir, "raw_customer", REQUIRED_COLUMNS)
    )


def find_null_rule_losses(raw_df: DataFrame) -> DataFrame:
    """Flag customers as `lost` (no eligible row) or `outdated` (a newer row was dropped)."""
    customers_df = (
        raw_df.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("created_at").alias("newest_at"),
            F.max(when(is_eligible(), col("created_at"))).alias("kept_at"),
            count("*").alias("raw_rows"),
            count_if(~is_eligible()).alias("dropped_rows"),
        )
    )
    kept_at = col("kept_at")
    outcome = when(kept_at.isNull(), "lost").when(
        col("newest_at") > kept_at, "outdated"
    )
    return customers_df.select(
        "customer_id", outcome.alias("outcome"), *customers_df.columns[1:]
    ).filter(col("outcome").isNotNull())


def tied_newest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose latest rows conflict, so that the tie-break decides their silver row."""
    return find_latest_version_ties(
        read_input(spark, data_dir, "raw_customer", BUSINESS_COLUMNS)
    )


def find_latest_version_ties(raw_df: DataFrame) -> DataFrame:
    """Detect ties on key and timestamp first, so only the few tied rows are cleaned and compared."""
    version_keys = ["customer_id", "created_at"]
    eligible_df = raw_df.filter(is_eligible())
    latest_df = keep_latest(
        eligible_df.groupBy(*version_keys).count(), ["customer_id"], "created_at"
    )
    tied_keys_df = latest_df.filter(col("count") > 1).select(*version_keys)
    tied_rows_df = apply_row_rules(
        skew_aware_join(eligible_df, tied_keys_df, version_keys, "left_semi"),
        WIDE_KEY_SILVER,
    )
    differing_columns = join_matching_names(
        {name: F.min(name) != F.max(name) for name in CONTACT_COLUMNS}
    )
    return (
        tied_rows_df.groupBy(*version_keys, *CONTACT_COLUMNS)
        .count()
        .groupBy(*version_keys)
        .agg(
            F.sum("count").alias("tied_rows"),
            count("*").alias("variants"),
            differing_columns.alias("differing"),
        )
        .filter(col("variants") > 1)
    )
