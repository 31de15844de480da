"""Customer history: SCD Type 2 validity periods, snapshots and point-in-time lookups."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    struct,
    year,
)

from cupel.errors import SettingError
from cupel.functions.times import timestamp
from cupel.operators.cleansing import apply_row_rules, merge_columns
from cupel.operators.latest import keep_latest
from cupel.operators.slices import (
    SLICE,
    Slices,
    next_value,
    apply_with_skew_split,
    previous_non_null,
    running_sum,
)
from cupel.plans.customers import (
    REQUIRED_COLUMNS,
    SILVER_COLUMNS,
    SILVER_VALUE_COLUMNS,
    WIDE_KEY_SILVER,
    clean_contact_column,
    is_eligible,
)
from cupel.sources.files import read_input
from cupel.sources.warehouse import Warehouse


def customer_history(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the SCD Type 2 history table with one row per customer and validity period."""
    table = Warehouse(spark, warehouse).table("silver.customer_history")
    return table.read(
        table.replace(validity_periods(read_input(spark, data_dir, "raw_customer")))
    )


def validity_periods(raw: DataFrame) -> DataFrame:
    """Build [`valid_from`, `valid_to`) periods; each customer's last period is open-ended.

    Consecutive identical versions share a period. Reverting to earlier values starts a new one.
    """
    cleaned_df = apply_row_rules(raw, WIDE_KEY_SILVER)
    return apply_with_skew_split(
        cleaned_df, ["customer_id"], ["created_at"], _build_validity_periods
    )


def _build_validity_periods(rows: DataFrame, slices: Slices) -> DataFrame:
    spec = WIDE_KEY_SILVER
    versions_df = merge_columns(
        slices.without_ties(rows, spec.tie_order()), spec.merges
    ).select(
        "customer_id", "created_at", SLICE, struct(*SILVER_VALUE_COLUMNS).alias("state")
    )
    lagged_df = slices.measure(versions_df, before=previous_non_null(col("state")))
    changes_df = lagged_df.filter(~col("before").eqNullSafe(col("state")))
    periods_df = slices.measure(
        changes_df,
        version_no=running_sum(lit(1)),
        valid_to=next_value(col("created_at")),
    )
    return periods_df.select(
        "customer_id",
        "version_no",
        col("created_at").alias("valid_from"),
        "valid_to",
        "state.*",
    )


def year_end_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    first_year: int = 2021,
    last_year: int = 2025,
) -> DataFrame:
    """Rebuild silver as of the end of each year and write the snapshots partitioned by year."""
    table = Warehouse(spark, warehouse).table("silver.year_end_customer")
    snapshots_df = build_yearly_snapshots(
        read_input(spark, data_dir, "raw_customer"), first_year, last_year
    )
    return table.read(table.replace(snapshots_df, "snapshot_year"))


def build_yearly_snapshots(
    raw: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Build all year-end snapshots in a single pass over the raw table.

    The latest row per customer and year is selected once, then forward-filled until the customer's
    next row. That second window processes at most one row per customer and year.
    """
    if not 1 <= first_year <= last_year < 9999:
        raise SettingError("the snapshot years must rise and lie between 1 and 9998")
    spec, start_year = WIDE_KEY_SILVER, col("since")
    cleaned_df = (
        apply_row_rules(raw, spec)
        .filter(col("created_at") < timestamp(f"{last_year + 1:04d}-01-01"))
        .withColumn("since", greatest(year("created_at"), lit(first_year)))
    )
    yearly_df = keep_latest(
        cleaned_df, ["customer_id", "since"], "created_at", spec.tie_order()
    )
    customer_window = Window.partitionBy("customer_id").orderBy(start_year)
    next_start_year = lead(start_year, 1, last_year + 1).over(customer_window)
    return (
        merge_columns(yearly_df, spec.merges)
        .withColumn("until", next_start_year - 1)
        .select(
            explode(sequence("since", "until")).alias("snapshot_year"), *SILVER_COLUMNS
        )
    )


def version_at_feed_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the raw version as of each feed record's timestamp and flag phone changes."""
    feed_df = read_input(
        spark, data_dir, "customer_feed", ["record_id", *REQUIRED_COLUMNS]
    )
    return join_versions_as_of(
        feed_df, read_input(spark, data_dir, "raw_customer", REQUIRED_COLUMNS)
    )


def join_versions_as_of(feed_df: DataFrame, raw: DataFrame) -> DataFrame:
    """As-of join feed records to their customer's eligible versions.

    Both inputs are unioned and ordered by time, and each record takes the last preceding version.
    This costs a sort, whereas a range join would compare every record with every version of its
    customer.
    """
    key_columns = ["customer_id", "created_at"]
    eligible_df = raw.filter(is_eligible())
    versions_df = (
        eligible_df.groupBy(*key_columns)
        .agg(F.min(clean_contact_column("phone")).alias("phone"))
        .select(*key_columns, struct("created_at", "phone").alias("version"))
    )
    records_df = feed_df.select(
        *key_columns, "record_id", clean_contact_column("phone").alias("phone")
    )
    # Versions have a null record_id, so they sort before feed records with the same timestamp.
    slices = Slices.fit(
        eligible_df.unionByName(records_df, allowMissingColumns=True),
        ["customer_id"],
        ["created_at", "record_id"],
    )
    timeline_df = versions_df.unionByName(
        records_df.distinct(), allowMissingColumns=True
    )
    known_phone = col("in_force.phone")
    return (
        slices.measure(timeline_df, in_force=previous_non_null(col("version")))
        .filter(col("record_id").isNotNull())
        .select(
            "record_id",
            "customer_id",
            col("in_force.created_at").alias("version_at"),
            known_phone.alias("known_phone"),
            (col("phone") != known_phone).alias("phone_changed"),
        )
    )
