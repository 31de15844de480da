"""Load batches of typed rows into raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from cupel.functions.times import month_start, timestamp
from cupel.operators.slices import Slices, running_sum
from cupel.plans.customers import RAW_TABLE
from cupel.schemas import CUSTOMER_FEED, RAW_CUSTOMER, conform_to_schema
from cupel.sources.files import read_input
from cupel.sources.landing import append_new_records
from cupel.sources.table import Table, Version
from cupel.sources.warehouse import Warehouse

_ARRIVAL_ORDER = ("batch_id", "arrived_at", "record_id")


def refresh_raw_layer(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the raw table with the raw customer files, so that reruns are idempotent."""
    store = Warehouse(spark, warehouse)
    table = store.table(RAW_TABLE)
    version = table.replace(
        conform_to_schema(read_input(spark, data_dir, "raw_customer"), RAW_CUSTOMER)
    )
    store.register(RAW_TABLE)
    return table.read(version)


def typed_table_append(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Recreate the raw table, then append the raw files by position and the feed by name.

    Nothing is cleaned or deduplicated. A batch with missing columns or incompatible types is
    rejected before the existing table is replaced.
    """
    raw = conform_to_schema(
        read_input(spark, data_dir, "raw_customer"), RAW_CUSTOMER, by_position=True
    )
    feed = conform_to_schema(read_input(spark, data_dir, "customer_feed"), RAW_CUSTOMER)
    with Warehouse(spark, warehouse).table(RAW_TABLE).writing() as table:
        table.create(RAW_CUSTOMER)
        table.append(raw, by_position=True)
        table.append(feed)
        return table.read()


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row ids to feed records, continuing after the rows already loaded."""
    loaded_count = read_input(spark, data_dir, "raw_customer").count()
    return number_arrivals(
        read_input(spark, data_dir, "customer_feed", _ARRIVAL_ORDER), loaded_count
    )


def number_arrivals(feed: DataFrame, last_id: int) -> DataFrame:
    """Number distinct records by batch, arrival and record id, so each batch has one id range."""
    arrivals = feed.select(*_ARRIVAL_ORDER)
    slices = Slices.fit(arrivals, [], _ARRIVAL_ORDER)
    numbered = slices.measure(arrivals.distinct(), place=running_sum(lit(1)))
    return numbered.select(
        "record_id", "batch_id", (col("place") + last_id).alias("row_id")
    )


def backfill_late_months(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    late_from: str = "2026-01-22",
) -> DataFrame:
    """Partition the feed by creation month, then backfill records that arrived from `late_from` on.

    Returns each month's row count before and after the backfill, and whether the month changed.
    """
    feed = conform_to_schema(
        read_input(spark, data_dir, "customer_feed"), CUSTOMER_FEED
    )
    is_late = col("arrived_at") >= timestamp(late_from)
    with Warehouse(spark, warehouse).table("raw.customer_by_month").writing() as table:
        initial_version = load_by_month(table, feed.filter(~is_late))
        load_by_month(table, feed.filter(is_late))
        existing, backfilled = map(table.read, table.split_at(initial_version.number))
    return (
        existing.withColumn("added", lit(False))
        .unionByName(backfilled.withColumn("added", lit(True)))
        .groupBy("created_month")
        .agg(
            count_if(~col("added")).alias("rows_before"),
            count("*").alias("rows_after"),
            bool_or("added").alias("rewritten"),
        )
    )


def load_by_month(table: Table, records: DataFrame) -> Version:
    """Append records not yet in `table` to their month partitions, leaving the others untouched."""
    with_month = records.withColumn("created_month", month_start(col("created_at")))
    return append_new_records(table, with_month, "record_id", "created_month")
