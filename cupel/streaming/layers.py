"""Streaming ingestion into the raw and silver layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cupel.operators.cleansing import apply_row_rules, deduplicate_by_spec
from cupel.operators.latest import keep_latest
from cupel.plans.customers import SILVER_COLUMNS, WIDE_KEY_SILVER
from cupel.sources.landing import append_new_records, compact_closed_partitions
from cupel.sources.table import Table
from cupel.sources.warehouse import Warehouse
from cupel.streaming.runner import ARRIVAL_DAY, read_feed_stream, run_stream
from cupel.streaming.state import lookup_by_keys


def stream_feed_to_raw(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    max_files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest every feed record exactly once, unchanged and partitioned by arrival day."""
    store = Warehouse(spark, warehouse)
    feed = read_feed_stream(spark, data_dir, max_files_per_batch)
    with store.table("raw.landed_feed").writing() as table:
        if not table.exists():
            table.create(feed.schema, ARRIVAL_DAY)

        def ingest_batch(batch: DataFrame) -> None:
            append_new_records(table, batch, "record_id", ARRIVAL_DAY)
            compact_closed_partitions(table)

        run_stream(feed, store.checkpoint("landed_feed"), ingest_batch, interval)
        return table.read()


def stream_silver_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    max_files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally maintain a silver table that matches a batch cleanse of the feed so far.

    The stored table also retains first and last name, which may break ties with later rows.
    """
    store = Warehouse(spark, warehouse)
    cleansed = apply_row_rules(
        read_feed_stream(spark, data_dir, max_files_per_batch), WIDE_KEY_SILVER
    )
    cleansed = cleansed.select(
        "*", *(merge.column() for merge in WIDE_KEY_SILVER.merges)
    )
    with store.table("silver.streamed_customer").writing() as table:
        table.sorted_by = WIDE_KEY_SILVER.keys
        if not table.exists():
            table.create(cleansed.schema.toNullable())
        checkpoint = store.checkpoint("streamed_customer")
        run_stream(
            cleansed,
            checkpoint,
            lambda batch: upsert_latest_records(table, batch),
            interval,
        )
        return table.read().select(*SILVER_COLUMNS)


def upsert_latest_records(table: Table, batch: DataFrame) -> None:
    """Upsert cleansed rows that supersede the customer's stored row. Replayed rows are ignored."""
    spec = WIDE_KEY_SILVER
    keys = list(WIDE_KEY_SILVER.keys)
    updates = deduplicate_by_spec(batch, spec)
    if not table.version().is_empty:
        existing = lookup_by_keys(table, batch.select(*keys)).withColumn(
            "is_new", lit(False)
        )
        candidates = existing.unionByName(updates.withColumn("is_new", lit(True)))
        tie_breakers = [*spec.tie_order(), "is_new"]
        updates = keep_latest(candidates, keys, spec.newest_by, tie_breakers).filter(
            "is_new"
        )
    table.upsert(updates, keys)
