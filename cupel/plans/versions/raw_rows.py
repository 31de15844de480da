"""Rank, deduplicate and archive the rows of the raw table."""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, count, lit, row_number

from cupel.errors import SettingError
from cupel.functions.times import age, timestamp
from cupel.operators.skew import broadcast_or_skew_join
from cupel.operators.slices import nulls_last, add_row_numbers
from cupel.plans.customers import RAW_TABLE, TIE_BREAK, is_eligible
from cupel.schemas import BUSINESS_COLUMNS, RAW_COLUMNS, conform_to_schema
from cupel.sources.files import read_input
from cupel.sources.scratch import materialize
from cupel.sources.table import Table, Version
from cupel.sources.warehouse import Warehouse

ARCHIVE_TABLE = "archive.customer"
RETAINED_TIMESTAMP_COUNT = 3
RETENTION_CUTOFF_DATE = "2025-01-01"


def rank_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each customer's raw rows from newest to oldest, without deduplicating them."""
    return number_versions(
        read_input(spark, data_dir, "raw_customer", BUSINESS_COLUMNS)
    )


def number_versions(raw: DataFrame) -> DataFrame:
    """Add `version_no`. Null timestamps sort last, and the raw contact values break ties."""
    sort_columns = (age(col("created_at")), *map(col, TIE_BREAK))
    sort_keys = [sort_key for column in sort_columns for sort_key in nulls_last(column)]
    keyed_df = raw.filter(col("customer_id").isNotNull())
    return add_row_numbers(keyed_df, ["customer_id"], sort_keys, "version_no")


def drop_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw rows that were loaded more than once, keeping every distinct version."""
    return deduplicate_with_counts(
        read_input(spark, data_dir, "raw_customer", BUSINESS_COLUMNS)
    )


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return the distinct rows, with each row's occurrence count in `copies`."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def prune_old_versions(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    num_timestamps: int = RETAINED_TIMESTAMP_COUNT,
    cutoff_date: str = RETENTION_CUTOFF_DATE,
) -> DataFrame:
    """Move old versions from the raw table to an archive without affecting the silver output.

    Prunes the stored raw table, reading from `data_dir` only if that table does not exist yet.
    Returns the new raw table. The archive is written first, so every row is always in at least one
    table. The archive's metadata records the raw version that commits the move, and a run that
    finds an uncommitted move rolls it back.
    """
    store = Warehouse(spark, warehouse)
    with store.table(RAW_TABLE).writing() as raw_table, store.table(
        ARCHIVE_TABLE
    ).writing() as archive:
        raw_version = raw_table.version() if raw_table.exists() else None
        raw_df = (
            raw_table.read()
            if raw_version
            else read_input(spark, data_dir, "raw_customer", RAW_COLUMNS)
        )
        retained_df, expired_df = split_old_versions(
            raw_df, num_timestamps, cutoff_date
        )
        base_version = (
            _get_committed_archive(archive, raw_table)
            if archive.exists()
            else Version(raw_df.schema.toNullable())
        )
        staged_version = archive.stage(
            conform_to_schema(expired_df, base_version.schema),
            base_version.partition_by,
        )
        move = {
            "id": uuid.uuid4().hex,
            "raw_version": raw_version.number + 1 if raw_version else 1,
        }
        metadata = {"move": move | {"folders": staged_version.folders}}
        if raw_version and archive.read(staged_version).isEmpty():
            archive.publish(base_version, {"move": None})
            return raw_df
        archive.publish(
            base_version.with_folders([*base_version.folders, *staged_version.folders]),
            metadata,
        )
        metadata = {**(raw_version.notes if raw_version else {}), "move": move["id"]}
        return raw_table.read(
            raw_table.replace(
                retained_df, raw_version and raw_version.partition_by, notes=metadata
            )
        )


def recover_archive(store: Warehouse) -> None:
    """Finalize or roll back the last pruning run's move, so the archive can be safely rewritten."""
    archive = store.table(ARCHIVE_TABLE)
    if archive.exists() and archive.version().notes.get("move"):
        with store.table(RAW_TABLE).writing() as raw_table, archive.writing():
            archive.publish(_get_committed_archive(archive, raw_table), {"move": None})


def _get_committed_archive(archive: Table, raw: Table) -> Version:
    """Return the archive version, excluding rows of a move never committed to the raw table."""
    version = archive.version()
    move = version.notes.get("move")
    if not move:
        return version
    raw_version_exists = raw.exists() and raw.version().number >= move["raw_version"]
    if (
        raw_version_exists
        and raw.version(move["raw_version"]).notes.get("move") == move["id"]
    ):
        return version
    return version.with_folders(f for f in version.folders if f not in move["folders"])


def split_old_versions(
    raw: DataFrame,
    num_timestamps: int = RETAINED_TIMESTAMP_COUNT,
    cutoff_date: str = RETENTION_CUTOFF_DATE,
) -> tuple[DataFrame, DataFrame]:
    """Split the raw rows into those to retain and those to archive.

    Retains each customer's eligible rows at its latest `num_timestamps` distinct timestamps, plus
    every row created on or after `cutoff_date`.
    """
    if num_timestamps < 1:
        raise SettingError("pruning must keep at least the newest time")
    created_at = col("created_at")
    recency_window = Window.partitionBy("customer_id").orderBy(created_at.desc())
    # Only the few customers with more than `num_timestamps` distinct timestamps get a threshold.
    thresholds_df = materialize(
        raw.filter(is_eligible())
        .select("customer_id", "created_at")
        .distinct()
        .withColumn("place", row_number().over(recency_window))
        .filter(col("place") == num_timestamps + 1)
        .select("customer_id", created_at.alias("archive_until"))
    )
    is_after_threshold = coalesce(created_at > col("archive_until"), lit(True))
    is_recent = coalesce(created_at >= timestamp(cutoff_date), lit(False))
    is_retained = is_recent | (is_eligible() & is_after_threshold)
    joined_df = broadcast_or_skew_join(raw, thresholds_df, ["customer_id"])
    return joined_df.filter(is_retained).select(*raw.columns), joined_df.filter(
        ~is_retained
    ).select(*raw.columns)
