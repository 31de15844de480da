"""Erase customers from warehouse tables."""

import dataclasses
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    regexp_replace,
    replace,
    url_decode,
)

from cupel.errors import IncompleteErasureError
from cupel.operators.frames import literal_frame
from cupel.operators.skew import broadcast_or_skew_join
from cupel.plans.customers import RAW_TABLE, SILVER_TABLE
from cupel.plans.identity.master import LOOKUP_TABLE, MASTER_LAYER, MASTER_TABLE
from cupel.plans.versions.raw_rows import recover_archive
from cupel.sources.files import read_input
from cupel.sources.scratch import materialize
from cupel.sources.storage import Storage
from cupel.sources.table import Table
from cupel.sources.table_set import TableSet
from cupel.sources.warehouse import Warehouse, split_table_name

log = logging.getLogger(__name__)

SOURCE_TO_STORED_TABLE = {
    "raw_customer": RAW_TABLE,
    "customer_feed": "raw.customer_feed",
    "prior_silver": SILVER_TABLE,
}

# Namespaces in which jobs store real customer data.
CUSTOMER_NAMESPACES = ("raw", "silver", "archive", "quarantine", "audit")


class ErasureResult(NamedTuple):
    """Row and key counts from erasing customers from one table."""

    rows_before: int
    rows_removed: int
    keys_removed: int
    rows_after: int


def erase_customers(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Remove all rows of erased customers from the stored raw, feed and silver tables.

    A table that does not exist yet is loaded from the data folder without those rows. Each table is
    updated atomically, so an interrupted run is safe to retry. Returns erasure counts per table.

    The customers are also removed from derived tables, such as the archive, history, quarantine
    tables, load journal and master records. Streaming state cannot be rewritten: if it contains an
    erased customer it must be deleted, and is then rebuilt.

    Older table versions become unreadable, but their files remain because this library never
    deletes what an earlier run has published. While any of them contains an erased row, the run
    raises `IncompleteErasureError`, which lists the folders for the storage owner to delete.
    """
    store = Warehouse(spark, warehouse)
    requests = read_input(spark, data_dir, "retired_key").filter(
        col("reason") == "erased"
    )
    erased_ids = materialize(requests.select("customer_id").dropna().distinct())
    recover_archive(store)
    report = [
        (
            name,
            *erase_from_table(
                store.table(stored_name), erased_ids, read_input(spark, data_dir, name)
            ),
        )
        for name, stored_name in SOURCE_TO_STORED_TABLE.items()
    ]
    derived_names = list_derived_tables(store)
    for name in derived_names:
        log.info(
            "erased from %s: %s", name, erase_from_table(store.table(name), erased_ids)
        )
    tables = map(store.table, [*SOURCE_TO_STORED_TABLE.values(), *derived_names])
    stale_folders = [
        folder
        for table in tables
        for folder in find_folders_with_erased_rows(table, erased_ids)
    ]
    if folders_to_delete := [
        *stale_folders,
        *erase_from_masters(store, erased_ids),
        *find_streams_with_erased_customers(store, erased_ids),
    ]:
        raise IncompleteErasureError(folders_to_delete)
    counts_ddl = ", ".join(f"{name} bigint" for name in ErasureResult._fields)
    return literal_frame(spark, report, f"table_name string, {counts_ddl}")


def list_derived_tables(store: Warehouse) -> list[str]:
    """List the non-source tables in `CUSTOMER_NAMESPACES` that have a `customer_id` column."""
    return [
        name
        for name in store.table_names()
        if split_table_name(name)[0] in CUSTOMER_NAMESPACES
        and name not in SOURCE_TO_STORED_TABLE.values()
        and "customer_id" in store.table(name).version().schema.names
    ]


def erase_from_table(
    table: Table, erased_ids: DataFrame, initial_df: DataFrame | None = None
) -> ErasureResult:
    """Rewrite `table` without the distinct `customer_id`s in `erased_ids`.

    A table that does not exist yet is created from `initial_df`. The new version's files contain no
    erased rows, and earlier versions become unreadable.
    """
    with table.writing():
        version = table.version() if table.exists() or initial_df is None else None
        df = table.read(version) if version else initial_df
        matched = broadcast_or_skew_join(
            df.select("customer_id"), erased_ids, ["customer_id"], "left_semi"
        )
        rows_removed, keys_removed = matched.agg(
            count("*"), count_distinct("customer_id")
        ).first()
        rows_before = df.count()
        # Rows that an upsert has superseded or deleted are still in the current version's files.
        live_folders = (
            [table.data.uri(folder) for folder in version.all_folders]
            if version
            else []
        )
        if (
            rows_removed
            or not version
            or (
                version.changes
                and _scan_folders_for_erased_rows(table, live_folders, erased_ids)
            )
        ):
            retained = broadcast_or_skew_join(
                df, erased_ids, ["customer_id"], "left_anti"
            ).select(*df.columns)
            staged = table.stage(retained, version and version.partition_by)
            first_clean_version = version.number + 1 if version else 0
            table.publish(
                dataclasses.replace(staged, readable_from=first_clean_version),
                version and version.notes,
            )
        elif version.readable_from < version.number and find_folders_with_erased_rows(
            table, erased_ids
        ):
            table.publish(dataclasses.replace(version, readable_from=version.number))
        return ErasureResult(
            rows_before, rows_removed, keys_removed, table.read().count()
        )


def erase_from_masters(store: Warehouse, erased_ids: DataFrame) -> list[str]:
    """Remove the customers' lookup rows and master records, and list old folders that contain any.

    A group whose survivor is erased gets a new master record on the next refresh.
    """
    layer = TableSet(store, MASTER_LAYER)
    if not layer.exists():
        return []
    ids_by_table = {
        LOOKUP_TABLE: erased_ids,
        MASTER_TABLE: erased_ids.toDF("survivor_id"),
    }
    if not broadcast_or_skew_join(
        layer.read()[LOOKUP_TABLE], erased_ids, erased_ids.columns, "left_semi"
    ).isEmpty():
        with layer.replacing() as write:
            for name, df in layer.read().items():
                retained = broadcast_or_skew_join(
                    df, ids_by_table[name], ids_by_table[name].columns, "left_anti"
                )
                write(name, retained.select(*df.columns))
    return [
        folder
        for name in ids_by_table
        for folder in find_folders_with_erased_rows(
            layer.member(name), ids_by_table[name]
        )
    ]


def find_streams_with_erased_customers(
    store: Warehouse, erased_ids: DataFrame
) -> list[str]:
    """Return the table and checkpoint paths of each stream whose state has an erased customer."""

    def has_erased_rows(table: Table) -> bool:
        live_folders = map(table.data.uri, table.version().all_folders)
        has_key = "customer_id" in table.version().schema.names
        return has_key and bool(
            _scan_folders_for_erased_rows(
                table, [*live_folders, *table.superseded_folders()], erased_ids
            )
        )

    folders, table_names = [], store.table_names()
    for stream in store.stream_names():
        tables = [
            store.table(name)
            for name in table_names
            if name.startswith(f"stream.{stream}")
        ]
        if any(map(has_erased_rows, tables)):
            folders += [*(table.path for table in tables), store.checkpoint(stream)]
    return folders


def find_folders_with_erased_rows(table: Table, erased_ids: DataFrame) -> list[str]:
    """Return the folders of older versions and aborted writes that do or may hold erased rows."""
    superseded = table.superseded_folders()
    incomplete = [
        f for f in superseded if Storage(table.spark, f).find_last("_temporary")
    ]
    return sorted(
        {*incomplete, *_scan_folders_for_erased_rows(table, superseded, erased_ids)}
    )


def _scan_folders_for_erased_rows(
    table: Table, folders: list[str], erased_ids: DataFrame
) -> list[str]:
    if not folders:
        return []
    (key,) = erased_ids.columns
    reader = table.spark.read.schema(f"{key} bigint").option(
        "recursiveFileLookup", True
    )
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    df = reader.parquet(*folders).select(
        key, regexp_replace(path, "/[^/]*$", "").alias("folder")
    )
    matched = broadcast_or_skew_join(df, erased_ids, [key], "left_semi")
    return [row["folder"] for row in matched.select("folder").distinct().collect()]
