"""Populate the raw table with synthetic customers, up to a target row count or size in bytes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from cupel.errors import LoadCheckError, SettingError
from cupel.functions.randomness import DEFAULT_SEED
from cupel.functions.sizes import format_size
from cupel.plans.customers import RAW_TABLE
from cupel.plans.silver.refresh import refresh_silver
from cupel.plans.synthetic.customers import (
    DEFAULT_AS_OF,
    ROWS_PER_CLEAN_ROW,
    generate_raw_customers,
)
from cupel.schemas import RAW_CUSTOMER
from cupel.sources.files import read_input
from cupel.sources.jdbc import BATCH_SIZE, WRITERS, Database
from cupel.sources.table import Table, Version
from cupel.sources.warehouse import Warehouse

# Storage size of a raw row in a database: 5 GiB holds about 22 million rows.
DATABASE_BYTES_PER_ROW = 244

# The table size may deviate from its target by this fraction or byte count, whichever is larger.
SIZE_TOLERANCE = 0.02
SIZE_TOLERANCE_BYTES = 32 * 1024

_SAMPLE_ROWS = 20_000
_MAX_FILL_STEPS = 12
_BULK_FILL_RATIO = 0.8

# Use slightly fewer clean rows than usual, so they also stay within their share of the bytes.
_FILL_ROWS_PER_CLEAN_ROW = ROWS_PER_CLEAN_ROW + 20


def generate_raw_customer(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    seed: int = DEFAULT_SEED,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Generate a raw table for load tests, with the same row count as the real one.

    Dirty rows with duplicate keys and nulls are followed by a small number of clean rows.
    """
    row_count = read_input(spark, data_dir, "raw_customer").count()
    return generate_rows(
        Warehouse(spark, warehouse), row_count, seed=seed, as_of=as_of
    ).read()


def generate_rows(
    store: Warehouse,
    rows: int,
    *,
    clean_tail: bool = True,
    seed: int = DEFAULT_SEED,
    as_of: str = DEFAULT_AS_OF,
) -> Table:
    """Overwrite the raw table with `rows` synthetic customers. A failed run leaves it unchanged."""
    target = store.table(RAW_TABLE)
    clean_rows = rows // ROWS_PER_CLEAN_ROW if clean_tail else 0
    with store.recorded_run("generate_rows", f"seed {seed}", target.path) as metrics:
        customers_df = generate_raw_customers(
            store.spark, rows, clean_rows=clean_rows, seed=seed, as_of=as_of
        )
        target.replace(customers_df)
        metrics["rows"] = rows
    return target


def generate_into_database(
    store: Warehouse,
    database: Database,
    rows: int,
    table: str = RAW_TABLE,
    *,
    seed: int = DEFAULT_SEED,
    as_of: str = DEFAULT_AS_OF,
    batch_size: int = BATCH_SIZE,
    writers: int = WRITERS,
) -> int:
    """Like `generate_rows`, but overwrite a database table and return its row count."""
    target = database.describe(table)
    with store.recorded_run(
        "generate_into_database", f"seed {seed}", target
    ) as metrics:
        customers_df = generate_raw_customers(
            store.spark,
            rows,
            clean_rows=rows // ROWS_PER_CLEAN_ROW,
            seed=seed,
            as_of=as_of,
        )
        metrics["rows"] = database.replace(customers_df, table, batch_size, writers)
    return metrics["rows"]


def generate_to_size(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fill the raw table to the real table's estimated size in a database and return size metrics."""
    target_bytes = (
        DATABASE_BYTES_PER_ROW * read_input(spark, data_dir, "raw_customer").count()
    )
    return fill_to_size(Warehouse(spark, warehouse), target_bytes, seed=seed)


def fill_to_size(
    store: Warehouse,
    target_bytes: int,
    *,
    tolerance: float = SIZE_TOLERANCE,
    seed: int = DEFAULT_SEED,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Overwrite the raw table with synthetic customers whose data files total `target_bytes`.

    Raises `LoadCheckError` and leaves the table unchanged if the size is out of tolerance.
    """
    if target_bytes < 0 or tolerance < 0:
        raise SettingError("the target and the tolerance cannot be negative")
    tolerance_bytes = max(tolerance * target_bytes, SIZE_TOLERANCE_BYTES)
    table = store.table(RAW_TABLE)
    with store.recorded_run("fill_to_size", f"seed {seed}", table.path) as metrics:
        with table.writing():
            staged_version, row_count = _fill_to_target_size(
                table, target_bytes, tolerance_bytes, seed, as_of
            )
            table_bytes = table.data_bytes(staged_version)
            metrics.update(
                target_bytes=target_bytes, table_bytes=table_bytes, rows=row_count
            )
            if abs(table_bytes - target_bytes) > tolerance_bytes:
                raise LoadCheckError(
                    f"filled {table_bytes} bytes instead of {target_bytes}"
                )
            table.publish(staged_version)
            total_bytes = table.total_bytes()
    return table.read(staged_version).agg(
        lit(target_bytes).cast("bigint").alias("target_bytes"),
        lit(table_bytes).cast("bigint").alias("table_bytes"),
        format_size(lit(table_bytes)).alias("table_size"),
        lit(total_bytes).cast("bigint").alias("total_relation_bytes"),
        count("*").alias("total_rows"),
    )


def _fill_to_target_size(
    table: Table, target_bytes: int, tolerance_bytes: float, seed: int, as_of: str
) -> tuple[Version, int]:
    """Stage batches up to the target size, sizing each from the previous batch's bytes per row.

    Rows grow as their IDs gain digits, so a small batch underestimates the size of a much larger
    one. Each batch therefore aims below the target unless it is close in size to the last sample.
    """
    folders, total_rows, total_bytes = [], 0, 0
    bytes_per_row = DATABASE_BYTES_PER_ROW
    sampled_rows = 0
    for _ in range(_MAX_FILL_STEPS):
        if target_bytes - total_bytes <= tolerance_bytes / 2:
            break
        remaining_rows = max(1, int((target_bytes - total_bytes) / bytes_per_row))
        is_last = remaining_rows <= 2 * sampled_rows
        if is_last:
            batch_rows = remaining_rows
            clean_rows = min(
                batch_rows, (total_rows + batch_rows) // _FILL_ROWS_PER_CLEAN_ROW
            )
        else:
            batch_rows = (
                int(remaining_rows * _BULK_FILL_RATIO)
                if sampled_rows
                else min(remaining_rows, _SAMPLE_ROWS)
            )
            clean_rows = 0
        batch = table.stage(
            generate_raw_customers(
                table.spark,
                batch_rows,
                clean_rows=clean_rows,
                first=total_rows + 1,
                seed=seed,
                as_of=as_of,
            )
        )
        batch_bytes = table.data_bytes(batch)
        bytes_per_row = batch_bytes / batch_rows
        sampled_rows = batch_rows
        new_bytes = total_bytes + batch_bytes
        # The clean rows must come last, so an undersized final batch is also regenerated.
        if new_bytes <= target_bytes + tolerance_bytes and (
            not is_last or new_bytes >= target_bytes - tolerance_bytes
        ):
            folders = [*folders, *batch.folders]
            total_rows = total_rows + batch_rows
            total_bytes = new_bytes
            if is_last:
                break
    return Version(RAW_CUSTOMER, folders=folders), total_rows


def generate_then_cleanse(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate and cleanse as many dirty rows as the real raw table has; return raw and silver counts."""
    row_count = read_input(spark, data_dir, "raw_customer").count()
    return generate_and_cleanse(Warehouse(spark, warehouse), row_count, seed=seed)


def generate_and_cleanse(
    store: Warehouse, rows: int, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate the raw table, then refresh silver only after the raw table has been published."""
    raw_table = generate_rows(store, rows, clean_tail=False, seed=seed)
    silver_table = refresh_silver(store, raw_table)
    return raw_table.read().agg(
        count("*").alias("raw_rows"),
        count_distinct("customer_id").alias("distinct_keys"),
        count_if(col("phone").isNull()).alias("null_phones"),
        lit(silver_table.read().count()).cast("bigint").alias("silver_rows"),
    )
