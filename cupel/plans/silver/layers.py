"""Run loading, cleansing and reporting as separate jobs that resolve tables by catalog name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from cupel.errors import MissingTableError, SettingError
from cupel.functions.sizes import text_bytes
from cupel.operators.cleansing import cleanse
from cupel.operators.frames import total, union_all
from cupel.operators.spec import CleansingSpec
from cupel.plans.customers import RAW_TABLE, SILVER_TABLE, WIDE_KEY_SILVER
from cupel.processes import room_for_commands, run_command
from cupel.sources.catalog import CatalogEntry, find_entry
from cupel.sources.scratch import create_scratch_folder
from cupel.sources.warehouse import Warehouse, split_table_name


def layers_across_processes(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Load the raw table, cleanse it and report on both tables, in three sequential processes.

    These are the commands a scheduler would run. They share the warehouse and its catalog, so no
    table paths are passed between them. Returns the report.
    """
    common_args = [
        "--warehouse",
        Warehouse(spark, warehouse).storage.root,
        "--show",
        "0",
    ]
    report_path = f"{create_scratch_folder(spark)}/report"
    with room_for_commands(spark):
        run_command(spark, ["refresh-raw-layer", "--data", data_dir, *common_args])
        run_command(spark, ["cleanse-by-name", *common_args])
        run_command(spark, ["report-by-name", "--output", report_path, *common_args])
    return spark.read.parquet(report_path)


def cleanse_by_name(
    store: Warehouse,
    source: str = RAW_TABLE,
    target: str = SILVER_TABLE,
    spec: CleansingSpec = WIDE_KEY_SILVER,
) -> DataFrame:
    """Overwrite `target` with the cleansed rows of catalog table `source`, and record the run."""
    spark = store.spark
    with store.recorded_run("cleanse_by_name", source, target) as metrics:
        if source.lower() == target.lower():
            raise SettingError(f"the target {target} is also the source")
        _require_catalog_entry(spark, source)
        raw_df = spark.table(source)
        store.publish(target, cleanse(raw_df, spec), source_table=source)
        metrics.update(
            rows_before=raw_df.count(), rows_after=spark.table(target).count()
        )
    return spark.table(target)


def report_by_name(
    spark: SparkSession,
    names: Sequence[str] = (RAW_TABLE, SILVER_TABLE),
    key: str = "customer_id",
) -> DataFrame:
    """Report the row count, distinct keys, text bytes and source table of each catalog table."""

    def summarize_table(name: str) -> DataFrame:
        source_table = _require_catalog_entry(spark, name).source_table
        df = spark.table(name)
        return df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(key).alias("distinct_keys"),
            total(text_bytes(df.schema)).alias("text_bytes"),
            lit(source_table).cast("string").alias("source_table"),
        )

    return union_all(map(summarize_table, names))


def _require_catalog_entry(spark: SparkSession, name: str) -> CatalogEntry:
    split_table_name(name)
    if entry := find_entry(spark, name):
        return entry
    raise MissingTableError(f"the catalog has no table {name}")
