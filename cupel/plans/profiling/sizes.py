"""Table row counts and size metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from cupel.functions.sizes import format_size, estimate_row_bytes
from cupel.operators.frames import total, union_all
from cupel.sources.files import file_bytes, input_path, read_input

REPORTED_TABLES = ("raw_customer", "customer_feed", "prior_silver")


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the raw table. With Parquet, this reads no column data."""
    return read_input(spark, data_dir, "raw_customer").agg(
        count("*").alias("total_rows")
    )


def table_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, payload size and on-disk size of the raw, feed and silver tables."""
    return union_all(
        measure_payload(read_input(spark, data_dir, name)).select(
            lit(name).alias("table_name"),
            "*",
            file_bytes(spark, [input_path(data_dir, name)])
            .scalar()
            .alias("file_bytes"),
        )
        for name in REPORTED_TABLES
    )


def measure_payload(df: DataFrame) -> DataFrame:
    """Return a single row with the row count and the unencoded size of all values in bytes."""
    payload_bytes = total(estimate_row_bytes(df.schema))
    totals_df = df.agg(
        count("*").alias("total_rows"), payload_bytes.alias("payload_bytes")
    )
    return totals_df.withColumn("payload_size", format_size(col("payload_bytes")))
