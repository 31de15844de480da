"""Publish the silver table under a stable catalog name for readers that do not use this library."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from cupel.operators.cleansing import cleanse
from cupel.operators.frames import literal_frame
from cupel.plans.customers import SILVER_COLUMNS, SILVER_TABLE, WIDE_KEY_SILVER
from cupel.schemas import BUSINESS_COLUMNS
from cupel.sources.files import read_input
from cupel.sources.warehouse import Warehouse

_REPORT_SCHEMA = (
    "publication_no int, route string, row_count bigint, distinct_keys bigint, "
    "oldest_at timestamp_ntz, newest_at timestamp_ntz"
)


def publish_silver_by_name(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    name: str = SILVER_TABLE
) -> DataFrame:
    """Publish three silver versions: the prior table, a rebuild from raw, then raw plus the feed.

    Each version replaces the previous one under the same catalog name. Returns the metrics that a
    plain Spark reader sees after each, both by table `name` and from the `files` at its location.
    """
    store = Warehouse(spark, warehouse)
    raw_df = read_input(spark, data_dir, "raw_customer", BUSINESS_COLUMNS)
    feed_df = read_input(spark, data_dir, "customer_feed", BUSINESS_COLUMNS)
    versions = [
        read_input(spark, data_dir, "prior_silver", SILVER_COLUMNS),
        cleanse(raw_df, WIDE_KEY_SILVER),
        cleanse(raw_df.unionByName(feed_df), WIDE_KEY_SILVER),
    ]
    report_rows = []
    for publication_no, version_df in enumerate(versions, start=1):
        store.publish(name, version_df.select(*SILVER_COLUMNS))
        for read_method, published_df in read_by_name_and_path(spark, name).items():
            distinct_keys = count_distinct("customer_id")
            created_at = col("created_at")
            metrics = published_df.agg(
                count("*"), distinct_keys, F.min(created_at), F.max(created_at)
            ).first()
            report_rows.append((publication_no, read_method, *metrics))
    return literal_frame(spark, report_rows, _REPORT_SCHEMA)


def read_by_name_and_path(spark: SparkSession, name: str) -> dict[str, DataFrame]:
    """Read the table with plain Spark, both by name and from all files under its location."""
    metadata_rows = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": name}
    ).collect()
    location = {row["col_name"]: row["data_type"] for row in metadata_rows}["Location"]
    files_df = spark.read.option("recursiveFileLookup", True).parquet(location)
    return {"name": spark.table(name), "files": files_df}
