"""Resolve merged customer ids using the manually maintained merge list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, when

from cupel.operators.cleansing import cleanse, require_not_null
from cupel.operators.graph import resolve_link_chains
from cupel.operators.latest import keep_latest
from cupel.operators.skew import broadcast_or_skew_join
from cupel.plans.customers import WIDE_KEY_SILVER
from cupel.schemas import BUSINESS_COLUMNS
from cupel.sources.files import read_input
from cupel.sources.scratch import materialize


def resolve_merged_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each merged id to its survivor, and count the raw rows that would be remapped."""
    survivors = find_survivors(read_input(spark, data_dir, "retired_key"))
    raw = read_input(spark, data_dir, "raw_customer", ["customer_id"])
    row_counts = raw.groupBy("customer_id").agg(count("*").alias("raw_rows"))
    return survivors.join(row_counts, "customer_id", "left").fillna(0, ["raw_rows"])


def find_survivors(retired_keys: DataFrame) -> DataFrame:
    """Return one row per merged id: `resolved` with its survivor, or `cycle` if its chain loops.

    If an id was merged more than once, its latest merge is used.
    """
    merges = retired_keys.filter(col("reason") == "merged")
    merges = require_not_null(merges, ["customer_id", "merged_into"])
    links = keep_latest(merges, ["customer_id"], "retired_at", ["merged_into"])
    chains = resolve_link_chains(
        links.select("customer_id", "merged_into").toDF("node", "target")
    )
    return chains.select(
        col("node").alias("customer_id"),
        when(col("end").isNull(), "cycle").otherwise("resolved").alias("status"),
        col("end").alias("survivor_id"),
        col("hops").cast("int").alias("hops"),
    )


def silver_after_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse the raw table as if every merge had been applied, giving one row per surviving id."""
    raw = read_input(spark, data_dir, "raw_customer", BUSINESS_COLUMNS)
    retired_keys = read_input(spark, data_dir, "retired_key")
    return cleanse(remap_to_survivor_ids(raw, retired_keys), WIDE_KEY_SILVER)


def remap_to_survivor_ids(df: DataFrame, retired_keys: DataFrame) -> DataFrame:
    """Replace merged ids with their survivor's id. Ids in a cycle have none and are unchanged."""
    id_mapping = (
        find_survivors(retired_keys).select("customer_id", "survivor_id").dropna()
    )
    joined = broadcast_or_skew_join(df, materialize(id_mapping), ["customer_id"])
    new_key = coalesce("survivor_id", "customer_id")
    return joined.withColumn("customer_id", new_key).select(*df.columns)
