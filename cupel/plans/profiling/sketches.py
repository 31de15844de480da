"""Approximate profiles from mergeable sketches, using one scan and no shuffle of input rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    when,
    xxhash64,
)

from cupel.errors import SettingError
from cupel.functions.times import month_start
from cupel.operators.frames import merge_group, stack_variants, total
from cupel.plans.customers import (
    CONTACT_CHANNELS,
    REQUIRED_COLUMNS,
    clean_contact_column,
    is_eligible,
)
from cupel.schemas import RAW_COLUMNS
from cupel.sources.files import read_input
from cupel.sources.table import Table
from cupel.sources.warehouse import Warehouse

# 2^14 HyperLogLog registers have a standard error of 0.8%.
HLL_LOG_REGISTERS = 14

# A KLL sketch of this size has a normalized rank error below 0.1%.
KLL_SIZE = 4096

# A frequent-items sketch tracking this many items overcounts by less than 0.1% of the rows.
TRACKED_ITEMS = 4000

# Midpoint between the 0.5% share that must be detected and the 0.25% that must not be reported.
HOT_KEY_MIN_SHARE = 0.00375


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw column's distinct count to within a few percent."""
    return estimate_distinct(read_input(spark, data_dir, "raw_customer", RAW_COLUMNS))


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count."""
    indexed_columns = list(enumerate(df.columns))
    partial_df = df.groupBy(merge_group()).agg(
        *(count(name).alias(f"count_{i}") for i, name in indexed_columns),
        *(
            distinct_sketch(col(name)).alias(f"sketch_{i}")
            for i, name in indexed_columns
        ),
    )
    merged_df = partial_df.agg(
        *(total(f"count_{i}").alias(f"count_{i}") for i, _ in indexed_columns),
        *(
            hll_union_agg(f"sketch_{i}").alias(f"sketch_{i}")
            for i, _ in indexed_columns
        ),
    )
    metrics_by_column = {
        name: {
            "non_null": col(f"count_{i}"),
            "distinct_estimate": hll_sketch_estimate(f"sketch_{i}"),
        }
        for i, name in indexed_columns
    }
    return stack_variants(merged_df, "column_name", metrics_by_column)


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values of any type into a HyperLogLog sketch.

    Values are hashed first because the sketch supports few types and ignores empty strings.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), HLL_LOG_REGISTERS)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs, emails and phones in at least 0.5% of rows, e.g. shared accounts or placeholders."""
    raw_df = read_input(
        spark, data_dir, "raw_customer", ["customer_id", *CONTACT_CHANNELS]
    )
    columns = {
        "customer_id": col("customer_id"),
        **{name: clean_contact_column(name) for name in CONTACT_CHANNELS},
    }
    return find_frequent_values(raw_df, columns)


def find_frequent_values(
    df: DataFrame, columns: Mapping[str, Column], min_share: float = HOT_KEY_MIN_SHARE
) -> DataFrame:
    """Return the non-null values whose estimated row count is at least `min_share` of all rows."""
    if not 0.001 <= min_share <= 1:
        raise SettingError("the sketch cannot tell shares below 0.1% apart")
    max_tracked = lit(TRACKED_ITEMS)
    k = lit(int(2 / min_share))
    partial_df = df.groupBy(merge_group()).agg(
        count("*").alias("rows"),
        *(
            call_function(
                "approx_top_k_accumulate", value.cast("string"), max_tracked
            ).alias(name)
            for name, value in columns.items()
        ),
    )
    merged_df = (
        partial_df.select("rows", posexplode(array(*columns)).alias("index", "sketch"))
        .groupBy("index")
        .agg(
            F.sum("rows").alias("rows"),
            call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
                "sketch"
            ),
        )
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), k)
    return (
        merged_df.select("index", "rows", inline(top_k))
        .filter(col("item").isNotNull() & (col("count") >= min_share * col("rows")))
        .select(
            get(lit(list(columns)), "index").alias("column_name"),
            col("item").alias("value"),
            col("count").alias("estimated_rows"),
        )
    )


def approx_split_bounds(
    spark: SparkSession, data_dir: str, *, parts: int = 8
) -> DataFrame:
    """Find customer ID bounds that split the raw table into nearly equal parallel reads."""
    return compute_quantile_bounds(
        read_input(spark, data_dir, "raw_customer"), "customer_id", parts
    )


def compute_quantile_bounds(df: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Return `num_partitions - 1` quantiles of an integer key, for use as `ReadSplit.cuts`.

    Each quantile is an existing key value. `percentile_approx` is avoided because it works on
    doubles and would lose precision on 64-bit keys.
    """
    if num_partitions < 2:
        raise SettingError("a split needs at least two parts")
    sketches_df = (
        df.filter(col(key).isNotNull())
        .groupBy(merge_group())
        .agg(kll_sketch_agg_bigint(col(key).cast("bigint"), KLL_SIZE).alias("sketch"))
    )
    merged_df = sketches_df.agg(
        count("*").alias("groups"),
        kll_merge_agg_bigint("sketch", KLL_SIZE).alias("sketch"),
    )
    ranks = lit([index / num_partitions for index in range(1, num_partitions)])
    quantiles = when(col("groups") > 0, kll_sketch_get_quantile_bigint("sketch", ranks))
    cut_points_df = merged_df.select(posexplode(quantiles).alias("index", "cut_key"))
    return cut_points_df.select((col("index") + 1).alias("cut_no"), "cut_key")


def approx_silver_growth(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Estimate monthly active customers and the cumulative size of the silver table.

    The raw table is summarised once; the feed is then added incrementally without rescanning it.
    """
    with Warehouse(spark, warehouse).table(
        "audit.monthly_customers"
    ).writing() as summary_table:
        for load_name in ("raw_customer", "customer_feed"):
            load_df = read_input(spark, data_dir, load_name, REQUIRED_COLUMNS)
            upsert_monthly_summaries(summary_table, load_name, load_df)
        return estimate_monthly_growth(summary_table.read())


def upsert_monthly_summaries(
    summary_table: Table, load_name: str, df: DataFrame
) -> None:
    """Write a load's monthly row counts and customer sketches, replacing its previous summaries."""
    monthly_df = (
        df.filter(is_eligible())
        .groupBy(month_start(col("created_at")).alias("month"))
        .agg(
            count("*").alias("row_count"),
            distinct_sketch(col("customer_id").cast("bigint")).alias("customers"),
        )
        .withColumn("load", lit(load_name))
    )
    with summary_table.writing():
        if summary_table.exists():
            monthly_df = monthly_df.unionByName(
                summary_table.read().filter(col("load") != load_name)
            )
        summary_table.replace(monthly_df)


def estimate_monthly_growth(summaries_df: DataFrame) -> DataFrame:
    """Merge sketches across loads to estimate monthly and cumulative distinct customers."""
    monthly_df = summaries_df.groupBy("month").agg(
        F.sum("row_count").alias("row_count"),
        hll_union_agg("customers").alias("customers"),
    )
    # There is one row per calendar month, so a single partition is fine. The partition expression
    # only suppresses Spark's unpartitioned window warning.
    cumulative_window = Window.partitionBy(col("month").isNull()).orderBy("month")
    return monthly_df.select(
        "month",
        "row_count",
        hll_sketch_estimate("customers").alias("active_estimate"),
        hll_sketch_estimate(hll_union_agg("customers").over(cumulative_window)).alias(
            "silver_estimate"
        ),
    )
