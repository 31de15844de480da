"""Feed trend reports: data drift and arrival latency."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    least,
    lit,
    lower,
    trim,
    when,
)

from cupel.functions.text import UNKNOWN
from cupel.functions.times import seconds_between, week_start
from cupel.operators.frames import share, stack_variants, total
from cupel.operators.skew import broadcast_or_skew_join
from cupel.operators.slices import Slices, group_sum, running_sum
from cupel.schemas import CONTACT_COLUMNS
from cupel.sources.files import read_input
from cupel.sources.scratch import materialize

LOCATION_COLUMNS = ("city", "country")
LATE_AFTER_SECONDS = 86_400


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feed's weekly null rates and location distributions with the raw table's."""
    feed = read_input(spark, data_dir, "customer_feed")
    return compute_weekly_drift(
        feed, read_input(spark, data_dir, "raw_customer", CONTACT_COLUMNS)
    )


def compute_weekly_drift(feed: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return drift metrics with one row per week and contact column.

    For location columns, `distance` is the total variation distance between the two distributions:
    0 if identical and 1 if disjoint. Each input is scanned once and aggregated by location.
    """
    features = [col(name).isNull().alias(f"no_{name}") for name in CONTACT_COLUMNS]
    features += [lower(trim(name)).alias(name) for name in LOCATION_COLUMNS]
    week = week_start(col("arrived_at")).alias("week_start")
    weekly_counts = _count_by_location(
        feed.select("record_id", week, *features).distinct(), "week_start"
    )
    baseline_counts = _count_by_location(baseline.select(*features))

    sums = [
        total(name).alias(name)
        for name in baseline_counts.columns
        if name not in LOCATION_COLUMNS
    ]
    weekly_totals = weekly_counts.groupBy("week_start").agg(*sums)
    baseline_totals = baseline_counts.agg(*sums).first()
    null_rates = {
        name: {
            "week_start": col("week_start"),
            "records": col("records"),
            "feed_null_share": share(f"no_{name}", "records"),
            "raw_null_share": share(
                lit(baseline_totals[f"no_{name}"]), lit(baseline_totals["records"])
            ),
        }
        for name in CONTACT_COLUMNS
    }
    distances = _compute_location_distances(
        weekly_counts, weekly_totals, baseline_counts, baseline_totals["records"]
    )
    report = stack_variants(weekly_totals, "column_name", null_rates)
    return report.join(distances, ["week_start", "column_name"], "left")


def _count_by_location(df: DataFrame, *keys: str) -> DataFrame:
    null_counts = (
        count_if(f"no_{name}").alias(f"no_{name}") for name in CONTACT_COLUMNS
    )
    counts = df.groupBy(*keys, *LOCATION_COLUMNS).agg(
        F.count("*").alias("records"), *null_counts
    )
    return materialize(counts)


def _compute_location_distances(
    weekly_counts: DataFrame,
    weekly_totals: DataFrame,
    baseline_counts: DataFrame,
    baseline_size: int,
) -> DataFrame:
    """Compute total variation distance as 1 - overlap. Only shared values add to the overlap."""

    def count_by_value(counts: DataFrame, *keys: str) -> DataFrame:
        values = counts.unpivot(
            [*keys, "records"], list(LOCATION_COLUMNS), "column_name", "value"
        )
        return values.groupBy(*keys, "column_name", "value").agg(
            F.sum("records").alias("count")
        )

    def multiply_exact(a: str, b: Column | int) -> Column:
        return coalesce(a, lit(0)).cast("decimal(18,0)") * lit(b).cast("decimal(18,0)")

    baseline_values = count_by_value(baseline_counts).toDF(
        "usual_column", "usual_value", "usual_count"
    )
    same_column = col("column_name") == col("usual_column")
    same_value = col("value").eqNullSafe(col("usual_value"))
    # Compare proportions over a common denominator so the sum is exact and order-independent.
    overlap = least(
        multiply_exact("count", baseline_size),
        multiply_exact("usual_count", col("records")),
    )
    denominator = multiply_exact("records", baseline_size)
    return (
        count_by_value(weekly_counts, "week_start")
        .join(baseline_values, same_column & same_value, "left")
        # Safe to broadcast: one row per calendar week.
        .join(broadcast(weekly_totals.select("week_start", "records")), "week_start")
        .groupBy("week_start", "column_name", "records")
        .agg(
            share(
                (denominator - F.sum(overlap)).cast("double"),
                denominator.cast("double"),
            ).alias("distance")
        )
        .drop("records")
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays per source system, to size the incremental load's lookback window."""
    feed = read_input(spark, data_dir, "customer_feed")
    return compute_delay_quantiles(feed, read_input(spark, data_dir, "load_batch"))


def compute_delay_quantiles(feed: DataFrame, batches: DataFrame) -> DataFrame:
    """Compute exact quantiles of the delay from creation to arrival, in seconds.

    Spark's exact `percentile` holds all of a source system's delays in one task. To avoid that,
    this builds a per-second histogram and computes a distributed cumulative sum over it.
    """
    delay, count = col("delay"), col("count")
    timestamped = feed.filter(col("created_at").isNotNull())
    delay_seconds = seconds_between(col("created_at"), col("arrived_at"))
    records = timestamped.select(
        "record_id", "batch_id", delay_seconds.alias("delay")
    ).distinct()
    with_source = broadcast_or_skew_join(
        records, batches.select("batch_id", "source_system"), ["batch_id"]
    )
    source_system = coalesce("source_system", lit(UNKNOWN)).alias("source_system")
    counts = materialize(with_source.groupBy(source_system, delay).count())
    cumulative = Slices.fit(counts, ["source_system"], [delay]).measure(
        counts, up_to=running_sum(count), in_all=group_sum(count)
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("up_to") * 100 >= col("in_all") * percent, delay))

    return cumulative.groupBy("source_system").agg(
        F.sum(count).alias("records"),
        total(when(delay < 0, count)).alias("early"),
        total(when(delay > LATE_AFTER_SECONDS, count)).alias("late"),
        percentile(50).alias("median_delay"),
        percentile(95).alias("p95_delay"),
        F.max(delay).alias("max_delay"),
    )
