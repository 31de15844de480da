"""Batch-level checks: row count reconciliation and a data quality gate."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, when

from cupel.errors import LoadCheckError, SettingError
from cupel.operators.frames import share, union_all
from cupel.operators.skew import broadcast_or_skew_join
from cupel.plans.customers import is_eligible
from cupel.schemas import CUSTOMER_FEED, conform_to_schema
from cupel.sources.files import read_input
from cupel.sources.landing import append_new_records
from cupel.sources.scratch import materialize
from cupel.sources.warehouse import Warehouse

MAX_REJECTED_SHARE = 0.3
BATCH_STATUS_TABLES = {"admitted": "raw.admitted_feed", "held": "quarantine.held_feed"}


def load_check(
    spark: SparkSession,
    data_dir: str,
    *,
    allowed_deviation: int = 0,
    strict: bool = False,
) -> DataFrame:
    """Compare each batch's row count with its expected count and flag mismatches."""
    feed = read_input(spark, data_dir, "customer_feed", ["batch_id", "record_id"])
    batches = read_input(spark, data_dir, "load_batch", ["batch_id", "target_rows"])
    return check_batch_counts(
        feed, batches, allowed_deviation=allowed_deviation, strict=strict
    )


def check_batch_counts(
    feed: DataFrame,
    batches: DataFrame,
    *,
    allowed_deviation: int = 0,
    strict: bool = False,
) -> DataFrame:
    """Reconcile row counts, returning one row per expected or received batch.

    `status` is `ok`, `over` or `short`, or `no_target` or `unplanned` if there is no expected
    count. With `strict`, any batch that is over or short raises `LoadCheckError`.
    """
    if allowed_deviation < 0:
        raise SettingError("the allowed deviation cannot be negative")
    loaded = feed.groupBy("batch_id").agg(
        count_distinct("record_id").alias("loaded_rows")
    )
    expected = batches.select("batch_id", "target_rows", lit(True).alias("announced"))
    difference = col("loaded_rows") - col("target_rows")
    status = (
        when(col("announced").isNull(), "unplanned")
        .when(difference.isNull(), "no_target")
        .when(difference > allowed_deviation, "over")
        .when(difference < -allowed_deviation, "short")
        .otherwise("ok")
    )
    report = (
        expected.join(loaded, "batch_id", "full")
        .fillna(0, ["loaded_rows"])
        .select(
            "batch_id",
            "target_rows",
            "loaded_rows",
            difference.alias("difference"),
            status.alias("status"),
        )
    )
    if strict:
        mismatches = report.filter(col("status").isin("over", "short"))
        count, example_id = mismatches.agg(F.count("*"), F.min("batch_id")).first()
        if count:
            raise LoadCheckError(
                f"{count} loads miss their announced size, such as {example_id}"
            )
    return report


def feed_quality_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    max_rejected_share: float = MAX_REJECTED_SHARE,
) -> DataFrame:
    """Route each batch to the raw layer, or to quarantine if too many records fail the null check.

    A batch is evaluated on all its records, including those from previous runs, and is stored
    entirely in either the raw table or the quarantine table. If later records change its verdict,
    it is appended to the new table before being deleted from the old one, and the next run
    completes an interrupted move. Only new records are appended, so reruns are idempotent. The
    audit table retains verdicts across runs; only those for this feed's batches are returned.
    """
    store = Warehouse(spark, warehouse)
    feed = conform_to_schema(
        read_input(spark, data_dir, "customer_feed"), CUSTOMER_FEED
    )
    tables = {
        verdict: store.table(name) for verdict, name in BATCH_STATUS_TABLES.items()
    }

    def filter_by_batch(
        df: DataFrame, batches: DataFrame, how: str = "left_semi"
    ) -> DataFrame:
        return broadcast_or_skew_join(
            df, batches.select("batch_id"), ["batch_id"], how
        ).select(*df.columns)

    with store.table("audit.feed_verdict").writing() as audit:
        existing = {
            verdict: table.read() for verdict, table in tables.items() if table.exists()
        }
        incoming_ids = materialize(feed.select("batch_id").distinct())
        affected_ids, records = incoming_ids, feed
        if existing:
            if len(existing) == len(tables):
                overlapping_ids = reduce(
                    DataFrame.intersect,
                    (df.select("batch_id") for df in existing.values()),
                )
                affected_ids = materialize(
                    incoming_ids.union(overlapping_ids).distinct()
                )
            records = union_all(
                [feed, *(filter_by_batch(df, affected_ids) for df in existing.values())]
            )
        verdicts = materialize(classify_batches(records, max_rejected_share))
        for verdict, table in tables.items():
            routed_batches = verdicts.filter(col("verdict") == verdict)
            append_new_records(
                table, filter_by_batch(records, routed_batches), "record_id"
            )
        audit.upsert(verdicts, ["batch_id"])
        for verdict, df in existing.items():
            batches_to_remove = verdicts.filter(col("verdict") != verdict)
            if not filter_by_batch(df.select("batch_id"), batches_to_remove).isEmpty():
                with tables[verdict].writing() as table:
                    table.replace(
                        filter_by_batch(table.read(), batches_to_remove, "left_anti")
                    )
    return filter_by_batch(verdicts, incoming_ids)


def classify_batches(
    feed: DataFrame, max_rejected_share: float = MAX_REJECTED_SHARE
) -> DataFrame:
    """Mark a batch `held` if its null check failure rate exceeds `max_rejected_share`."""
    records = feed.select(
        "record_id", "batch_id", is_eligible().alias("eligible")
    ).distinct()
    exceeds_threshold = col("rejected_share") > max_rejected_share
    return (
        records.groupBy("batch_id")
        .agg(
            F.count("*").alias("records"), count_if(~col("eligible")).alias("rejected")
        )
        .withColumn("rejected_share", share("rejected", "records"))
        .withColumn("verdict", when(exceeds_threshold, "held").otherwise("admitted"))
    )
