"""Stream monitoring: hourly data quality metrics and completion tracking for announced loads."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, least, lit, when

from cupel.functions.times import hour_start
from cupel.operators.frames import total
from cupel.operators.skew import broadcast_or_skew_join
from cupel.operators.slices import Slices, group_sum, running_sum
from cupel.plans.customers import is_eligible
from cupel.schemas import LOAD_BATCH
from cupel.sources.files import stream_input
from cupel.sources.scratch import materialize
from cupel.sources.table import Table
from cupel.sources.warehouse import Warehouse
from cupel.streaming.runner import (
    ARRIVAL_DAY,
    InputRecords,
    ChangeSet,
    StreamInput,
    StateTable,
    read_feed_stream,
    run_incremental_stream,
)
from cupel.streaming.state import build_range_filter, lookup_by_keys

ON_TIME_THRESHOLD = timedelta(hours=1)

_NULL_COUNT_COLUMNS = {
    "null_key": "customer_id",
    "null_created_at": "created_at",
    "null_phone": "phone",
    "null_email": "email",
}
_HOURLY_COUNT_COLUMNS = ("records", *_NULL_COUNT_COLUMNS, "eligible")


def stream_quality_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    max_files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain record counts and null counts for required columns, per arrival hour."""
    flagged = read_feed_stream(spark, data_dir, max_files_per_batch).select(
        "record_id",
        ARRIVAL_DAY,
        hour_start(col("arrived_at")).alias("window_start"),
        *(
            col(column).isNull().alias(metric)
            for metric, column in _NULL_COUNT_COLUMNS.items()
        ),
        is_eligible().alias("eligible"),
    )
    schema = ", ".join(
        [
            "window_start timestamp_ntz",
            *(f"{name} bigint" for name in _HOURLY_COUNT_COLUMNS),
        ]
    )
    state_spec = StateTable("hourly_quality", schema, ["window_start"], add_to_hours)
    return run_incremental_stream(
        Warehouse(spark, warehouse),
        state_spec,
        {"records": StreamInput(flagged)},
        interval,
    )


def add_to_hours(hours: Table, records: InputRecords) -> ChangeSet:
    """Add new records to the hourly counts without rereading processed records."""
    new_counts = records.new.groupBy("window_start").agg(
        count("*").alias("records"),
        *(count_if(name).alias(name) for name in _HOURLY_COUNT_COLUMNS[1:]),
    )
    combined = new_counts.unionByName(
        hours.read().join(new_counts, "window_start", "left_semi")
    )
    return ChangeSet(
        combined.groupBy("window_start").agg(
            *(F.sum(name).alias(name) for name in _HOURLY_COUNT_COLUMNS)
        )
    )


def stream_batch_completion(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    max_files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Match announced loads to their records and report each load's completion time and status.

    A load is complete once `target_rows` records have arrived. `status` is `on_time` if that
    happened within an hour of `opened_at`, and otherwise `late` or `incomplete`.
    """
    feed = read_feed_stream(spark, data_dir, max_files_per_batch)
    announced_loads = stream_input(
        spark, data_dir, "load_batch", LOAD_BATCH, max_files_per_batch
    )
    valid_loads = announced_loads.filter(col("target_rows") >= 1).drop("source_system")
    inputs = {
        "records": StreamInput(
            feed.select("record_id", ARRIVAL_DAY, "batch_id", "arrived_at")
        ),
        "loads": StreamInput(valid_loads, key="batch_id", partition_by=None),
    }
    schema = (
        "batch_id bigint, target_rows bigint, opened_at timestamp_ntz, received bigint, "
        "first_at timestamp_ntz, completed_at timestamp_ntz"
    )
    state_spec = StateTable("load_completion", schema, ["batch_id"], count_into_loads)
    loads = run_incremental_stream(
        Warehouse(spark, warehouse), state_spec, inputs, interval
    )
    completed_at = col("completed_at")
    status = (
        when(completed_at.isNull(), "incomplete")
        .when(completed_at <= col("opened_at") + ON_TIME_THRESHOLD, "on_time")
        .otherwise("late")
    )
    return loads.filter(col("target_rows").isNotNull()).select(
        "batch_id", "target_rows", "received", completed_at, status.alias("status")
    )


def count_into_loads(
    state: Table, records: InputRecords, loads: InputRecords
) -> ChangeSet:
    """Update per-load counts from new records and announcements, which may arrive in any order.

    Processed records are reread only when a load completes or receives a record that predates its
    completion. The search starts at the earliest new record, since the target had not been reached
    before it, unless the load reached its target before it was announced.
    """
    new_counts = records.new.groupBy("batch_id").agg(
        count("*").alias("added"), F.min("arrived_at").alias("added_from")
    )
    updates = new_counts.unionByName(loads.new, allowMissingColumns=True)
    single_value_columns = ("target_rows", "opened_at", "completed_at", "added_from")
    load_totals = materialize(
        updates.unionByName(lookup_by_keys(state, updates), allowMissingColumns=True)
        .groupBy("batch_id")
        .agg(
            *(F.max(name).alias(name) for name in single_value_columns),
            total("received").alias("received_before"),
            (total("received") + total("added")).alias("received"),
            F.min(least("first_at", "added_from")).alias("first_at"),
        )
    )
    target_rows, completed_at, added_from = map(
        col, ("target_rows", "completed_at", "added_from")
    )
    is_announced_late = completed_at.isNull() & (col("received_before") >= target_rows)
    search_from = when(is_announced_late, col("first_at")).otherwise(added_from)
    loads_to_recompute = load_totals.filter(
        (col("received") >= target_rows)
        & (completed_at.isNull() | (added_from < completed_at))
    ).select("batch_id", target_rows, "received", search_from.alias("search_from"))
    (first_day,) = loads_to_recompute.agg(
        F.min("search_from").cast("date").cast("string")
    ).first()
    if first_day is None:
        return ChangeSet(load_totals, scratch=[load_totals])
    recent_records = records.earlier.filter(
        col(ARRIVAL_DAY) >= lit(first_day).cast("date")
    )
    candidates = records.new.unionByName(
        recent_records.filter(build_range_filter(loads_to_recompute, "batch_id"))
    )
    joined = load_totals.join(
        _find_load_completions(candidates, loads_to_recompute), "batch_id", "left"
    )
    updated_loads = joined.withColumn(
        "completed_at", coalesce("arrived_at", completed_at)
    )
    return ChangeSet(updated_loads, scratch=[load_totals])


def _find_load_completions(records: DataFrame, loads: DataFrame) -> DataFrame:
    """Return each load's completion time, given at least its records from `search_from` onward."""
    candidates = broadcast_or_skew_join(records, loads, ["batch_id"], "inner").filter(
        "arrived_at >= search_from"
    )
    slices = Slices.fit(candidates, ["batch_id"], ["arrived_at", "record_id"])
    ranked = slices.measure(
        candidates, place=running_sum(lit(1)), searched=group_sum(lit(1))
    )
    skipped_count = col("received") - col("searched")
    completion_records = ranked.filter(
        skipped_count + col("place") == col("target_rows")
    )
    return completion_records.select("batch_id", "arrived_at")
