"""Streaming jobs that sessionize customer edits into bursts and track contact changes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    struct,
    when,
)

from cupel.operators.slices import Slices, next_value, previous_non_null
from cupel.plans.customers import CONTACT_CHANNELS, unpivot_contacts
from cupel.sources.table import Table
from cupel.sources.warehouse import Warehouse
from cupel.streaming.runner import (
    ARRIVAL_DAY,
    InputRecords,
    ChangeSet,
    OutputView,
    StreamInput,
    StateTable,
    read_feed_stream,
    run_incremental_stream,
)
from cupel.streaming.state import SINCE, UNTIL, to_epoch_seconds, lookup_by_keys

BURST_GAP = timedelta(minutes=30)

_EVENT_KEY_COLUMNS = ("customer_id", "created_at")

# Sentinel for unbounded intervals: exceeds the absolute epoch seconds of any timestamp.
_MAX_EPOCH = 2**62


def stream_edit_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    max_files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Sessionize each customer's records into bursts separated by gaps of over 30 minutes."""
    feed = read_feed_stream(spark, data_dir, max_files_per_batch)
    edits = feed.select("record_id", ARRIVAL_DAY, *_EVENT_KEY_COLUMNS).dropna(
        subset=list(_EVENT_KEY_COLUMNS)
    )
    schema = (
        "customer_id bigint, burst_start timestamp_ntz, burst_end timestamp_ntz, records bigint, "
        f"{SINCE} bigint, {UNTIL} bigint"
    )
    state_spec = StateTable(
        "edit_bursts", schema, ["customer_id", SINCE], extend_bursts
    )
    bursts = run_incremental_stream(
        Warehouse(spark, warehouse), state_spec, {"edits": StreamInput(edits)}, interval
    )
    return bursts.drop(SINCE, UNTIL)


def extend_bursts(bursts: Table, edits: InputRecords) -> ChangeSet:
    """Merge new records into each customer's bursts. A late record may merge existing bursts.

    Records in the same half-hour bucket always belong to one burst, so they are pre-aggregated.
    The window below therefore sees at most 48 buckets per customer per day, regardless of record
    count. Only stored bursts near the new buckets are read.
    """
    gap_seconds = int(BURST_GAP.total_seconds())
    bounds = {
        SINCE: to_epoch_seconds("burst_start"),
        UNTIL: to_epoch_seconds("burst_end"),
    }
    half_hour = floor(to_epoch_seconds("created_at") / gap_seconds).alias("half_hour")
    new_segments = edits.new.groupBy("customer_id", half_hour).agg(
        F.min("created_at").alias("burst_start"),
        F.max("created_at").alias("burst_end"),
        count("*").alias("records"),
        lit(True).alias("is_new"),
    )
    lookup_ranges = new_segments.withColumns(
        {SINCE: bounds[SINCE] - gap_seconds, UNTIL: bounds[UNTIL] + gap_seconds}
    )
    existing = lookup_by_keys(bursts, lookup_ranges).drop(*bounds)
    segments = new_segments.drop("half_hour").unionByName(
        existing.withColumn("is_new", lit(False))
    )

    start = col("burst_start")
    merged_start = col("merged_start")
    customer_window = Window.partitionBy("customer_id").orderBy(
        start, "burst_end", "is_new"
    )
    max_previous_end = F.max("burst_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_burst_start = coalesce(start > col("reach") + BURST_GAP, lit(True))
    sessionized = segments.withColumn("reach", max_previous_end).withColumn(
        "merged_start", F.max(when(is_burst_start, start)).over(customer_window)
    )
    merged = sessionized.groupBy("customer_id", merged_start.alias("burst_start")).agg(
        F.max("burst_end").alias("burst_end"),
        F.sum("records").alias("records"),
        bool_or("is_new").alias("is_new"),
    )
    superseded = sessionized.filter(~col("is_new") & (start != merged_start))
    return ChangeSet(
        merged.filter("is_new").withColumns(bounds),
        delete=superseded.withColumns(bounds),
    )


def stream_contact_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    max_files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a change log of each customer's email and phone, with old and new values."""
    feed = read_feed_stream(spark, data_dir, max_files_per_batch)
    edits = feed.select(
        "record_id", ARRIVAL_DAY, *_EVENT_KEY_COLUMNS, *CONTACT_CHANNELS
    ).dropna(subset=list(_EVENT_KEY_COLUMNS))
    log_schema = (
        "record_id bigint, column_name string, customer_id bigint, changed_at timestamp_ntz, "
        "old_value string, new_value string"
    )
    state_schema = (
        "customer_id bigint, second bigint, record_id bigint, column_name string, "
        f"created_at timestamp_ntz, value string, {SINCE} bigint, {UNTIL} bigint"
    )
    change_log = OutputView(log_schema, ["record_id", "column_name"], log_changes)
    keys = ["customer_id", "second", *change_log.keys]
    state_spec = StateTable(
        "contact_changes", state_schema, keys, place_values, change_log
    )
    return run_incremental_stream(
        Warehouse(spark, warehouse), state_spec, {"edits": StreamInput(edits)}, interval
    )


def place_values(timeline: Table, edits: InputRecords) -> ChangeSet:
    """Insert new email and phone values into each customer's history, ordered by creation time.

    A stored value's interval runs from the previous value to the next one. Both neighbours of a
    new value are therefore among the rows whose interval contains its timestamp, however distant
    they are, so the rest of the history is not read. Missing values are skipped.
    """
    epoch_second = col("second")
    new_values = unpivot_contacts(
        edits.new, "column_name", ["record_id", *_EVENT_KEY_COLUMNS]
    ).withColumns(
        {
            "second": to_epoch_seconds("created_at"),
            SINCE: lit(-_MAX_EPOCH),
            UNTIL: lit(_MAX_EPOCH),
        }
    )
    existing = lookup_by_keys(
        timeline, new_values.withColumns({SINCE: epoch_second, UNTIL: epoch_second})
    )
    combined = new_values.select(
        *existing.columns, lit(True).alias("is_new")
    ).unionByName(existing.withColumn("is_new", lit(False)))
    value_struct = struct("value", epoch_second, "is_new")
    slices = Slices.fit(
        combined, ["customer_id", "column_name"], ["created_at", "record_id"]
    )
    with_neighbours = slices.measure(
        combined, before=previous_non_null(value_struct), after=next_value(value_struct)
    )
    affected = with_neighbours.filter(
        col("is_new") | col("before.is_new") | col("after.is_new")
    )
    narrowed_bounds = {
        SINCE: greatest(SINCE, "before.second"),
        UNTIL: least(UNTIL, "after.second"),
    }
    return ChangeSet(affected.withColumns(narrowed_bounds))


def log_changes(placed: DataFrame) -> ChangeSet:
    """Derive change log upserts and deletes from newly inserted values.

    An initial value does not count as a change. The log entry for the value following a new one
    may be added, deleted, or updated with a different old value.
    """
    affected = placed.filter(col("is_new") | col("before.is_new")).select(
        "record_id",
        "column_name",
        "customer_id",
        col("created_at").alias("changed_at"),
        col("before.value").alias("old_value"),
        col("value").alias("new_value"),
        "is_new",
    )
    is_changed = col("old_value") != col("new_value")
    return ChangeSet(
        affected.filter(is_changed),
        delete=affected.filter(~is_changed & ~col("is_new")),
    )
