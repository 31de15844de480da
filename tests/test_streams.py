"""Tests for streaming jobs with incremental input, late records and restarts."""

import random
import threading
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cupel.errors import SchemaError, TableBusyError
from cupel.jobs import JOBS
from cupel.streaming.edits import stream_contact_changes, stream_edit_bursts
from cupel.streaming.layers import stream_feed_to_raw, stream_silver_upsert
from cupel.streaming.monitoring import stream_batch_completion
from tests.support import (
    make_arrow_table,
    at,
    collect_sorted,
)

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]


def add_input_file(input_dir, table_name, rows):
    """Atomically add a Parquet file to a table by writing to a hidden name, then renaming it."""
    table_dir = Path(input_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, table_name), table_dir / ".incoming")
    (table_dir / ".incoming").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def make_edit_record(record_id, created_at, **overrides):
    defaults = {"batch_id": 1, "arrived_at": at("2026-01-01"), "customer_id": 1}
    return {
        "record_id": record_id,
        "created_at": at(created_at),
        **defaults,
        **overrides,
    }


def test_late_record_moves_batch_completion_time_earlier(spark, tmp_path):
    def ingest_and_get_status(*arrivals):
        rows = [
            make_edit_record(record_id, None, arrived_at=at(ts))
            for record_id, ts in arrivals
        ]
        add_input_file(tmp_path, "customer_feed", rows)
        (batch_row,) = collect_sorted(
            stream_batch_completion(spark, tmp_path, warehouse=tmp_path / "store")
        )
        return batch_row[2:]

    opened_at = "2026-01-01 10:00"
    hour_later = "2026-01-01 11:00"
    next_day = "2026-01-02 09:00"
    add_input_file(tmp_path, "load_batch", [(1, None, at(opened_at), 2)])
    assert ingest_and_get_status((1, hour_later)) == (1, None, "incomplete")
    assert ingest_and_get_status((2, next_day), (3, next_day)) == (
        3,
        at(next_day),
        "late",
    )
    assert ingest_and_get_status((4, opened_at)) == (4, at(hour_later), "on_time")


def test_state_is_rebuilt_from_landed_records_on_schema_mismatch(
    spark, tmp_path, store
):
    def run_and_get_changes():
        changes_df = stream_contact_changes(
            spark, tmp_path, warehouse=store.storage.root
        )
        return collect_sorted(changes_df.select("record_id", "old_value", "new_value"))

    edits = [
        make_edit_record(1, "2020-01-01", phone="1"),
        make_edit_record(3, "2020-01-03", phone="2"),
    ]
    add_input_file(tmp_path, "customer_feed", edits)
    assert run_and_get_changes() == [(3, "1", "2")]
    store.table("stream.contact_changes_state").replace(spark.range(1))
    add_input_file(
        tmp_path, "customer_feed", [make_edit_record(2, "2020-01-02", phone="2")]
    )
    assert run_and_get_changes() == [(2, "1", "2")]


def test_late_record_merges_two_edit_bursts(spark, tmp_path):
    def ingest_and_get_bursts(*rows):
        add_input_file(tmp_path, "customer_feed", rows)
        return [
            row[1:]
            for row in collect_sorted(
                stream_edit_bursts(spark, tmp_path, warehouse=tmp_path / "store")
            )
        ]

    start = "2020-01-01 10:00"
    end = "2020-01-01 11:00"
    assert (
        len(ingest_and_get_bursts(make_edit_record(1, start), make_edit_record(2, end)))
        == 2
    )
    assert ingest_and_get_bursts(
        make_edit_record(3, "2020-01-01 10:30"), make_edit_record(1, start)
    ) == [(at(start), at(end), 3)]


def test_late_record_supersedes_logged_change(spark, tmp_path):
    def ingest_and_get_changes(*rows):
        add_input_file(tmp_path, "customer_feed", rows)
        changes_df = stream_contact_changes(
            spark, tmp_path, warehouse=tmp_path / "store"
        )
        return collect_sorted(changes_df.select("record_id", "old_value", "new_value"))

    first_edit = make_edit_record(1, "2020-01-01", phone="1")
    last_edit = make_edit_record(3, "2020-01-03", phone="2")
    assert ingest_and_get_changes(first_edit, last_edit) == [(3, "1", "2")]
    assert ingest_and_get_changes(make_edit_record(2, "2020-01-02", phone=" 2")) == [
        (2, "1", "2")
    ]


def test_upsert_breaks_ties_across_micro_batches_by_first_name(spark, tmp_path):
    # Sorting by the concatenated full name would give the opposite order.
    for record_id, first_name, last_name in [
        (1, "Ann Lee", "A"),
        (2, "Ann", "Z"),
        (3, "Ann Lee", "A"),
    ]:
        row = make_edit_record(
            record_id,
            "2020-01-01",
            phone="1",
            first_name=first_name,
            last_name=last_name,
        )
        add_input_file(tmp_path, "customer_feed", [row])
    silver_df = stream_silver_upsert(spark, tmp_path, max_files_per_batch=1)
    assert collect_sorted(silver_df.select("full_name")) == [("Ann Z",)]


def test_empty_input_directory_produces_empty_table(spark, tmp_path):
    (tmp_path / "customer_feed.parquet").mkdir()
    assert stream_edit_bursts(spark, tmp_path).isEmpty()


def test_rejects_feed_with_missing_column(spark, tmp_path):
    pq.write_table(
        make_arrow_table([], "raw_customer"), tmp_path / "customer_feed.parquet"
    )
    with pytest.raises(SchemaError, match="record_id"):
        stream_feed_to_raw(spark, tmp_path)


def test_stream_with_trigger_interval_keeps_running_and_rejects_second_run(
    spark, tmp_path, store
):
    def wait_for_row_count(expected_count):
        deadline = time.monotonic() + 60
        while not (
            landing_table.exists() and landing_table.read().count() == expected_count
        ):
            assert time.monotonic() < deadline
            time.sleep(0.2)

    landing_table = store.table("raw.landed_feed")
    options = {"warehouse": store.storage.root, "interval": "200 milliseconds"}
    add_input_file(tmp_path, "customer_feed", [make_edit_record(1, None)])
    thread = threading.Thread(
        target=stream_feed_to_raw, args=(spark, tmp_path), kwargs=options
    )
    thread.start()
    try:
        wait_for_row_count(1)
        with pytest.raises(TableBusyError):
            stream_feed_to_raw(spark, tmp_path, warehouse=store.storage.root)
        add_input_file(
            tmp_path,
            "customer_feed",
            [make_edit_record(1, None), make_edit_record(2, None)],
        )
        wait_for_row_count(2)
    finally:
        for query in spark.streams.active:
            query.stop()
        thread.join()
