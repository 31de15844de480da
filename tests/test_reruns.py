"""Tests for jobs that write tables: stored output, crash recovery and idempotent reruns."""

import itertools
import shutil

import pytest
from pyspark.sql.functions import col, lit

from cupel.errors import (
    IncompleteErasureError,
    LoadCheckError,
)
from cupel.jobs import JOBS, get_reference_sql
from cupel.operators.cleansing import cleanse
from cupel.plans.customers import RAW_TABLE, SILVER_CUSTOMER, SILVER_TABLE
from cupel.plans.feed.loads import BATCH_STATUS_TABLES, check_batch_counts
from cupel.plans.privacy.erasure import SOURCE_TO_STORED_TABLE, list_derived_tables
from cupel.plans.versions.raw_rows import ARCHIVE_TABLE, split_old_versions
from cupel.sources.files import read_input
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    at,
    make_df,
    run_duckdb_sql,
    stop_at_publish,
    collect_sorted,
    write_tables,
)


def run(spark, job_name, input_dir, store):
    return JOBS[job_name](spark, input_dir, warehouse=store.storage.root)


def run_with_injected_crashes(spark, monkeypatch, job_name, input_dir, store):
    """Crash the job at its first publish, then its second, and so on until a run completes."""
    for publish_count in itertools.count():
        with monkeypatch.context() as patch:
            stop_at_publish(patch, after=publish_count)
            try:
                return run(spark, job_name, input_dir, store)
            except SimulatedCrash:
                continue


def test_incremental_merge_is_idempotent(spark, monkeypatch, odd_dir, store):
    name = "silver_incremental_merge"
    merged_df = run_with_injected_crashes(spark, monkeypatch, name, odd_dir, store)
    assert_same_rows(merged_df, run_duckdb_sql(get_reference_sql(JOBS[name]), odd_dir))
    version = store.table(SILVER_TABLE).version()
    assert_same_rows(
        run(spark, name, odd_dir, store), merged_df.withColumn("action", lit("kept"))
    )
    assert store.table(SILVER_TABLE).version() == version


@pytest.mark.parametrize(
    "name", ["export_files_to_raw", "typed_table_append", "customer_history"]
)
def test_crashes_and_reruns_produce_same_output(
    spark, monkeypatch, odd_dir, store, name
):
    expected = run_duckdb_sql(get_reference_sql(JOBS[name]), odd_dir)
    assert_same_rows(
        run_with_injected_crashes(spark, monkeypatch, name, odd_dir, store), expected
    )
    assert_same_rows(run(spark, name, odd_dir, store), expected)


def test_quarantined_lines_retain_file_text_and_reason(spark, odd_dir, store):
    rejected_df = run(spark, "export_files_to_raw", odd_dir, store).filter(
        "status != 'loaded'"
    )
    expected_df = read_input(spark, odd_dir, "export_line").join(
        rejected_df.select("line_id", "status"), "line_id"
    )
    assert_same_rows(store.table("quarantine.export_line").read(), expected_df)


def test_backfill_stores_each_record_exactly_once_across_reruns(
    spark, monkeypatch, odd_dir, store
):
    run_with_injected_crashes(
        spark, monkeypatch, "backfill_late_months", odd_dir, store
    )
    assert (
        run(spark, "backfill_late_months", odd_dir, store).filter("rewritten").isEmpty()
    )
    stored_df = store.table("raw.customer_by_month").read().drop("created_month")
    assert_same_rows(stored_df, read_input(spark, odd_dir, "customer_feed").distinct())


def test_quality_gate_routes_each_batch_to_exactly_one_table(
    spark, monkeypatch, odd_dir, store
):
    run_with_injected_crashes(spark, monkeypatch, "feed_quality_gate", odd_dir, store)
    status_df = run(spark, "feed_quality_gate", odd_dir, store)
    feed_df = read_input(spark, odd_dir, "customer_feed").distinct()
    for status, table_name in (
        ("admitted", "raw.admitted_feed"),
        ("held", "quarantine.held_feed"),
    ):
        batches_df = status_df.filter(col("verdict") == status)
        assert not batches_df.isEmpty()
        expected_df = feed_df.join(batches_df, "batch_id", "left_semi").select(
            *feed_df.columns
        )
        assert_same_rows(store.table(table_name).read(), expected_df)


@pytest.mark.parametrize(
    ("name", "other_table"),
    [
        ("quarantine_rejected_rows", "raw.accepted_customer"),
        ("prune_old_versions", "archive.customer"),
    ],
)
def test_union_of_outputs_equals_input(
    spark, monkeypatch, odd_dir, store, name, other_table
):
    run_with_injected_crashes(spark, monkeypatch, name, odd_dir, store)
    result_df = run(spark, name, odd_dir, store).drop("missing")
    combined_df = result_df.unionByName(store.table(other_table).read())
    assert_same_rows(combined_df, read_input(spark, odd_dir, "raw_customer"))


def test_pruning_preserves_silver_output_and_is_idempotent(spark, odd_dir, store):
    pruned_df = run(spark, "prune_old_versions", odd_dir, store)
    raw_df = read_input(spark, odd_dir, "raw_customer")
    assert pruned_df.count() < raw_df.count()
    assert_same_rows(
        cleanse(pruned_df, SILVER_CUSTOMER), cleanse(raw_df, SILVER_CUSTOMER)
    )
    assert split_old_versions(pruned_df)[1].isEmpty()


def test_snapshots_are_partitioned_by_year(spark, odd_dir, store):
    run(spark, "year_end_snapshots", odd_dir, store)
    partition_dirs = store.table("silver.year_end_customer").version().folders
    assert [path.partition("/")[0] for path in partition_dirs] == [
        f"snapshot_year={year}" for year in range(2021, 2026)
    ]


def test_erasure_purges_rows_from_all_files_of_stored_tables(
    spark, monkeypatch, odd_dir, store
):
    run_with_injected_crashes(spark, monkeypatch, "erase_customers", odd_dir, store)
    assert (
        run(spark, "erase_customers", odd_dir, store)
        .filter("rows_removed > 0")
        .isEmpty()
    )
    erased_df = read_input(spark, odd_dir, "retired_key").filter("reason = 'erased'")
    for source_name, table_name in SOURCE_TO_STORED_TABLE.items():
        source_df = read_input(spark, odd_dir, source_name)
        all_files_df = spark.read.parquet(
            f"{store.table(table_name).data.root}/write_id=*"
        )
        assert_same_rows(
            all_files_df,
            source_df.join(erased_df, "customer_id", "left_anti").select(
                *source_df.columns
            ),
        )


def test_erasure_propagates_to_derived_tables_and_preserves_other_rows(
    spark, odd_dir, store
):
    jobs = ("feed_quality_gate", "quarantine_rejected_rows", "stream_feed_to_raw")
    for job in jobs:
        run(spark, job, odd_dir, store)
    snapshots = {name: store.table(name).read() for name in list_derived_tables(store)}
    assert {
        "raw.admitted_feed",
        "raw.landed_feed",
        "quarantine.rejected_customer",
    } <= set(snapshots)
    with pytest.raises(IncompleteErasureError):
        run(spark, "erase_customers", odd_dir, store)
    erased_df = read_input(spark, odd_dir, "retired_key").filter("reason = 'erased'")
    for name, df in snapshots.items():
        expected_df = df.join(erased_df, "customer_id", "left_anti").select(*df.columns)
        assert_same_rows(store.table(name).read(), expected_df)


def test_erasure_after_crashed_pruning_keeps_remaining_rows_exactly_once(
    spark, monkeypatch, store, tmp_path
):
    rows = [
        {"customer_id": key, "phone": str(n), "created_at": at(f"201{n}-01-01")}
        for key in (1, 2)
        for n in range(8)
    ]
    erasure_request = {"customer_id": 1, "reason": "erased"}
    input_dir = write_tables(
        tmp_path / "in", raw_customer=rows, retired_key=[erasure_request]
    )
    raw_table = store.table(RAW_TABLE)
    archive_table = store.table(ARCHIVE_TABLE)
    raw_table.replace(read_input(spark, input_dir, "raw_customer"))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        stop_at_publish(patch, after=1)
        run(spark, "prune_old_versions", input_dir, store)
    with pytest.raises(IncompleteErasureError) as exc_info:
        run(spark, "erase_customers", input_dir, store)
    assert set(archive_table.superseded_folders()) & set(exc_info.value.folders)

    run(spark, "prune_old_versions", input_dir, store)
    assert not archive_table.read().isEmpty()
    remaining_df = (
        raw_table.read()
        .unionByName(archive_table.read())
        .select("customer_id", "phone")
    )
    assert sorted(map(tuple, remaining_df.collect())) == [(2, str(n)) for n in range(8)]


def test_repeated_pruning_keeps_each_row_in_exactly_one_table(
    spark, monkeypatch, odd_dir, store
):
    raw_table = store.table(RAW_TABLE)
    archive_table = store.table(ARCHIVE_TABLE)
    loaded_df = run(spark, "typed_table_append", odd_dir, store)
    for crash_first in (False, True):
        if crash_first:
            raw_table.append(loaded_df)
            with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
                stop_at_publish(patch, after=1)
                run(spark, "prune_old_versions", odd_dir, store)
            raw_table.append(loaded_df)
            loaded_df = loaded_df.union(loaded_df).union(loaded_df)
        run_with_injected_crashes(
            spark, monkeypatch, "prune_old_versions", odd_dir, store
        )
        run(spark, "prune_old_versions", odd_dir, store)
        assert not archive_table.read().isEmpty()
        assert_same_rows(raw_table.read().union(archive_table.read()), loaded_df)


def test_entire_batch_is_rerouted_when_late_records_change_its_status(
    spark, monkeypatch, store, tmp_path
):
    def make_record(record_id, batch_id, phone):
        timestamp = at("2026-01-01")
        ids = {"record_id": record_id, "batch_id": batch_id, "customer_id": record_id}
        return {**ids, "arrived_at": timestamp, "created_at": timestamp, "phone": phone}

    feeds = [
        [make_record(1, 1, "1"), make_record(2, 2, None), make_record(3, 3, None)],
        [make_record(4, 1, None), *(make_record(n, 2, "1") for n in (5, 6, 7))],
        [make_record(8, 4, "1")],
    ]
    for index, feed in enumerate(feeds):
        input_dir = write_tables(tmp_path / str(index), customer_feed=feed)
        if index == 1:
            # The crash leaves both batches in both tables; the next feed contains neither batch.
            with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
                stop_at_publish(patch, after=2)
                run(spark, "feed_quality_gate", input_dir, store)
            continue
        status_df = run(spark, "feed_quality_gate", input_dir, store)
        assert status_df.count() == len({row["batch_id"] for row in feed})
    ids_by_status = {
        status: collect_sorted(store.table(name).read().select("record_id"))
        for status, name in BATCH_STATUS_TABLES.items()
    }
    assert ids_by_status == {
        "admitted": [(2,), (5,), (6,), (7,), (8,)],
        "held": [(1,), (3,), (4,)],
    }
    status_df = store.table("audit.feed_verdict").read().select("batch_id", "verdict")
    assert collect_sorted(status_df) == [
        (1, "held"),
        (2, "admitted"),
        (3, "held"),
        (4, "admitted"),
    ]


def test_strict_load_check_fails_only_beyond_allowed_deviation(spark):
    feed_df = make_df(
        spark, [(1, 1), (1, 1), (2, 1), (3, 9)], "record_id bigint, batch_id bigint"
    )
    batches_df = make_df(
        spark, [(1, 3), (2, None)], "batch_id bigint, target_rows bigint"
    )
    report_df = check_batch_counts(
        feed_df, batches_df, allowed_deviation=1, strict=True
    )
    assert [row[-1] for row in collect_sorted(report_df)] == [
        "ok",
        "no_target",
        "unplanned",
    ]
    with pytest.raises(LoadCheckError, match="1 loads"):
        check_batch_counts(feed_df, batches_df, strict=True)
