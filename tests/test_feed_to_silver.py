"""Tests for incremental load outcomes, output tables and crash recovery. All data is synthetic."""

import pytest

from cupel.errors import IncompleteErasureError
from cupel.plans.customers import SILVER_TABLE
from cupel.plans.feed.to_silver import (
    ACCEPTED_TABLE,
    JOURNAL_TABLE,
    OUTCOME_TABLE,
    REJECTED_TABLE,
    feed_to_silver_job,
    load_new_records,
)
from cupel.plans.privacy.erasure import erase_customers
from tests.support import (
    SimulatedCrash,
    at,
    make_df,
    run_duckdb_sql,
    stop_at_publish,
    collect_sorted,
    write_tables,
)


def record(record_id, batch_id, customer_id, day, phone="1", arrived="2026-01-02"):
    timestamps = {"created_at": at(f"2025-01-{day:02d}"), "arrived_at": at(arrived)}
    ids = {"record_id": record_id, "batch_id": batch_id, "customer_id": customer_id}
    return {**ids, **timestamps, "phone": phone, "email": f" R{record_id}@example.com"}


INITIAL_RECORDS = [
    *(
        record(1, 1, 10, 5),
        record(1, 1, 10, 5),
        record(2, 1, 10, 4),
        record(3, 1, 20, 3),
    ),
    *(record(4, 1, 30, 9), record(5, 1, 40, 9, phone=None)),
    *(record(6, 2, 50, 9), record(7, 2, None, 9)),
]
INITIAL_OUTCOMES = [
    "applied",
    "superseded",
    "superseded",
    "erased",
    "rejected",
    "held",
    "held",
]
LATER_RECORDS = [
    record(8, 3, 10, 5, arrived="2026-01-20"),
    record(9, 3, 20, 4, arrived="2026-01-20"),
]
PRIOR_SILVER_ROWS = [(20, "old", "2", "a", "b", "c", at("2025-01-03"), "Old Row")]
ERASURE_ROWS = [
    (30, "erased", None, None),
    (None, "erased", None, None),
    (10, "Erased", None, None),
]


def stored(store, table_name, *columns):
    return collect_sorted(store.table(table_name).read().select(*columns))


def assert_all_loaded_once(store):
    first_run_outcomes = [
        (n, 1, outcome) for n, outcome in enumerate(INITIAL_OUTCOMES, start=1)
    ]
    outcomes = stored(store, OUTCOME_TABLE, "record_id", "run_no", "outcome")
    assert outcomes == [*first_run_outcomes, (8, 2, "superseded"), (9, 2, "applied")]
    assert stored(store, ACCEPTED_TABLE, "record_id") == [(1,), (2,), (3,), (8,), (9,)]
    assert stored(store, REJECTED_TABLE, "record_id") == [(5,), (6,), (7,)]
    silver_rows = stored(store, SILVER_TABLE, "customer_id", "email")
    assert silver_rows == [(10, "r1@example.com"), (20, "r9@example.com")]


def test_load_is_idempotent_and_does_not_persist_erased_values(spark, store, tmp_path):
    tables = {
        "customer_feed": INITIAL_RECORDS + LATER_RECORDS,
        "prior_silver": PRIOR_SILVER_ROWS,
        "retired_key": ERASURE_ROWS,
    }
    folder = write_tables(tmp_path / "data", **tables)
    for _ in range(2):
        feed_to_silver_job(spark, folder, warehouse=store.storage.root)
    assert_all_loaded_once(store)
    warehouse_scan = (
        f"read_parquet('{tmp_path}/warehouse/**/*.parquet', union_by_name = true)"
    )
    emails = run_duckdb_sql(
        f"SELECT DISTINCT lower(trim(email)) FROM {warehouse_scan}", folder
    )[0].to_pylist()
    assert "r5@example.com" in emails and "r4@example.com" not in emails


@pytest.mark.parametrize("published", [1, 2, 3, 4])
def test_next_run_recovers_from_crash_without_original_input(spark, store, published):
    store.table(SILVER_TABLE).replace(make_df(spark, PRIOR_SILVER_ROWS, "prior_silver"))
    erasures_df = make_df(spark, ERASURE_ROWS[:2], "retired_key")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        stop_at_publish(patch, published)
        load_new_records(
            store, make_df(spark, INITIAL_RECORDS, "customer_feed"), erasures_df
        )
    load_new_records(store, make_df(spark, LATER_RECORDS, "customer_feed"), erasures_df)
    assert_all_loaded_once(store)


def test_late_arriving_record_is_validated_with_its_batch(spark, store):
    store.table(SILVER_TABLE).replace(make_df(spark, PRIOR_SILVER_ROWS, "prior_silver"))
    for feed in (INITIAL_RECORDS, [record(11, 2, 60, 1), record(12, 1, 70, 1)]):
        load_new_records(
            store,
            make_df(spark, feed, "customer_feed"),
            make_df(spark, [], "retired_key"),
        )
    late_outcomes = stored(store, OUTCOME_TABLE, "record_id", "run_no", "outcome")[-2:]
    assert late_outcomes == [(11, 2, "held"), (12, 2, "applied")]


def test_erasure_propagates_to_all_tables_and_rerun_does_not_reload_records(
    spark, store, tmp_path
):
    store.table(SILVER_TABLE).replace(make_df(spark, PRIOR_SILVER_ROWS, "prior_silver"))
    feed_df = make_df(spark, INITIAL_RECORDS, "customer_feed")
    empty_erasures_df = make_df(spark, [], "retired_key")
    load_new_records(store, feed_df, empty_erasures_df)
    erasure_requests = [(key, "erased", None, None) for key in (10, 50)]
    folder = write_tables(tmp_path / "data", retired_key=erasure_requests)
    with pytest.raises(IncompleteErasureError) as exc_info:
        erase_customers(spark, folder, warehouse=store.storage.root)
    for table_name in (JOURNAL_TABLE, ACCEPTED_TABLE, REJECTED_TABLE):
        assert set(store.table(table_name).superseded_folders()) & set(
            exc_info.value.folders
        )

    load_new_records(store, feed_df, empty_erasures_df)
    assert stored(store, JOURNAL_TABLE, "record_id") == [(3,), (4,), (5,), (7,)]
    assert stored(store, ACCEPTED_TABLE, "record_id") == [(3,), (4,)]
    assert stored(store, REJECTED_TABLE, "record_id") == [(5,), (7,)]
    assert stored(store, OUTCOME_TABLE, "record_id") == [(n,) for n in range(1, 8)]
