"""Tests for table storage: atomic writes, upserts, and single-writer leases."""

import os
import random
import time
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from cupel.errors import MissingTableError, SchemaError, SettingError, TableBusyError
from cupel.sources import landing
from cupel.sources.landing import append_new_records
from cupel.sources.scratch import SHARED_FOLDER_SETTING, materialize, get_shared_folder
from cupel.sources.table import Table
from tests.support import make_df, collect_sorted

ID_TEXT_SCHEMA = "id bigint, text string"


@pytest.fixture
def table(spark, store):
    seeded_table = store.table("test.pairs")
    seeded_table.replace(make_df(spark, [(1, "old")], ID_TEXT_SCHEMA))
    return seeded_table


def get_data_file_mtimes(table):
    folder = Path(table.data.root.removeprefix("file:"))
    return {path: path.stat().st_mtime_ns for path in folder.glob("**/part-*")}


def lease_folder(table):
    return Path(table.path.removeprefix("file:")) / "_leases"


def test_reading_unpublished_table_raises(store):
    with pytest.raises(MissingTableError):
        store.table("test.nothing").read()


@pytest.mark.parametrize("name", ["plain", "a.b.c", "../a.b", "a.b; drop", "_runs.x"])
def test_invalid_table_names_are_rejected(store, name):
    with pytest.raises(SettingError):
        store.table(name)


def test_replace_preserves_existing_readers_and_data_files(spark, table):
    snapshot_df = table.read()
    mtimes_before = get_data_file_mtimes(table)
    table.replace(make_df(spark, [(2, None)], ID_TEXT_SCHEMA))
    assert collect_sorted(table.read()) == [(2, None)]
    assert (
        collect_sorted(snapshot_df)
        == collect_sorted(table.read(table.version(1)))
        == [(1, "old")]
    )
    assert mtimes_before.items() < get_data_file_mtimes(table).items()
    assert table.superseded_folders() == [table.data.uri(table.version(1).folders[0])]


@pytest.mark.parametrize("partition_by", [None, "id"])
def test_failed_write_leaves_table_unchanged(spark, table, partition_by):
    mtimes_before = get_data_file_mtimes(table)
    failing_expr = when(col("id") == 7, raise_error("stopped")).otherwise("new")
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped"):
        table.replace(
            spark.range(0, 8, 1, 8).withColumn("text", failing_expr), partition_by
        )
    assert collect_sorted(table.read()) == [(1, "old")]
    assert mtimes_before.items() <= get_data_file_mtimes(table).items()
    table.append(make_df(spark, [(2, "next")], ID_TEXT_SCHEMA))
    assert collect_sorted(table.read()) == [(1, "old"), (2, "next")]


def test_rows_that_fail_verification_are_not_published(spark, table):
    def fail_verification(df):
        raise ValueError(df.count())

    with pytest.raises(ValueError, match="2"):
        table.replace(
            make_df(spark, [(2, "a"), (3, "b")], ID_TEXT_SCHEMA),
            verify=fail_verification,
        )
    assert collect_sorted(table.read()) == [(1, "old")]
    assert table.superseded_folders() == []


def test_append_by_name_and_by_position(spark, table):
    table.append(
        make_df(spark, [("named", 0.5, 2)], "text string, extra double, id int")
    )
    table.append(
        make_df(spark, [(3, "placed")], "a bigint, b string"), by_position=True
    )
    assert collect_sorted(table.read()) == [(1, "old"), (2, "named"), (3, "placed")]


@pytest.mark.parametrize(
    ("schema", "by_position"),
    [
        ("id bigint", False),
        ("id string, text string", False),
        ("id double, text string", False),
        ("text string, id bigint", True),
        ("id bigint, text string, extra int", True),
    ],
)
def test_append_rejects_incompatible_schema(spark, table, schema, by_position):
    with pytest.raises(SchemaError):
        table.append(make_df(spark, [], schema), by_position=by_position)
    assert table.version().number == 1


def test_upserts_and_deletes_match_reference_dict(spark, table, monkeypatch):
    monkeypatch.setattr("cupel.sources.table.MAX_CHANGE_SETS", 2)
    rng = random.Random(7)
    expected = {key: f"{rng.getrandbits(64):x}" for key in range(1000)}
    table.replace(make_df(spark, expected.items(), ID_TEXT_SCHEMA).coalesce(1))
    base_folders = table.version().folders
    change_set_counts = []
    for step, batch_size in enumerate([200, 12, 12, 12, 12, 12, 2000]):
        keys = rng.sample(range(1000 - 2 * batch_size, 1000 + batch_size), batch_size)
        rows = {key: rng.choice([None, f"step {step}"]) for key in keys[4:]}
        deletes_df = make_df(spark, [(key,) for key in keys[:4]], "id bigint").coalesce(
            1
        )
        version = table.upsert(
            make_df(spark, rows.items(), ID_TEXT_SCHEMA).coalesce(1),
            ["id"],
            delete=deletes_df,
        )
        expected = {
            key: text for key, text in (expected | rows).items() if key not in keys[:4]
        }
        assert dict(collect_sorted(table.read())) == expected
        change_set_counts.append(len(version.changes))
        assert (list(version.folders) == list(base_folders)) == (batch_size < 2000)
    assert (
        change_set_counts[:2] == [1, 2]
        and max(change_set_counts) == 2
        and change_set_counts[-1] == 0
    )


def test_write_in_progress_is_not_listed_as_superseded(spark, table):
    with table.writing():
        table.stage(make_df(spark, [(2, "coming")], ID_TEXT_SCHEMA))
        assert Table(spark, table.path).superseded_folders() == []


def test_empty_append_or_upsert_is_noop(spark, table):
    empty_df = make_df(spark, [], ID_TEXT_SCHEMA)
    assert table.append(empty_df).number == table.upsert(empty_df, ["id"]).number == 1


def test_append_new_records_is_idempotent_and_writes_only_affected_partitions(
    spark, store
):
    schema = "id bigint, day date"
    table = store.table("test.landed")
    initial_rows = [(1, date(2024, 1, 1)), (2, date(1, 1, 1)), (3, None)]
    append_new_records(table, make_df(spark, initial_rows * 2, schema), "id", "day")
    mtimes_before = get_data_file_mtimes(table)
    for _ in range(2):
        append_new_records(
            table, make_df(spark, [*initial_rows[1:], (4, None)], schema), "id", "day"
        )
    assert collect_sorted(table.read()) == [*initial_rows, (4, None)]
    added_files = get_data_file_mtimes(table).items() - mtimes_before.items()
    assert [path.parts[-3] for path, _ in added_files] == [
        "day=__HIVE_DEFAULT_PARTITION__"
    ]
    table.compact()
    assert collect_sorted(table.read()) == [*initial_rows, (4, None)]
    assert len(table.version().folders) == 3


def test_compacting_closed_partitions_preserves_incremental_reads(
    spark, store, monkeypatch
):
    monkeypatch.setattr(landing, "MAX_FOLDERS_PER_PARTITION", 1)
    table = store.table("test.landed")

    def append_rows(*rows):
        return append_new_records(
            table, make_df(spark, rows, "id bigint, day int"), "id", "day"
        )

    append_rows((1, 1), (2, 2))
    processed_version = append_rows((3, 1), (4, 2))
    landing.compact_closed_partitions(table)
    partitions = sorted(folder.partition("/")[0] for folder in table.version().folders)
    assert partitions == ["day=1", "day=2", "day=2"]
    append_rows((1, 1), (5, 1))
    old_rows, new_rows = (
        collect_sorted(table.read(version))
        for version in table.split_at(processed_version.number)
    )
    assert (old_rows, new_rows) == ([(1, 1), (2, 2), (3, 1), (4, 2)], [(5, 1)])


def test_concurrent_writer_is_rejected_until_lease_is_released(spark, table):
    other_writer = Table(spark, table.path)
    df = make_df(spark, [(2, "rival")], ID_TEXT_SCHEMA)
    with table.writing(), pytest.raises(TableBusyError):
        other_writer.replace(df)
    other_writer.replace(df)
    assert collect_sorted(table.read()) == [(2, "rival")]


def test_long_running_write_renews_lease(spark, table):
    with Table(spark, table.path, lease_seconds=3).writing():
        time.sleep(3.5)
        with pytest.raises(TableBusyError):
            Table(spark, table.path, lease_seconds=3).compact()


def test_restart_waits_for_orphaned_lease_to_expire(spark, table):
    orphaned_lease = lease_folder(table) / "killed.lease"
    orphaned_lease.touch()
    time.sleep(1)
    Table(spark, table.path, lease_seconds=3).compact()
    assert time.time() - orphaned_lease.stat().st_mtime >= 3


def test_competing_lease_claim_does_not_fail_active_writer(spark, table):
    with table.writing():
        (lease_folder(table) / "rival.claim").touch()
        table.replace(make_df(spark, [(2, "new")], ID_TEXT_SCHEMA))
    assert collect_sorted(table.read()) == [(2, "new")]


def test_writer_with_expired_lease_cannot_publish_after_takeover(spark, table):
    with table.writing():
        staged = table.stage(make_df(spark, [(2, "stalled")], ID_TEXT_SCHEMA))
        for lease_file in lease_folder(table).iterdir():
            os.utime(lease_file, (0, 0))
        Table(spark, table.path).replace(
            make_df(spark, [(3, "restarted")], ID_TEXT_SCHEMA)
        )
        with pytest.raises(TableBusyError):
            table.publish(staged)
    assert collect_sorted(table.read()) == [(3, "restarted")]


def test_materialize_writes_to_shared_folder(spark):
    configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    assert get_shared_folder(spark) == (
        configured_folder or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        get_shared_folder(spark) in path
        for path in materialize(spark.range(3)).inputFiles()
    )
