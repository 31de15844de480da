"""Tests for resolving tables by name across processes through a persistent embedded catalog."""

import json
import os
import signal
import subprocess
import sys
from pathlib import Path
from unittest import mock

import pytest

from cupel.errors import CommandError
from cupel.jobs import get_reference_sql
from cupel.plans.customers import RAW_TABLE, SILVER_TABLE
from cupel.plans.ingest.batches import refresh_raw_layer
from cupel.plans.silver.layers import (
    cleanse_by_name,
    layers_across_processes,
    report_by_name,
)
from cupel.processes import build_command_settings, room_for_commands, run_command
from cupel.session import get_persistent_catalog_settings
from tests.support import assert_same_rows, data_dir, run_duckdb_sql

# Publishes a narrower key type. The process and its JVM are killed after the catalog location is
# updated but before the catalog schema is.
KILLED_WRITER_SCRIPT = """
import os, signal, sys
from cupel.session import start_session
from cupel.sources import catalog
from cupel.sources.warehouse import Warehouse

spark = start_session("writer", "local[2]", {"spark.ui.enabled": "false"}, sys.argv[1])
store = Warehouse(spark, sys.argv[1])
for column in ("string(id) AS id", "int(id) AS id", "id"):
    store.publish("other.numbers", spark.range(3).selectExpr(column), source_table=column)
set_columns = catalog._set_columns

def set_or_die(spark, name, columns):
    if columns.simpleString() == "struct<id:int>":
        os.killpg(0, signal.SIGKILL)
    set_columns(spark, name, columns)

catalog._set_columns = set_or_die
store.publish("other.numbers", spark.range(5).selectExpr("int(id) AS id"))
"""

PLAIN_READER_SCRIPT = """
import json, sys
from pyspark.sql import SparkSession

builder = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
spark = builder.config(map=json.loads(sys.argv[1])).getOrCreate()
tables = [spark.table(name) for name in sys.argv[2:]]
print(json.dumps([[table.count(), dict(table.dtypes)] for table in tables]))
assert "cupel" not in sys.modules
"""


def run_script(code, *args, folder):
    return subprocess.run(
        [sys.executable, "-c", code, *args],
        cwd=folder,
        env={**os.environ, "PYTHONPATH": str(Path(__file__).parents[1])},
        start_new_session=True,
        capture_output=True,
        text=True,
        timeout=600,
    )


def test_catalog_tables_persist_after_writer_exits_or_is_killed(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    warehouse = str(tmp_path / "ware house")
    expected = run_duckdb_sql(get_reference_sql(layers_across_processes), input_dir)
    assert_same_rows(
        layers_across_processes(spark, input_dir, warehouse=warehouse), expected
    )

    writer = run_script(KILLED_WRITER_SCRIPT, warehouse, folder=tmp_path)
    assert writer.returncode == -signal.SIGKILL, writer.stderr
    settings = json.dumps(get_persistent_catalog_settings(warehouse))
    table_names = (RAW_TABLE, SILVER_TABLE)
    reader = run_script(
        PLAIN_READER_SCRIPT, settings, *table_names, "other.numbers", folder=tmp_path
    )
    assert reader.returncode == 0, reader.stderr
    *customer_summaries, numbers_summary = json.loads(reader.stdout.splitlines()[-1])
    assert [row_count for row_count, _ in customer_summaries] == expected[
        "row_count"
    ].to_pylist()
    for _, dtypes in customer_summaries:
        assert (dtypes["customer_id"], dtypes["created_at"]) == (
            "bigint",
            "timestamp_ntz",
        )
    assert numbers_summary == [5, {"id": "bigint"}]


def test_cleansing_fails_without_the_raw_table(spark, tmp_path):
    with pytest.raises(CommandError, match=r"(?s)status 1.*no table raw\.customer"):
        run_command(spark, ["cleanse-by-name", "--warehouse", tmp_path])


def test_steps_overwrite_existing_tables_on_edge_case_and_empty_inputs(
    spark, store, odd_dir, empty_dir
):
    for input_dir in (odd_dir, empty_dir, odd_dir):
        refresh_raw_layer(spark, input_dir, warehouse=store.storage.root)
        cleanse_by_name(store)
        expected = run_duckdb_sql(get_reference_sql(layers_across_processes), input_dir)
        assert_same_rows(report_by_name(spark), expected)


def test_command_uses_one_executor_with_all_cores_on_local_cluster():
    caller_settings = {
        "spark.executor.memory": "2g",
        "spark.executor.cores": "4",
        "spark.app.name": "caller",
    }
    settings = build_command_settings("local-cluster[3, 4, 4096]", caller_settings)
    assert settings["spark.master"] == "local-cluster[1,12,4096]"
    assert (settings["spark.executor.cores"], settings["spark.executor.memory"]) == (
        "12",
        "2g",
    )
    assert build_command_settings("yarn", caller_settings) == {
        "spark.master": "yarn",
        "spark.executor.memory": "2g",
        "spark.executor.cores": "4",
        "spark.ui.enabled": "false",
    }


def test_standalone_executors_are_released_for_commands_and_restored_on_failure():
    mock_spark = mock.MagicMock()
    # The master URL is a dummy value.
    mock_spark.sparkContext.master = "spark://master.example:7077"
    jvm_context = mock_spark.sparkContext._jsc.sc()
    with pytest.raises(CommandError), room_for_commands(mock_spark):
        assert jvm_context.requestTotalExecutors.call_args.args[0] == 0
        jvm_context.killExecutors.assert_called_once_with(jvm_context.getExecutorIds())
        raise CommandError("stopped")
    assert jvm_context.requestTotalExecutors.call_args.args[0] > 0
