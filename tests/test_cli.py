"""Tests for the CLI, run both in the shared Spark session and as a subprocess."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

from cupel.cli import build_parser, main
from cupel.jobs import JOBS
from cupel.plans.customers import RAW_TABLE, SILVER_TABLE
from cupel.sources.files import input_path
from tests.support import at, data_dir, collect_sorted


def cupel(*args):
    return main([str(arg) for arg in args])


def test_every_job_has_subcommand_and_help_text():
    help_text = build_parser().format_help()
    assert all(
        name.replace("_", "-") in help_text and job.__doc__
        for name, job in JOBS.items()
    )


def test_job_accepts_options_and_writes_output(spark, tmp_path):
    output = tmp_path / "cuts"
    data_args = ("--data", data_dir("sf0.001"))
    assert (
        cupel("approx-split-bounds", *data_args, "--parts", 3, "--output", output) == 0
    )
    assert spark.read.parquet(str(output)).count() == 2
    assert cupel("row-count", *data_args, "--output", output) == 1


def test_job_that_writes_tables_requires_warehouse_option(capsys):
    with pytest.raises(SystemExit):
        cupel("silver-customer", "--data", data_dir("sf0.001"))
    assert "--warehouse" in capsys.readouterr().err


def test_failed_check_returns_status_1_in_strict_mode(spark):
    assert cupel("load-check", "--data", data_dir("sf0.01")) == 0
    assert cupel("load-check", "--data", data_dir("sf0.01"), "--strict") == 1


def test_data_generation_and_maintenance_commands(store, capsys):
    warehouse_args = ("--warehouse", store.storage.root)
    assert (
        cupel(
            "generate",
            *warehouse_args,
            "--rows",
            640,
            "--seed",
            3,
            "--as-of",
            "2020-05-05",
        )
        == 0
    )
    summary_df = store.table(RAW_TABLE).read().selectExpr("count(*)", "max(created_at)")
    assert collect_sorted(summary_df) == [(640, at("2020-05-05"))]
    assert cupel("fill", *warehouse_args, "--target-bytes", 200_000) == 0
    assert cupel("generate-and-cleanse", *warehouse_args, "--rows", 70) == 0
    assert (
        cupel("compact", *warehouse_args)
        == cupel("export", *warehouse_args)
        == cupel("runs", *warehouse_args)
        == 0
    )
    capsys.readouterr()
    assert cupel("superseded", *warehouse_args, "--table", SILVER_TABLE) == 0
    assert len(capsys.readouterr().out.splitlines()) == 1


def test_cleanse_runs_with_proposed_spec(store, tmp_path, capsys):
    source = input_path(data_dir("sf0.001"), "orders")
    assert cupel("propose-spec", "--source", source) == 0
    spec_path = tmp_path / "orders.json"
    spec_path.write_text(capsys.readouterr().out)
    target_args = ("--warehouse", store.storage.root, "--table", "silver.orders")
    assert cupel("cleanse", "--source", source, "--spec", spec_path, *target_args) == 0
    latest_df = store.table("silver.orders").read()
    assert latest_df.count() == latest_df.select("o_custkey").distinct().count()


def test_subprocess_exits_with_status_1_on_failure(tmp_path):
    submit_args = "--conf spark.ui.enabled=false pyspark-shell"
    result = subprocess.run(
        [
            sys.executable,
            "-m",
            "cupel",
            "row-count",
            "--master",
            "local[1]",
            "--data",
            str(tmp_path),
        ],
        cwd=Path(__file__).parents[1],
        env={**os.environ, "PYSPARK_SUBMIT_ARGS": submit_args},
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 1
    assert "row-count failed" in result.stderr
