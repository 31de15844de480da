"""Tests comparing jobs with their reference SQL in DuckDB, and edge-case checks for the rest."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cupel.jobs import JOBS, get_reference_sql
from cupel.plans.privacy.copies import SECRET_VARIABLE
from tests.support import assert_same_rows, data_dir, run_duckdb_sql

# The excluded job starts three Spark apps; test_layers.py checks it against SQL on the same tables.
IN_PROCESS_JOBS = [name for name in JOBS if name != "layers_across_processes"]
JOBS_WITH_SQL = [name for name in IN_PROCESS_JOBS if get_reference_sql(JOBS[name])]
JOBS_WITHOUT_SQL = [name for name in IN_PROCESS_JOBS if name not in JOBS_WITH_SQL]
JOBS_WITH_SHARED_CATALOG_NAME = ["publish_silver_by_name"]


@pytest.fixture(scope="module")
def other_session(spark):
    """Return a session with auto-broadcast joins off (to mimic large tables) and ANSI mode off."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.ansi.enabled", "false")
    return session


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, other_session, odd_dir, empty_dir, name):
    def verify_and_count_rows(session, input_dir):
        expected = run_duckdb_sql(get_reference_sql(JOBS[name]), input_dir)
        assert_same_rows(JOBS[name](session, input_dir), expected)
        return expected.num_rows

    # Query planning dominates on inputs this small, so run the cases concurrently.
    with ThreadPoolExecutor(
        1 if name in JOBS_WITH_SHARED_CATALOG_NAME else None
    ) as pool:
        sample_future = pool.submit(verify_and_count_rows, spark, data_dir("sf0.01"))
        edge_case_future = pool.submit(verify_and_count_rows, spark, odd_dir)
        other_session_future = pool.submit(
            verify_and_count_rows, other_session, odd_dir
        )
        empty_future = pool.submit(verify_and_count_rows, spark, empty_dir)
    assert sample_future.result() > 0
    assert edge_case_future.result() == other_session_future.result() > 0
    empty_future.result()


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_edge_case_and_empty_inputs_give_same_schema(
    spark, monkeypatch, odd_dir, empty_dir, name
):
    # Dummy secret for testing only.
    monkeypatch.setenv(SECRET_VARIABLE, "not a real secret")
    with ThreadPoolExecutor() as pool:
        edge_case, empty = pool.map(
            lambda path: JOBS[name](spark, path).toArrow(), (odd_dir, empty_dir)
        )
    assert edge_case.num_rows > 0
    assert (edge_case.schema.names, edge_case.schema.types) == (
        empty.schema.names,
        empty.schema.types,
    )
