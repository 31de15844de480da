"""Shared test helpers for locating datasets, building test data and comparing with DuckDB."""

import math
import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel.schemas import CUSTOMER_FEED, LOAD_BATCH, RAW_CUSTOMER
from cupel.sources.scratch import materialize
from cupel.sources.table import Table

SCHEMAS = {
    "raw_customer": RAW_CUSTOMER,
    "customer_feed": CUSTOMER_FEED,
    "load_batch": LOAD_BATCH,
    "prior_silver": "customer_id bigint, email string, phone string, address string, city string, "
    "country string, created_at timestamp_ntz, full_name string",
    "staged_customer": "stage_id bigint, customer_id string, created_at string, last_name string, "
    "first_name string, email string, phone string, address string, city string, country string, "
    "source_system string",
    "export_line": "line_id bigint, file_name string, line string",
    "retired_key": "customer_id bigint, reason string, merged_into bigint, "
    "retired_at timestamp_ntz",
    "match_review": "pair_id bigint, left_id bigint, right_id bigint, queued_at timestamp_ntz, "
    "same_person boolean",
    "junk_review": "review_id bigint, queued_at timestamp_ntz, customer_id bigint, "
    "first_name string, last_name string, email string, phone string, address string, city string, "
    "country string, created_at timestamp_ntz, is_junk boolean",
    "known_country": "country string, dial_code string, aliases array<string>",
    "known_city": "city string, country string",
    "customer": "c_custkey bigint, c_name string, c_acctbal double",
    "lineitem": "l_orderkey bigint, l_linenumber int, l_quantity double, l_returnflag string, "
    "l_shipdate timestamp_ntz",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
    "o_orderdate timestamp_ntz, o_orderpriority string",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, "
    "value double, props string",
}

Record = Mapping[str, object]


def data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor, such as `sf0.01`."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def make_arrow_table(records: Iterable[Record | Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from dicts or tuples, filling missing columns with nulls."""
    arrow_schema = to_arrow_schema(_resolve_schema(schema))
    row_dicts = [
        r if isinstance(r, Mapping) else dict(zip(arrow_schema.names, r))
        for r in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(
    spark: SparkSession, records: Iterable[Record | Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame from records; `schema` is a DDL string or an input table name."""
    return spark.createDataFrame(
        make_arrow_table(records, schema), _resolve_schema(schema)
    )


def write_tables(folder: Path, **tables: Iterable[Record | Sequence]) -> str:
    """Write all input tables to `folder` as Parquet, leaving unspecified tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(tables.get(name, []), name), folder / f"{name}.parquet"
        )
    return str(folder)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = [tuple(record.values()) for record in records(df)]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_duckdb_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `folder` registered as a same-named view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and rounding floats to 9 places."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _get_column_types(actual_table) == _get_column_types(expected_table)
    actual_rows = _to_row_counter(actual_table)
    expected_rows = _to_row_counter(expected_table)
    unexpected = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert not unexpected and not missing, (
        f"{unexpected.total()} unexpected rows, such as {list(unexpected)[:3]}; "
        f"{missing.total()} missing rows, such as {list(missing)[:3]}"
    )


def assert_binomial(count: int, trials: int, prob: float) -> None:
    """Assert that `count` is within five standard deviations of the binomial mean."""
    assert abs(count - trials * prob) <= 5 * math.sqrt(trials * prob * (1 - prob)) + 1


class SimulatedCrash(Exception):
    """Raised to simulate a failure that interrupts a run."""


def stop_at_publish(monkeypatch, after: int = 0) -> None:
    """Allow `after` publishes across all tables, then raise SimulatedCrash on the next."""
    original_publish = Table.publish
    allowed_calls = iter(range(after))

    def publish_or_crash(*args):
        if next(allowed_calls, None) is None:
            raise SimulatedCrash
        return original_publish(*args)

    monkeypatch.setattr(Table, "publish", publish_or_crash)


def inject_writes_between_range_reads(
    monkeypatch, module, writes: Iterable[Callable]
) -> list[int]:
    """Patch `module` so the next write commits between a read's first and remaining ranges.

    Returns a list that accumulates the row count of each patched read.
    """
    pending_writes, row_counts = iter(writes), []

    def materialize_with_interleaved_write(df: DataFrame) -> DataFrame:
        first_partition = materialize(df.where("spark_partition_id() = 0"))
        next(pending_writes, lambda: None)()
        materialized_df = materialize(
            first_partition.union(materialize(df.where("spark_partition_id() > 0")))
        )
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(module, "materialize", materialize_with_interleaved_write)
    return row_counts


class StageMetrics(NamedTuple):
    """Shuffle write metrics: total bytes and the highest average rows per task of any stage."""

    shuffled_bytes: int
    rows_per_task: float


def measure_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> StageMetrics:
    """Run `action` and aggregate the stage metrics of the Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # Stage info may be missing: past its retention limit, Spark evicts skipped stages first.
    stages = [
        status_store.lastStageAttempt(n) for n in stage_ids if tracker.getStageInfo(n)
    ]
    return StageMetrics(
        sum(stage.shuffleWriteBytes() for stage in stages),
        max(stage.shuffleWriteRecords() / max(stage.numTasks(), 1) for stage in stages),
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _resolve_schema(name_or_ddl: str) -> StructType:
    schema = SCHEMAS.get(name_or_ddl, name_or_ddl)
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _to_row_counter(table: pa.Table) -> Counter:
    def normalize_value(value: object) -> object:
        return f"{round(value, 9) + 0.0}" if isinstance(value, float) else value

    return Counter(
        tuple(map(normalize_value, row.values())) for row in table.to_pylist()
    )
