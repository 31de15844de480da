"""Run streaming queries that write to tables with exactly-once semantics."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cupel.schemas import CUSTOMER_FEED
from cupel.sources.files import stream_input
from cupel.sources.landing import append_new_records, compact_closed_partitions
from cupel.sources.scratch import materialize, release_materialized
from cupel.sources.table import Table
from cupel.sources.warehouse import Warehouse

ARRIVAL_DAY = "arrival_day"

_INPUT_NAME_COLUMN = "_input"


def read_feed_stream(
    spark: SparkSession, data_dir: str, max_files_per_batch: int | None
) -> DataFrame:
    """Stream the customer feed, adding `arrival_day`, which all duplicates of a record share."""
    feed = stream_input(
        spark, data_dir, "customer_feed", CUSTOMER_FEED, max_files_per_batch
    )
    return feed.withColumn(ARRIVAL_DAY, col("arrived_at").cast("date"))


def run_stream(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame], None],
    interval: str | None,
) -> None:
    """Call `on_batch` for every micro-batch. The last batch may be replayed after a restart."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream.writeStream.foreachBatch(lambda batch, _: on_batch(batch))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@dataclass(frozen=True)
class StreamInput:
    """An input stream in which rows with the same `key` are duplicates."""

    rows: DataFrame
    key: str = "record_id"
    partition_by: str | None = ARRIVAL_DAY


@dataclass(frozen=True)
class InputRecords:
    """An input's deduplicated records, split into already processed (`earlier`) and `new`."""

    earlier: DataFrame
    new: DataFrame


@dataclass(frozen=True)
class ChangeSet:
    """Rows to upsert, keys to delete, and materialized intermediates to release afterwards."""

    rows: DataFrame
    delete: DataFrame | None = None
    scratch: Sequence[DataFrame] = ()


@dataclass(frozen=True)
class OutputView:
    """A consumer-facing table, used when the state holds internal data that should stay hidden.

    `update` receives the rows that are about to be upserted into the state table.
    """

    schema: str
    keys: Sequence[str]
    update: Callable[[DataFrame], ChangeSet]


@dataclass(frozen=True)
class StateTable:
    """Specification of a streaming state table, sorted by its keys.

    `update` receives the table and each input's `InputRecords` as a keyword argument. If `extract`
    is set, that output view is stored as `<name>` and the state as `<name>_state`.
    """

    name: str
    schema: str
    keys: Sequence[str]
    update: Callable[..., ChangeSet]
    extract: OutputView | None = None


def run_incremental_stream(
    store: Warehouse,
    state_spec: StateTable,
    inputs: Mapping[str, StreamInput],
    interval: str | None = None,
) -> DataFrame:
    """Append each micro-batch's new records to landing tables, then apply them to the state.

    Appends are idempotent, and each state update atomically records the applied version of every
    landing table. The output view, if any, is written idempotently before the state. The next run
    can therefore recover from an interruption at any point. If the state table is missing or its
    columns have changed, it is rebuilt from the landing tables.
    """
    output = store.table(f"stream.{state_spec.name}")
    state = (
        store.table(f"stream.{state_spec.name}_state") if state_spec.extract else output
    )
    state.sorted_by = state_spec.keys
    landing_tables = {
        name: store.table(f"stream.{state_spec.name}_{name}") for name in inputs
    }

    def process_batch(batch: DataFrame) -> None:
        for name, source in inputs.items():
            rows = batch.filter(col(_INPUT_NAME_COLUMN) == name).select(
                *source.rows.columns
            )
            append_new_records(
                landing_tables[name], rows, source.key, source.partition_by
            )
        _apply_pending_records(state_spec, state, output, landing_tables)
        for table in landing_tables.values():
            compact_closed_partitions(table)

    tagged_streams = (
        source.rows.withColumn(_INPUT_NAME_COLUMN, lit(name))
        for name, source in inputs.items()
    )
    stream = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_streams,
    )
    with ExitStack() as leases:
        for table in (output, state, *landing_tables.values()):
            leases.enter_context(table.writing())
        schema = StructType.fromDDL(state_spec.schema)
        if (
            not (output.exists() and state.exists())
            or state.version().schema.names != schema.names
        ):
            state.create(schema)
        if not output.exists():
            output.create(StructType.fromDDL(state_spec.extract.schema))
        if all(table.exists() for table in landing_tables.values()):
            _apply_pending_records(state_spec, state, output, landing_tables)
        run_stream(stream, store.checkpoint(state_spec.name), process_batch, interval)
        return output.read()


def _apply_pending_records(
    state_spec: StateTable,
    state: Table,
    output: Table,
    landing_tables: Mapping[str, Table],
) -> None:
    applied_versions = state.version().notes
    current_versions = {
        name: table.version().number for name, table in landing_tables.items()
    }
    if current_versions == applied_versions:
        return
    input_records = {
        name: _read_input_records(table, applied_versions.get(name))
        for name, table in landing_tables.items()
    }
    state_changes = state_spec.update(state, **input_records)
    rows = state_changes.rows
    if state_spec.extract:
        rows = materialize(rows)
        output_changes = state_spec.extract.update(rows)
        if not applied_versions and not output.version().is_empty:
            output.create(StructType.fromDDL(state_spec.extract.schema))
        output.upsert(
            output_changes.rows, state_spec.extract.keys, delete=output_changes.delete
        )
    state.upsert(
        rows, state_spec.keys, delete=state_changes.delete, notes=current_versions
    )
    release_materialized(rows, *state_changes.scratch)


def _read_input_records(
    landing_table: Table, applied_version: int | None
) -> InputRecords:
    current = landing_table.version()
    earlier, new = (
        landing_table.split_at(applied_version)
        if applied_version
        else (current.with_folders([]), current)
    )
    return InputRecords(landing_table.read(earlier), landing_table.read(new))
