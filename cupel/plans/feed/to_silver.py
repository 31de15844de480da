"""End-to-end incremental load from the feed to silver, with an outcome for every record.

A run first determines the outcome of each new record and commits it atomically to a write-ahead
journal. It then applies the journal. Each table commits a checkpoint of the applied journal along
with its new rows, so the next run can complete an interrupted one before processing its own input.
"""

import dataclasses
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from cupel.functions.times import timestamp
from cupel.operators.cleansing import cleanse
from cupel.operators.frames import share
from cupel.operators.skew import broadcast_or_skew_join
from cupel.plans.customers import (
    SILVER_COLUMNS,
    SILVER_TABLE,
    TIE_BREAK,
    WIDE_KEY_SILVER,
    is_eligible,
)
from cupel.plans.feed.loads import MAX_REJECTED_SHARE
from cupel.plans.silver.incremental import merge_into_silver
from cupel.schemas import (
    BUSINESS_COLUMNS,
    CUSTOMER_FEED,
    RAW_COLUMNS,
    conform_to_schema,
)
from cupel.sources.files import read_input
from cupel.sources.scratch import materialize, release_materialized
from cupel.sources.table import Table
from cupel.sources.warehouse import Warehouse

JOURNAL_TABLE = "audit.feed_journal"
OUTCOME_TABLE = "audit.feed_outcome"
ACCEPTED_TABLE = "raw.accepted_feed"
REJECTED_TABLE = "quarantine.refused_feed"

OUTCOME_COLUMNS = ("record_id", "batch_id", "run_no", "outcome")

_FEED_RECORD_SPEC = dataclasses.replace(
    WIDE_KEY_SILVER,
    columns=(*BUSINESS_COLUMNS, "record_id"),
    tie_break=(*TIE_BREAK, "record_id"),
)


def feed_to_silver_job(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    first_run_before: str = "2026-01-15",
    max_rejected_share: float = MAX_REJECTED_SHARE,
) -> DataFrame:
    """Load new feed records into raw, quarantine and silver, recording an outcome for each.

    Batches that started arriving before `first_run_before` are loaded in one run, and the rest in
    a second run. A missing silver table is initialized from `prior_silver`. Returns the outcomes of
    all runs so far; see `load_new_records` for their definitions.
    """
    store = Warehouse(spark, warehouse)
    feed = conform_to_schema(
        read_input(spark, data_dir, "customer_feed"), CUSTOMER_FEED
    )
    retired_keys = read_input(spark, data_dir, "retired_key", ["customer_id", "reason"])
    erased_keys = retired_keys.filter(col("reason") == "erased")
    with store.table(SILVER_TABLE).writing() as silver:
        if not silver.exists():
            silver.replace(read_input(spark, data_dir, "prior_silver", SILVER_COLUMNS))
    early_records = feed.filter(col("arrived_at") < timestamp(first_run_before))
    first_run_batches = materialize(early_records.select("batch_id").distinct())
    for run_no, join_type in enumerate(("left_semi", "left_anti"), start=1):
        run_records = broadcast_or_skew_join(
            feed, first_run_batches, ["batch_id"], join_type
        )
        load_new_records(
            store, run_records, erased_keys, max_rejected_share, lowest_run_no=run_no
        )
    return store.table(OUTCOME_TABLE).read().select(*OUTCOME_COLUMNS)


def load_new_records(
    store: Warehouse,
    feed: DataFrame,
    erased_keys: DataFrame,
    max_rejected_share: float = MAX_REJECTED_SHARE,
    *,
    lowest_run_no: int = 1,
) -> None:
    """Run one incremental load, routing each unprocessed record by its first matching outcome.

    - `erased`: its `customer_id` is in `erased_keys`. None of its customer data is stored anywhere.
    - `held`: too many records in its batch, including previous ones, fail the null check.
    - `rejected`: it fails the null check. Rejected and held records are quarantined.
    - `applied`: it is the customer's latest record in this run and is newer than the silver row,
      which it replaces.
    - `superseded`: any other record. Superseded and applied records go to the raw table.

    Outcomes are final. The run number only advances for runs that find new records.
    """
    feed = conform_to_schema(feed, CUSTOMER_FEED)
    table_names = (
        JOURNAL_TABLE,
        OUTCOME_TABLE,
        ACCEPTED_TABLE,
        REJECTED_TABLE,
        SILVER_TABLE,
    )
    with ExitStack() as leases:
        tables = {
            name: leases.enter_context(store.table(name).writing())
            for name in table_names
        }
        journal = tables[JOURNAL_TABLE]
        outcomes = tables[OUTCOME_TABLE]
        last_run_no = 0
        if journal.exists():
            _apply_journal(tables)
            last_run_no = journal.version().notes["run_no"]
        processed = _filter_outcomes_to_batch_range(outcomes, feed)
        records = materialize(_get_new_records(feed, erased_keys, processed))
        if not journal.exists() or not records.isEmpty():
            run_no = max(last_run_no + 1, lowest_run_no)
            checked = _apply_quality_gate(records, processed, max_rejected_share)
            resolved = _resolve_upsert_outcomes(checked, tables[SILVER_TABLE].read())
            journal_run_no = last_run_no if records.isEmpty() else run_no
            journal.replace(
                resolved.withColumn("run_no", lit(run_no)),
                notes={"run_no": journal_run_no},
            )
            _apply_journal(tables)
        release_materialized(records)


def _filter_outcomes_to_batch_range(outcomes: Table, feed: DataFrame) -> DataFrame:
    """Read the stored outcomes within the feed's batch ID range, so older files are skipped."""
    if not outcomes.exists():
        return feed.select(
            "record_id", "batch_id", is_eligible().alias("eligible")
        ).limit(0)
    min_id, max_id = feed.agg(F.min("batch_id"), F.max("batch_id")).first()
    in_range = outcomes.read().filter(col("batch_id").between(lit(min_id), lit(max_id)))
    return in_range.select("record_id", "batch_id", "eligible")


def _get_new_records(
    feed: DataFrame, erased_keys: DataFrame, processed: DataFrame
) -> DataFrame:
    """Return deduplicated new records, nulling erased customers' data before any write."""
    keys = materialize(erased_keys.select("customer_id").dropna().distinct())
    flagged = broadcast_or_skew_join(
        feed, keys.withColumn("outcome", lit("erased")), ["customer_id"]
    )
    redacted_cols = (
        when(col("outcome").isNull(), col(name)).alias(name) for name in RAW_COLUMNS
    )
    records = flagged.select(
        "record_id",
        "batch_id",
        "arrived_at",
        *redacted_cols,
        is_eligible().alias("eligible"),
        "outcome",
    )
    return records.distinct().join(
        processed.select("record_id"), "record_id", "left_anti"
    )


def _apply_quality_gate(
    records: DataFrame, processed: DataFrame, max_rejected_share: float
) -> DataFrame:
    """Assign the `held` and `rejected` outcomes."""
    is_invalid = ~col("eligible")
    by_batch = records.select(*processed.columns).union(processed).groupBy("batch_id")
    reject_rates = by_batch.agg(
        share(count_if(is_invalid), count("*")).alias("rejected_share")
    )
    held_batches = materialize(
        reject_rates.filter(col("rejected_share") > max_rejected_share)
    )
    gate_outcome = when(col("rejected_share").isNotNull(), "held").when(
        is_invalid, "rejected"
    )
    joined = broadcast_or_skew_join(records, held_batches, ["batch_id"])
    return joined.withColumn("outcome", coalesce("outcome", gate_outcome)).select(
        *records.columns
    )


def _resolve_upsert_outcomes(records: DataFrame, silver: DataFrame) -> DataFrame:
    """Assign `applied` or `superseded`, deduplicating by customer before the join to silver."""
    latest = cleanse(records.filter(col("outcome").isNull()), _FEED_RECORD_SPEC)
    existing = silver.select("customer_id", col("created_at").alias("stored_at"))
    should_upsert = col("stored_at").isNull() | (col("created_at") > col("stored_at"))
    applied = latest.join(existing, "customer_id", "left").filter(should_upsert)
    applied_ids = applied.select("record_id", lit("applied").alias("won"))
    outcome = coalesce("outcome", "won", lit("superseded"))
    return (
        records.join(applied_ids, "record_id", "left")
        .withColumn("outcome", outcome)
        .drop("won")
    )


def _apply_journal(tables: dict[str, Table]) -> None:
    """Apply the journal to every table. The outcome table is written last to mark completion."""
    # Identify the journal by run number, because an erasure changes its table version.
    checkpoint = {"feed_run": tables[JOURNAL_TABLE].version().notes["run_no"]}
    journal_df = tables[JOURNAL_TABLE].read()
    outcome = col("outcome")

    def is_committed(name: str) -> bool:
        return (
            tables[name].exists()
            and checkpoint.items() <= tables[name].version().notes.items()
        )

    def append_once(name: str, df: DataFrame) -> None:
        if not tables[name].exists():
            tables[name].replace(df, notes=checkpoint)
        elif not is_committed(name):
            tables[name].append(df, notes=checkpoint)

    if is_committed(OUTCOME_TABLE):
        return
    records = journal_df.select(*CUSTOMER_FEED.names, "run_no", "outcome")
    append_once(REJECTED_TABLE, records.filter(outcome.isin("held", "rejected")))
    append_once(ACCEPTED_TABLE, records.filter(outcome.isin("applied", "superseded")))
    merge_into_silver(tables[SILVER_TABLE], records.filter(outcome == "applied"))
    append_once(OUTCOME_TABLE, journal_df.select(*OUTCOME_COLUMNS, "eligible"))
