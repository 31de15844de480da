"""Command-line interface with one subcommand per job. Failed runs exit with status 1."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from cupel.errors import CupelError
from cupel.functions.randomness import DEFAULT_SEED
from cupel.jobs import JOBS, Job
from cupel.operators.spec import CleansingSpec
from cupel.plans.customers import (
    RAW_TABLE,
    SILVER_CUSTOMER,
    SILVER_TABLE,
    WIDE_KEY_SILVER,
)
from cupel.plans.identity.master import refresh_masters
from cupel.plans.ingest.snapshot import SNAPSHOT_TABLE, extract_snapshot
from cupel.plans.profiling.suggestions import suggest_column_rules, to_spec
from cupel.plans.silver.database_loads import load_and_refresh
from cupel.plans.silver.database_sync import BY_BATCH, FEED_TABLE, sync_changes
from cupel.plans.silver.layers import cleanse_by_name, report_by_name
from cupel.plans.silver.refresh import (
    DEFAULT_SPLIT,
    refresh_database_silver,
    refresh_silver,
)
from cupel.plans.synthetic import generate
from cupel.plans.synthetic.customers import DEFAULT_AS_OF
from cupel.session import start_session
from cupel.sources import jdbc
from cupel.sources.warehouse import Warehouse

log = logging.getLogger("cupel")

PASSWORD_ENV_VAR = "CUPEL_DB_PASSWORD"

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, write or show its result, and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    active_session = SparkSession.getActiveSession()
    warehouse = getattr(args, "warehouse", None)
    spark = active_session or start_session(
        f"cupel {args.command}", args.master, warehouse=warehouse
    )
    try:
        result = args.run(spark, args)
        if result is not None and args.output:
            result.write.parquet(args.output)
        elif result is not None and args.show:
            result.show(args.show, truncate=60)
    except (CupelError, PySparkException, Py4JError, OSError) as error:
        log.error("%s failed: %s", args.command, error)
        return 1
    finally:
        if not active_session:
            spark.stop()
    log.info("%s completed", args.command)
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cupel", description="Refine raw tables into silver ones."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, description: str | None = None
    ) -> argparse.ArgumentParser:
        description = description or inspect.getdoc(handler)
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--output", help="a new folder to write the result to, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
        return subparser

    _add_database_commands(add_command)
    _add_generator_commands(add_command)
    _add_table_commands(add_command)
    _add_catalog_commands(add_command)
    for name, job in JOBS.items():
        subparser = add_command(
            name.replace("_", "-"), partial(_run_job, job), inspect.getdoc(job)
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        for option in _get_job_options(job):
            _add_job_option(subparser, option)
    return parser


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(job).parameters.values()
        if p.kind is p.KEYWORD_ONLY
    ]


def _add_job_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = f"--{option.name.replace('_', '-')}"
    if option.name == "warehouse":
        _add_warehouse_option(parser)
    elif option.annotation is bool:
        parser.add_argument(flag, action="store_true")
    else:
        arg_type = next(
            t for t in (int, float, str) if issubclass(t, option.annotation)
        )
        parser.add_argument(
            flag, type=arg_type, default=option.default, help="default: %(default)s"
        )


def _add_warehouse_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="the folder of the stored tables"
    )


def _run_job(job: Job, spark: SparkSession, args: Arguments) -> DataFrame:
    return job(
        spark,
        args.data,
        **{opt.name: getattr(args, opt.name) for opt in _get_job_options(job)},
    )


def _add_database_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    refresh_cmd = add_command("raw-to-silver", _raw_to_silver)
    extract_cmd = add_command("extract-snapshot", _extract_snapshot)
    read_cmd = add_command("read-table", _read_table)
    generate_cmd = add_command("generate-database", _generate_database)
    load_cmd = add_command("load-and-refresh", _load_and_refresh)
    sync_cmd = add_command("sync-silver", _sync_silver)
    for parser in (
        refresh_cmd,
        extract_cmd,
        read_cmd,
        generate_cmd,
        load_cmd,
        sync_cmd,
    ):
        parser.add_argument("--url", required=True, help="JDBC URL of the database")
        parser.add_argument("--user", help=f"whose password is in ${PASSWORD_ENV_VAR}")
        parser.add_argument(
            "--jdbc-class", help="class name; needed for a jar given with --jars"
        )
    for parser in (refresh_cmd, extract_cmd, read_cmd, sync_cmd):
        source = FEED_TABLE if parser is sync_cmd else RAW_TABLE
        parser.add_argument("--source", default=source, help="default: %(default)s")
        parser.add_argument("--fetch-size", type=int, default=jdbc.FETCH_SIZE)
    targets = {
        refresh_cmd: SILVER_TABLE,
        sync_cmd: SILVER_TABLE,
        extract_cmd: SNAPSHOT_TABLE,
        generate_cmd: RAW_TABLE,
    }
    for parser, target in targets.items():
        parser.add_argument("--target", default=target, help="default: %(default)s")
    for parser in (refresh_cmd, extract_cmd):
        parser.add_argument("--split-column", default=DEFAULT_SPLIT.column)
        parser.add_argument(
            "--parts", type=int, default=DEFAULT_SPLIT.parts, help="parallel reads"
        )
        parser.add_argument(
            "--cuts", type=int, nargs="+", default=(), help="for uneven ranges"
        )
        parser.add_argument(
            "--then-by", help="a time column that splits a key with many rows"
        )
    for parser in (refresh_cmd, generate_cmd):
        parser.add_argument(
            "--warehouse", help="a folder in which to keep the record of the run"
        )
    for parser in (refresh_cmd, generate_cmd, sync_cmd):
        parser.add_argument("--batch-size", type=int, default=jdbc.BATCH_SIZE)
        parser.add_argument(
            "--writers", type=int, default=jdbc.WRITERS, help="connections"
        )
    _add_warehouse_option(extract_cmd)
    refresh_cmd.add_argument(
        "--spec", help="a JSON description; default: the customer rules"
    )
    refresh_cmd.add_argument("--lower-bound", type=int, default=DEFAULT_SPLIT.lower)
    refresh_cmd.add_argument("--upper-bound", type=int, default=DEFAULT_SPLIT.upper)
    refresh_cmd.add_argument(
        "--find-bounds", action="store_true", help="ask the database for them"
    )
    refresh_cmd.add_argument(
        "--whole-ranges", action="store_true", help="even if one is overfull"
    )
    refresh_cmd.add_argument(
        "--read-twice", action="store_true", help="if rows are edited in place"
    )
    sync_cmd.add_argument(
        "--spec", help="a JSON description; default: the customer rules"
    )
    sync_cmd.add_argument("--batch-column", default=BY_BATCH.column)
    sync_cmd.add_argument(
        "--parts", type=int, default=BY_BATCH.parts, help="parallel reads"
    )
    load_cmd.add_argument(
        "--load", required=True, help="a Parquet file or folder of raw rows"
    )
    load_cmd.add_argument(
        "--name", required=True, help="of the load, or of its records' sender"
    )
    load_cmd.add_argument(
        "--record-key", help="a column of record numbers, each to be taken once"
    )
    generate_cmd.add_argument(
        "--rows", type=int, required=True, help="22 million take about 5 GiB"
    )
    generate_cmd.add_argument("--seed", type=int, default=DEFAULT_SEED)
    generate_cmd.add_argument(
        "--as-of", default=DEFAULT_AS_OF, help="default: %(default)s"
    )


def _database_from_args(args: Arguments) -> jdbc.Database:
    return jdbc.Database(
        args.url, args.user, os.environ.get(PASSWORD_ENV_VAR), args.jdbc_class
    )


def _load_spec(
    args: Arguments, default: CleansingSpec = SILVER_CUSTOMER
) -> CleansingSpec:
    if not args.spec:
        return default
    return CleansingSpec.from_json(Path(args.spec).read_text(encoding="utf-8"))


def _raw_to_silver(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read the raw database table in parallel, cleanse it, and overwrite the silver table."""
    bounds = (None, None) if args.find_bounds else (args.lower_bound, args.upper_bound)
    return refresh_database_silver(
        Warehouse(spark, args.warehouse),
        _database_from_args(args),
        args.source,
        args.target,
        spec=_load_spec(args),
        split=jdbc.ReadSplit(
            args.split_column,
            args.parts,
            *bounds,
            args.cuts,
            args.then_by,
            not args.whole_ranges,
        ),
        fetch_size=args.fetch_size,
        batch_size=args.batch_size,
        writers=args.writers,
        read_twice=args.read_twice,
    )


def _sync_silver(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge new source batches into the silver table in place and show the run log."""
    return sync_changes(
        spark,
        _database_from_args(args),
        args.source,
        args.target,
        spec=_load_spec(args, WIDE_KEY_SILVER),
        split=jdbc.ReadSplit(args.batch_column, args.parts),
        fetch_size=args.fetch_size,
        batch_size=args.batch_size,
        writers=args.writers,
    ).orderBy("run_no")


def _load_and_refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Idempotently append a load to the raw database table, refresh silver, and show the run log."""
    load_df = spark.read.parquet(args.load)
    return load_and_refresh(
        _database_from_args(args), load_df, args.name, args.record_key
    ).orderBy("run_no")


def _extract_snapshot(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy the raw database table into the warehouse, partitioned by year."""
    return extract_snapshot(
        Warehouse(spark, args.warehouse),
        _database_from_args(args),
        args.source,
        args.target,
        split=jdbc.ReadSplit(
            args.split_column, args.parts, cuts=args.cuts, then_by=args.then_by
        ),
        fetch_size=args.fetch_size,
    )


def _read_table(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read a database table that has no partition column, such as a lookup table."""
    return _database_from_args(args).read(
        spark, args.source, fetch_size=args.fetch_size
    )


def _generate_database(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the raw database table with a given number of dirty synthetic customer records."""
    generate.generate_into_database(
        Warehouse(spark, args.warehouse),
        _database_from_args(args),
        args.rows,
        args.target,
        seed=args.seed,
        as_of=args.as_of,
        batch_size=args.batch_size,
        writers=args.writers,
    )


def _add_generator_commands(
    add_command: Callable[..., argparse.ArgumentParser],
) -> None:
    generate_cmd = add_command("generate", _generate)
    fill_cmd = add_command("fill", _generate_to_size)
    generate_and_cleanse_cmd = add_command(
        "generate-and-cleanse", _generate_and_cleanse
    )
    for parser in (generate_cmd, fill_cmd, generate_and_cleanse_cmd):
        _add_warehouse_option(parser)
        parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    for parser in (generate_cmd, generate_and_cleanse_cmd):
        parser.add_argument("--rows", type=int, required=True)
    for parser in (generate_cmd, fill_cmd):
        parser.add_argument(
            "--as-of", default=DEFAULT_AS_OF, help="default: %(default)s"
        )
    fill_cmd.add_argument("--target-bytes", type=int, required=True)
    fill_cmd.add_argument("--tolerance", type=float, default=generate.SIZE_TOLERANCE)


def _generate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Overwrite the raw table with a given number of dirty synthetic customer records."""
    warehouse = Warehouse(spark, args.warehouse)
    return generate.generate_rows(
        warehouse, args.rows, seed=args.seed, as_of=args.as_of
    ).read()


def _generate_to_size(spark: SparkSession, args: Arguments) -> DataFrame:
    """Overwrite the raw table with dirty synthetic customer records up to a target size in bytes."""
    warehouse = Warehouse(spark, args.warehouse)
    return generate.fill_to_size(
        warehouse,
        args.target_bytes,
        tolerance=args.tolerance,
        seed=args.seed,
        as_of=args.as_of,
    )


def _generate_and_cleanse(spark: SparkSession, args: Arguments) -> DataFrame:
    """Generate a given number of raw customers, cleanse them into silver, and report both row counts."""
    warehouse = Warehouse(spark, args.warehouse)
    return generate.generate_and_cleanse(warehouse, args.rows, seed=args.seed)


def _add_table_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    cleanse_cmd = add_command("cleanse", _cleanse)
    propose_cmd = add_command("propose-spec", _propose_spec)
    for parser in (cleanse_cmd, propose_cmd):
        parser.add_argument("--source", required=True, help="a Parquet file or folder")
    cleanse_cmd.add_argument(
        "--spec", help="a JSON description; default: the customer rules"
    )
    maintenance_handlers = {
        "export": _export,
        "compact": _compact,
        "superseded": _list_superseded,
        "refresh-masters": _refresh_masters,
    }
    for parser in (
        cleanse_cmd,
        *(add_command(name, handler) for name, handler in maintenance_handlers.items()),
    ):
        _add_warehouse_option(parser)
        parser.add_argument(
            "--table", default=SILVER_TABLE, help="default: %(default)s"
        )
    _add_warehouse_option(add_command("runs", _runs))


def _cleanse(spark: SparkSession, args: Arguments) -> DataFrame:
    """Apply a cleansing spec to any Parquet table and overwrite a warehouse table with the result."""
    warehouse = Warehouse(spark, args.warehouse)
    return refresh_silver(warehouse, args.source, args.table, _load_spec(args)).read()


def _propose_spec(spark: SparkSession, args: Arguments) -> None:
    """Print a suggested cleansing spec for a Parquet table, to edit and pass to `cleanse`."""
    print(to_spec(suggest_column_rules(spark.read.parquet(args.source))).to_json())


def _export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the current rows of a warehouse table, or write them as plain Parquet."""
    return Warehouse(spark, args.warehouse).table(args.table).read()


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite a warehouse table, merging its upserts and compacting small files."""
    Warehouse(spark, args.warehouse).table(args.table).compact()


def _list_superseded(spark: SparkSession, args: Arguments) -> None:
    """Print the directories that a warehouse table no longer references, so they can be deleted."""
    for folder in (
        Warehouse(spark, args.warehouse).table(args.table).superseded_folders()
    ):
        print(folder)


def _refresh_masters(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild the master records from a silver table in the warehouse, preserving their ids."""
    warehouse = Warehouse(spark, args.warehouse)
    return refresh_masters(warehouse, warehouse.table(args.table).read())


def _runs(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the run history, most recent first."""
    runs_df = Warehouse(spark, args.warehouse).runs()
    return runs_df.orderBy(runs_df["run_id"].desc())


def _add_catalog_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    cleanse_cmd = add_command("cleanse-by-name", _cleanse_catalog_table)
    report_cmd = add_command("report-by-name", _report_catalog_tables)
    for parser in (cleanse_cmd, report_cmd):
        _add_warehouse_option(parser)
    cleanse_cmd.add_argument("--source", default=RAW_TABLE, help="default: %(default)s")
    cleanse_cmd.add_argument(
        "--target", default=SILVER_TABLE, help="default: %(default)s"
    )
    cleanse_cmd.add_argument(
        "--spec", help="a JSON description; default: the customer rules"
    )
    report_cmd.add_argument("--tables", nargs="+", default=[RAW_TABLE, SILVER_TABLE])
    report_cmd.add_argument("--key", default="customer_id", help="default: %(default)s")


def _cleanse_catalog_table(spark: SparkSession, args: Arguments) -> DataFrame:
    """Cleanse one catalog table into another, using 64-bit keys."""
    warehouse = Warehouse(spark, args.warehouse)
    return cleanse_by_name(
        warehouse, args.source, args.target, _load_spec(args, WIDE_KEY_SILVER)
    )


def _report_catalog_tables(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report statistics for catalog tables, along with the source recorded when each was written."""
    return report_by_name(spark, args.tables, args.key)
