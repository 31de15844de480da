"""The root folder where jobs store tables, models, streaming checkpoints and run records."""

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cupel.errors import MissingTableError, SettingError
from cupel.operators.frames import empty_frame
from cupel.sources import catalog
from cupel.sources.scratch import create_scratch_folder
from cupel.sources.storage import Storage
from cupel.sources.table import Table

log = logging.getLogger(__name__)

RUN_SCHEMA = (
    "run_id string, job string, source string, target string, status string, "
    "started_at timestamp, finished_at timestamp, error string, measures map<string,string>"
)

_TABLE_NAME_PATTERN = re.compile(r"([A-Za-z]\w*)\.([A-Za-z]\w*)", re.ASCII)


def split_table_name(name: str) -> tuple[str, str]:
    """Split `namespace.table` into its two parts, which must be plain identifiers."""
    match = _TABLE_NAME_PATTERN.fullmatch(name)
    if not match:
        raise SettingError(f"{name!r} is not a table name of the form namespace.table")
    return match[1], match[2]


class Warehouse:
    """A collection of tables stored under `<root>/<namespace>/<table>`.

    Without a root, the warehouse is temporary and suited to trial runs: it uses a scratch folder
    that is deleted when the Spark application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.storage = Storage(
            spark, str(root) if root else create_scratch_folder(spark)
        )
        self._is_trial = not root

    def table(self, name: str) -> Table:
        """Return the table `namespace.table`, which may not exist yet. Creates the namespace."""
        namespace, table_name = split_table_name(name)
        self.storage.make_folder(namespace)
        table = Table(self.spark, self.storage.uri(f"{namespace}/{table_name}"))
        if not self._is_trial:
            table.after_writing = lambda: catalog.sync_catalog_entry(table, name)
        return table

    def table_names(self) -> list[str]:
        """Return the names of all tables that have a published version."""
        folders = self.storage.find("*/*/_versions")
        names = filter(
            _TABLE_NAME_PATTERN.fullmatch, (".".join(f.split("/")[:2]) for f in folders)
        )
        return sorted(name for name in names if self.table(name).exists())

    def register(self, name: str) -> None:
        """Register the table for `spark.table(name)`. Later writes keep the catalog entry in sync.

        Catalog readers need all rows in one folder, so any run that appends or upserts then ends
        by copying the table. Trial runs skip registration because their files are temporary.
        """
        if not self._is_trial:
            with self.table(name).writing() as table:
                catalog.register(table, name)

    def publish(
        self, name: str, df: DataFrame, source_table: str | None = None
    ) -> None:
        """Overwrite the table and register it in the catalog at a location containing only `df`.

        The catalog entry is updated only once the new files are complete, so readers still see the
        last good table if the run is aborted. Trial runs may only use an in-memory catalog.
        """
        if (
            self._is_trial
            and self.spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
        ):
            raise SettingError(
                f"give a warehouse, since {name} outlasts this application"
            )
        with self.table(name).writing() as table:
            catalog.find_owned_entry(self.spark, name)
            table.replace(df, notes={catalog.SOURCE_TABLE: source_table})
            catalog.register(table, name)

    def checkpoint(self, stream: str) -> str:
        """Return the checkpoint location of a stream."""
        return self.storage.uri(f"_checkpoints/{stream}")

    def stream_names(self) -> list[str]:
        """Return the names of the streams that have a checkpoint."""
        return [
            folder.rpartition("/")[2] for folder in self.storage.find("_checkpoints/*")
        ]

    def store_model(
        self, name: str, save: Callable[[str], None], metrics: dict[str, Any]
    ) -> str:
        """Write a model to a new path using `save`, and make it the latest version of `name`."""
        folder = f"_models/{name}/{_generate_id()}"
        save(self.storage.uri(f"{folder}/model"))
        self.storage.write_text(f"{folder}/measures.json", json.dumps(metrics))
        log.info("stored model %s: %s", self.storage.uri(folder), json.dumps(metrics))
        return self.storage.uri(f"{folder}/model")

    def latest_model(self, name: str) -> tuple[str, dict[str, Any]]:
        """Return the path and metrics of the latest fully saved model."""
        metrics_file = self.storage.find_last(f"_models/{name}/*/measures.json")
        if not metrics_file:
            raise MissingTableError(f"there is no model {name} in {self.storage.root}")
        path = self.storage.uri(f"{metrics_file.rpartition('/')[0]}/model")
        return path, json.loads(self.storage.read_text(metrics_file))

    @contextmanager
    def recorded_run(
        self, job: str, source: str, target: str
    ) -> Iterator[dict[str, Any]]:
        """Log and persist a run's source, target, status and any metrics added to the yielded dict.

        The status starts as `running` and remains so if the run is killed.
        """
        metrics: dict[str, Any] = {}
        run = {"run_id": _generate_id(), "job": job, "source": source, "target": target}
        run |= {"started_at": _utc_now_iso(), "measures": metrics}

        def write_run_record(**state: str) -> None:
            payload = json.dumps(run | state, default=str)
            self.storage.write_text(f"_runs/{run['run_id']}.json", payload)
            log.info("run %s", payload)

        write_run_record(status="running")
        try:
            yield metrics
        except BaseException as error:
            write_run_record(
                status="failed", finished_at=_utc_now_iso(), error=type(error).__name__
            )
            raise
        write_run_record(status="completed", finished_at=_utc_now_iso())

    def runs(self) -> DataFrame:
        """Return one row per recorded run. `run_id` sorts by start time."""
        if not self.storage.find_last("_runs/*.json"):
            return empty_frame(self.spark, StructType.fromDDL(RUN_SCHEMA))
        return self.spark.read.schema(RUN_SCHEMA).json(self.storage.uri("_runs/*.json"))


def _utc_now_iso() -> str:
    return datetime.now(UTC).isoformat()


def _generate_id() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
