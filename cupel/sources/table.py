"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before writing the new one, and its append mode exposes
files one at a time. Here every write goes to its own folders, and becomes visible when a small
manifest listing the table's folders is published::

    <table>/_versions/0000000002.json
    <table>/_data/[<partition column>=<value>/]write_id=v2-<random>/part-*.parquet

Spark ignores folders that start with an underscore, so reading `<table>` directly cannot mix
versions. External readers use the table's catalog entry.

Published files are never modified or deleted, so concurrent readers are unaffected and old
versions stay readable. `Table.superseded_folders` lists the folders that can be cleaned up.
"""

import dataclasses
import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from cupel.errors import MissingTableError, SchemaError, SettingError, TableBusyError
from cupel.operators.frames import empty_frame
from cupel.operators.latest import keep_latest
from cupel.schemas import conform_to_schema
from cupel.sources.lease import LEASE_SECONDS, Lease
from cupel.sources.storage import Storage

# Change sets are merged with each other when their count exceeds MAX_CHANGE_SETS, and compacted
# into the base files when their size relative to those files exceeds MAX_CHANGED_RATIO.
MAX_CHANGE_SETS = 32
MAX_CHANGED_RATIO = 0.5

# Rows per Parquet page in a sorted table. A page is the smallest unit that a key filter reads.
SORTED_PAGE_ROWS = 500
# A lookup also reads one page from every pending change set, so those pages are much smaller.
CHANGE_PAGE_ROWS = 50

_WRITE_ID = "write_id"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
CHANGE_NO, DELETED = "_change_no", "_deleted"


@dataclass(frozen=True)
class Version:
    """A snapshot of a table.

    Attributes:
        folders: folders of base files, relative to the table's data folder.
        changes: change set folders, whose rows override earlier rows with the same `keys`.
        notes: job metadata that is committed atomically with the rows.
        number: the version number, starting at 1; 0 while unpublished.
        compacted: the number of the last version that was followed by a compaction.
        readable_from: the oldest readable version. Earlier versions contain erased rows.
    """

    schema: StructType
    partition_by: str | None = None
    folders: Sequence[str] = ()
    keys: Sequence[str] = ()
    changes: Sequence[str] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)
    number: int = 0
    compacted: int = 0
    readable_from: int = 0

    @property
    def all_folders(self) -> list[str]:
        return [*self.folders, *self.changes]

    @property
    def is_empty(self) -> bool:
        """Whether no data has been written since the table was created."""
        return not self.all_folders

    def with_folders(self, folders: Iterable[str]) -> "Version":
        return dataclasses.replace(self, folders=tuple(folders))

    def partitions(self, values: Iterable[Any]) -> "Version":
        """Return this version pruned to the given partition values: dates, integers or None."""
        names = {
            f"{self.partition_by}={_NULL_PARTITION if v is None else v}" for v in values
        }
        return self.with_folders(
            f for f in self.folders if f.partition("/")[0] in names
        )


class Table:
    """A versioned table that supports a single writer and concurrent readers.

    Writers that look up rows by key set `sorted_by` to sort the data files by those columns.
    """

    def __init__(
        self, spark: SparkSession, path: str, lease_seconds: float = LEASE_SECONDS
    ):
        self.spark = spark
        self.storage = Storage(spark, path)
        self.data = Storage(spark, self.storage.uri("_data"))
        self.after_writing: Callable[[], None] = lambda: None
        self.sorted_by: Sequence[str] = ()
        self._lease_seconds = lease_seconds
        self._lease: Lease | None = None
        self._held: Version | None = None
        self._unpublished: dict[str, str | None] = {}

    @property
    def path(self) -> str:
        return self.storage.root

    def exists(self) -> bool:
        return self._latest() is not None

    def version(self, number: int | None = None) -> Version:
        """Return the current version, or an earlier one by number."""
        version = self._load(_version_file_path(number)) if number else self._latest()
        if version is None:
            raise MissingTableError(f"there is no table at {self.path}")
        return version

    def read(
        self, version: Version | None = None, where: Column | bool = True
    ) -> DataFrame:
        """Read `version`, by default the current one. The result is isolated from later writes.

        `where` is applied before pending upserts are merged, so if there are any it may only
        reference their key columns.
        """
        if version and version.number and version.number < self.version().readable_from:
            raise MissingTableError(
                f"version {version.number} of {self.path} holds erased rows"
            )
        version = version or self.version()
        base_df = self._scan(version.schema, version.folders).filter(lit(where))
        if not version.changes:
            return base_df
        keys = list(version.keys)
        changes_df = self._scan(_build_change_schema(version), version.changes).filter(
            lit(where)
        )
        upserts_df = keep_latest(changes_df, keys, CHANGE_NO).filter(~col(DELETED))
        unchanged_df = base_df.join(changes_df.select(*keys), keys, "left_anti")
        return unchanged_df.select(*base_df.columns).unionByName(
            upserts_df.select(*base_df.columns)
        )

    @contextmanager
    def writing(self) -> Iterator["Table"]:
        """Acquire the table's write lease, or raise `TableBusyError`. Reentrant.

        Every write acquires the lease automatically; use this to hold it across a
        read-modify-write. Data that was staged but not published is deleted on exit.
        """
        if self._lease:
            yield self
            return
        with Lease(self.storage, "_leases", self.path, self._lease_seconds) as lease:
            self._held = self._latest()
            self._lease = lease
            try:
                yield self
                self.after_writing()
            finally:
                self._lease = None
                while self._unpublished:
                    for folder in self._folders_of(*self._unpublished.popitem()):
                        self.data.discard(folder)

    def create(self, schema: StructType, partition_by: str | None = None) -> Version:
        """Create an empty table, replacing any existing one."""
        with self.writing():
            return self.publish(Version(schema, partition_by))

    def replace(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        *,
        verify: Callable[[DataFrame], None] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> Version:
        """Overwrite the table with `df`. `verify` gets the staged rows and may raise to abort."""
        with self.writing():
            staged = self.stage(df, partition_by)
            if verify:
                verify(self.read(staged))
            return self.publish(staged, notes)

    def append(
        self,
        df: DataFrame,
        *,
        by_position: bool = False,
        notes: Mapping[str, Any] | None = None,
    ) -> Version:
        """Append a batch, rejecting it if it has missing columns or incompatible types."""
        with self.writing():
            current = self.version()
            if current.changes:
                raise SettingError(
                    f"{self.path} has upserts pending; compact it before appending"
                )
            conformed_df = conform_to_schema(
                df, current.schema, by_position=by_position
            )
            staged = self.stage(conformed_df, current.partition_by)
            # An unpartitioned write produces a file even if the DataFrame is empty.
            if staged.is_empty or (
                not staged.partition_by and self.read(staged).isEmpty()
            ):
                return self.publish(current, notes) if notes else current
            return self.publish(
                current.with_folders([*current.folders, *staged.folders]), notes
            )

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        *,
        delete: DataFrame | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> Version:
        """Upsert `df` by `keys`, and delete the rows whose keys are in `delete`.

        Keys must be non-null and unique across both DataFrames. Only the change set is written
        (merge-on-read). The table is fully rewritten only once a large share of it has changed.
        """
        with self.writing():
            if not self.exists():
                return self.replace(df, notes=notes)
            current = self.version()
            if current.is_empty and not current.partition_by:
                return self.replace(conform_to_schema(df, current.schema), notes=notes)
            if current.partition_by or (
                current.changes and list(current.keys) != list(keys)
            ):
                raise SettingError(
                    f"{self.path} cannot take upserts by {', '.join(keys)}"
                )
            changes_df = conform_to_schema(df, current.schema).withColumn(
                DELETED, lit(False)
            )
            if delete is not None:
                tombstones_df = delete.select(*keys, lit(True).alias(DELETED))
                changes_df = changes_df.unionByName(
                    tombstones_df, allowMissingColumns=True
                )
            staged = self.stage(
                changes_df.withColumn(CHANGE_NO, lit(len(current.changes)))
            )
            if self.read(staged).isEmpty():
                return self.publish(current, notes) if notes else current
            changes = (*current.changes, *staged.folders)
            updated = dataclasses.replace(current, keys=tuple(keys), changes=changes)
            return self.publish(self._settled(updated), notes)

    def compact(self, folders: Sequence[str] | None = None) -> Version:
        """Rewrite the table, or some of its `folders`, as fewer files with upserts applied."""
        with self.writing():
            current = self.version()
            selected = set(
                current.folders if folders is None or current.changes else folders
            )
            df = self.read(current.with_folders(sorted(selected)))
            staged = self.stage(
                repartition_for_write(df, current.partition_by), current.partition_by
            )
            retained = [folder for folder in current.folders if folder not in selected]
            compacted = dataclasses.replace(
                current,
                folders=(*retained, *staged.folders),
                changes=(),
                compacted=current.number,
            )
            return self.publish(compacted)

    def split_at(self, number: int) -> tuple[Version, Version]:
        """Split the table into the rows as of version `number` and the rows appended since."""
        current = self.version()
        # Skip past compactions, which have the same rows as the previous version in new folders.
        while number < current.number and self.version(number + 1).compacted == number:
            number += 1
        base = self.version(number)
        base_folders = set(base.folders)
        if not base_folders <= set(current.folders):
            raise SettingError(f"{self.path} was rewritten after its version {number}")
        return base, current.with_folders(
            f for f in current.folders if f not in base_folders
        )

    def stage(self, df: DataFrame, partition_by: str | None = None) -> Version:
        """Write `df` for the next version without publishing it. Call only inside `writing`."""
        if _WRITE_ID in df.columns:
            raise SchemaError(f"a stored table cannot have a column named {_WRITE_ID}")
        write_id = f"v{self._next_number()}-{uuid.uuid4().hex[:16]}"
        self._unpublished[write_id] = partition_by
        if partition_by:
            out_df = df.withColumn(_WRITE_ID, lit(write_id))
            out_df.write.mode("append").partitionBy(partition_by, _WRITE_ID).parquet(
                self.data.root
            )
        elif self.sorted_by:
            out_df = df.repartitionByRange(*self.sorted_by).sortWithinPartitions(
                *self.sorted_by
            )
            page_rows = (
                CHANGE_PAGE_ROWS if CHANGE_NO in df.columns else SORTED_PAGE_ROWS
            )
            writer = out_df.write.option("parquet.page.row.count.limit", page_rows)
            writer.parquet(self.data.uri(f"{_WRITE_ID}={write_id}"))
        else:
            df.write.parquet(self.data.uri(f"{_WRITE_ID}={write_id}"))
        folders = self._folders_of(write_id, partition_by)
        return Version(df.schema.toNullable(), partition_by, folders)

    def publish(
        self, version: Version, notes: Mapping[str, Any] | None = None
    ) -> Version:
        """Commit `version`, making it visible to readers. Call only inside `writing`."""
        number = self._next_number()
        self._lease.confirm()
        if self.storage.is_file(_version_file_path(number)):
            raise TableBusyError(f"another run has changed {self.path} in the meantime")
        version = dataclasses.replace(
            version,
            number=number,
            notes={**version.notes, **(notes or {})},
            readable_from=max(
                version.readable_from, self._held.readable_from if self._held else 0
            ),
        )
        temp_path = f"_versions/{uuid.uuid4().hex}.draft"
        self.storage.write_text(
            temp_path,
            json.dumps({**vars(version), "schema": version.schema.jsonValue()}),
        )
        # Exclude the folders from cleanup first: they may be live even if the rename raises.
        for folder in version.all_folders:
            self._unpublished.pop(folder.rpartition("=")[2], None)
        self.storage.rename(temp_path, _version_file_path(number))
        self._held = version
        return version

    def flat_folder(self, existing: str | None = None) -> str:
        """Return a single folder containing exactly the current rows. Call only inside `writing`.

        After an append or upsert this copies the table, unless the folder `existing` is already an
        up-to-date copy. The copy is superseded once the next version is published.
        """
        version = self.version()
        if len(version.all_folders) == 1 and not version.partition_by:
            return self.data.uri(version.folders[0])
        if (
            existing
            and existing.startswith(f"{self.data.root}/")
            and _parse_staged_version(existing) > version.number
        ):
            return existing
        (copy_folder,) = self.stage(self.read()).folders
        del self._unpublished[copy_folder.rpartition("=")[2]]
        return self.data.uri(copy_folder)

    def data_bytes(self, version: Version | None = None) -> int:
        """Return the size of a version's data files, excluding Spark's marker files."""
        folders = (version or self.version()).all_folders
        markers = [
            name for folder in folders for name in self.data.find(f"{folder}/_*")
        ]
        return self._bytes(folders) - self._bytes(markers)

    def total_bytes(self) -> int:
        """Return the size of the current version, including its marker files and manifest."""
        version = self.version()
        return self._bytes(version.all_folders) + self.storage.size(
            _version_file_path(version.number)
        )

    def superseded_folders(self) -> list[str]:
        """List the folders left by old versions and aborted writes, excluding ongoing writes."""
        version = self.version()
        live_folders = set(version.all_folders)
        return [
            self.data.uri(folder)
            for folder in self._folders_of("*", None) + self._folders_of("*", "*")
            if folder not in live_folders
            and _parse_staged_version(folder) <= version.number
        ]

    def _latest(self) -> Version | None:
        if self._lease:
            return self._held
        name = self.storage.find_last("_versions/*.json")
        return self._load(name) if name else None

    def _load(self, name: str) -> Version:
        manifest = json.loads(self.storage.read_text(name))
        return Version(
            **{**manifest, "schema": StructType.fromJson(manifest["schema"])}
        )

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(
            StructType([*schema, StructField(_WRITE_ID, StringType())])
        )
        df = reader.option("basePath", self.data.root).parquet(
            *map(self.data.uri, folders)
        )
        return df.select(*schema.names)

    def _folders_of(self, write_id: str, partition_by: str | None) -> list[str]:
        parent = f"{partition_by}=*/" if partition_by else ""
        return self.data.find(f"{parent}{_WRITE_ID}={write_id}")

    def _bytes(self, names: Iterable[str]) -> int:
        return sum(map(self.data.size, names))

    def _settled(self, version: Version) -> Version:
        """Return an equivalent version, with change sets compacted or merged if needed."""
        sizes = [self.data.size(folder) for folder in version.changes]
        if sum(sizes) > MAX_CHANGED_RATIO * self._bytes(version.folders):
            rewritten = self.stage(self.read(version))
            return dataclasses.replace(version, folders=rewritten.folders, changes=())
        # Keep older change sets larger than all later ones combined, to limit write amplification.
        candidates = [i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])]
        # A lookup reads one page from every change set, so sorted tables merge them eagerly.
        if len(sizes) <= MAX_CHANGE_SETS and not (candidates and self.sorted_by):
            return version
        start = min(candidates, default=len(sizes) - 2)
        recent_df = self._scan(_build_change_schema(version), version.changes[start:])
        merged_df = keep_latest(recent_df, version.keys, CHANGE_NO).withColumn(
            CHANGE_NO, lit(start)
        )
        changes = (*version.changes[:start], *self.stage(merged_df).folders)
        return dataclasses.replace(version, changes=changes)

    def _next_number(self) -> int:
        if not self._lease:
            raise RuntimeError(
                "staging and publishing belong inside `with table.writing()`"
            )
        return self._held.number + 1 if self._held else 1


def repartition_for_write(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Rebalance rows by partition before a write, splitting skewed partitions across tasks."""
    return df.hint("rebalance", partition_by) if partition_by else df.hint("rebalance")


def _version_file_path(number: int) -> str:
    return f"_versions/{number:010d}.json"


def _parse_staged_version(folder: str) -> int:
    return int(folder.rpartition("=v")[2].partition("-")[0])


def _build_change_schema(version: Version) -> StructType:
    metadata_fields = [
        StructField(DELETED, BooleanType()),
        StructField(CHANGE_NO, IntegerType()),
    ]
    return StructType([*version.schema, *metadata_fields])
