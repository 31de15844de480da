"""Atomic replacement of multiple tables, so readers never see a mix of old and new versions."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cupel.sources.table import Table, Version
from cupel.sources.warehouse import Warehouse, split_table_name

_MEMBERS = "members"


class TableSet:
    """A group of tables stored in one folder, with a manifest that pins each member's version."""

    def __init__(self, warehouse: Warehouse, name: str):
        self._index = warehouse.table(name)

    def exists(self) -> bool:
        """Return whether any replacement has been committed."""
        return self._index.exists()

    def read(self) -> dict[str, DataFrame]:
        """Return all members, keyed by name, as of the last committed replacement."""
        versions = self._index.version().notes[_MEMBERS]
        members = {name: self.member(name) for name in versions}
        return {
            name: table.read(table.version(versions[name]))
            for name, table in members.items()
        }

    @contextmanager
    def replacing(self) -> Iterator[Callable[[str, DataFrame], DataFrame]]:
        """Yield `write(name, df)`, which writes a member table and reads it back.

        If the block exits without an error, the set is committed with only the written members.
        """
        versions: dict[str, int] = {}

        def write(name: str, df: DataFrame) -> DataFrame:
            member = self.member(name)
            version = member.replace(df)
            versions[name] = version.number
            return member.read(version)

        with self._index.writing():
            yield write
            self._index.publish(Version(StructType()), {_MEMBERS: versions})

    def member(self, name: str) -> Table:
        """Return a member table for maintenance. Its latest version may be from an aborted run."""
        folder = "/".join(("_members", *split_table_name(name)))
        return Table(self._index.spark, self._index.storage.uri(folder))
