"""Register stored tables in the session catalog so that any reader can query them by name.

Each entry is an external Parquet table whose location holds exactly one version's rows. It is
created once and only altered afterwards, so the table name always resolves.
"""

import json
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from cupel.errors import SettingError
from cupel.schemas import is_lossless_cast
from cupel.sources.storage import Storage
from cupel.sources.table import Table

# Version metadata key and catalog table property that record a table's source table.
SOURCE_TABLE = "source_table"

# Marker file in each registered table's folder. Writers of unregistered tables can skip the catalog.
_LISTING_DIR = "_listed"


class CatalogEntry(NamedTuple):
    """Catalog metadata for a table or view. Views have an empty location."""

    location: str
    source_table: str | None


def find_entry(spark: SparkSession, name: str) -> CatalogEntry | None:
    """Return the catalog entry for `namespace.table`, or None if it does not exist."""
    if not spark.catalog.tableExists(name):
        return None
    metadata = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0]
    )
    location = (
        Storage(spark, metadata["location"]).root if "location" in metadata else ""
    )
    return CatalogEntry(
        location, metadata.get("table_properties", {}).get(SOURCE_TABLE)
    )


def find_owned_entry(spark: SparkSession, name: str) -> CatalogEntry | None:
    """Like `find_entry`, but raise `SettingError` for a table or view not registered by a warehouse."""
    entry = find_entry(spark, name)
    if entry and not entry.location.rpartition("/")[0].endswith(
        f"/{name.replace('.', '/')}/_data"
    ):
        raise SettingError(f"the catalog already has another table named {name}")
    return entry


def register(table: Table, name: str) -> None:
    """Point `namespace.table` at the table's current version. Call only inside `table.writing`.

    If this is interrupted at any point, readers see either the previous rows or the current ones.
    """
    spark, version = table.spark, table.version()
    entry = find_owned_entry(spark, name)
    location = table.flat_folder(entry and entry.location)
    source_table = version.notes.get(SOURCE_TABLE)
    properties_clause = (
        f"TBLPROPERTIES ({SOURCE_TABLE} = {_quote_sql_literal(source_table)})"
        if source_table
        else ""
    )
    table.storage.write_text(_LISTING_DIR, name)
    if not entry:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.partition('.')[0]}")
        table_ddl = f"{name} ({version.schema.toDDL()})"
        spark.sql(
            f"CREATE TABLE {table_ddl} USING parquet LOCATION {_quote_sql_literal(location)} {properties_clause}"
        )
        return
    if entry.location != location:
        _set_columns(
            spark,
            name,
            _build_compatible_schema(_get_catalog_schema(spark, name), version.schema),
        )
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_sql_literal(location)}")
    _set_columns(spark, name, version.schema)
    if entry.source_table != source_table:
        alter_clause = (
            f"SET {properties_clause}"
            if source_table
            else f"UNSET TBLPROPERTIES ({SOURCE_TABLE})"
        )
        spark.sql(f"ALTER TABLE {name} {alter_clause}")


def sync_catalog_entry(table: Table, name: str) -> None:
    """Update the catalog entry if it exists and points to this table."""
    entry = (
        find_entry(table.spark, name) if table.storage.is_file(_LISTING_DIR) else None
    )
    if entry and entry.location.startswith(f"{table.path}/"):
        register(table, name)


def _build_compatible_schema(
    old_schema: StructType, new_schema: StructType
) -> StructType:
    """Build a schema that can read both the old and the new data files.

    Parquet reads missing columns as null and widens narrow integers. A column with any other type
    change is omitted while the table location is being switched.
    """
    fields = {field.name: field for field in new_schema}
    for field in old_schema:
        if field.name not in fields or is_lossless_cast(
            fields[field.name].dataType, field.dataType
        ):
            fields[field.name] = field
        elif not is_lossless_cast(field.dataType, fields[field.name].dataType):
            del fields[field.name]
    return (
        StructType(list(fields.values()))
        if fields
        else StructType.fromDDL("moving string")
    )


def _get_catalog_schema(spark: SparkSession, name: str) -> StructType:
    """Return the schema stored in the catalog, which works even if the data files are missing."""
    catalog_table = _get_external_catalog(spark).getTable(*name.lower().split("."))
    return StructType.fromJson(json.loads(catalog_table.schema().json()))


def _set_columns(spark: SparkSession, name: str, columns: StructType) -> None:
    """Replace the schema via the external catalog; Spark SQL can only add columns to Parquet tables."""
    if _get_catalog_schema(spark, name).simpleString() != columns.simpleString():
        jvm_schema = spark._jsparkSession.parseDataType(columns.json())
        _get_external_catalog(spark).alterTableSchema(
            *name.lower().split("."), jvm_schema
        )
        spark._jsparkSession.sessionState().catalog().invalidateAllCachedTables()


def _get_external_catalog(spark: SparkSession):
    return spark._jsparkSession.sharedState().externalCatalog()


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
