"""Validate source schemas against the raw customer schema before a load runs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cupel.operators.frames import literal_frame
from cupel.schemas import RAW_CUSTOMER
from cupel.sources.files import read_input

_SOURCE_TABLES = ("raw_customer", "customer_feed", "staged_customer")
_REPORT_SCHEMA = (
    "table_name string, column_name string, position int, data_type string, nullable boolean, "
    "expected_type string, status string"
)


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's columns and how they differ from the raw customer schema."""
    schemas = {
        name: read_input(spark, data_dir, name).schema for name in _SOURCE_TABLES
    }
    return compare_schemas(spark, schemas, RAW_CUSTOMER)


def compare_schemas(
    spark: SparkSession, schemas: Mapping[str, StructType], expected: StructType
) -> DataFrame:
    """Return one row per actual or expected column of each table. No data is read.

    `status` is `ok`, `wrong_type`, `extra` or `missing`. Column names must match exactly.
    """
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    rows = []
    for table, schema in schemas.items():
        for position, field in enumerate(schema, start=1):
            actual_type, expected_type = (
                field.dataType.simpleString(),
                expected_types.get(field.name),
            )
            status = (
                "extra"
                if expected_type is None
                else "ok" if actual_type == expected_type else "wrong_type"
            )
            rows.append(
                (
                    table,
                    field.name,
                    position,
                    actual_type,
                    field.nullable,
                    expected_type,
                    status,
                )
            )
        rows += [
            (table, name, None, None, None, expected_type, "missing")
            for name, expected_type in expected_types.items()
            if name not in schema.names
        ]
    return literal_frame(spark, rows, _REPORT_SCHEMA)
