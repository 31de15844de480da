"""Customer table schemas and DataFrame schema validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    IntegralType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cupel.errors import SchemaError

CONTACT_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "phone",
    "address",
    "city",
    "country",
)
BUSINESS_COLUMNS = ("customer_id", *CONTACT_COLUMNS, "created_at")
RAW_COLUMNS = (*BUSINESS_COLUMNS, "padding")

RAW_CUSTOMER = StructType(
    [
        StructField("customer_id", LongType()),
        *(StructField(name, StringType()) for name in CONTACT_COLUMNS),
        StructField("created_at", TimestampNTZType()),
        StructField("padding", StringType()),
    ]
)

CUSTOMER_FEED = StructType(
    [
        StructField("record_id", LongType()),
        StructField("batch_id", LongType()),
        StructField("arrived_at", TimestampNTZType()),
        *RAW_CUSTOMER.fields,
    ]
)

LOAD_BATCH = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("source_system", StringType()),
        StructField("opened_at", TimestampNTZType()),
        StructField("target_rows", LongType()),
    ]
)

_INTEGER_TYPES_BY_WIDTH = ("tinyint", "smallint", "int", "bigint")


def require_columns(
    df: DataFrame, columns: Iterable[str], label: str = "the input"
) -> None:
    """Raise `SchemaError` if `df` is missing any of `columns`."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in existing_columns]
    if missing_columns:
        raise SchemaError(f"{label} lacks the columns {', '.join(missing_columns)}")


def is_lossless_cast(source_type: DataType, target_type: DataType) -> bool:
    """Return whether every `source_type` value can be stored unchanged as `target_type`."""
    if isinstance(source_type, IntegralType) and isinstance(target_type, IntegralType):
        width_rank = _INTEGER_TYPES_BY_WIDTH.index
        return width_rank(source_type.simpleString()) <= width_rank(
            target_type.simpleString()
        )
    return (
        isinstance(source_type, NullType)
        or source_type.simpleString() == target_type.simpleString()
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, *, by_position: bool = False
) -> DataFrame:
    """Select and cast the columns of `schema`, or raise `SchemaError` without reading any data.

    Matching by name drops extra columns. Matching by position requires the same column count.
    """
    if by_position:
        if len(df.columns) != len(schema):
            raise SchemaError(
                f"expected {len(schema)} columns, found {len(df.columns)}"
            )
        df = df.toDF(*schema.names)
    require_columns(df, schema.names)
    type_mismatches = [
        f"{field.name} is {df.schema[field.name].dataType.simpleString()}, "
        f"not {field.dataType.simpleString()}"
        for field in schema
        if not is_lossless_cast(df.schema[field.name].dataType, field.dataType)
    ]
    if type_mismatches:
        raise SchemaError("; ".join(type_mismatches))
    return df.select(*(col(field.name).cast(field.dataType) for field in schema))
