"""Byte size estimation and human-readable size formatting."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    shiftright,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# Each unit is 1,024 times the previous one; the next unit is used once the rounded value reaches 10240.
UNITS = ("bytes", "kB", "MB", "GB", "TB", "PB")
UNIT_THRESHOLD = 10_240

FIXED_WIDTH_BYTES = 8


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the unencoded size of a row in bytes.

    Strings count as their UTF-8 length, nulls as 0, and numbers and timestamps as 8. Nested values
    count as the length of their JSON representation.
    """
    return reduce(add, map(_estimate_field_bytes, schema), lit(0).cast("bigint"))


def text_bytes(schema: StructType) -> Column:
    """Return the total UTF-8 length of a row's string columns. Nulls count as 0."""
    return estimate_row_bytes(
        StructType([f for f in schema if isinstance(f.dataType, StringType)])
    )


def _estimate_field_bytes(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        size = octet_length(to_json(value))
    elif isinstance(field.dataType, (StringType, BinaryType)):
        size = octet_length(value)
    else:
        size = lit(FIXED_WIDTH_BYTES)
    return when(value.isNull(), 0).otherwise(size)


def format_size(size: Column) -> Column:
    """Format a byte count as an integer and unit, e.g. `9000 bytes` or `5120 MB`, rounding half up."""
    candidates = []
    for exponent, unit in enumerate(UNITS):
        amount = shiftright(size.cast("bigint") + 1024**exponent // 2, 10 * exponent)
        formatted = concat(amount.cast("string"), lit(f" {unit}"))
        candidates.append(
            formatted if unit == UNITS[-1] else when(amount < UNIT_THRESHOLD, formatted)
        )
    return coalesce(*candidates)
