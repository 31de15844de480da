"""DataFrame and column helpers shared across reports."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    spark_partition_id,
    struct,
    try_divide,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The number of partial results combined by the final task of a two-stage aggregation.
MERGE_GROUPS = 256

_SMALL_TASK_BYTES = 4 * 2**20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def literal_frame(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings or metrics. Arrow avoids starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def stack_variants(
    df: DataFrame, label_col: str, variants: Mapping[str | int, Mapping[str, Column]]
) -> DataFrame:
    """Unpivot to one row per input row and variant: its label in `label_col`, then its columns."""
    structs = [
        struct(
            lit(label).alias(label_col),
            *(value.alias(key) for key, value in columns.items())
        )
        for label, columns in variants.items()
    ]
    return df.select(inline(array(*structs)))


def symmetrize_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Emit each row twice: once unchanged and once with the two named columns swapped."""
    swapped = struct(col(right_col).alias(left_col), col(left_col).alias(right_col))
    other_columns = [name for name in df.columns if name not in (left_col, right_col)]
    return df.select(
        inline(array(struct(left_col, right_col), swapped)), *other_columns
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Spark sizes partitions by bytes and would run such work in only one or two tasks. A large input
    already has enough partitions and is returned unchanged.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        df.repartition(num_cores)
        if estimated_bytes < num_cores * _SMALL_TASK_BYTES
        else df
    )


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters do not re-evaluate it.

    Predicate pushdown would inline the expression once per reference in a filter. Wrapping it in a
    generator prevents that.
    """
    return df.withColumn(name, explode(array(value)))


def total(value: Column | str) -> Column:
    """Sum `value`, returning 0 instead of null for empty input."""
    return coalesce(F.sum(value), lit(0))


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide `numerator` by `denominator`, returning null if the denominator is 0."""
    return try_divide(numerator, denominator)


def merge_group() -> Column:
    """Return a grouping column for merging sketches in two stages.

    A global aggregate sends one sketch per input task to a single task, and a large table has
    hundreds of thousands of input tasks.
    """
    return (spark_partition_id() % MERGE_GROUPS).alias("merge_group")
