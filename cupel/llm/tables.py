"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    lit,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from cupel.sources.scratch import materialize, release_materialized

BROADCAST_BYTES = 64 * 2**20

# Estimated hash table memory for a row with a few numeric columns.
NARROW_ROW_BYTES = 64


def broadcast_if_small(
    df: DataFrame, row_bytes: Column | int = NARROW_ROW_BYTES
) -> DataFrame:
    """Add a broadcast hint if a materialized DataFrame is small enough; otherwise joins shuffle."""
    total_bytes = df.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return broadcast(df) if total_bytes <= BROADCAST_BYTES else df


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def hash_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a deterministic uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(lit(seed), *columns), 12) + 0.5) / 2**52


def flatten_struct(
    df: DataFrame, struct_col: str, result_cols: Mapping[str, Column]
) -> DataFrame:
    """Select the fields of `struct_col`, then `result_cols`, which replace fields of the same name.

    Packing the caller's row into a struct avoids name collisions with an operator's own columns.
    """
    field_names = [
        name
        for name in df.schema[struct_col].dataType.names
        if name.lower() not in result_cols
    ]
    fields = [col(struct_col)[name].alias(name) for name in field_names]
    return df.select(
        *fields, *(value.alias(name) for name, value in result_cols.items())
    )


def with_global_row_number(
    df: DataFrame, name: str, *order: Column, tasks: int | None = None
) -> DataFrame:
    """Add a zero-based global row number and materialize the result. `order` must have no ties.

    Each task sorts and numbers one range partition. Only the per-partition row counts are shuffled
    to a single task.
    """
    partitioned = (
        df.repartitionByRange(tasks, *order) if tasks else df.repartitionByRange(*order)
    )
    partitioned = partitioned.sortWithinPartitions(*order)
    materialized = materialize(
        partitioned.withColumn(name, monotonically_increasing_id())
    )
    partition_id = shiftright(name, 33)
    local_index = col(name) % 2**33
    partition_sizes = materialized.groupBy(partition_id.alias("_range")).count()
    preceding_rows = F.sum("count").over(Window.orderBy("_range")) - col("count")
    offsets = broadcast(
        partition_sizes.select("_range", preceding_rows.alias("_offset"))
    )
    joined = materialized.join(offsets, partition_id == col("_range"))
    result = materialize(
        joined.withColumn(name, col("_offset") + local_index).select(
            *materialized.columns
        )
    )
    release_materialized(materialized)
    return result
