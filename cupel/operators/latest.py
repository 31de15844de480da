"""Deduplication to one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last

_ROW_NUMBER = "_place"


def keep_first(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`.

    Spark plans this as a window group limit on both sides of the shuffle. Each map task emits one
    row per key, so a heavily skewed key costs no more than any other.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn(_ROW_NUMBER, row_number)
        .filter(col(_ROW_NUMBER) == 1)
        .drop(_ROW_NUMBER)
    )


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    tie_breakers: Sequence[Column | str] = (),
) -> DataFrame:
    """Return the latest row for each key, treating null timestamps as oldest.

    Pass `tie_breakers` that distinguish all non-identical rows; otherwise ties are resolved
    nondeterministically.
    """
    return keep_first(df, keys, [desc_nulls_last(timestamp_col), *tie_breakers])
