"""Synthetic customer data. Each row is derived deterministically from its row ID and the seed."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from cupel.errors import SettingError
from cupel.functions import synthetic
from cupel.functions.randomness import DEFAULT_SEED, random_choice
from cupel.functions.times import timestamp
from cupel.schemas import RAW_COLUMNS

# Data characteristics of the generated table.
DUPLICATE_KEY_INTERVAL = 7
NULL_RATES = {"first_name": 0.05, "last_name": 0.05, "email": 0.10, "phone": 0.10}
CITIES = ("New York", "London", "Berlin", "Tokyo", "Paris")
COUNTRIES = ("USA", "UK", "Germany", "Japan", "France")
CLEAN_CITY, CLEAN_COUNTRY = "London", "UK"
HISTORY_DAYS = 3650
PADDING_LENGTH = 96
ROWS_PER_CLEAN_ROW = 320
DEFAULT_AS_OF = "2026-01-01 00:00:00"

# One million generated rows produce a Parquet file of about 130 MB.
_MIN_TASK_ROWS, _MAX_TASK_ROWS = 5_000, 1_000_000


def generate_row_ids(spark: SparkSession, num_rows: int, first: int = 1) -> DataFrame:
    """Generate `num_rows` sequential `row_id` values from `first`, in reasonably sized partitions."""
    if num_rows < 0:
        raise SettingError("the number of rows cannot be negative")
    usable_cores = min(
        spark.sparkContext.defaultParallelism, num_rows // _MIN_TASK_ROWS
    )
    num_partitions = max(1, usable_cores, math.ceil(num_rows / _MAX_TASK_ROWS))
    return spark.range(first, first + num_rows, 1, num_partitions).toDF("row_id")


def build_pii_columns(row_id: Column) -> dict[str, Column]:
    """Build expressions for obviously fake names, email, phone and address."""
    return {
        "first_name": synthetic.template(row_id, "First"),
        "last_name": synthetic.template(row_id, "Last"),
        "email": synthetic.template(row_id, "user", "@example.com"),
        "phone": synthetic.padded_code(row_id, "+1-555-", 4),
        "address": synthetic.template(row_id, "Address "),
    }


def build_clean_columns(row_id: Column, seed: int, as_of: str) -> dict[str, Column]:
    """Build the raw columns of a clean row: a unique key, no nulls, and `as_of` as its timestamp."""
    return {
        "customer_id": row_id,
        **build_pii_columns(row_id),
        "city": lit(CLEAN_CITY),
        "country": lit(CLEAN_COUNTRY),
        "created_at": timestamp(as_of),
        "padding": synthetic.hex_padding(row_id, seed, PADDING_LENGTH),
    }


def build_dirty_columns(row_id: Column, seed: int, as_of: str) -> dict[str, Column]:
    """Build the column overrides that turn a clean row into a dirty one.

    City and country are sampled independently, so they may not match.
    """
    pii_columns = build_pii_columns(row_id)
    return {
        "customer_id": synthetic.key_with_duplicates(row_id, DUPLICATE_KEY_INTERVAL),
        **{
            name: synthetic.sometimes_null(pii_columns[name], rate, row_id, seed, name)
            for name, rate in NULL_RATES.items()
        },
        "city": random_choice(CITIES, row_id, seed, "city"),
        "country": random_choice(COUNTRIES, row_id, seed, "country"),
        "created_at": synthetic.random_past_timestamp(
            timestamp(as_of), HISTORY_DAYS, row_id, seed
        ),
    }


def generate_raw_customers(
    spark: SparkSession,
    num_rows: int,
    *,
    clean_rows: int = 0,
    first: int = 1,
    seed: int = DEFAULT_SEED,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Generate `num_rows` raw customers numbered from `first`, all dirty but the last `clean_rows`."""
    if not 0 <= clean_rows <= num_rows:
        raise SettingError("the clean rows must be between none and all of the rows")
    row_id = col("row_id")
    is_dirty = row_id < first + num_rows - clean_rows
    columns = build_clean_columns(row_id, seed, as_of)
    for name, dirty_value in build_dirty_columns(row_id, seed, as_of).items():
        columns[name] = when(is_dirty, dirty_value).otherwise(columns[name])
    return generate_row_ids(spark, num_rows, first).select(
        *(columns[name].alias(name) for name in RAW_COLUMNS)
    )
