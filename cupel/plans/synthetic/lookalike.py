"""Generate a table with the real one's null, location and year distributions, but no real PII."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    dayofyear,
    lit,
    make_date,
    struct,
    when,
    year,
)

from cupel.functions.randomness import DEFAULT_SEED, random_bits
from cupel.functions.synthetic import random_past_timestamp
from cupel.operators.frames import total
from cupel.operators.slices import Slices, running_sum, explode_range
from cupel.plans.synthetic.customers import build_pii_columns
from cupel.schemas import BUSINESS_COLUMNS
from cupel.sources.files import read_input
from cupel.sources.warehouse import Warehouse

PII_COLUMNS = ("customer_id", "first_name", "last_name", "email", "phone", "address")

_PROFILE_COLUMNS = (
    *(f"has_{name}" for name in PII_COLUMNS),
    "city",
    "country",
    "created_year",
)
_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2


def generate_lookalike_table(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the raw table's profile, then write a synthetic table with the same size and profile."""
    store = Warehouse(spark, warehouse)
    profile_table = store.table("test.customer_profile")
    profile_table.replace(
        compute_profile(read_input(spark, data_dir, "raw_customer", BUSINESS_COLUMNS))
    )
    lookalike_table = store.table("test.lookalike_customer")
    return lookalike_table.read(
        lookalike_table.replace(generate_from_profile(profile_table.read(), seed))
    )


def compute_profile(raw_df: DataFrame) -> DataFrame:
    """Count rows by null pattern, city, country and year.

    The joint distribution preserves correlations, such as a city whose rows often lack a phone.
    """
    not_null_flags = (
        col(name).isNotNull().alias(f"has_{name}") for name in PII_COLUMNS
    )
    features_df = raw_df.select(
        *not_null_flags, "city", "country", year("created_at").alias("created_year")
    )
    return features_df.groupBy(*_PROFILE_COLUMNS).agg(count("*").alias("row_count"))


def generate_from_profile(profile_df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate exactly `row_count` rows for each profile row, in an order determined by the seed."""
    total_rows = profile_df.agg(total("row_count")).first()[0]
    sort_keys = [
        random_bits(struct(*_PROFILE_COLUMNS), seed, "profile order"),
        *_PROFILE_COLUMNS,
    ]
    offsets_df = Slices.fit(profile_df, [], sort_keys).measure(
        profile_df, end=running_sum(col("row_count"))
    )
    end_offset = col("end")
    exploded_df = explode_range(
        offsets_df, end_offset - col("row_count"), end_offset - 1, "place", total_rows
    )

    row_id = col("row_id")
    pii_columns = {"customer_id": row_id, **build_pii_columns(row_id)}
    year_end = make_date(col("created_year"), lit(12), lit(31))
    next_year_start = date_add(year_end, 1).cast("timestamp_ntz")
    return exploded_df.withColumn(
        "row_id", _permute_index(col("place"), total_rows) + 1
    ).select(
        "row_id",
        *(
            when(col(f"has_{name}"), pii_columns[name]).alias(name)
            for name in PII_COLUMNS
        ),
        "city",
        "country",
        random_past_timestamp(next_year_start, dayofyear(year_end), row_id, seed).alias(
            "created_at"
        ),
    )


def _permute_index(index: Column, size: int) -> Column:
    """Apply a permutation of 0 .. size-1 that maps adjacent indexes far apart."""
    size = max(size, 1)
    stride = max(1, min(int(size * _INVERSE_GOLDEN_RATIO), 2**62 // size))
    while math.gcd(stride, size) != 1:
        stride -= 1
    return index * stride % size
