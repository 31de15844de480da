"""Create development datasets: a masked copy and a 10% sample of customers."""

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    count_if,
    lit,
    lpad,
    sha2,
    substring,
    when,
)

from cupel.errors import SettingError
from cupel.functions.randomness import DEFAULT_SEED, uniform
from cupel.functions.synthetic import template
from cupel.functions.text import UNKNOWN
from cupel.operators.frames import literal_frame, union_all
from cupel.plans.customers import SILVER_COLUMNS
from cupel.sources.files import read_input
from cupel.sources.warehouse import Warehouse

SECRET_VARIABLE = "CUPEL_MASK_SECRET"

# Maps each PII column to a function that formats a token as its masked value.
MASK_FORMATTERS = {
    "email": lambda token: template(token, "user", "@example.com"),
    "phone": lambda token: template(token, "+1555"),
    "address": lambda token: template(token, "Address "),
    "full_name": lambda token: concat(
        template(token, "First", " "), template(token, "Last")
    ),
}

# These values contain no PII, and tests need to see them.
UNMASKED_VALUES = ("", UNKNOWN, f"{UNKNOWN} {UNKNOWN}")

SAMPLE_FRACTION = 0.1


def masked_test_copy(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Write a copy of silver with PII masked deterministically, so duplicates are preserved.

    The secret comes from the environment variable `CUPEL_MASK_SECRET`; there is no default.
    """
    silver = read_input(spark, data_dir, "prior_silver", SILVER_COLUMNS)
    masked = mask_customers(silver, os.environ.get(SECRET_VARIABLE, ""))
    table = Warehouse(spark, warehouse).table("test.masked_customer")
    return table.read(table.replace(masked))


def mask_customers(silver: DataFrame, secret: str) -> DataFrame:
    """Replace each PII value with a 120-bit token derived from its keyed SHA-256 hash.

    Collisions are negligible at that width for a table of any size, so no shuffle or token lookup
    table is needed.
    """
    if not secret:
        raise SettingError(f"masking needs a secret: set {SECRET_VARIABLE}")
    # Pass the key as data, because a literal would be exposed in query plans and event logs.
    key = hashlib.sha256(secret.encode()).hexdigest()
    key_df = literal_frame(silver.sparkSession, [[key]], "key string")
    df = silver.withColumn("mask_key", key_df.scalar())
    for name, formatter in MASK_FORMATTERS.items():
        value = col(name)
        masked = when(value.isin(*UNMASKED_VALUES), value).otherwise(
            formatter(col("token"))
        )
        df = (
            df.withColumn(
                "digest", sha2(concat("mask_key", lit(f"{name}:"), value), 256)
            )
            .withColumn("token", _decimal_token(col("digest")))
            .withColumn(name, masked)
        )
    return df.select(*silver.columns)


def _decimal_token(digest: Column) -> Column:
    halves = (conv(substring(digest, start, 15), 16, 10) for start in (1, 16))
    return concat(*(lpad(half, 19, "0") for half in halves))


def sample_whole_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    sample_share: float = SAMPLE_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write all raw and feed rows for a sample of customers, and return row counts per customer.

    Row-level sampling would drop some of each customer's versions and change cleansing results.
    """
    store = Warehouse(spark, warehouse)
    count_columns = {"raw_customer": "raw_rows", "customer_feed": "feed_rows"}
    sampled_keys = []
    for name in count_columns:
        sample_table = store.table(f"test.sampled_{name}")
        source_df = read_input(spark, data_dir, name)
        sample_table.replace(
            sample_by_key(source_df, "customer_id", sample_share, seed)
        )
        sampled_keys.append(
            sample_table.read().select("customer_id", lit(name).alias("source"))
        )
    return (
        union_all(sampled_keys)
        .groupBy("customer_id")
        .agg(
            *(
                count_if(col("source") == name).alias(alias)
                for name, alias in count_columns.items()
            )
        )
    )


def sample_by_key(
    df: DataFrame, key: str, sample_share: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return all rows for a sample of integer keys. A seed selects the same keys in every table."""
    if not 0 <= sample_share <= 1:
        raise SettingError("a sample's share must lie between 0 and 1")
    is_sampled = uniform(col(key).cast("bigint"), seed, "sample") < sample_share
    return df.filter(col(key).isNotNull() & is_sampled)
