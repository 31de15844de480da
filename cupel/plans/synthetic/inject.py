"""Inject reproducible data quality issues into a clean table to test cleansing."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from cupel.errors import SettingError
from cupel.functions.randomness import DEFAULT_SEED
from cupel.functions.synthetic import sometimes_null
from cupel.operators.slices import Slices, previous_non_null, running_sum
from cupel.plans.customers import SILVER_COLUMNS
from cupel.plans.synthetic.customers import DUPLICATE_KEY_INTERVAL
from cupel.schemas import require_columns
from cupel.sources.files import read_input

SILVER_NULL_RATES = {"full_name": 0.05, "email": 0.10, "phone": 0.10}


def inject_nulls(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a copy of silver with 5% of names and 10% of emails and phones set to null."""
    silver_df = read_input(spark, data_dir, "prior_silver", SILVER_COLUMNS)
    return with_nulls(silver_df, "customer_id", SILVER_NULL_RATES, seed)


def with_nulls(
    df: DataFrame, key: str, null_rates: Mapping[str, float], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Set each column to null at its given rate, based only on the seed, key and column name."""
    require_columns(df, [key, *null_rates])
    if not all(0 <= rate <= 1 for rate in null_rates.values()):
        raise SettingError("a null rate must lie between 0 and 1")
    return df.withColumns(
        {
            name: sometimes_null(col(name), rate, col(key), seed, name)
            for name, rate in null_rates.items()
        }
    )


def inject_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of silver in which every seventh row duplicates the previous row's key."""
    silver_df = read_input(spark, data_dir, "prior_silver", SILVER_COLUMNS)
    return with_duplicate_keys(silver_df, "customer_id")


def with_duplicate_keys(
    df: DataFrame, key: str, interval: int = DUPLICATE_KEY_INTERVAL
) -> DataFrame:
    """Add `row_id`, ordered by the unique `key`, and repeat the previous key every `interval` rows."""
    if interval < 2:
        raise SettingError("a key can be repeated on every second row at most")
    numbered_df = Slices.fit(df, [], [key]).measure(
        df, row_id=running_sum(lit(1)), key_before=previous_non_null(col(key))
    )
    new_key = when(col("row_id") % interval == 0, col("key_before")).otherwise(col(key))
    return numbered_df.withColumn(key, new_key).select("row_id", *df.columns)
