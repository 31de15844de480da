"""Generate each kind of synthetic column in isolation, matching the raw table's row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cupel.functions.randomness import DEFAULT_SEED
from cupel.plans.synthetic import customers
from cupel.sources.files import read_input


def continued_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one row ID per feed row, starting after the raw table's row count."""
    feed_row_count = read_input(spark, data_dir, "customer_feed").count()
    return customers.generate_row_ids(
        spark, feed_row_count, first=_count_raw_rows(spark, data_dir) + 1
    )


def templated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate names, emails and addresses from templates based on the row ID."""
    return _generate_columns(
        spark, data_dir, ["first_name", "last_name", "email", "address"]
    )


def padded_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate phone numbers that end in the last four digits of the row ID."""
    return _generate_columns(spark, data_dir, ["phone"])


def random_places(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate an independently sampled city and country for each row."""
    return _generate_columns(spark, data_dir, ["city", "country"], seed)


def random_times(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate creation timestamps distributed uniformly over ten years."""
    return _generate_columns(spark, data_dir, ["created_at"], seed)


def random_padding(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate the hex padding that brings each row to its target size."""
    return _generate_columns(spark, data_dir, ["padding"], seed)


def clean_customers(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a raw table with no dirty rows, from which cleansing must drop nothing."""
    row_count = _count_raw_rows(spark, data_dir)
    return customers.generate_raw_customers(
        spark, row_count, clean_rows=row_count, seed=seed
    )


def _count_raw_rows(spark: SparkSession, data_dir: str) -> int:
    return read_input(spark, data_dir, "raw_customer").count()


def _generate_columns(
    spark: SparkSession,
    data_dir: str,
    column_names: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    row_id = col("row_id")
    as_of = customers.DEFAULT_AS_OF
    column_exprs = customers.build_clean_columns(row_id, seed, as_of)
    column_exprs |= customers.build_dirty_columns(
        row_id, seed, as_of
    ) | customers.build_pii_columns(row_id)
    row_ids_df = customers.generate_row_ids(spark, _count_raw_rows(spark, data_dir))
    return row_ids_df.withColumns({name: column_exprs[name] for name in column_names})
