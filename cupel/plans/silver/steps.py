"""Run each cleansing step in isolation on the full raw table to inspect its effect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, struct

from cupel.operators import cleansing
from cupel.operators.latest import keep_first
from cupel.plans.customers import SILVER_CUSTOMER, is_eligible
from cupel.schemas import BUSINESS_COLUMNS
from cupel.sources.files import read_input

_TRIMMED_COLUMNS = ("first_name", "last_name", "address", "city", "country")


def business_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the nine business columns that cleansing operates on."""
    return cleansing.select_columns(
        read_input(spark, data_dir, "raw_customer"), BUSINESS_COLUMNS
    )


def without_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the `padding` column from the raw table, keeping all other columns."""
    return read_input(spark, data_dir, "raw_customer").drop("padding")


def narrowed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business columns with the key cast to a 32-bit int; overflow fails the query."""
    return _convert_column_type(spark, data_dir, "customer_id")


def typed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business columns with `created_at` cast from its source type to a timestamp."""
    return _convert_column_type(spark, data_dir, "created_at")


def trimmed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business columns with names, address, city and country trimmed."""
    return _apply_standardization_rules(spark, data_dir, *_TRIMMED_COLUMNS)


def normalized_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business columns with emails trimmed and lowercased."""
    return _apply_standardization_rules(spark, data_dir, "email")


def normalized_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business columns with phone numbers reduced to digits and `+`."""
    return _apply_standardization_rules(spark, data_dir, "phone")


def standardized_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all type casts and text rules to the business columns without dropping any rows."""
    typed_df = cleansing.convert_types(
        business_columns(spark, data_dir), SILVER_CUSTOMER.types
    )
    return cleansing.standardize(typed_df, SILVER_CUSTOMER.rules)


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with a non-null key, timestamp and phone number."""
    return cleansing.require_not_null(
        business_columns(spark, data_dir), SILVER_CUSTOMER.required
    )


def filled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing names, emails, addresses and locations in the business columns with `Unknown`."""
    return cleansing.fill_defaults(
        business_columns(spark, data_dir), SILVER_CUSTOMER.defaults
    )


def newest_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw row for each customer, even if it is incomplete."""
    non_null_key_df = cleansing.require_not_null(
        business_columns(spark, data_dir), ["customer_id"]
    )
    return cleansing.deduplicate_by_spec(non_null_key_df, SILVER_CUSTOMER)


def winning_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw source of each silver row: the customer's top-ranked eligible row."""
    eligible_df = business_columns(spark, data_dir).filter(is_eligible())
    with_original_df = eligible_df.withColumn("stored", struct(*BUSINESS_COLUMNS))
    standardized_df = cleansing.fill_defaults(
        cleansing.standardize(with_original_df, SILVER_CUSTOMER.rules),
        SILVER_CUSTOMER.defaults,
    )
    sort_order = [desc("created_at"), *SILVER_CUSTOMER.tie_order(), "stored"]
    return keep_first(standardized_df, ["customer_id"], sort_order).select("stored.*")


def merged_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business columns with both names concatenated into `full_name`, skipping nulls."""
    return cleansing.merge_columns(
        business_columns(spark, data_dir), SILVER_CUSTOMER.merges
    )


def _convert_column_type(
    spark: SparkSession, data_dir: str, column_name: str
) -> DataFrame:
    types = {column_name: SILVER_CUSTOMER.types[column_name]}
    return cleansing.convert_types(business_columns(spark, data_dir), types)


def _apply_standardization_rules(
    spark: SparkSession, data_dir: str, *column_names: str
) -> DataFrame:
    rules = {name: SILVER_CUSTOMER.rules[name] for name in column_names}
    return cleansing.standardize(business_columns(spark, data_dir), rules)
