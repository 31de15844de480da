"""Build a golden record for each customer by merging all of its versions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from cupel.functions.text import UNKNOWN, is_one_of
from cupel.functions.times import age
from cupel.operators.slices import nulls_last
from cupel.plans.customers import clean_contact_column
from cupel.schemas import BUSINESS_COLUMNS, CONTACT_COLUMNS
from cupel.sources.files import read_input


def golden_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's record from the latest valid value of each column across versions.

    Unlike silver, this combines rows: if the latest row has no email, an older row supplies it.
    """
    return build_golden_records(
        read_input(spark, data_dir, "raw_customer", BUSINESS_COLUMNS)
    )


def build_golden_records(raw_df: DataFrame) -> DataFrame:
    """Return one row per customer, defaulting to `Unknown` where no version has a valid value."""
    cleaned_df = raw_df.filter(col("customer_id").isNotNull()).withColumns(
        {
            "age": age(col("created_at")),
            **{name: clean_contact_column(name) for name in CONTACT_COLUMNS},
        }
    )
    return cleaned_df.groupBy("customer_id").agg(
        *(_latest_valid_value(name).alias(name) for name in CONTACT_COLUMNS),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )


def _latest_valid_value(column_name: str) -> Column:
    is_valid = ~is_one_of(col(column_name), ("", UNKNOWN.lower()))
    candidate = struct(*nulls_last(col("age")), col(column_name).alias("value"))
    return coalesce(F.min(when(is_valid, candidate))["value"], lit(UNKNOWN))
