"""Validate a published silver table against the cleansing rules."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from cupel.errors import LoadCheckError
from cupel.functions.text import UNKNOWN
from cupel.operators.cleansing import all_not_null
from cupel.operators.frames import stack_variants, total
from cupel.plans.customers import SILVER_COLUMNS, clean_contact_column
from cupel.sources.files import read_input


def silver_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the silver rows that violate each rule, e.g. after a manual edit or an older load."""
    return check_silver(read_input(spark, data_dir, "prior_silver", SILVER_COLUMNS))


def check_silver(silver_df: DataFrame) -> DataFrame:
    """Return one row per check, with its `violations` count and the smallest violating key.

    A string value passes if reapplying its cleansing rule would leave it unchanged.
    """
    key = col("customer_id")
    untrimmed_conditions = (
        col(name) != clean_contact_column(name)
        for name in ("address", "city", "country")
    )
    violation_conditions = {
        "no_nulls": ~all_not_null(SILVER_COLUMNS),
        "key_fits_32_bits": key.isNotNull() & key.try_cast("int").isNull(),
        "email_normalized": (col("email") != UNKNOWN)
        & (col("email") != clean_contact_column("email")),
        "phone_normalized": col("phone") != clean_contact_column("phone"),
        "places_trimmed": reduce(or_, untrimmed_conditions),
        "name_has_two_parts": ~col("full_name").contains(" "),
    }
    per_key_df = silver_df.groupBy(key).agg(
        (count("*") - 1).alias("unique_key"),
        *(
            count_if(condition).alias(name)
            for name, condition in violation_conditions.items()
        ),
    )
    check_names = per_key_df.columns[1:]
    totals_df = per_key_df.agg(
        *(total(name).alias(name) for name in check_names),
        *(F.min(when(col(name) > 0, key)).alias(f"{name}_key") for name in check_names),
    )
    columns_by_check = {
        name: {"violations": col(name), "first_key": col(f"{name}_key")}
        for name in check_names
    }
    return stack_variants(totals_df, "check_name", columns_by_check)


def assert_silver_valid(silver_df: DataFrame) -> None:
    """Raise `LoadCheckError` on any violation. Can be used as the `verify` step of a refresh."""
    failed_checks = check_silver(silver_df).filter(col("violations") > 0).collect()
    if failed_checks:
        messages = (
            f"{row.check_name} ({row.violations} rows)" for row in failed_checks
        )
        raise LoadCheckError(f"silver breaks {', '.join(messages)}")
