"""Cast the columns of an all-string staging table, and clean text values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, format_string, lit, trim, when, year

from cupel.functions import conversion
from cupel.functions.text import matches, null_if_empty
from cupel.operators.cleansing import standardize
from cupel.schemas import BUSINESS_COLUMNS, CONTACT_COLUMNS
from cupel.sources.files import read_input

_SCRUB_RULES = ("compose", "single_space", "null_placeholders")


def type_text_columns(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Cast the staged key and timestamp to their silver types, reporting why any value fails."""
    columns = ["stage_id", "customer_id", "created_at"]
    return cast_key_and_timestamp(
        read_input(spark, data_dir, "staged_customer", columns), strict=strict
    )


def cast_key_and_timestamp(staged: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return each cast value with a status: `ok`, `missing`, `malformed` or, for keys, `overflow`.

    With `strict`, the query fails on the first value that is malformed or overflows.
    """
    key_text = col("key_text")
    time_text = col("time_text")
    typed = staged.select(
        "stage_id",
        _given("customer_id").alias("key_text"),
        _given("created_at").alias("time_text"),
    ).withColumns(
        {
            "customer_id": conversion.parse_integer(key_text, "int"),
            "created_at": conversion.parse_local_timestamp(time_text),
        }
    )
    key_error = when(
        matches(key_text, conversion.INTEGER_PATTERN), "overflow"
    ).otherwise("malformed")
    report = typed.select(
        "stage_id",
        "customer_id",
        _status(key_text, col("customer_id"), key_error).alias("key_status"),
        "created_at",
        _status(time_text, col("created_at"), lit("malformed")).alias("time_status"),
    )
    if not strict:
        return report
    is_valid = col("key_status").isin("ok", "missing") & (
        col("time_status") != "malformed"
    )
    message = format_string(
        "staged row %s: key %s, time %s", "stage_id", "key_status", "time_status"
    )
    return report.filter(assert_true(is_valid, message).isNull())


def parse_mixed_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse staged creation times in mixed formats and time zones into UTC timestamps."""
    return parse_timestamps(
        read_input(spark, data_dir, "staged_customer", ["stage_id", "created_at"])
    )


def parse_timestamps(staged: DataFrame) -> DataFrame:
    """Parse `created_at` and report its detected format in `form`.

    `form` is `iso`, `dotted`, `epoch_s` or `epoch_ms`, or `missing` or `bad` if the result is null.
    """
    text = col("text")
    time_format = col("form")
    parsed_time = col("time")
    is_valid = year(parsed_time).between(1, 9999)
    return (
        staged.select("stage_id", _given("created_at").alias("text"))
        .withColumn("form", conversion.detect_timestamp_format(text))
        .withColumn("time", conversion.parse_timestamp(text, time_format))
        .select(
            "stage_id",
            when(text.isNull(), "missing")
            .when(is_valid, time_format)
            .otherwise("bad")
            .alias("form"),
            when(is_valid, parsed_time).alias("created_at"),
        )
    )


def scrub_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean up what trimming misses: irregular whitespace, decomposed accents and placeholders."""
    return scrub_contacts(read_input(spark, data_dir, "raw_customer", BUSINESS_COLUMNS))


def scrub_contacts(df: DataFrame) -> DataFrame:
    """Normalize the contact columns, replacing placeholders and empty strings with null."""
    rules = dict.fromkeys(CONTACT_COLUMNS, _SCRUB_RULES) | {
        "email": (*_SCRUB_RULES, "lower")
    }
    # Phones can skip the scrub rules: placeholders have no digits, and the rules never change any.
    rules["phone"] = ("phone",)
    phone = col("phone")
    return standardize(df, rules).withColumn("phone", when(phone.rlike("[0-9]"), phone))


def _given(column_name: str) -> Column:
    return null_if_empty(trim(column_name))


def _status(text: Column, parsed: Column, error_status: Column) -> Column:
    return (
        when(text.isNull(), "missing")
        .when(parsed.isNotNull(), "ok")
        .otherwise(error_status)
    )
