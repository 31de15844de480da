"""Contact data quality: email and phone validation, phone normalization and completeness."""

from collections import defaultdict
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    lit,
    lower,
    substr,
    substring,
    when,
)

from cupel.errors import SettingError
from cupel.functions.text import is_known, matches
from cupel.operators.frames import share, total, union_all
from cupel.operators.skew import broadcast_or_skew_join
from cupel.plans.quality.places import build_country_lookup
from cupel.sources.files import read_input

# Valid contact formats. A phone number must not consist of a single repeated digit.
VALID_EMAIL_PATTERN = r"[A-Za-z0-9._+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
VALID_PHONE_PATTERN = r"\+?(?!([0-9])\1*+\z)[0-9]{7,15}"
INTERNATIONAL_PHONE_PATTERN = r"\+[0-9]{8,15}"

# Country calling codes have at most three digits, so a much longer list indicates the wrong table.
MAX_DIAL_CODES = 10_000


def contact_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag silver customers with an invalid email or phone, which cleansing does not check."""
    return validate_contacts(read_input(spark, data_dir, "prior_silver"))


def validate_contacts(silver_df: DataFrame) -> DataFrame:
    """Mark email and phone as `missing`, `valid` or `invalid`; set `reachable` if either is valid."""

    def build_status(name: str, pattern: str) -> Column:
        value = col(name)
        status = when(~is_known(value), "missing").when(
            matches(value, pattern), "valid"
        )
        return status.otherwise("invalid").alias(f"{name}_status")

    status_df = silver_df.select(
        "customer_id",
        build_status("email", VALID_EMAIL_PATTERN),
        build_status("phone", VALID_PHONE_PATTERN),
    )
    is_reachable = (col("email_status") == "valid") | (col("phone_status") == "valid")
    return status_df.withColumn("reachable", is_reachable)


def international_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize silver phones to international format, using the customer's country if needed."""
    silver_df = read_input(
        spark, data_dir, "prior_silver", ["customer_id", "phone", "country"]
    )
    return internationalize_phones(
        silver_df, read_input(spark, data_dir, "known_country")
    )


def internationalize_phones(silver_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Replace a leading `00` with `+`, and a national `0` with `+` and the country's dial code.

    `status` is `ok`, `missing`, `no_country` for a national number with no matching country, or
    `invalid`. `international` is null unless the status is `ok`.
    """
    phone, number = col("phone"), col("number")
    is_national = phone.startswith("0") & ~phone.startswith("00")
    candidate = (
        when(is_national, concat(lit("+"), "dial_code", substr(phone, lit(2))))
        .when(phone.startswith("00"), concat(lit("+"), substr(phone, lit(3))))
        .otherwise(phone)
    )
    status = (
        when(
            matches(number, INTERNATIONAL_PHONE_PATTERN)
            & _has_dial_code(number, countries_df),
            "ok",
        )
        .when(phone == "", "missing")
        .when(is_national & col("dial_code").isNull(), "no_country")
        .otherwise("invalid")
    )
    phones_df = silver_df.select(
        "customer_id", phone, lower("country").alias("country_spelling")
    )
    dial_codes_df = build_country_lookup(countries_df).select(
        "country_spelling", "dial_code"
    )
    return (
        broadcast_or_skew_join(phones_df, dial_codes_df, ["country_spelling"])
        .withColumn("number", candidate)
        .withColumn("status", status)
        .select(
            "customer_id",
            when(col("status") == "ok", number).alias("international"),
            "status",
        )
    )


def _has_dial_code(number: Column, countries_df: DataFrame) -> Column:
    dial_code_rows = (
        countries_df.select("dial_code").distinct().take(MAX_DIAL_CODES + 1)
    )
    if len(dial_code_rows) > MAX_DIAL_CODES:
        raise SettingError(f"more than {MAX_DIAL_CODES} dial codes are listed")
    codes_by_length = defaultdict(list)
    for (code,) in dial_code_rows:
        codes_by_length[len(code)].append(code)
    conditions = (
        substring(number, 2, length).isin(codes)
        for length, codes in codes_by_length.items()
    )
    return reduce(or_, conditions, lit(False))


def silver_completeness_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of silver records per city, per country and overall."""
    return compute_completeness(read_input(spark, data_dir, "prior_silver"))


def compute_completeness(silver_df: DataFrame) -> DataFrame:
    """Aggregate completeness once by city, then roll up to country and overall totals."""
    has_email, has_phone, has_address = (
        is_known(col(name)) for name in ("email", "phone", "address")
    )
    city_df = silver_df.groupBy("country", "city").agg(
        count("*").alias("customers"),
        count_if(has_email).alias("with_email"),
        count_if(has_phone).alias("with_phone"),
        count_if(has_address).alias("with_address"),
        count_if(has_email & has_phone & has_address).alias("complete"),
    )
    count_columns = city_df.columns[2:]
    sums = [total(name).alias(name) for name in count_columns]
    null_string = lit(None).cast("string")
    levels = {
        "city": city_df,
        "country": city_df.groupBy("country")
        .agg(*sums)
        .withColumn("city", null_string),
        "all": city_df.agg(*sums).withColumns(
            {"country": null_string, "city": null_string}
        ),
    }
    report_df = union_all(
        level_df.select(lit(level).alias("level"), *city_df.columns)
        for level, level_df in levels.items()
    )
    return report_df.withColumn("complete_share", share("complete", "customers"))
