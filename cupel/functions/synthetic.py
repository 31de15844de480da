"""Synthetic values for test tables, derived deterministically from a row id."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lpad, pmod, sha2, substring, when

from cupel.functions.randomness import random_below, uniform
from cupel.functions.times import MICROS_PER_DAY, microseconds

_HEX_DIGITS_PER_DIGEST = 96


def template(token: Column, prefix: str, suffix: str = "") -> Column:
    """The token between two fixed texts, as in `user17@example.com`."""
    return concat(lit(prefix), token.cast("string"), lit(suffix))


def padded_code(row_id: Column, prefix: str, width: int) -> Column:
    """Return `prefix` followed by the last `width` digits of the id, zero-padded."""
    return template(
        lpad(pmod(row_id, lit(10**width)).cast("string"), width, "0"), prefix
    )


def key_with_duplicates(row_id: Column, interval: int) -> Column:
    """Return the row id as a key, with every `interval`-th row duplicating the previous row's id."""
    return when(row_id % interval == 0, row_id - 1).otherwise(row_id)


def sometimes_null(
    value: Column, null_rate: float, row_id: Column, seed: int, column_name: str
) -> Column:
    """Replace `value` with null with probability `null_rate`, independently for each `column_name`."""
    return when(uniform(row_id, seed, f"null {column_name}") >= null_rate, value)


def random_past_timestamp(
    as_of: Column, days: Column | int, row_id: Column, seed: int
) -> Column:
    """Return a random timestamp within the `days` days before `as_of`."""
    span_micros = lit(days).cast("bigint") * MICROS_PER_DAY
    return as_of - microseconds(random_below(span_micros, row_id, seed, "time") + 1)


def hex_padding(row_id: Column, seed: int, length: int) -> Column:
    """Return `length` random lowercase hex digits, to pad a row with data that compresses poorly."""
    digests = [
        sha2(template(row_id, f"{seed}:{start}:"), 384)
        for start in range(0, length, _HEX_DIGITS_PER_DIGEST)
    ]
    return substring(concat(*digests), 1, length)
