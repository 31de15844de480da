"""Key and timestamp parsing, and narrowing casts.

All functions behave the same regardless of the session's ANSI mode and time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    make_dt_interval,
    raise_error,
    substring,
    unix_micros,
    when,
)

from cupel.functions.text import matches
from cupel.functions.times import MICROS_PER_SECOND, from_epoch_micros

# Accepted input formats. Only ASCII digits match; calendar validity is checked by the cast.
INTEGER_PATTERN = "[+-]?[0-9]+"
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
HOUR_MINUTE_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
TIME_OF_DAY_PATTERN = rf"{HOUR_MINUTE_PATTERN}:[0-5][0-9](?:\.[0-9]{{1,6}})?"
UTC_OFFSET_PATTERN = "[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00)"
LOCAL_TIMESTAMP_PATTERN = f"{DATE_PATTERN}(?:[ T]{TIME_OF_DAY_PATTERN})?"
TIMESTAMP_FORMATS = {
    "iso": f"{DATE_PATTERN}(?:[ T]{TIME_OF_DAY_PATTERN}(?:Z|{UTC_OFFSET_PATTERN})?)?",
    "dotted": rf"[0-9]{{2}}\.[0-9]{{2}}\.[0-9]{{4}}(?: {HOUR_MINUTE_PATTERN})?",
    "epoch_s": "[0-9]{9,10}",
    "epoch_ms": "[0-9]{12,13}",
}

_TIMEZONE_SUFFIX_PATTERN = r":[0-9.]++\s*+[A-Za-z+-]"


def is_uncastable(value: Column, data_type: str) -> Column:
    """Check whether `value` is non-null but cannot be cast to `data_type`."""
    return value.isNotNull() & value.try_cast(data_type).isNull()


def raise_cast_error(value: Column, data_type: str, label: str = "value") -> Column:
    """Fail the query with an error that includes the value that could not be cast."""
    message_prefix = lit(f"{label} does not fit {data_type}: ")
    return raise_error(concat(message_prefix, value.cast("string")))


def strict_cast(
    value: Column, data_type: str, label: str = "value", source_type: str = ""
) -> Column:
    """Cast `value` to `data_type`, failing the query on overflow or malformed input.

    If `source_type` is given, timezone-aware values cast to `timestamp_ntz` are normalized to UTC.
    """
    converted = value.try_cast(data_type)
    if data_type == "timestamp_ntz" and source_type in ("timestamp", "string"):
        utc_timestamp = from_epoch_micros(unix_micros(value.try_cast("timestamp")))
        has_timezone = (
            value.rlike(_TIMEZONE_SUFFIX_PATTERN)
            if source_type == "string"
            else lit(True)
        )
        converted = when(has_timezone, utc_timestamp).otherwise(converted)
    cast_error = raise_cast_error(value, data_type, label)
    return when(is_uncastable(value, data_type), cast_error).otherwise(converted)


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as an integer; return null on other input or overflow."""
    return when(matches(text, INTEGER_PATTERN), text.try_cast(data_type))


def parse_local_timestamp(
    text: Column, pattern: str = LOCAL_TIMESTAMP_PATTERN
) -> Column:
    """Parse a timezone-naive ISO timestamp; return null unless it is valid and matches `pattern`."""
    return when(matches(text, pattern), text.try_cast("timestamp_ntz"))


def detect_timestamp_format(text: Column) -> Column:
    """Return the matching `TIMESTAMP_FORMATS` key, or null if none. The date is not validated."""
    return coalesce(
        *(
            when(matches(text, pattern), name)
            for name, pattern in TIMESTAMP_FORMATS.items()
        )
    )


def parse_timestamp(text: Column, format_name: Column) -> Column:
    """Parse `text` to UTC using the format from `detect_timestamp_format`; null for invalid dates.

    `iso` may end in `Z` or an offset, `dotted` is day-first, and `epoch_s` and `epoch_ms` count
    from the Unix epoch. Input without an offset is assumed to be UTC.
    """
    epoch_value = text.try_cast("bigint")
    return (
        when(format_name == "iso", _parse_iso_timestamp(text))
        .when(format_name == "dotted", _parse_dotted_timestamp(text))
        .when(
            format_name == "epoch_s", from_epoch_micros(epoch_value * MICROS_PER_SECOND)
        )
        .when(format_name == "epoch_ms", from_epoch_micros(epoch_value * 1000))
    )


def _parse_iso_timestamp(text: Column) -> Column:
    # The cast keeps the wall-clock time and ignores any time zone suffix.
    local_timestamp = text.try_cast("timestamp_ntz")
    has_offset = substring(text, -6, 1).isin("+", "-") & (substring(text, -3, 1) == ":")
    hours = substring(text, -5, 2).try_cast("int")
    minutes = substring(text, -2, 2).try_cast("int")
    total_minutes = hours * 60 + minutes
    offset_minutes = when(substring(text, -6, 1) == "-", -total_minutes).otherwise(
        total_minutes
    )
    return local_timestamp - make_dt_interval(
        mins=when(has_offset, offset_minutes).otherwise(0)
    )


def _parse_dotted_timestamp(text: Column) -> Column:
    year = substring(text, 7, 4)
    month = substring(text, 4, 2)
    day = substring(text, 1, 2)
    time_part = substring(text, 11, 6)
    return concat(concat_ws("-", year, month, day), time_part).try_cast("timestamp_ntz")
