"""Column expressions for normalizing and validating strings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    reflect,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
)

# Fill value for missing strings in cleansed tables.
UNKNOWN = "Unknown"

# Placeholders that users commonly enter for a missing value.
PLACEHOLDERS = ("n/a", "null", "none", "unknown", "-", "?")


def trimmed(text: Column) -> Column:
    """Strip leading and trailing spaces (U+0020). Tabs and non-breaking spaces are preserved."""
    return trim(text)


def normalized_email(text: Column) -> Column:
    """Trim and lowercase an email address without validating it."""
    return lower(trim(text))


def normalized_phone(text: Column) -> Column:
    """Keep only ASCII digits and plus signs, so `n/a` becomes an empty string."""
    return regexp_replace(text, "[^0-9+]+", "")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def is_ascii(text: Column) -> Column:
    """Check whether every character is a single byte in UTF-8."""
    return octet_length(text) == length(text)


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches `pattern`. Unlike `$`, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_one_of(text: Column, words: Sequence[str]) -> Column:
    """Check whether the string equals one of the lowercase ASCII `words`, ignoring ASCII case only."""
    within_max_length = octet_length(text) <= max(map(len, words))
    return within_max_length & is_ascii(text) & lower(text).isin(*words)


def is_known(text: Column) -> Column:
    """Check whether a cleansed string is neither empty nor the `Unknown` fill value."""
    return ~text.isin("", UNKNOWN)


def composed(text: Column) -> Column:
    """Normalize to Unicode NFC, which composes a letter and its accent into one code point.

    Spark has no built-in function for this but bundles ICU. Calling ICU through reflection keeps
    the rows in the JVM. ASCII strings are already normalized and skip the call.
    """
    normalized = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False)
    )
    return when(~is_ascii(text), normalized).otherwise(text)


def single_spaced(text: Column) -> Column:
    """Collapse each run of Unicode whitespace into a single space and trim the result."""
    return trim(regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def null_if_placeholder(text: Column) -> Column:
    """Replace empty strings and `PLACEHOLDERS` with null."""
    return when(~is_one_of(text, ("", *PLACEHOLDERS)), text)


def mask_alphanumeric(text: Column) -> Column:
    """Replace each ASCII digit with `9` and each ASCII letter with `A`."""
    return regexp_replace(regexp_replace(text, "[0-9]", "9"), "[A-Za-z]", "A")


def trigrams(text: Column) -> Column:
    """Return all trigrams of consecutive code points, in order and including duplicates."""
    return regexp_extract_all(text, lit("(?s)(?=(...))."), 1)


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, or an empty string if none is."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
