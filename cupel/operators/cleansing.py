"""Data cleansing steps, usable individually or as a pipeline configured by a `CleansingSpec`."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import DataType

from cupel.functions.conversion import strict_cast, raise_cast_error, is_uncastable
from cupel.operators.latest import keep_latest
from cupel.operators.spec import RULES, CleansingSpec, ColumnMerge, integer_range
from cupel.schemas import require_columns


def cleanse(df: DataFrame, spec: CleansingSpec) -> DataFrame:
    """Run every step of `spec` with at most one shuffle.

    Rows with nulls in required columns are dropped before deduplication, so an older complete row
    is kept over a newer incomplete one. Nulls in the retained row are not filled from other rows.
    """
    return merge_columns(
        deduplicate_by_spec(apply_row_rules(df, spec), spec), spec.merges
    )


def apply_row_rules(df: DataFrame, spec: CleansingSpec) -> DataFrame:
    """Apply the row-level steps of `spec`, up to and including filling defaults."""
    spec.validate(df.schema)
    # A null filter on a source column is pushed down to the scan or database; one on a transformed
    # column is not. The latter is only needed where a rule can produce nulls.
    nulled_by_rules = [
        name
        for name in spec.required
        if any(RULES[rule].makes_nulls for rule in spec.rules.get(name, ()))
    ]
    return (
        select_columns(df, spec.columns)
        .transform(_drop_incomplete_and_validate_casts, spec.required, spec.types)
        .transform(convert_types, spec.types)
        .transform(standardize, spec.rules)
        .transform(require_not_null, nulled_by_rules)
        .transform(fill_defaults, spec.defaults)
    )


def deduplicate_by_spec(df: DataFrame, spec: CleansingSpec) -> DataFrame:
    """Keep the latest row per key, using the keys and ordering defined in `spec`."""
    return (
        keep_latest(df, spec.keys, spec.newest_by, spec.tie_order())
        if spec.keys
        else df
    )


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` in the given order. Raises `SchemaError` if any is missing."""
    require_columns(df, columns)
    return df.select(*columns)


def convert_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to SQL types. A value that overflows or is malformed fails the query."""
    source_types = dict(df.dtypes)
    casts = _get_required_casts(df, types)
    return df.withColumns(
        {
            name: strict_cast(col(name), target_type, name, source_types[name])
            for name, target_type in casts.items()
        }
    )


def standardize(df: DataFrame, rules: Mapping[str, Sequence[str]]) -> DataFrame:
    """Apply each column's rules from `RULES`, preserving column names and order."""
    # Use one projection per rule, so a rule that references its input twice does not also
    # evaluate the preceding rules twice.
    for step in range(max(map(len, rules.values()), default=0)):
        df = df.withColumns(
            {
                name: RULES[rule_names[step]].apply(col(name))
                for name, rule_names in rules.items()
                if step < len(rule_names)
            }
        )
    return df


def all_not_null(columns: Iterable[str]) -> Column:
    """Return whether all `columns` are non-null. Empty strings and NaN count as non-null."""
    return reduce(and_, (col(name).isNotNull() for name in columns), lit(True))


def require_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the rows in which any of `columns` is null."""
    return df.filter(all_not_null(columns)) if columns else df


def fill_defaults(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Replace nulls with each column's default. Empty strings and NaN are left unchanged."""
    return df.withColumns(
        {
            name: coalesce(name, _literal(value).cast(df.schema[name].dataType))
            for name, value in defaults.items()
        }
    )


def merge_columns(df: DataFrame, merges: Iterable[ColumnMerge]) -> DataFrame:
    """Append each merged column and drop its source columns. Null values are skipped."""
    for merge in merges:
        other_columns = [name for name in df.columns if name not in merge.columns]
        df = df.select(*other_columns, merge.column())
    return df


def _literal(value: Any) -> Column:
    # Use an ISO string, as Spark would interpret a Python datetime in the driver's time zone.
    return lit(value.isoformat() if isinstance(value, date) else value)


def _get_required_casts(df: DataFrame, types: Mapping[str, str]) -> dict[str, str]:
    source_types = dict(df.dtypes)
    return {
        name: target_type
        for name, target_type in types.items()
        if source_types[name] != target_type
    }


def _drop_incomplete_and_validate_casts(
    df: DataFrame, required: Sequence[str], types: Mapping[str, str]
) -> DataFrame:
    """Drop rows with nulls in `required`. An invalid cast fails the query even in those rows."""
    casts = _get_required_casts(df, types)
    is_invalid = {
        name: _is_invalid_cast(df, name, target_type)
        for name, target_type in casts.items()
    }
    df = df.filter(reduce(or_, is_invalid.values(), all_not_null(required)))
    for name, target_type in casts.items():
        cast_error = raise_cast_error(col(name), target_type, name)
        df = df.filter(when(is_invalid[name], cast_error).otherwise(True))
    return df


def _is_invalid_cast(df: DataFrame, name: str, target_type: str) -> Column:
    # Between integer types, a range check is equivalent to trying the cast and can be pushed down.
    bounds = integer_range(DataType.fromDDL(target_type))
    if bounds and integer_range(df.schema[name].dataType):
        return ~col(name).between(bounds[0], bounds[-1])
    return is_uncastable(col(name), target_type)
