"""Declarative spec for a cleansing job, serializable to JSON for storage alongside a table."""

import dataclasses
import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from typing import Any

from pyspark.errors import ParseException
from pyspark.sql import Column
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    desc_nulls_last,
    lower,
    upper,
)
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from cupel.errors import SchemaError, SpecError
from cupel.functions import conversion, text


@dataclass(frozen=True)
class TextRule:
    """A named transformation for a string column. Nulls are always preserved."""

    apply: Callable[[Column], Column]
    makes_nulls: bool = False
    result_type: DataType = StringType()


RULES = {
    "trim": TextRule(text.trimmed),
    "lower": TextRule(lower),
    "upper": TextRule(upper),
    "email": TextRule(text.normalized_email),
    "phone": TextRule(text.normalized_phone),
    "compose": TextRule(text.composed),
    "single_space": TextRule(text.single_spaced),
    "null_placeholders": TextRule(text.null_if_placeholder, makes_nulls=True),
    "integer": TextRule(
        conversion.parse_integer, makes_nulls=True, result_type=LongType()
    ),
    "number": TextRule(lambda value: value.try_cast("double"), True, DoubleType()),
    "time": TextRule(
        lambda value: conversion.parse_timestamp(
            value, conversion.detect_timestamp_format(value)
        ),
        makes_nulls=True,
        result_type=TimestampNTZType(),
    ),
}


@dataclass(frozen=True)
class ColumnMerge:
    """Replace `columns` with a new column, `into`, that concatenates their values."""

    into: str
    columns: Sequence[str]
    separator: str = " "

    def column(self) -> Column:
        parts = [col(name).cast("string") for name in self.columns]
        return concat_ws(self.separator, *parts).alias(self.into)


@dataclass(frozen=True)
class CleansingSpec:
    """The cleansing steps to apply to a table. Steps run in field order.

    Attributes:
        columns: the columns to select.
        types: SQL types to cast columns to. A failed cast fails the run, even in a row that a
            later step would drop.
        rules: rule names from `RULES` for each string column, applied from left to right.
        required: a row is dropped if any of these columns is null after the rules are applied.
        defaults: fill values for the remaining nulls in each column.
        keys: the deduplication key. If empty, rows are not deduplicated.
        newest_by: the ordering column; the row with the highest value is kept for each key.
        tie_break: tie-breaker columns, each optionally followed by `asc` or `desc`.
            Nulls sort last in both directions.
        merges: groups of columns to concatenate. Each result is appended as the last column.
    """

    columns: Sequence[str]
    types: Mapping[str, str] = field(default_factory=dict)
    rules: Mapping[str, Sequence[str]] = field(default_factory=dict)
    required: Sequence[str] = ()
    defaults: Mapping[str, Any] = field(default_factory=dict)
    keys: Sequence[str] = ()
    newest_by: str | None = None
    tie_break: Sequence[str] = ()
    merges: Sequence[ColumnMerge] = ()

    @classmethod
    def from_json(cls, json_str: str) -> "CleansingSpec":
        """Parse a spec from a JSON object keyed by field name."""
        try:
            fields = json.loads(json_str)
            merges = [ColumnMerge(**merge) for merge in fields.pop("merges", [])]
            return cls(**fields, merges=merges)
        except (AttributeError, TypeError, ValueError) as error:
            raise SpecError(f"not a cleansing description: {error}") from error

    def to_json(self) -> str:
        """Serialize the spec to the JSON format that `from_json` reads."""
        return json.dumps(dataclasses.asdict(self), indent=2, default=str)

    def tie_order(self) -> list[Column]:
        """Return `tie_break` as sort expressions."""
        return [
            desc_nulls_last(name) if descending else asc_nulls_last(name)
            for name, descending in map(_parse_sort_term, self.tie_break)
        ]

    def validate(self, schema: StructType) -> None:
        """Validate the spec against `schema`, raising an error that lists all problems found."""
        missing = [name for name in self.columns if name not in schema.names]
        if missing:
            raise SchemaError(f"the table lacks the columns {', '.join(missing)}")
        errors = list(self._structure_faults()) or list(self._type_faults(schema))
        if errors:
            raise SpecError("; ".join(errors))

    def _structure_faults(self) -> Iterator[str]:
        if len(set(self.columns)) != len(self.columns):
            yield "columns names a column twice"
        columns_by_step = {
            "types": self.types,
            "rules": self.rules,
            "required": self.required,
            "defaults": self.defaults,
            "keys": self.keys,
            "newest_by": [self.newest_by] if self.newest_by else [],
            "tie_break": [_parse_sort_term(term)[0] for term in self.tie_break],
        }
        for step, names in columns_by_step.items():
            yield from (
                f"{step}: unknown column {n}" for n in names if n not in self.columns
            )
        if bool(self.keys) != bool(self.newest_by):
            yield "keys and newest_by must be given together"
        available = set(self.columns)
        for merge in self.merges:
            yield from (
                f"merges: unknown column {n}"
                for n in merge.columns
                if n not in available
            )
            available -= set(merge.columns)
            if merge.into in available:
                yield f"merges: column {merge.into} exists already"
            available.add(merge.into)

    def _type_faults(self, schema: StructType) -> Iterator[str]:
        types = {name: schema[name].dataType for name in self.columns}
        for name, ddl_type in self.types.items():
            try:
                types[name] = DataType.fromDDL(ddl_type)
            except ParseException:
                yield f"types: unknown type {ddl_type}"
        for name, rules in self.rules.items():
            for rule in rules:
                if rule not in RULES:
                    yield f"rules: unknown rule {rule}"
                elif not isinstance(types[name], StringType):
                    yield f"rules: {rule} needs text, but {name} is {types[name].simpleString()}"
                else:
                    types[name] = RULES[rule].result_type
        for name, value in self.defaults.items():
            if not _is_valid_for_type(types[name], value):
                yield f"defaults: {value!r} does not fit {name}, a {types[name].simpleString()}"


def integer_range(data_type: DataType) -> range | None:
    """Return the value range of an integer type, or None for other types."""
    bits = {ByteType: 8, ShortType: 16, IntegerType: 32, LongType: 64}.get(
        type(data_type)
    )
    return bits and range(-(2 ** (bits - 1)), 2 ** (bits - 1))


def _parse_sort_term(term: str) -> tuple[str, bool]:
    name, _, direction = term.rpartition(" ")
    return (
        (name, direction == "desc") if direction in ("asc", "desc") else (term, False)
    )


def _is_valid_for_type(data_type: DataType, value: Any) -> bool:
    if isinstance(value, bool):
        return isinstance(data_type, BooleanType)
    if isinstance(data_type, IntegralType):
        return isinstance(value, int) and value in integer_range(data_type)
    if isinstance(data_type, FractionalType):
        return isinstance(value, (int, float))
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return isinstance(value, date) or _is_iso_time(value)
    return isinstance(data_type, StringType) and isinstance(value, str)


def _is_iso_time(value: Any) -> bool:
    try:
        datetime.fromisoformat(value)
    except (TypeError, ValueError):
        return False
    return True
