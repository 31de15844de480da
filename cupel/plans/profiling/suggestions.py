"""Infer a suggested cleansing spec for an unfamiliar table by profiling its data."""

import re
from dataclasses import astuple, dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trim,
)

from cupel.functions import conversion, text
from cupel.operators.frames import (
    literal_frame,
    merge_group,
    repartition_small_input,
    total,
)
from cupel.operators.spec import CleansingSpec
from cupel.plans.profiling.sketches import distinct_sketch
from cupel.sources.files import read_input


class SemanticType(NamedTuple):
    """The regex that detects a semantic type, with its target data type and cleansing rules."""

    pattern: str
    data_type: str
    rules: tuple[str, ...]


# Types are checked in this order, since an integer can also match the time or phone pattern.
SEMANTIC_TYPES = {
    "integer": SemanticType(conversion.INTEGER_PATTERN, "bigint", ("trim", "integer")),
    "number": SemanticType(
        r"[+-]?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?", "double", ("trim", "number")
    ),
    "time": SemanticType(
        "|".join(conversion.TIMESTAMP_FORMATS.values()),
        "timestamp_ntz",
        ("trim", "time"),
    ),
    "email": SemanticType(r"[^@\s]++@[^@\s]++", "string", ("email",)),
    "phone": SemanticType(
        r"\+?(?:[ ()./-]*+\d){7,15}(?: ?(?:x|ext\.?) ?\d++)?", "string", ("phone",)
    ),
}

# The rule suggested for a string column if any value has the issue, in order of application.
SCRUB_RULE_BY_ISSUE = {
    "padded": "trim",
    "decomposed": "compose",
    "odd_space": "single_space",
    "placeholder": "null_placeholders",
}

# Minimum share of a column's values that must match a semantic type for it to be inferred.
MIN_MATCHING_SHARE = 0.8

# A key has few missing values and high cardinality. A unique identifier is treated as a row ID.
MAX_KEY_MISSING_SHARE = 0.1
MIN_KEY_DISTINCT_SHARE = 0.05
MIN_UNIQUE_SHARE = 0.97

_KEY_NAME_PATTERN = re.compile(r"(^|_)(id|no)$|key$", re.IGNORECASE)
_SUGGESTION_SCHEMA = (
    "column_name string, position int, kind string, data_type string, rules string, role string, "
    "required boolean, default_value string, missing_share double, matching_share double, "
    "distinct_share double"
)


@dataclass(frozen=True)
class ColumnSuggestion:
    """Suggested cleansing settings for one column, with the supporting statistics.

    `role` is `key`, `newest_by`, `row_id` or `attribute`; `rules` is a comma-separated list.
    """

    column_name: str
    position: int
    kind: str
    data_type: str
    rules: str = ""
    role: str = "attribute"
    required: bool = False
    default_value: str | None = None
    missing_share: float | None = None
    matching_share: float | None = None
    distinct_share: float | None = None


def suggest_cleansing_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest types, rules, required columns, defaults, key and timestamp for the staging table."""
    suggestions = suggest_column_rules(read_input(spark, data_dir, "staged_customer"))
    return literal_frame(
        spark, [astuple(suggestion) for suggestion in suggestions], _SUGGESTION_SCHEMA
    )


def suggest_column_rules(df: DataFrame) -> list[ColumnSuggestion]:
    """Return one suggestion per column of a flat table, using a single full scan."""
    stats_by_column = {
        row["column_name"]: row for row in _compute_column_stats(df).collect()
    }
    columns = [
        _build_suggestion(name, position, source_type, stats_by_column.get(name))
        for position, (name, source_type) in enumerate(df.dtypes, start=1)
    ]
    roles = _infer_column_roles(columns)
    return [
        (
            replace(column, role=role, required=role != "row_id", default_value=None)
            if (role := roles.get(column.column_name))
            else column
        )
        for column in columns
    ]


def to_spec(suggestions: list[ColumnSuggestion]) -> CleansingSpec:
    """Convert suggestions to a spec that can be passed to `cleanse` or edited as JSON."""

    def get_columns_by_role(role: str) -> list[str]:
        return [s.column_name for s in suggestions if s.role == role]

    is_versioned = bool(get_columns_by_role("key") and get_columns_by_role("newest_by"))
    tie_break = [
        f"{name} desc" for name in get_columns_by_role("row_id")
    ] + get_columns_by_role("attribute")
    return CleansingSpec(
        columns=[s.column_name for s in suggestions],
        rules={s.column_name: s.rules.split(",") for s in suggestions if s.rules},
        required=[s.column_name for s in suggestions if s.required],
        defaults={
            s.column_name: s.default_value for s in suggestions if s.default_value
        },
        keys=get_columns_by_role("key") if is_versioned else [],
        newest_by=get_columns_by_role("newest_by")[0] if is_versioned else None,
        tie_break=tie_break if is_versioned else [],
    )


def _compute_column_stats(df: DataFrame) -> DataFrame:
    """Count the values matching each profiling check and estimate cardinality, per column."""
    raw_value, value = col("stored"), col("value")
    string_df = repartition_small_input(df).select(
        *(col(name).cast("string") for name in df.columns)
    )
    values_df = string_df.unpivot([], df.columns, "column_name", "stored").withColumn(
        "value", text.null_if_placeholder(trim(raw_value))
    )
    # Digits, signs and brackets sort before ":", so this prefilter skips the regexes for most values.
    has_numeric_prefix = value < ":"
    checks = {
        "rows": lit(True),
        "present": value.isNotNull(),
        "placeholder": value.isNull() & raw_value.isNotNull(),
        "padded": raw_value != trim(raw_value),
        "odd_space": value.rlike(r"[\p{IsWhite_Space}&&[^ ]]|  "),
        "decomposed": ~text.is_ascii(value) & value.rlike(r"\p{M}"),
        **{
            name: (value.contains("@") if name == "email" else has_numeric_prefix)
            & text.matches(value, semantic_type.pattern)
            for name, semantic_type in SEMANTIC_TYPES.items()
        },
    }
    partial_df = values_df.groupBy("column_name", merge_group()).agg(
        *(count_if(condition).alias(check) for check, condition in checks.items()),
        distinct_sketch(value).alias("sketch"),
    )
    return partial_df.groupBy("column_name").agg(
        *(total(check).alias(check) for check in checks),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct"),
    )


def _build_suggestion(
    name: str, position: int, source_type: str, stats: Row | None
) -> ColumnSuggestion:
    if not stats or not stats["present"]:
        return ColumnSuggestion(name, position, "empty", source_type)
    match_shares = {kind: stats[kind] / stats["present"] for kind in SEMANTIC_TYPES}
    kind = next(
        (k for k, share in match_shares.items() if share >= MIN_MATCHING_SHARE), "text"
    )
    _, data_type, rules = SEMANTIC_TYPES.get(kind, SemanticType("", "string", ()))
    if source_type != "string":
        data_type, rules = source_type, ()
    elif data_type == "string":
        rules = (
            *(rule for issue, rule in SCRUB_RULE_BY_ISSUE.items() if stats[issue]),
            *rules,
        )
    has_missing_values = stats["present"] < stats["rows"]
    return ColumnSuggestion(
        column_name=name,
        position=position,
        kind=kind,
        data_type=data_type,
        rules=",".join(rules),
        default_value=(
            text.UNKNOWN if has_missing_values and data_type == "string" else None
        ),
        missing_share=1 - stats["present"] / stats["rows"],
        matching_share=match_shares.get(kind),
        distinct_share=min(1.0, stats["distinct"] / stats["present"]),
    )


def _infer_column_roles(columns: list[ColumnSuggestion]) -> dict[str, str]:
    """Infer the key column, the timestamp that orders its versions, and any row ID columns."""
    populated = [
        c
        for c in columns
        if c.kind != "empty" and c.missing_share <= MAX_KEY_MISSING_SHARE
    ]
    name_matches = [
        c
        for c in populated
        if c.kind in ("integer", "text") and _KEY_NAME_PATTERN.search(c.column_name)
    ]
    identifiers = name_matches or [c for c in populated if c.kind == "integer"]
    unique_ids = [
        c
        for c in identifiers
        if c.distinct_share >= MIN_UNIQUE_SHARE and not c.missing_share
    ]
    non_unique_ids = [
        c
        for c in identifiers
        if c not in unique_ids and c.distinct_share >= MIN_KEY_DISTINCT_SHARE
    ]
    timestamp_columns = [c for c in populated if c.kind == "time"]

    roles = {column.column_name: "row_id" for column in unique_ids}
    for role, candidates in (
        ("key", non_unique_ids or unique_ids),
        ("newest_by", timestamp_columns),
    ):
        if candidates:
            roles[max(candidates, key=lambda c: c.distinct_share).column_name] = role
    return roles
