"""Data quality checks across related tables: required columns, foreign keys and deduplication."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import StringType, StructType

from cupel.errors import SchemaError, SpecError
from cupel.functions.text import UNKNOWN
from cupel.operators.cleansing import all_not_null, fill_defaults, standardize
from cupel.operators.latest import keep_latest
from cupel.operators.skew import HotKeys, broadcast_or_skew_join
from cupel.operators.spec import RULES, CleansingSpec
from cupel.session import estimate_task_count
from cupel.sources.scratch import materialize

OUTCOME = "outcome"
KEPT = "kept"

_ROW = "_row"
_FOUND = "_found"
_LOST = "_lost"
_GIVEN = "_given"


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that `columns` must match `parent_columns` in a kept row of `parent`."""

    columns: Sequence[str]
    parent: str
    parent_columns: Sequence[str]


@dataclass(frozen=True)
class RelatedTable:
    """Cleansing rules for one table. A row gets the first matching outcome, or `kept` by default.

    Attributes:
        required: non-nullable columns. A row with a null in any of them is `incomplete`.
        references: foreign keys. A row that violates any of them is an `orphan`. Nulls never match.
        keys: deduplication key. Of the remaining rows, all but the latest per key are `superseded`.
        newest_by, tie_break: the ordering that selects the latest row, as in `CleansingSpec`.
        text_rules, text_default: standardization rules and default for every string column of the
            kept rows. Keys and foreign keys are compared in their published form.
    """

    name: str
    required: Sequence[str] = ()
    references: Sequence[ForeignKey] = ()
    keys: Sequence[str] = ()
    newest_by: str | None = None
    tie_break: Sequence[str] = ()
    text_rules: Sequence[str] = ("trim",)
    text_default: str = UNKNOWN

    def spec(self, schema: StructType) -> CleansingSpec:
        """Build this table's `CleansingSpec` for the given schema, excluding foreign keys."""
        text_cols = [
            field.name for field in schema if isinstance(field.dataType, StringType)
        ]
        return CleansingSpec(
            columns=schema.names,
            rules=dict.fromkeys(text_cols, self.text_rules),
            required=self.required,
            defaults=dict.fromkeys(text_cols, self.text_default),
            keys=self.keys,
            newest_by=self.newest_by,
            tie_break=self.tie_break,
        )


def tables_from_json(json_text: str) -> list[RelatedTable]:
    """Parse a JSON array of table definitions whose keys are `RelatedTable` field names."""
    try:
        return [
            RelatedTable(
                **table | {"references": [ForeignKey(**fk) for fk in references]}
            )
            for table in json.loads(json_text)
            for references in [table.get("references", [])]
        ]
    except (AttributeError, TypeError, ValueError) as error:
        raise SpecError(f"not a description of related tables: {error}") from error


def sort_tables_topologically(
    tables: Sequence[RelatedTable], schemas: Mapping[str, StructType]
) -> list[RelatedTable]:
    """Validate the table definitions against their schemas and sort parents before children."""
    by_name = {table.name: table for table in tables}
    if not tables or len(by_name) != len(tables):
        raise SpecError("describe at least one table, and each only once")
    for table in tables:
        schema = schemas[table.name]
        if OUTCOME in schema.names:
            raise SchemaError(f"{table.name} cannot have a column named {OUTCOME}")
        table.spec(schema).validate(schema)
        for fk in table.references:
            if fk.parent not in by_name:
                raise SpecError(f"{table.name} refers to the unknown table {fk.parent}")
            child_cols = fk.columns
            parent_cols = fk.parent_columns
            missing = {*child_cols} - {*schema.names} | {*parent_cols} - {
                *schemas[fk.parent].names
            }
            if missing or not child_cols or len(child_cols) != len(parent_cols):
                raise SpecError(
                    f"the columns of {table.name} and {fk.parent} do not match"
                )
    dependencies = {
        table.name: [fk.parent for fk in table.references] for table in tables
    }
    try:
        return [
            by_name[name] for name in TopologicalSorter(dependencies).static_order()
        ]
    except CycleError as error:
        raise SpecError(
            f"references form a circle: {' > '.join(error.args[1])}"
        ) from error


def classify_rows(
    rows: DataFrame, table: RelatedTable, kept: Mapping[str, DataFrame]
) -> DataFrame:
    """Add an `outcome` column to every row. `kept` maps parent tables to their published rows.

    A table with keys is shuffled once, into partitions of bounded size, to rank the rows per key.
    The join for a foreign key contained in the deduplication key reuses that partitioning. Rows
    with a hot key or parent, one that would fill a task on its own, are not shuffled.
    """
    spec = table.spec(rows.schema)
    outcome = col(OUTCOME)
    df = rows.withColumn(OUTCOME, when(~all_not_null(table.required), "incomplete"))
    orphan = when(col(_FOUND).isNull(), "orphan")
    key_fk = next(
        (fk for fk in table.references if {*fk.columns} <= {*table.keys}), None
    )
    for fk in table.references:
        if fk is not key_fk:
            join_keys = _alias_join_keys(
                [_apply_column_rules(name, spec) for name in fk.columns]
            )
            parent_df = materialize(_get_parent_keys(fk, kept, [*join_keys]))
            parent_df = parent_df.withColumn(_FOUND, lit(True))
            joined_df = broadcast_or_skew_join(
                df.withColumns(join_keys), parent_df, [*join_keys]
            )
            df = joined_df.select(
                *rows.columns, coalesce(outcome, orphan).alias(OUTCOME)
            )
    if not table.keys:
        return materialize(df.fillna({OUTCOME: KEPT}))

    if key_fk:
        join_keys = _alias_join_keys(
            [_apply_column_rules(name, spec) for name in key_fk.columns]
        )
    else:
        join_keys = _alias_join_keys(
            [_apply_rules_and_default(name, spec) for name in table.keys]
        )
    remaining_keys = [
        name for name in table.keys if key_fk and name not in key_fk.columns
    ]
    hot_keys = HotKeys.find(rows.withColumns(join_keys), [*join_keys])
    num_tasks = estimate_task_count(rows.sparkSession, rows.count())
    df = df.withColumns(join_keys)
    dedup_key = [*join_keys, *remaining_keys]
    ranked_df = _mark_duplicates(
        df.filter(~hot_keys.holds(df)).repartition(num_tasks, *join_keys),
        dedup_key,
        spec,
    )
    if key_fk:
        parent_df = _get_parent_keys(key_fk, kept, [*join_keys]).withColumn(
            _FOUND, lit(True)
        )
        ranked_df = ranked_df.hint("merge").join(
            parent_df.repartition(num_tasks, *join_keys), [*join_keys], "left"
        )
    if hot_keys.fingerprints:
        hot_df = _mark_hot_key_duplicates(
            df.filter(hot_keys.holds(df)), dedup_key, spec
        )
        if key_fk:
            hot_df = hot_df.join(
                broadcast(parent_df.filter(hot_keys.holds(parent_df))),
                [*join_keys],
                "left",
            )
        ranked_df = ranked_df.unionByName(hot_df)
    dedup_outcome = when(col(_LOST), "superseded").otherwise(KEPT)
    final_outcome = coalesce(outcome, *([orphan] if key_fk else []), dedup_outcome)
    return materialize(ranked_df.select(*rows.columns, final_outcome.alias(OUTCOME)))


def tidy(rows: DataFrame, spec: CleansingSpec) -> DataFrame:
    """Apply the spec's text rules and defaults without dropping any rows."""
    return fill_defaults(standardize(rows, spec.rules), spec.defaults)


def _apply_column_rules(name: str, spec: CleansingSpec) -> Column:
    rules = (RULES[rule] for rule in spec.rules.get(name, ()))
    return reduce(lambda value, rule: rule.apply(value), rules, col(name))


def _apply_rules_and_default(name: str, spec: CleansingSpec) -> Column:
    value = _apply_column_rules(name, spec)
    return coalesce(value, lit(spec.defaults[name])) if name in spec.defaults else value


def _alias_join_keys(values: Sequence[Column]) -> dict[str, Column]:
    return {f"_link{index}": value for index, value in enumerate(values)}


def _get_parent_keys(
    fk: ForeignKey, kept: Mapping[str, DataFrame], links: Sequence[str]
) -> DataFrame:
    return kept[fk.parent].select(*fk.parent_columns).toDF(*links).distinct()


def _mark_duplicates(
    df: DataFrame, key: Sequence[str], spec: CleansingSpec
) -> DataFrame:
    """Set `_LOST` on all but the latest row per key. Rows that are already rejected rank last."""
    raw_cols = {f"{_GIVEN}{index}": name for index, name in enumerate(spec.rules)}
    clean_df = tidy(
        df.withColumns({raw: col(name) for raw, name in raw_cols.items()}), spec
    )
    order = [
        col(OUTCOME).isNotNull(),
        desc_nulls_last(spec.newest_by),
        *spec.tie_order(),
    ]
    row_number = F.row_number().over(
        Window.partitionBy(*key).orderBy(*order, *raw_cols)
    )
    ranked_df = clean_df.withColumn(_LOST, row_number > 1)
    return ranked_df.withColumns(
        {name: col(raw) for raw, name in raw_cols.items()}
    ).drop(*raw_cols)


def _mark_hot_key_duplicates(
    df: DataFrame, key: Sequence[str], spec: CleansingSpec
) -> DataFrame:
    """Like `_mark_duplicates`, but for hot keys. Each task pre-aggregates to one row per key."""
    # Materialize so that the row IDs, which distinguish exact duplicates, are stable across reads.
    df = materialize(df.withColumn(_ROW, monotonically_increasing_id()))
    valid_df = tidy(df.filter(col(OUTCOME).isNull()), spec)
    latest_df = keep_latest(valid_df, key, spec.newest_by, [*spec.tie_order(), _ROW])
    latest_df = materialize(latest_df.select(_ROW)).withColumn(_LOST, lit(False))
    return (
        broadcast_or_skew_join(df, latest_df, [_ROW]).fillna({_LOST: True}).drop(_ROW)
    )
