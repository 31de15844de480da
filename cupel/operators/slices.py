"""Skew-resistant window functions for groups of any size.

A regular window sends all rows of a group to one task. This module range-partitions each hot group
by its sort order into slices that are processed in parallel. Each slice is also aggregated into one
summary row, and these summaries supply the contribution of the preceding and following slices.
Other groups use a regular window, and the table is shuffled once in either case.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    from_json,
    get,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from cupel.operators.frames import literal_frame
from cupel.operators.latest import keep_first
from cupel.operators.skew import FINGERPRINT, HotKeys, fingerprint, sample_for_skew
from cupel.session import estimate_task_count
from cupel.sources.scratch import materialize

SLICE = "_slice"

_COPIES = "_copies"
_CHUNK_ROWS = 4096
_EXACT_JSON = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed so that it can be computed across slices.

    Attributes:
        within: computes the partial result over the rows of one slice.
        summary: aggregates a slice into a single value, given each row's sort position.
        carried: computes the contribution of the other slices, as a window over the summaries.
        combined: merges `within` and `carried` into the result for the whole group.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carried: Callable[[Column, WindowSpec], Column]
    combined: Callable[[Column, Column], Column]


def running_sum(weight: Column) -> SlicedWindowFunction:
    """Compute the cumulative sum of a non-null `weight` per group, including the current row."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(weight).over(window.rowsBetween(_FIRST, 0)),
        summary=lambda _: F.sum(weight),
        carried=lambda total, window: F.sum(total).over(window.rowsBetween(_FIRST, -1)),
        combined=lambda partial, carried: partial + coalesce(carried, lit(0)),
    )


def group_sum(weight: Column) -> SlicedWindowFunction:
    """Compute the sum of a non-null `weight` over the whole group."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(weight).over(window.rowsBetween(_FIRST, _LAST)),
        summary=lambda _: F.sum(weight),
        carried=lambda total, window: F.sum(total).over(
            window.rowsBetween(_FIRST, _LAST)
        ),
        combined=lambda partial, carried: coalesce(carried, partial),
    )


def previous_non_null(value: Column) -> SlicedWindowFunction:
    """Get the last non-null `value` among the preceding rows of the group."""

    def lag_ignore_nulls(column: Column, window: WindowSpec) -> Column:
        return F.last(column, ignorenulls=True).over(window.rowsBetween(_FIRST, -1))

    return SlicedWindowFunction(
        within=lambda window: lag_ignore_nulls(value, window),
        summary=lambda position: max_by(value, when(value.isNotNull(), position)),
        carried=lag_ignore_nulls,
        combined=coalesce,
    )


def next_value(value: Column) -> SlicedWindowFunction:
    """Get `value` from the group's next row, or null on the last row. `value` must be non-null."""
    return SlicedWindowFunction(
        within=lambda window: lead(value).over(window),
        summary=lambda position: min_by(value, position),
        carried=lambda first, window: lead(first).over(window),
        combined=coalesce,
    )


def nulls_last(value: Column) -> list[Column]:
    """Return sort columns for a `Slices` order that put nulls last instead of first."""
    return [value.isNull(), value]


@dataclass(frozen=True)
class Slices:
    """Range partition boundaries for the hot groups of a table.

    `order` is ascending with nulls first. Tied rows share a slice, so the order should be unique
    within a group. With no keys, the whole table is a single group.
    """

    hot: HotKeys
    order: tuple[Column, ...]
    cuts: tuple[dict, ...]
    rows: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        rows_per_slice: int | None = None,
    ) -> "Slices":
        """Choose slice boundaries from a sample of `df`.

        Results do not depend on the boundaries, so `df` may be a cheaper approximation of the table
        to be sliced, such as its rows before deduplication.
        """
        sort_cols = _to_sort_columns(order)
        num_rows = df.count()
        sample_df, stride = sample_for_skew(df, num_rows, rows_per_slice)
        sorted_positions = sort_array(collect_list("position"))
        boundaries = array_distinct(
            F.filter(sorted_positions, lambda _, i: (i + 1) % stride == 0)
        )
        hot_groups = (
            sample_df.select(_position(df, keys, sort_cols).alias("position"))
            .groupBy(col("position")[FINGERPRINT].alias(FINGERPRINT))
            .agg(boundaries.alias("cuts"))
            .filter(size("cuts") > 0)
            .select(FINGERPRINT, to_json("cuts", _EXACT_JSON).alias("cuts"))
            .collect()
        )
        hot_groups.sort()
        return cls(
            hot=HotKeys(tuple(keys), tuple(group[FINGERPRINT] for group in hot_groups)),
            order=sort_cols,
            cuts=tuple(
                boundary
                for group in hot_groups
                for boundary in json.loads(group["cuts"])
            ),
            rows=num_rows,
        )

    def measure(self, df: DataFrame, **measures: SlicedWindowFunction) -> DataFrame:
        """Add one column per window function. `df` must be deterministic across reads.

        The result also includes the `SLICE` column. Keep it to avoid another shuffle in subsequent
        calls, and drop it after the last one.
        """
        keys = self.hot.keys
        if SLICE not in df.columns:
            df = self._with_slice_number(df)
        window = Window.partitionBy(*keys, SLICE).orderBy(*self.order)
        partial_df = df.withColumns(
            {name: fn.within(window) for name, fn in measures.items()}
        )
        if not self.cuts:
            return partial_df

        # Safe to broadcast: one row per slice, so at most the number of boundaries plus hot keys.
        carry_df = self._carries(df, measures)
        join_cond = [
            col(name).eqNullSafe(col(f"_of_{name}")) for name in (*keys, SLICE)
        ]
        return (
            partial_df.join(broadcast(carry_df), join_cond, "left")
            .withColumns(
                {
                    n: fn.combined(col(n), col(f"_carried_{n}"))
                    for n, fn in measures.items()
                }
            )
            .drop(*carry_df.columns)
        )

    def without_ties(self, df: DataFrame, tie_break: Sequence[Column]) -> DataFrame:
        """Deduplicate rows with the same keys and sort position, keeping the first by `tie_break`.

        The result includes the `SLICE` column, so a subsequent `measure` needs no shuffle. Only hot
        groups, where the ties alone could fill a task, are deduplicated before slicing.
        """
        keys = self.hot.keys
        in_hot_group = self.hot.holds(df)
        deduped_hot_df = keep_first(
            df.filter(in_hot_group), [*keys, *self.order], tie_break
        )
        sliced_df = self._with_slice_number(
            df.filter(~in_hot_group).unionByName(deduped_hot_df)
        )
        position = struct(*self.order)
        window = Window.partitionBy(*keys, SLICE).orderBy(*self.order, *tie_break)
        is_tied = lag(position).over(window).eqNullSafe(position)
        return (
            sliced_df.withColumn("_is_tied", is_tied)
            .filter(~col("_is_tied"))
            .drop("_is_tied")
        )

    def _with_slice_number(self, df: DataFrame) -> DataFrame:
        """Add `SLICE`: the number of boundaries at or before the row, or -1 outside hot groups.

        This is a binary search unrolled into one projection per tree level, so that it runs as
        generated code. The boundaries contain table values, so they are passed as data: a literal
        would leak into query plans and event logs.
        """
        if not self.cuts:
            return df.withColumn(SLICE, lit(-1))
        node, position = col(SLICE), col("_position")
        hot_position = when(
            self.hot.holds(df), _position(df, self.hot.keys, self.order)
        )
        search_df = df.withColumns({"_position": hot_position, SLICE: lit(0)})
        boundaries_type = ArrayType(search_df.schema["_position"].dataType)
        json_df = literal_frame(
            df.sparkSession, [[json.dumps(self.cuts)]], "cuts string"
        )
        boundaries = json_df.select(
            from_json("cuts", boundaries_type, _EXACT_JSON)
        ).scalar()
        for height in reversed(range(len(self.cuts).bit_length())):
            pivot = get(boundaries, (node * 2 + 1) * 2**height - 1)
            go_right = when(pivot <= position, 1).otherwise(0)
            search_df = search_df.withColumn(SLICE, node * 2 + go_right)
        slice_number = when(position.isNull(), -1).otherwise(node)
        return search_df.select(*df.columns, slice_number.alias(SLICE))

    def _carries(
        self, df: DataFrame, measures: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        keys = self.hot.keys
        position = struct(*self.order)
        summary_df = (
            df.filter(self.hot.holds(df))
            .groupBy(*keys, SLICE)
            .agg(
                *(
                    fn.summary(position).alias(f"_summary_{n}")
                    for n, fn in measures.items()
                )
            )
        )
        # `SLICE >= 0` is always true. It suppresses Spark's unpartitioned window warning when there
        # are no keys, which is safe because this window has only one row per slice.
        summary_window = Window.partitionBy(*keys, col(SLICE) >= 0).orderBy(SLICE)
        return summary_df.select(
            *(col(name).alias(f"_of_{name}") for name in (*keys, SLICE)),
            *(
                fn.carried(col(f"_summary_{name}"), summary_window).alias(
                    f"_carried_{name}"
                )
                for name, fn in measures.items()
            ),
        )


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
    rows_per_slice: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group. Identical rows get consecutive numbers.

    No sort order can split identical rows across slices, so in hot groups they are collapsed into
    one row with a count and exploded again at the end.
    """

    def number_rows(rows: DataFrame, slices: Slices) -> DataFrame:
        in_hot_group = slices.hot.holds(rows)
        row_number = F.row_number().over(
            Window.partitionBy(*keys).orderBy(*slices.order)
        )
        cold_df = rows.filter(~in_hot_group).withColumn(
            output_col, row_number.cast("bigint")
        )
        if not slices.cuts:
            return cold_df
        counts_df = (
            rows.filter(in_hot_group)
            .groupBy(*rows.columns)
            .agg(count("*").alias(_COPIES))
        )
        last = col("_last")
        cumulative_df = slices.measure(counts_df, _last=running_sum(col(_COPIES)))
        hot_df = explode_range(
            cumulative_df, last - col(_COPIES) + 1, last, output_col, slices.rows
        )
        return cold_df.unionByName(hot_df.select(*cold_df.columns))

    return apply_with_skew_split(df, keys, order, number_rows, rows_per_slice)


def apply_with_skew_split(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    transform: Callable[[DataFrame, Slices], DataFrame],
    rows_per_slice: int | None = None,
) -> DataFrame:
    """Apply a per-group `transform` to hot and cold keys separately, in at most two full scans.

    Hot key detection reads only the key columns. One scan of `df` processes the cold rows, which
    need no slicing. The second materializes the hot rows, and slicing reads only from that copy.
    """
    hot_keys = HotKeys.find(df, keys, rows_per_slice)
    empty_slices = Slices(
        HotKeys(tuple(keys), ()), _to_sort_columns(order), cuts=(), rows=0
    )
    cold_df = transform(df.filter(~hot_keys.holds(df)), empty_slices)
    if not hot_keys.fingerprints:
        return cold_df
    hot_df = materialize(df.filter(hot_keys.holds(df)))
    return cold_df.unionByName(
        transform(hot_df, Slices.fit(hot_df, keys, order, rows_per_slice))
    )


def explode_range(
    df: DataFrame, first: Column, last: Column, output_col: str, rows: int
) -> DataFrame:
    """Explode each row into one row per integer from `first` to `last` inclusive, in `output_col`.

    Long ranges are split into chunks and repartitioned before they are exploded, using enough
    partitions for an output of up to `rows` rows.
    """

    def explode_sequence(start: Column, end: Column, step: int) -> Column:
        return explode(sequence(start, least(end, last), lit(step).cast("bigint")))

    # Explode in stages (blocks, chunks, then values) to keep each intermediate array small.
    block = col("_block")
    chunk = col("_chunk")
    block_rows = _CHUNK_ROWS**2
    return (
        df.filter(first <= last)
        .withColumn("_block", explode_sequence(first, last, block_rows))
        .withColumn(
            "_chunk", explode_sequence(block, block + block_rows - 1, _CHUNK_ROWS)
        )
        .repartition(estimate_task_count(df.sparkSession, rows), chunk)
        .withColumn(output_col, explode_sequence(chunk, chunk + _CHUNK_ROWS - 1, 1))
        .drop("_block", "_chunk")
    )


def _to_sort_columns(order: Sequence[Column | str]) -> tuple[Column, ...]:
    return tuple(col(column) if isinstance(column, str) else column for column in order)


def _position(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> Column:
    sort_cols = [column.alias(f"term_{index}") for index, column in enumerate(order)]
    return struct(fingerprint(df, keys).alias(FINGERPRINT), *sort_cols)
