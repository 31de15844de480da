"""State lookups that read only the rows relevant to a micro-batch.

State tables are sorted by key (`Table.sorted_by`). A micro-batch's keys are converted into a few
range predicates, so Parquet statistics can prune all other files, row groups and pages. Rows may
also store the time interval they apply to in the `since` and `until` columns. For a key with a
long history, only the rows close in time to the new ones are then read.
"""

import dataclasses
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cupel.functions.times import seconds_between, timestamp
from cupel.operators.skew import broadcast_or_skew_join
from cupel.sources.table import Table

SINCE, UNTIL = "since", "until"

# Above this limit, fall back to a single covering range, which reads more rows but misses none.
MAX_RANGES = 64


def to_epoch_seconds(column: str) -> Column:
    """Convert to epoch seconds, since Spark does not push `timestamp_ntz` filters down to Parquet."""
    return seconds_between(timestamp("1970-01-01"), col(column))


def lookup_by_keys(table: Table, lookup_keys: DataFrame) -> DataFrame:
    """Return the current rows of a sorted table whose first key column matches `lookup_keys`.

    If `lookup_keys` has `since` and `until`, the result includes all of a key's rows that overlap
    such an interval (bounds inclusive) and may include other rows with that key. In that case, the
    table's second key column must be an integer that increases with time.
    """
    key, version = table.sorted_by[0], table.version()
    if version.is_empty:
        return table.read()
    range_filter = build_range_filter(lookup_keys, key)
    if SINCE in lookup_keys.columns and version.changes:
        # An upsert may have changed a row's interval, so refetch the matching rows by key.
        unmerged_version = dataclasses.replace(
            version, folders=version.all_folders, changes=()
        )
        time_key = table.sorted_by[1]
        matches = (
            table.read(unmerged_version)
            .filter(range_filter)
            .select(key, time_key, time_key)
        )
        range_filter = build_range_filter(
            matches.toDF(key, SINCE, UNTIL), key, time_key, time_key
        )
    return broadcast_or_skew_join(
        table.read(where=range_filter),
        lookup_keys.select(key).distinct(),
        [key],
        "left_semi",
    )


def build_range_filter(
    lookup_keys: DataFrame, key: str, start: str = SINCE, end: str = UNTIL
) -> Column:
    """Build a bounded-size predicate matching every `key` in `lookup_keys`. Keys must be integers.

    If `lookup_keys` has `since` and `until`, [`start`, `end`] must also overlap that interval.
    """
    bounds = [col(key).alias("low"), col(key).alias("high")]
    covering_bounds = [F.min("low").alias("low"), F.max("high").alias("high")]
    if has_time_bounds := SINCE in lookup_keys.columns:
        bounds += [SINCE, UNTIL]
        covering_bounds += [F.min(SINCE).alias(SINCE), F.max(UNTIL).alias(UNTIL)]
    ranges = lookup_keys.select(*bounds).distinct().take(MAX_RANGES + 1)
    if len(ranges) > MAX_RANGES:
        ranges = lookup_keys.select(*bounds).agg(*covering_bounds).collect()

    def build_predicate(sorted_ranges: Sequence[Row]) -> Column:
        """Combine the ranges as a binary search tree, so each row needs few comparisons."""
        in_key_range = col(key).between(
            sorted_ranges[0]["low"], sorted_ranges[-1]["high"]
        )
        if middle := len(sorted_ranges) // 2:
            return in_key_range & (
                build_predicate(sorted_ranges[:middle])
                | build_predicate(sorted_ranges[middle:])
            )
        if has_time_bounds:
            return (
                in_key_range
                & (col(start) <= sorted_ranges[0][UNTIL])
                & (col(end) >= sorted_ranges[0][SINCE])
            )
        return in_key_range

    return build_predicate(sorted(ranges)) if ranges else lit(False)
