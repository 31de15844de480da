"""Hot key detection and skew-aware joins.

A hot key has too many rows for a single task. Sampling only selects the join strategy for a row, so
results are the same regardless of which keys are classified as hot.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit
from pyspark.sql.types import IntegralType

from cupel.functions.sizes import estimate_row_bytes
from cupel.session import get_parallelism

# A table is modeled as equal-sized portions, several per task so that imbalances average out.
# A key is hot if it fills a portion, which bounds the number of hot keys at any data size.
PORTIONS_PER_TASK = 8
MAX_PORTIONS = 65_536
MIN_PORTION_ROWS = 256
SAMPLED_ROWS_PER_PORTION = 16

MAX_BROADCAST_BYTES = 32 * 2**20

FINGERPRINT = "_fingerprint"

_ROW_OVERHEAD_BYTES = 24


def sample_for_skew(
    df: DataFrame, num_rows: int, portion_rows: int | None
) -> tuple[DataFrame, int]:
    """Return a bounded sample of `df` and the number of sampled rows that represent one portion."""
    num_portions = PORTIONS_PER_TASK * get_parallelism(df.sparkSession)
    target_rows = portion_rows or max(MIN_PORTION_ROWS, num_rows // num_portions)
    portion_rows = max(target_rows, num_rows // MAX_PORTIONS)
    samples_per_portion = min(SAMPLED_ROWS_PER_PORTION, portion_rows)
    return (
        df.sample(fraction=samples_per_portion / portion_rows, seed=0),
        samples_per_portion,
    )


def fingerprint(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the key columns. Equal keys hash equally, including nulls and across integer widths."""
    return expr(_fingerprint_sql(df, keys))


def _fingerprint_sql(df: DataFrame, keys: Sequence[str]) -> str:
    hash_args = ["0"]
    for key in keys:
        quoted = _quote_identifier(key)
        is_integer = isinstance(df.schema[key].dataType, IntegralType)
        hash_args.append(f"bigint({quoted})" if is_integer else quoted)
    return f"xxhash64({', '.join(hash_args)})"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class HotKeys:
    """The values of `keys` that account for at least one portion of a table's rows.

    For a single integer key, the raw values are also stored in `numbers` to allow predicate
    pushdown. Other keys may contain PII, so only their hashes appear in query plans.
    """

    keys: tuple[str, ...]
    fingerprints: tuple[int, ...]
    numbers: tuple[int | None, ...] = ()

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], portion_rows: int | None = None
    ) -> "HotKeys":
        """Detect hot keys by counting and sampling `df`, reading only the key columns."""
        is_int_key = len(keys) == 1 and isinstance(
            df.schema[keys[0]].dataType, IntegralType
        )
        columns = [
            fingerprint(df, keys).alias(FINGERPRINT),
            *(keys if is_int_key else ()),
        ]
        sample_df, min_count = sample_for_skew(
            df.select(*columns), df.count(), portion_rows
        )
        counts_df = sample_df.groupBy(*sample_df.columns).count()
        hot_rows = sorted(
            counts_df.filter(col("count") >= min_count).collect(),
            key=lambda row: row[0],
        )
        int_values = tuple(row[1] for row in hot_rows if is_int_key)
        return cls(tuple(keys), tuple(row[0] for row in hot_rows), int_values)

    def holds(self, df: DataFrame) -> Column:
        """Return a non-null predicate that is true for the rows of `df` with a hot key."""
        if not self.fingerprints:
            return lit(False)
        # A SQL string sends thousands of values to the JVM in one call instead of one per value.
        if not self.numbers:
            in_list = ", ".join(f"{value}L" for value in self.fingerprints)
            return expr(f"{_fingerprint_sql(df, self.keys)} IN ({in_list})")
        key = col(_quote_identifier(self.keys[0]))
        in_list = ", ".join(f"{value}L" for value in self.numbers if value is not None)
        is_hot = (
            expr(f"{_quote_identifier(self.keys[0])} IN ({in_list})")
            if in_list
            else lit(False)
        )
        return (
            key.isNull() | is_hot if None in self.numbers else key.isNotNull() & is_hot
        )

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "left") -> DataFrame:
        """Join `df` to a `lookup` table of any size that has at most one row per key.

        Rows with a hot key avoid the shuffle through a broadcast join, which sends one lookup row
        per hot key. The remaining rows use a regular join. Spark's built-in skew join handling does
        not apply when the lookup is an aggregate on the join key. `how` must be a join type driven
        by `df`: `inner`, `left`, `left_semi` or `left_anti`.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a lookup join cannot be {how}")
        keys = list(self.keys)
        if not self.fingerprints:
            return df.join(lookup, keys, how)
        hot_lookup = broadcast(lookup.filter(self.holds(lookup)))
        hot_df = df.filter(self.holds(df)).join(hot_lookup, keys, how)
        cold_lookup = lookup.filter(~self.holds(lookup))
        return (
            df.filter(~self.holds(df)).join(cold_lookup, keys, how).unionByName(hot_df)
        )


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Detect the hot keys in `df`, then join it to `lookup` using `HotKeys.join`."""
    return HotKeys.find(df, keys).join(df, lookup, how)


def broadcast_or_skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Broadcast `lookup` if it fits in `max_bytes`, otherwise fall back to `skew_aware_join`.

    The lookup is scanned first to estimate its size, so it should be cheap to read and likely to be
    small. When it is broadcast, `df` is not shuffled at all.
    """
    lookup_bytes = (
        lookup.agg(
            F.sum(estimate_row_bytes(lookup.schema) + _ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    if lookup_bytes <= max_bytes:
        return df.join(broadcast(lookup), list(keys), how)
    return skew_aware_join(df, lookup, keys, how)
