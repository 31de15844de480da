"""Exact profiles of the raw table's columns."""

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    count_distinct,
    inline,
    length,
    lit,
    octet_length,
    posexplode,
    rank,
    regexp_replace,
    struct,
    trim,
    when,
)

from cupel.functions.text import join_matching_names, null_if_empty, mask_alphanumeric
from cupel.operators.frames import (
    literal_frame,
    share,
    stack_variants,
    total,
    union_all,
)
from cupel.operators.skew import (
    MIN_PORTION_ROWS,
    PORTIONS_PER_TASK,
    HotKeys,
    fingerprint,
    sample_for_skew,
)
from cupel.plans.customers import REQUIRED_COLUMNS, clean_contact_column
from cupel.schemas import BUSINESS_COLUMNS, CONTACT_COLUMNS, RAW_COLUMNS
from cupel.session import estimate_task_count
from cupel.sources.files import read_input

DEPENDENCY_COLUMNS = ("customer_id", "email", "phone", "city", "country")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw column's null, distinct and blank values, and find its most frequent string."""
    return profile_columns(read_input(spark, data_dir, "raw_customer", RAW_COLUMNS))


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column of a flat table. Blanks, lengths and top value apply to strings only."""
    return union_all(
        _profile_column(df, name, dtype == "string") for name, dtype in df.dtypes
    )


def _profile_column(df: DataFrame, name: str, is_string: bool) -> DataFrame:
    value, count = col("value"), col("count")
    text = value if is_string else lit(None).cast("string")
    top = F.min(
        when(text.isNotNull(), struct((-count).alias("rarity"), text.alias("text")))
    )
    blank_count = (
        total(when(trim(text) == "", count)) if is_string else lit(None).cast("bigint")
    )
    return (
        df.groupBy(col(name).alias("value"))
        .count()
        .agg(
            lit(name).alias("column_name"),
            total(when(value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            blank_count.alias("blank_count"),
            F.min(length(text)).alias("min_length"),
            F.max(length(text)).alias("max_length"),
            top["text"].alias("top_value"),
            (-top["rarity"]).alias("top_count"),
        )
    )


def null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns are null together, and which patterns cause a row to be dropped."""
    raw_df = read_input(spark, data_dir, "raw_customer", BUSINESS_COLUMNS)
    return count_null_patterns(raw_df, REQUIRED_COLUMNS)


def count_null_patterns(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Count rows per combination of null columns. Rows without nulls are labelled `none`."""
    counts_df = df.groupBy(
        *(col(name).isNull().alias(name) for name in df.columns)
    ).count()
    pattern = null_if_empty(
        join_matching_names({name: col(name) for name in df.columns})
    )
    return counts_df.select(
        coalesce(pattern, lit("none")).alias("pattern"),
        col("count").alias("row_count"),
        share("count", df.agg(F.count("*")).scalar()).alias("share"),
        array_contains(array(lit(False), *required_columns), True).alias("dropped"),
    )


def phone_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw phone number formats and the result of the phone cleansing rule for each."""
    return count_phone_shapes(
        read_input(spark, data_dir, "raw_customer", ["customer_id", "phone"])
    )


def count_phone_shapes(raw_df: DataFrame) -> DataFrame:
    """Count rows per phone format mask, where `9` represents a digit and `A` a letter."""
    return (
        raw_df.filter(col("phone").isNotNull())
        .groupBy(mask_alphanumeric(col("phone")).alias("shape"))
        .agg(
            F.count("*").alias("row_count"),
            count_distinct("customer_id").alias("customers"),
            F.min("phone").alias("example"),
        )
        .select(
            "shape",
            regexp_replace("shape", "[^9+]", "").alias("cleaned_shape"),
            "row_count",
            "customers",
            "example",
        )
    )


def standardization_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per column how many values the text rules change, empty or merge."""
    raw_df = read_input(spark, data_dir, "raw_customer", CONTACT_COLUMNS)
    return measure_rule_impact(
        raw_df, {name: clean_contact_column(name) for name in CONTACT_COLUMNS}
    )


def measure_rule_impact(df: DataFrame, rule_exprs: Mapping[str, Column]) -> DataFrame:
    """Compare each column with the result of its rule, which must reference only that column."""
    return union_all(
        _measure_column_impact(df, name, expr) for name, expr in rule_exprs.items()
    )


def _measure_column_impact(df: DataFrame, name: str, rule_expr: Column) -> DataFrame:
    before = col(name)
    after = col("after")
    count = col("count")
    # Aggregate first so the rule is evaluated once per distinct value instead of once per row.
    values_df = (
        df.filter(before.isNotNull())
        .groupBy(before)
        .count()
        .withColumn("after", rule_expr)
    )
    return values_df.agg(
        lit(name).alias("column_name"),
        total(count).alias("non_null"),
        total(when(before != after, count)).alias("changed"),
        total(when((before != "") & (after == ""), count)).alias("emptied"),
        F.count("*").alias("distinct_before"),
        count_distinct(after).alias("distinct_after"),
    )


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure functional dependencies between columns to find candidate keys and violations."""
    raw_df = read_input(spark, data_dir, "raw_customer", DEPENDENCY_COLUMNS)
    cleaned_columns = {
        name: null_if_empty(clean_contact_column(name))
        for name in DEPENDENCY_COLUMNS[1:]
    }
    return measure_functional_dependencies(raw_df.withColumns(cleaned_columns))


def measure_functional_dependencies(df: DataFrame) -> DataFrame:
    """Measure dependency strength per ordered column pair, over rows where both are non-null.

    A row is a violation if its dependent value is not the most frequent one for its determinant
    value. Both directions of a column pair are derived from the same value pair counts.

    Each value is shuffled once, along with its row's values for all later columns, to the task that
    counts all its pairs. To avoid skew, pairs for hot values are pre-aggregated map-side instead.
    """
    string_df = df.select(*(col(name).cast("string") for name in df.columns))
    column_pairs = list(permutations(range(len(df.columns)), 2))
    row_count = df.count()
    # String pairs make wide rows, so give each task half the usual number of rows.
    num_tasks = 2 * estimate_task_count(df.sparkSession, row_count * len(column_pairs))
    portion_rows = max(MIN_PORTION_ROWS, row_count // (num_tasks * PORTIONS_PER_TASK))
    hot_keys = _find_hot_values(string_df, row_count, portion_rows)
    columns = list(hot_keys)
    values_df = _unpivot_with_later_columns(string_df, hot_keys)
    counts_df = _count_pairs_within_partitions(
        _explode_value_pairs(
            values_df.filter("NOT hot").repartition(num_tasks, "x", "a")
        )
    )
    hot_counts_df = (
        _explode_value_pairs(values_df.filter("hot"))
        .groupBy("x", "y", "a", "b")
        .agg(F.count("*").alias("rows"), F.count("*").alias("agreeing"))
    )
    x, y, a, b = map(col, ("x", "y", "a", "b"))
    forward = struct(x, y, a.alias("value"), "settled")
    backward = struct(
        y.alias("x"), x.alias("y"), b.alias("value"), lit(None).alias("settled")
    )
    violations_df = (
        counts_df.unionByName(hot_counts_df, allowMissingColumns=True)
        .select(inline(array(forward, backward)), "rows", "agreeing")
        .groupBy(x, y, "value")
        .agg(
            F.sum("rows").alias("rows"),
            coalesce(F.sum("settled"), F.max("agreeing")).alias("agreeing"),
        )
        .groupBy(x, y)
        .agg(
            total("rows").alias("row_count"),
            total(col("rows") - col("agreeing")).alias("violations"),
        )
    )
    pair_names_df = literal_frame(
        df.sparkSession,
        [(i, j, columns[i], columns[j]) for i, j in column_pairs],
        "x int, y int, determinant string, dependent string",
    )
    report_df = (
        pair_names_df.join(violations_df, ["x", "y"], "left").drop("x", "y").fillna(0)
    )
    return report_df.withColumn("strength", 1 - share("violations", "row_count"))


def _find_hot_values(
    string_df: DataFrame, row_count: int, portion_rows: int
) -> dict[str, HotKeys]:
    """Detect each column's hot values from a sample, which affects row routing but not results.

    Columns are ordered by the byte size of their distinct values, largest first, because earlier
    columns are shuffled fewer times.
    """
    sample_df, hot_threshold = sample_for_skew(string_df, row_count, portion_rows)
    unpivoted_df = stack_variants(
        sample_df, "name", {name: {"value": col(name)} for name in string_df.columns}
    )
    hot_fingerprint = when(
        col("count") >= hot_threshold, fingerprint(unpivoted_df, ["value"])
    )
    counts_by_column = unpivoted_df.groupBy("name", "value").count().groupBy("name")
    column_stats = counts_by_column.agg(
        total(octet_length("value")), collect_list(hot_fingerprint)
    ).collect()
    byte_sizes = {name: size for name, size, _ in column_stats}
    hot_fingerprints = {
        name: tuple(sorted(fingerprints)) for name, _, fingerprints in column_stats
    }
    columns_by_size = sorted(
        string_df.columns, key=lambda name: -byte_sizes.get(name, 0)
    )
    return {
        name: HotKeys((name,), hot_fingerprints.get(name, ()))
        for name in columns_by_size
    }


def _unpivot_with_later_columns(
    string_df: DataFrame, hot_keys: Mapping[str, HotKeys]
) -> DataFrame:
    """Unpivot to column index `x`, non-null value `a`, `later` column values and a `hot` flag."""
    names = list(hot_keys)
    variants = {
        x: {
            "a": col(name),
            "later": array(*names[x + 1 :]),
            "hot": hot_keys[name].holds(string_df),
        }
        for x, name in enumerate(names[:-1])
    }
    return stack_variants(string_df, "x", variants).filter(col("a").isNotNull())


def _explode_value_pairs(values_df: DataFrame) -> DataFrame:
    """Explode `later` into one row per non-null value `b`, with its column index `y`."""
    pairs_df = values_df.select("x", "a", posexplode("later").alias("offset", "b"))
    y = (col("x") + 1 + col("offset")).alias("y")
    return pairs_df.filter(col("b").isNotNull()).select("x", y, "a", "b")


def _count_pairs_within_partitions(pairs_df: DataFrame) -> DataFrame:
    """Count pairs already partitioned by `a`, using a single sort and no shuffle.

    `agreeing` numbers identical pairs from 1, so its maximum is their count. On the first row for
    each `a`, `settled` holds the count of its most frequent `b`, so `a` can be dropped before the
    next shuffle.
    """
    value_window = Window.partitionBy("a", "x", "y")
    ordered_window = value_window.orderBy("b")
    row_number = F.row_number().over(ordered_window)
    numbered_df = pairs_df.withColumns(
        {"place": row_number, "agreeing": row_number - rank().over(ordered_window) + 1}
    )
    mode_count = when(col("place") == 1, F.max("agreeing").over(value_window)).alias(
        "settled"
    )
    return numbered_df.select(
        "x", "y", "b", lit(1).alias("rows"), "agreeing", mode_count
    )
