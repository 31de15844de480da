"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

Among all capped per-document sampling rates that meet each source's token target, those closest in
relative entropy to a uniform rate of 1 are exponential in document size:
min(cap, exp(multiplier * size)), with one multiplier per source. The multipliers minimise a convex
dual. Each Newton step is one Spark aggregation over document counts by source and size. The rates
are then rounded to integer copy counts. Everything runs in Spark SQL.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    sqrt,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from cupel.errors import ConvergenceError, SettingError
from cupel.llm.tables import (
    NARROW_ROW_BYTES,
    broadcast_if_small,
    hash_uniform,
    with_global_row_number,
    flatten_struct,
)
from cupel.sources.files import read_input
from cupel.sources.scratch import materialize, release_materialized

MAX_NEWTON_STEPS = 60

# A source has converged once its expected token count is within this relative tolerance of its
# target, or within half a token.
TOLERANCE = 1e-4


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null text."""
    count = regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))
    return coalesce(count, lit(0)).cast("long")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin, in code point order with nulls last."""
    sources_df = with_global_row_number(
        docs.select("source").distinct(), "place", asc_nulls_last("source")
    )
    weight = lit([float(w) for w in weight_cycle])[
        (col("place") % len(weight_cycle)).cast("int")
    ]
    return sources_df.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    *,
    budget: float = 1.5,
    max_copies: int = 2,
    size_tilt: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Add `size`, `source_size`, `target`, `rate` and integer `copies` to every row of `docs`.

    A total of `budget` times the input token count is allocated to sources in proportion to their
    `weight`. Each target is capped at `max_copies` times the source's size, and the excess is
    redistributed to the other sources. A source's sampled tokens differ from its target by at most
    about half the size of one document. `size_tilt` is the power applied to the size in the
    exponent: at 1, as few documents as possible are affected, because long ones are dropped or
    repeated first; at 0, all documents in a source have the same rate. `size` is evaluated once for
    the rates and once for the result, so materialize it first if it is expensive.

    Null is treated as a regular source, and a source without a positive weight gets a target of 0.
    Rows with a zero or null size are kept once. Duplicate rows are rounded individually, like any
    other rows. The result depends on `seed` but not on partitioning. The new columns overwrite any
    with the same name, and empty input gives empty output. Raises `ConvergenceError` if the rates
    do not converge.
    """
    if budget < 0 or max_copies < 1:
        raise SettingError(
            "the budget must not be negative, and max_copies must be at least 1"
        )
    tokens = greatest(size.cast("long"), lit(0)).alias("size")
    rows = docs.select(struct("*").alias("row"), "source", "doc_id", tokens)
    rows, sizes_df = _disambiguate_duplicates(rows)
    histogram_df = materialize(
        sizes_df.groupBy("source", "size").agg(F.count("*").alias("documents"))
    )
    tilt = F.pow("size", size_tilt)
    targets_df = _compute_source_targets(
        histogram_df, weights, tilt, budget, max_copies
    )
    multipliers_df = _solve_multipliers(histogram_df, targets_df, tilt, max_copies)

    rate = when(col("size") == 0, 1.0).otherwise(_sampling_rate(tilt, max_copies))
    fraction = rate - floor(rate)
    uniform = hash_uniform(seed, "doc_id", "size", "copy")
    # Pareto order sampling: the odds of the draw divided by the odds of rounding up, mapped to 0..1.
    priority = (
        uniform * (1 - fraction) / (uniform * (1 - fraction) + (1 - uniform) * fraction)
    )
    rates_df = _join_on_source(sizes_df, multipliers_df).select(
        "source",
        "size",
        "target",
        "documents",
        rate.alias("rate"),
        priority.alias("priority"),
    )
    thresholds_df = _compute_rounding_thresholds(rates_df)
    sources_df = materialize(_join_on_source(multipliers_df, thresholds_df))
    release_materialized(
        sizes_df, histogram_df, targets_df, multipliers_df, thresholds_df
    )

    is_rounded_up = (fraction > 0) & (priority <= coalesce("cut", lit(-1.0)))
    output_columns = {name: col(name) for name in ("size", "source_size", "target")}
    output_columns |= {
        "rate": rate,
        "copies": (floor(rate) + is_rounded_up.cast("int")).cast("int"),
    }
    return flatten_struct(_join_on_source(rows, sources_df), "row", output_columns)


def resample_documents(
    docs: DataFrame, weights: DataFrame, size: Column, **mix_options
) -> DataFrame:
    """Return each row of `docs` unchanged, once per copy assigned by `mix_sources`."""
    packed_df = docs.select(
        struct("*").alias("record"), "source", "doc_id", size.alias("tokens")
    )
    mix_df = mix_sources(packed_df, weights, col("tokens"), **mix_options)
    return mix_df.select("record", explode(array_repeat(lit(0), "copies"))).select(
        "record.*"
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count (`taken`), with cyclic source weights 5, 2, 1."""
    docs = read_input(spark, data_dir, "documents", ["doc_id", "source", "text"])
    sizes_df = materialize(
        docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    )
    mix_df = mix_sources(
        sizes_df, assign_cyclic_weights(sizes_df, (5, 2, 1)), col("size")
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mix_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "rate"
    )


def _disambiguate_duplicates(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign a unique `copy` number to rows with a duplicate (source, size, doc_id) key.

    Returns all rows, and a materialized projection of them without the `row` payload.
    """
    rows = rows.withColumn("copy", lit(None).cast("long"))
    sizes_df = materialize(rows.drop("row"))
    key = xxhash64("source", "size", "doc_id")
    key_counts_df = sizes_df.groupBy(key.alias("key")).count()
    duplicate_keys_df = materialize(
        key_counts_df.filter(col("count") > 1).select("key")
    )
    if duplicate_keys_df.isEmpty():
        return rows, sizes_df
    lookup_df = broadcast_if_small(duplicate_keys_df)
    join_condition = key == col("key")
    duplicates_df = rows.join(lookup_df, join_condition, "left_semi")
    # The last sort key only avoids skew by spreading many identical rows across several tasks.
    duplicates_df = materialize(
        duplicates_df.withColumn("copy", monotonically_increasing_id())
    )
    numbered_df = with_global_row_number(
        duplicates_df, "copy", key, xxhash64(to_json("row")), col("copy")
    )
    rows = rows.join(lookup_df, join_condition, "left_anti").unionByName(numbered_df)
    release_materialized(sizes_df, duplicates_df)
    return rows, materialize(rows.drop("row"))


def _compute_source_targets(
    histogram_df: DataFrame,
    weights: DataFrame,
    tilt: Column,
    budget: float,
    max_copies: int,
) -> DataFrame:
    """Compute each source's target, initial multiplier and bounds that bracket the solution."""
    tokens = col("size") * col("documents")
    totals_df = histogram_df.groupBy("source").agg(
        F.sum(tokens).alias("source_size"),
        F.sum("documents").alias("documents"),
        try_divide(F.sum(tokens * tilt), F.sum(tokens)).alias("mean_tilt"),
    )
    source_weights_df = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    weighted_df = totals_df.join(
        source_weights_df.toDF("key", "weight"),
        col("source").eqNullSafe(col("key")),
        "left",
    )
    sources_df = materialize(
        weighted_df.withColumn("weight", greatest("weight", lit(0.0))).drop("key")
    )

    weight = col("weight")
    max_tokens = col("source_size") * float(max_copies)
    tokens_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = (weight > 0) & (max_tokens <= weight * tokens_per_weight)
        capped_count, remaining_budget, uncapped_weight = sources_df.agg(
            count_if(is_capped),
            budget * F.sum("source_size")
            - F.sum(when(is_capped, max_tokens).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            break
        tokens_per_weight = remaining_budget / uncapped_weight
        prev_capped_count = capped_count

    target = least(max_tokens, weight * tokens_per_weight)
    mean_rate = try_divide(target, "source_size")
    # Every tilt is at least 1, so the solution lies between 0 and these bounds.
    low = least(coalesce(log(mean_rate), lit(-math.inf)), lit(0.0))
    high = when(mean_rate > 1, math.log(max_copies)).otherwise(0.0)
    initial_guess = when(target >= max_tokens, math.inf).when(target == 0, -math.inf)
    initial_guess = initial_guess.otherwise(try_divide(log(mean_rate), "mean_tilt"))
    columns = {"target": target, "multiplier": initial_guess, "low": low, "high": high}
    targets_df = materialize(
        sources_df.withColumns(columns).drop("weight", "mean_tilt")
    )
    release_materialized(sources_df)
    return targets_df


def _solve_multipliers(
    histogram_df: DataFrame, state_df: DataFrame, tilt: Column, max_copies: int
) -> DataFrame:
    """Solve the dual for all sources at once using Newton's method.

    Falls back to bisection when a step leaves the bounds. The dual's gradient is the expected token
    count minus the target, and its Hessian is diagonal. Each step is taken on the log of the
    distance from the nearer limit, which is nearly linear.
    """
    rate = _sampling_rate(tilt, max_copies)
    multiplier = col("multiplier")
    target = col("target")
    tokens = rate * col("size") * col("documents")
    expected = col("expected")
    curvature = col("curvature")
    low = when(expected < target, multiplier).otherwise(col("low"))
    high = when(expected > target, multiplier).otherwise(col("high"))
    limit = when(multiplier > 0, col("source_size") * float(max_copies)).otherwise(0.0)
    log_error = log(try_divide(expected - limit, target - limit))
    newton_estimate = multiplier - try_divide(log_error * (expected - limit), curvature)
    is_converged = F.abs(expected - target) <= greatest(TOLERANCE * target, lit(0.5))
    next_multiplier = when(is_converged, multiplier).when(
        newton_estimate.between(low, high), newton_estimate
    )
    updates = {
        "multiplier": next_multiplier.otherwise((low + high) / 2),
        "low": low,
        "high": high,
    }
    is_uncapped = (col("size") > 0) & (rate < max_copies)
    group_columns = ["source", "source_size", "target", "multiplier", "low", "high"]
    float_histogram_df = histogram_df.withColumn("size", col("size").cast("double"))
    for _ in range(MAX_NEWTON_STEPS):
        totals_df = (
            _join_on_source(float_histogram_df, state_df, *group_columns[1:])
            .groupBy(*group_columns)
            .agg(
                F.sum("documents").alias("documents"),
                F.sum(when(col("size") > 0, tokens).otherwise(0.0)).alias("expected"),
                F.sum(when(is_uncapped, tokens * tilt)).alias("curvature"),
            )
        )
        next_state_df = materialize(
            totals_df.withColumns({"settled": is_converged, **updates})
        )
        release_materialized(state_df)
        state_df = next_state_df
        if state_df.filter(~col("settled")).isEmpty():
            return state_df
    raise ConvergenceError(
        f"the sources' rates did not settle in {MAX_NEWTON_STEPS} Newton steps"
    )


def _sampling_rate(tilt: Column, max_copies: int) -> Column:
    return least(exp(col("multiplier") * tilt), lit(float(max_copies)))


def _compute_rounding_thresholds(rates_df: DataFrame) -> DataFrame:
    """Find the priority threshold for rounding up that brings each source closest to its target.

    A source with n documents is aggregated into sqrt(n) priority bins, and only the bin where the
    target is reached is sorted, so no single task processes an entire source.
    """
    size, rate = col("size"), col("rate")
    binned_df = rates_df.select(
        "source",
        "target",
        "priority",
        floor(col("priority") * ceil(sqrt("documents"))).alias("bin"),
        (size * floor(rate)).alias("certain"),
        when(rate > floor(rate), size).otherwise(0).alias("optional"),
    )
    bins_df = binned_df.groupBy("source", "target", "bin").agg(
        F.sum("certain").alias("certain"), F.sum("optional").alias("optional")
    )
    window = Window.partitionBy("source")
    optional = col("optional")
    tokens_before_bin = (
        F.sum("certain").over(window)
        + F.sum(optional).over(window.orderBy("bin"))
        - optional
    )
    bins_df = bins_df.withColumn("missing", col("target") - tokens_before_bin).filter(
        col("missing") > 0
    )
    last_bin = F.max(struct(col("bin").alias("last_bin"), "missing")).alias("last")
    last_bins_df = materialize(
        bins_df.groupBy("source").agg(last_bin).select("source", "last.*")
    )

    candidates_df = _join_on_source(binned_df.filter(optional > 0), last_bins_df)
    in_last_bin = col("bin") == col("last_bin")
    # All documents in earlier bins are rounded up, so only their maximum priority is needed.
    steps = candidates_df.filter(col("bin") <= col("last_bin")).groupBy(
        "source", "missing", when(in_last_bin, col("priority")).alias("step")
    )
    steps = steps.agg(
        F.max("priority").alias("priority"),
        F.sum(when(in_last_bin, optional).otherwise(0)).alias("optional"),
    )
    midpoint = F.sum(optional).over(window.orderBy("priority")) - optional / 2
    rounded_up_df = steps.withColumn("halfway", midpoint).filter(
        col("halfway") <= col("missing")
    )
    thresholds_df = materialize(
        rounded_up_df.groupBy("source").agg(F.max("priority").alias("cut"))
    )
    release_materialized(last_bins_df)
    return thresholds_df


def _join_on_source(
    df: DataFrame, per_source_df: DataFrame, *columns: str
) -> DataFrame:
    """Add columns from a materialized lookup table using a null-safe left join on `source`.

    `per_source_df` must have at most one row per source.
    """
    value_columns = columns or [
        name for name in per_source_df.columns if name != "source"
    ]
    row_bytes = 2 * NARROW_ROW_BYTES + coalesce(octet_length("source"), lit(0))
    lookup_df = broadcast_if_small(per_source_df, row_bytes).select(
        col("source").alias("key"), *value_columns
    )
    return df.join(lookup_df, col("source").eqNullSafe(col("key")), "left").drop("key")
