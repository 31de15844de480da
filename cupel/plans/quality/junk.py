"""Detect junk records, such as test entries and keyboard mashing."""

import logging
from collections.abc import Callable
from functools import reduce
from operator import mul
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
    trim,
    when,
)

from cupel.functions import text
from cupel.functions.times import timestamp
from cupel.operators.frames import share, repartition_small_input
from cupel.plans.customers import clean_contact_column, is_eligible
from cupel.plans.quality.junk_model import (
    predict_junk,
    train_junk_model,
    with_junk_features,
)
from cupel.schemas import BUSINESS_COLUMNS
from cupel.sources.files import has_input, read_input
from cupel.sources.scratch import materialize, release_materialized
from cupel.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_NAME = "junk_classifier"
# Minimum number of labeled rows per class required to train a model.
MIN_LABELS = 30

# Dummy values commonly entered to get past required form fields.
TEST_WORDS = (
    "test",
    "testing",
    "tester",
    "dummy",
    "demo",
    "sample",
    "fake",
    "abc",
    "nobody",
)
NO_MAIL_WORDS = ("none", "nomail", "noemail", "noreply", "no-reply", *TEST_WORDS)
KEYBOARD_ROWS = ("qwertyuiop", "asdfghjkl", "zxcvbnm")

# Probability that a row is junk given each signal alone. These are hand-picked, not measured:
# real customers do withhold their email, but are very unlikely to be named "asdf".
SIGNAL_WEIGHTS = {
    "test_word": 0.9,
    "keyboard_run": 0.9,
    "repeated_character": 0.9,
    "no_letters": 0.8,
    "unusual_spelling": 0.6,
    "overlong_name": 0.4,
    "digits_in_name": 0.3,
    "same_names": 0.2,
    "placeholder_name": 0.1,
    "placeholder_email": 0.15,
    "placeholder_phone": 0.15,
    "sentinel_time": 0.2,
}

MAX_NAME_LENGTH = 60
PLAUSIBLE_TIME_RANGE = ("1970-01-02", "2099-01-01")

# A bigram is rare if its relative frequency across distinct names is below this threshold.
RARE_BIGRAM_SHARE = 0.0003

# Smoothing prior: the total pseudo-count, and the fraction given to consonant-only bigrams.
PRIOR_BIGRAM_COUNT = 500
PRIOR_CONSONANT_SHARE = 0.1
VOWELS = "aeiouy"

# Flag a name if keyboard runs cover more than RUN_SHARE of it. "Liberty" stays below the threshold.
MIN_RUN_LENGTH = 4
RUN_SHARE = 0.6

_NAME_COLUMNS = ("first_name", "last_name")
_BIGRAM_PATTERN = "(?=([a-z]{2}))[a-z]"
_REPEATED_OR_SEQUENTIAL_DIGITS_PATTERN = r"\D*+(?:(\d)(?:\D|\1)*+|0?12345678?9?0?)"


def junk_record_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    train_before: str = "2025-10-01",
) -> DataFrame:
    """Score each raw row from 0 to 1 for being a test entry, keyboard mashing or other junk.

    Trains a model on the `junk_review` labels queued before `train_before`. Later labels are held
    out to compute the precision and recall stored with the model. With too few labels, falls back
    to the heuristic signals listed in `reasons`.
    """
    raw_df = read_input(spark, data_dir, "raw_customer", BUSINESS_COLUMNS)
    rare_bigrams = learn_rare_bigrams(raw_df)
    heuristic_scores_df = score_junk(raw_df, rare_bigrams)
    if not has_input(spark, data_dir, "junk_review"):
        return heuristic_scores_df
    labels_df = read_input(spark, data_dir, "junk_review").dropna(subset="is_junk")
    rare_bigram_pattern = _build_bigram_pattern(rare_bigrams)
    labeled_df = materialize(
        with_junk_features(score_junk(labels_df, rare_bigrams), rare_bigram_pattern)
    )
    is_junk = col("is_junk")
    is_training = col("queued_at") < timestamp(train_before)
    training_df = labeled_df.filter(is_training)
    if min(training_df.agg(count_if(is_junk), count_if(~is_junk)).first()) < MIN_LABELS:
        log.warning("too few verdicts to learn from; scoring junk by its signs alone")
        return heuristic_scores_df

    model = train_junk_model(training_df)
    is_flagged = col("junk_score") >= 0.5
    true_positives = count_if(is_flagged & is_junk)
    metrics_df = predict_junk(model, labeled_df.filter(~is_training)).agg(
        count("*").alias("held_out_rows"),
        share(true_positives, count_if(is_flagged)).alias("precision"),
        share(true_positives, count_if(is_junk)).alias("recall"),
    )
    Warehouse(spark, warehouse).store_model(
        MODEL_NAME, model.save, metrics_df.first().asDict()
    )
    release_materialized(labeled_df)
    return predict_junk(
        model, with_junk_features(heuristic_scores_df, rare_bigram_pattern)
    )


def learn_rare_bigrams(raw_df: DataFrame) -> set[str]:
    """Return the Latin-letter bigrams that are rare in this table's names.

    Names are deduplicated so that frequently entered junk does not look normal. Each bigram's first
    occurrence is discounted so that a name cannot make its own bigrams look common. Frequencies are
    smoothed towards a prior in which consonant pairs are uncommon, which dominates on small tables.
    """
    names_df = raw_df.select(
        explode(array(*map(_plain, _NAME_COLUMNS))).alias("name")
    ).distinct()
    bigrams = regexp_extract_all("name", lit(_BIGRAM_PATTERN), 1)
    # Safe to collect: at most 26 * 26 rows.
    counts = dict(
        names_df.select(explode(bigrams).alias("pair"))
        .groupBy("pair")
        .count()
        .collect()
    )
    total_count = sum(counts.values())
    all_bigrams = [a + b for a in ascii_lowercase for b in ascii_lowercase]
    consonant_bigrams = {
        bigram for bigram in all_bigrams if not set(bigram) & set(VOWELS)
    }

    def smoothed_frequency(bigram: str) -> float:
        vowel_prior = (1 - PRIOR_CONSONANT_SHARE) / (
            len(all_bigrams) - len(consonant_bigrams)
        )
        prior = (
            PRIOR_CONSONANT_SHARE / len(consonant_bigrams)
            if bigram in consonant_bigrams
            else vowel_prior
        )
        return (counts.get(bigram, 1) - 1 + PRIOR_BIGRAM_COUNT * prior) / (
            total_count + PRIOR_BIGRAM_COUNT
        )

    return {
        bigram
        for bigram in all_bigrams
        if smoothed_frequency(bigram) < RARE_BIGRAM_SHARE
    }


def score_junk(raw_df: DataFrame, rare_bigrams: set[str]) -> DataFrame:
    """Add `passes_null_rule`, a heuristic `junk_score` and its comma-separated `reasons`.

    Signals are combined as independent evidence (noisy-OR). Rows scoring 0.5 or higher are
    candidates for quarantine.
    """
    normalized_df = repartition_small_input(raw_df).withColumns(
        {f"plain_{name}": _plain(name) for name in _NAME_COLUMNS}
    )
    signals = {
        name: coalesce(condition, lit(False))
        for name, condition in _build_junk_signals(rare_bigrams).items()
    }
    not_junk_probs = (
        when(col(name), 1 - weight).otherwise(1.0)
        for name, weight in SIGNAL_WEIGHTS.items()
    )
    return normalized_df.withColumns(signals).select(
        *raw_df.columns,
        is_eligible().alias("passes_null_rule"),
        F.round(1 - reduce(mul, not_junk_probs), 4).alias("junk_score"),
        text.join_matching_names({name: col(name) for name in SIGNAL_WEIGHTS}).alias(
            "reasons"
        ),
    )


def _plain(name: str) -> Column:
    return lower(trim(replace(replace(name, lit("\t")), lit("\N{NO-BREAK SPACE}"))))


def _build_junk_signals(rare_bigrams: set[str]) -> dict[str, Column]:
    first_name, last_name = (col(f"plain_{name}") for name in _NAME_COLUMNS)

    def any_name(predicate: Callable[[Column], Column]) -> Column:
        return predicate(first_name) | predicate(last_name)

    def any_name_matches(pattern: str) -> Column:
        return any_name(lambda name: text.matches(name, pattern))

    def is_placeholder(name: Column) -> Column:
        return name.isin("", *text.PLACEHOLDERS)

    email_local_part = substring_index(clean_contact_column("email"), "@", 1)
    return {
        "test_word": any_name_matches(f"(?:{'|'.join(TEST_WORDS)}) ?[0-9]*+"),
        "keyboard_run": any_name(_is_mostly_keyboard_runs),
        "repeated_character": any_name_matches(r"(.)\1{2,}+"),
        "no_letters": any_name(
            lambda name: ~is_placeholder(name) & ~name.rlike(r"\p{L}")
        ),
        "unusual_spelling": any_name(
            lambda name: ~is_placeholder(name)
            & _is_mostly_rare_bigrams(name, rare_bigrams)
        ),
        "overlong_name": any_name(lambda name: length(name) > MAX_NAME_LENGTH),
        "digits_in_name": any_name(lambda name: name.rlike("[0-9]")),
        "same_names": (first_name == last_name) & ~is_placeholder(first_name),
        "placeholder_name": any_name(lambda name: name.isin(*text.PLACEHOLDERS)),
        "placeholder_email": email_local_part.isin(*NO_MAIL_WORDS),
        "placeholder_phone": text.matches(
            col("phone"), _REPEATED_OR_SEQUENTIAL_DIGITS_PATTERN
        ),
        "sentinel_time": ~col("created_at").between(
            *map(timestamp, PLAUSIBLE_TIME_RANGE)
        ),
    }


def _is_mostly_keyboard_runs(name: Column) -> Column:
    """Check whether the name consists mostly of runs of adjacent keys, in either direction."""
    keyboard_rows = [*KEYBOARD_ROWS, *(row[::-1] for row in KEYBOARD_ROWS)]
    runs = {
        row[start:end]
        for row in keyboard_rows
        for start in range(len(row))
        for end in range(start + MIN_RUN_LENGTH, len(row) + 1)
    }
    longest_first_pattern = "|".join(sorted(runs, key=lambda run: (-len(run), run)))
    remaining_length = length(regexp_replace(name, longest_first_pattern, ""))
    return remaining_length < (1 - RUN_SHARE) * length(name)


def _is_mostly_rare_bigrams(name: Column, rare_bigrams: set[str]) -> Column:
    """Check that at least three bigrams, and at least half, are rare. A typo adds at most two."""
    rare_count = regexp_count(name, lit(_build_bigram_pattern(rare_bigrams)))
    return rare_count >= greatest(lit(3), (length(name) - 1) / 2)


def _build_bigram_pattern(bigrams: set[str]) -> str:
    """Build a regex that matches the first letter of any of the given bigrams."""
    next_letters = {
        a: "".join(b for b in ascii_lowercase if a + b in bigrams)
        for a in ascii_lowercase
    }
    return (
        "|".join(
            f"{a}(?=[{letters}])" for a, letters in next_letters.items() if letters
        )
        or "(?!)"
    )
