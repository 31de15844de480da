"""Train a classifier on manually reviewed id pairs to detect duplicate customers."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_sort,
    bit_xor,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_replace,
    right,
    split,
    substring,
    when,
    xxhash64,
)

from cupel.functions import text
from cupel.functions.times import timestamp
from cupel.operators.frames import literal_frame, share, stack_variants, total
from cupel.operators.skew import HotKeys, broadcast_or_skew_join
from cupel.plans.ingest.staging import scrub_contacts
from cupel.schemas import BUSINESS_COLUMNS
from cupel.session import shuffles_sized_for
from cupel.sources.files import read_input
from cupel.sources.scratch import materialize, release_materialized
from cupel.sources.warehouse import Warehouse

MODEL_NAME = "duplicate_matcher"

# A typo reduces a string's similarity by 1 / min(length, TYPO_SCALE).
TYPO_SCALE = 5

# Number of trailing phone digits that are identical in national and international formats.
SUBSCRIBER_DIGITS = 9

NUM_FEATURES = 13
REGULARIZATION = 0.003
MAX_ITERATIONS = 25

# Cost of a value or key row relative to a narrow row, since one task both sorts and hashes it.
_ROW_WEIGHT = 2


def learned_duplicate_matcher(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    train_before: str = "2025-10-01",
) -> DataFrame:
    """Train on labeled pairs queued before `train_before`, and score later and unlabeled pairs.

    Labels on the scored pairs are used only to compute the holdout accuracy stored with the model.
    """
    raw = read_input(spark, data_dir, "raw_customer", BUSINESS_COLUMNS)
    pairs = build_pair_features(read_input(spark, data_dir, "match_review"), raw)
    is_labeled = col("same_person").isNotNull()
    is_training = is_labeled & (col("queued_at") < timestamp(train_before))

    model = train_matcher(pairs.filter(is_training))
    scored = score_pairs(model, pairs.filter(~is_training))
    correct_count = count_if(col("predicted") == col("same_person"))
    metrics = scored.filter(is_labeled).agg(
        count("*").alias("held_out_pairs"),
        share(correct_count, count("*")).alias("accuracy"),
    )
    Warehouse(spark, warehouse).store_model(
        MODEL_NAME, model.save, metrics.first().asDict()
    )
    return scored.select("pair_id", "score", "predicted")


def build_pair_features(pairs: DataFrame, raw: DataFrame) -> DataFrame:
    """Add `evidence`, an array of similarity features for the customers `left_id` and `right_id`.

    All historical values of both customers are compared. Values are hashed into match keys shared
    by exact and near matches, and the keys of the customer with fewer are looked up among the
    other's. Every feature is symmetric, and is 0 if either customer lacks the value or has no rows
    at all.
    """
    ids = pairs.select(
        explode(array(*_PAIR_ID_COLUMNS)).alias("customer_id")
    ).distinct()
    values = _extract_attribute_values(
        broadcast_or_skew_join(raw, ids, ["customer_id"], "left_semi"), raw.count()
    )
    match_keys = _keys(values)
    release_materialized(values)
    match_scores = _compute_match_scores(
        pairs.select(*_PAIR_ID_COLUMNS).distinct(), match_keys
    )
    release_materialized(match_keys)
    compared = pairs.join(match_scores, _PAIR_ID_COLUMNS, "left").fillna(
        0.0, list(_FIELD_COMPARISONS)
    )
    # Household members share everything but the first name, while unrelated people may share only
    # a name. A match needs both name and contact similarity, hence the interaction terms.
    name_similarity = greatest("first", "first_as_last", "initial")
    contact_similarity = greatest("email", "phone", "address")
    features = array(
        *(name for name in _FIELD_COMPARISONS if name != "first_as_last"),
        name_similarity,
        contact_similarity,
        name_similarity * contact_similarity,
        name_similarity * col("city"),
    )
    result = materialize(compared.select(*pairs.columns, features.alias("evidence")))
    release_materialized(match_scores)
    return result


def train_matcher(labeled_pairs: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression of `same_person` on `evidence`."""
    examples = labeled_pairs.select(
        col("same_person").cast("double").alias("label"), "evidence"
    )
    # One all-zero example per class keeps the fit well defined with few or no labeled pairs.
    prior_rows = [(label, [0.0] * NUM_FEATURES) for label in (0.0, 1.0)]
    prior = literal_frame(
        labeled_pairs.sparkSession, prior_rows, "label double, evidence array<double>"
    )
    estimator = LogisticRegression(regParam=REGULARIZATION, maxIter=MAX_ITERATIONS)
    return estimator.fit(_with_feature_vector(examples.unionByName(prior)))


def load_matcher(store: Warehouse) -> LogisticRegressionModel:
    """Load the most recently stored model."""
    return LogisticRegressionModel.load(store.latest_model(MODEL_NAME)[0])


def score_pairs(model: LogisticRegressionModel, pairs: DataFrame) -> DataFrame:
    """Add `score`, the match probability, and `predicted`, true for scores of 0.5 or more."""
    score = F.round(vector_to_array(col("probability"))[1], 6)
    scored = model.transform(_with_feature_vector(pairs)).withColumn("score", score)
    return scored.select(
        *pairs.columns, "score", (col("score") >= 0.5).alias("predicted")
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(col("evidence")))


def _compute_match_scores(pairs: DataFrame, match_keys: DataFrame) -> DataFrame:
    """Compute and materialize the `_FIELD_COMPARISONS` scores of pairs that share a match key.

    To avoid skew, the keys of a customer with very many are never shuffled into a single task.
    That customer's few pairs with even larger customers are broadcast to the keys instead.
    """
    key_counts = materialize(match_keys.groupBy("customer_id").count())
    for side in _PAIR_ID_COLUMNS:
        pairs = broadcast_or_skew_join(
            pairs, key_counts.toDF(side, f"{side}_keys"), [side], "inner"
        )
    left_is_smaller = col("left_id_keys") <= col("right_id_keys")
    smaller_id, larger_id = (
        when(left_is_smaller, col(a)).otherwise(col(b))
        for a, b in (_PAIR_ID_COLUMNS, _PAIR_ID_COLUMNS[::-1])
    )
    lookup_count = least("left_id_keys", "right_id_keys").alias("lookups")
    oriented_pairs = materialize(
        pairs.select(
            *_PAIR_ID_COLUMNS,
            smaller_id.alias("customer_id"),
            larger_id.alias("other_id"),
            lookup_count,
        )
    )
    shuffle_rows = match_keys.count() + oriented_pairs.agg(total("lookups")).first()[0]

    def max_similarity(attributes: tuple[str, str]) -> Column:
        attributes_match = array_sort(array("trait", "other_trait")) == lit(
            sorted(attributes)
        )
        return F.max(when(attributes_match, least("likeness", "other_likeness")))

    with shuffles_sized_for(match_keys.sparkSession, _ROW_WEIGHT * shuffle_rows):
        probe_keys = HotKeys.find(match_keys, ["customer_id"]).join(
            match_keys, oriented_pairs.drop("lookups"), "inner"
        )
        other_keys = match_keys.toDF("other_id", "key", "other_trait", "other_likeness")
        shared_keys = probe_keys.hint("merge").join(other_keys, ["other_id", "key"])
        match_scores = materialize(
            shared_keys.groupBy(*_PAIR_ID_COLUMNS).agg(
                *(
                    max_similarity(attributes).alias(name)
                    for name, attributes in _FIELD_COMPARISONS.items()
                )
            )
        )
    release_materialized(key_counts, oriented_pairs)
    return match_scores


def _extract_attribute_values(raw: DataFrame, max_rows: int) -> DataFrame:
    """Materialize each customer's distinct `value`s with their `trait` and `family`."""
    email = when(~col("email").endswith(".invalid"), col("email"))
    subscriber_number = right("phone", lit(SUBSCRIBER_DIGITS))
    first_name = lower("first_name")
    initial = substring(first_name, 1, 1)
    # Maps each attribute (`trait`) to its comparison group (`family`) and value expression.
    attributes = {
        "first_name": ("name", first_name),
        "last_name": ("name", lower("last_name")),
        "any_initial": ("initial", initial),
        "only_initial": ("initial", when(length(first_name) <= 2, initial)),
        "named": ("named", when(first_name.isNotNull(), "")),
        "mailbox": (
            "mailbox",
            text.null_if_empty(regexp_replace(email, r"(?s)@.*+|\P{L}", "")),
        ),
        "email": ("email", email),
        "phone": (
            "phone",
            when(
                ~text.matches(subscriber_number, r".{0,6}|(.)\1*+"), subscriber_number
            ),
        ),
        "address": ("address", lower("address")),
        "city": ("city", lower("city")),
    }
    variants = {
        attribute: {
            "customer_id": col("customer_id"),
            "family": lit(family),
            "value": value,
        }
        for attribute, (family, value) in attributes.items()
    }
    with shuffles_sized_for(
        raw.sparkSession, max_rows * len(attributes)
    ) as num_partitions:
        values = stack_variants(
            scrub_contacts(raw.repartition(num_partitions)), "trait", variants
        )
        return materialize(values.dropna(subset="value").distinct())


def _keys(values: DataFrame) -> DataFrame:
    """Materialize each customer's distinct match `key`s with their `trait` and `likeness` score.

    Fuzzy matching generates a key per character, so shuffles are sized by character count rather
    than by value count.
    """
    values = values.withColumn("whole", xxhash64("family", "value", lit(0)))
    exact_keys = values.select("customer_id", "trait", col("whole").alias("key"))
    fuzzy_values = values.filter(
        col("family").isin("name", "mailbox", "address", "city")
    )
    char_count = fuzzy_values.agg(total(length("value") + 1)).first()[0]
    with shuffles_sized_for(values.sparkSession, _ROW_WEIGHT * char_count):
        fuzzy_keys = _build_typo_keys(fuzzy_values).groupBy(
            "customer_id", "key", "trait"
        )
        fuzzy_keys = fuzzy_keys.agg(F.max("likeness").alias("likeness"))
        return materialize(
            fuzzy_keys.unionByName(exact_keys.withColumn("likeness", lit(1.0)))
        )


def _build_typo_keys(values: DataFrame) -> DataFrame:
    """Build symmetric-delete keys by hashing each value with at most one character removed.

    Strings one typo apart share such a key. A string's hash is the XOR of its (position, character)
    hashes, so running XORs give the hash of every deletion in one pass, however long the value is.
    """
    partition_keys = ["customer_id", "trait", "whole"]
    position = col("pos")
    char = col("col")
    similarity = (1 - 1 / least(length("value"), lit(TYPO_SCALE))).alias("likeness")
    deleted_char = posexplode(array_append(split("value", ""), lit(None)))
    non_empty = values.filter(col("value") != "").repartition(*partition_keys)
    characters = non_empty.select(*partition_keys, "family", similarity, deleted_char)
    char_hash, shifted_hash = (
        when(char.isNotNull(), xxhash64(position - offset, char)).otherwise(0)
        for offset in (0, 1)
    )
    running_window = Window.partitionBy(*partition_keys).orderBy(position)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_xor = bit_xor(char_hash.bitwiseXOR(shifted_hash)).over(running_window)
    deletion_hash = (
        bit_xor(shifted_hash)
        .over(full_window)
        .bitwiseXOR(running_xor)
        .bitwiseXOR(char_hash)
    )
    key = xxhash64("family", deletion_hash).alias("key")
    return characters.select("customer_id", "trait", key, "likeness")


_PAIR_ID_COLUMNS = ["left_id", "right_id"]

# The two attributes that each score compares, regardless of which customer has which.
_FIELD_COMPARISONS = {
    "first": ("first_name", "first_name"),
    "last": ("last_name", "last_name"),
    "first_as_last": ("first_name", "last_name"),
    "initial": ("only_initial", "any_initial"),
    "both_named": ("named", "named"),
    **{name: (name, name) for name in ("mailbox", "email", "phone", "address", "city")},
}
