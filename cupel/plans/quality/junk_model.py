"""A character n-gram classifier for junk rows, trained on manually labeled data."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    log1p,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    split,
    substring_index,
    when,
)

# Number of hash buckets for the n-grams, which fixes the model size.
NUM_FEATURES = 2**14
LETTER_NGRAMS = (1, 2, 3)
DIGIT_NGRAM = 6
# L2 regularization strength, expressed as a number of training examples.
PRIOR_EXAMPLES = 10
# Scale up the two summary features so that regularization penalizes them less than the n-grams.
SUMMARY_SCALE = 10
MAX_ITERATIONS = 30

_FEATURE_COLUMNS = ("grams", "by_signs", "oddness")


def with_junk_features(scored_df: DataFrame, rare_bigram_pattern: str) -> DataFrame:
    """Add the model's feature columns to rows that have a heuristic `junk_score` and `reasons`.

    Names, email local part and address share one set of n-grams, since junk looks similar in all
    of them. `rare_bigram_pattern` is a regex matching bigrams that are rare in real names.
    """
    email_local_part = substring_index("email", "@", 1)
    combined_text = lower(
        concat_ws(" ", "first_name", "last_name", email_local_part, "address")
    )
    letters = regexp_replace(concat(lit(" "), combined_text, lit(" ")), r"\P{L}+", " ")
    digits = regexp_replace(coalesce("phone", lit("")), r"\D", "")
    # Replace repetitions with one uppercase token so they share features whichever letters repeat.
    normalized_letters = regexp_replace(letters, r"(\p{L}{1,2}?)\1{2,}+", "REPEAT")

    def ngrams(text: Column, size: int) -> Column:
        return regexp_extract_all(text, lit(f"(?=(.{{{size}}}))."), 1)

    letter_ngrams = (ngrams(normalized_letters, size) for size in LETTER_NGRAMS)
    tokens = concat(*letter_ngrams, ngrams(digits, DIGIT_NGRAM), split("reasons", ","))
    rare_bigram_score = log1p(regexp_count(letters, lit(rare_bigram_pattern)))
    features = (
        tokens,
        SUMMARY_SCALE * col("junk_score"),
        SUMMARY_SCALE * rare_bigram_score,
    )
    return scored_df.withColumns(dict(zip(_FEATURE_COLUMNS, features, strict=True)))


def train_junk_model(labeled_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts `is_junk`, using balanced class weights."""
    is_junk = col("is_junk")
    row_count, junk_count = labeled_df.agg(count("*"), count_if(is_junk)).first()
    class_weight = when(is_junk, row_count / junk_count).otherwise(
        row_count / (row_count - junk_count)
    )
    stages = [
        HashingTF(
            inputCol="grams", outputCol="hashed", numFeatures=NUM_FEATURES, binary=True
        ),
        VectorAssembler(
            inputCols=["hashed", "by_signs", "oddness"], outputCol="features"
        ),
        LogisticRegression(
            regParam=PRIOR_EXAMPLES / row_count,
            maxIter=MAX_ITERATIONS,
            standardization=False,
            weightCol="weight",
        ),
    ]
    training_df = labeled_df.withColumns(
        {"label": is_junk.cast("double"), "weight": class_weight}
    )
    return Pipeline(stages=stages).fit(training_df)


def predict_junk(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Overwrite `junk_score` with the model's predicted probability and drop the features."""
    probability = F.round(vector_to_array(col("probability"))[1], 4)
    scored_df = model.transform(features_df).withColumn("junk_score", probability)
    return scored_df.select(*features_df.drop(*_FEATURE_COLUMNS).columns)
