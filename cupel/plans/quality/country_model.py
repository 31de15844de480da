"""Impute missing or invalid countries with a model trained on the other customer fields."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    element_at,
    exp,
    explode,
    lit,
    log,
    lower,
    map_from_entries,
    regexp_extract,
    struct,
    substring_index,
    transform,
    trim,
    try_element_at,
    when,
)

from cupel.functions.text import is_known, single_spaced
from cupel.functions.times import timestamp
from cupel.operators.frames import share, repartition_small_input
from cupel.operators.skew import broadcast_or_skew_join
from cupel.plans.customers import SILVER_COLUMNS
from cupel.sources.files import read_input
from cupel.sources.scratch import materialize
from cupel.sources.warehouse import Warehouse

MODEL_NAME = "country_fill"

FEATURES_PER_ROW = 4
SMOOTHING = 0.05


@dataclass(frozen=True)
class CountryModel:
    """A Naive Bayes model stored as counts, covering every feature seen in training.

    `clues` holds each feature (`clue`) with its `counts` by country, and is joined to the rows to
    be scored. `countries` holds the training row count (`rows`) per `country`, and its size is
    bounded by the list of known countries.
    """

    clues: DataFrame
    countries: DataFrame

    def save(self, path: str) -> None:
        self.clues.write.parquet(f"{path}/clues")
        self.countries.write.parquet(f"{path}/countries")


def learned_country_fill(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    train_before: str = "2024-01-01",
) -> DataFrame:
    """Train on older silver rows with a known country, and predict the country for all other rows.

    Newer rows with a known country form the holdout set, and the holdout accuracy is stored with
    the model.
    """
    silver_df = read_input(spark, data_dir, "prior_silver", SILVER_COLUMNS)
    countries_df = read_input(spark, data_dir, "known_country", ["country"])
    flagged_df = broadcast_or_skew_join(
        repartition_small_input(silver_df),
        countries_df.withColumn("listed", lit(True)),
        ["country"],
    )
    columns = ["customer_id", "country", "listed", "created_at", "clues"]
    features_df = materialize(with_country_features(flagged_df).select(columns))
    is_labelled = col("listed").isNotNull()
    is_training = is_labelled & (col("created_at") < timestamp(train_before))
    training_df = features_df.filter(is_training)
    scoring_df = features_df.filter(~is_training)

    model = None if training_df.isEmpty() else train_country_model(training_df)
    predictions_df = predict_countries(model, scoring_df)
    if model:
        correct_count = count_if(col("predicted_country") == col("country"))
        metrics_df = predictions_df.filter(is_labelled).agg(
            F.count("*").alias("held_out_rows"),
            share(correct_count, F.count("*")).alias("accuracy"),
        )
        Warehouse(spark, warehouse).store_model(
            MODEL_NAME, model.save, metrics_df.first().asDict()
        )
    return predictions_df.select("customer_id", "predicted_country", "confidence")


def train_country_model(training_df: DataFrame) -> CountryModel:
    """Train the model by counting how often each feature in `clues` occurs with each `country`."""
    pairs_df = training_df.select("country", explode("clues").alias("clue"))
    counts = map_from_entries(collect_list(struct("country", "count"))).alias("counts")
    feature_counts_df = (
        pairs_df.groupBy("clue", "country").count().groupBy("clue").agg(counts)
    )
    country_counts_df = training_df.groupBy("country").agg(F.count("*").alias("rows"))
    return CountryModel(materialize(feature_counts_df), materialize(country_counts_df))


def load_country_model(warehouse: Warehouse) -> CountryModel:
    """Load the most recently stored model."""
    path, _ = warehouse.latest_model(MODEL_NAME)
    return CountryModel(
        *(
            warehouse.spark.read.parquet(f"{path}/{name}")
            for name in ("clues", "countries")
        )
    )


def predict_countries(model: CountryModel | None, df: DataFrame) -> DataFrame:
    """Add `predicted_country` and `confidence` based on `clues`; both are null without a model.

    Features not seen in training are ignored. Ties are broken by ascending country name.
    """
    if model is None:
        null_value = lit(None)
        return df.withColumns(
            {
                "predicted_country": null_value.cast("string"),
                "confidence": null_value.cast("double"),
            }
        )
    country_counts = sorted(model.countries.collect())
    vocabulary_size = model.clues.count()
    count_columns = [f"counts_{index}" for index in range(FEATURES_PER_ROW)]
    joined_df = df
    for index, name in enumerate(count_columns):
        keyed_df = joined_df.withColumn("clue", col("clues")[index])
        joined_df = broadcast_or_skew_join(
            keyed_df, model.clues.toDF("clue", name), ["clue"]
        ).drop("clue")

    def compute_log_score(country: Column) -> Column:
        denominator = FEATURES_PER_ROW * country["rows"] + SMOOTHING * vocabulary_size
        counts = (
            coalesce(try_element_at(name, country["name"]), lit(0))
            for name in count_columns
        )
        log_likelihoods = (
            when(
                col(name).isNotNull(), log((count + SMOOTHING) / denominator)
            ).otherwise(0)
            for name, count in zip(count_columns, counts, strict=True)
        )
        return sum(log_likelihoods, log(country["rows"]))

    candidates = array(
        *(struct(lit(c).alias("name"), lit(n).alias("rows")) for c, n in country_counts)
    )
    scored_df = joined_df.withColumn("logs", transform(candidates, compute_log_score))
    scored_df = scored_df.withColumn("best", array_max("logs"))
    softmax_denominator = aggregate(
        "logs", lit(0.0), lambda acc, x: acc + exp(x - col("best"))
    )
    prediction = element_at(
        candidates, array_position("logs", col("best")).cast("int")
    )["name"]
    return scored_df.select(
        *df.columns,
        prediction.alias("predicted_country"),
        (1 / softmax_denominator).alias("confidence"),
    )


def with_country_features(silver_df: DataFrame) -> DataFrame:
    """Add `clues`, an array of `name:value` features from city, phone, email and address."""

    def lower_if_known(name: str) -> Column:
        return when(is_known(col(name)), lower(col(name)))

    street = trim(substring_index(lower_if_known("address"), ",", 1))
    features = {
        "city": single_spaced(lower_if_known("city")),
        "dial code": regexp_extract("phone", r"\A(?:\+|00)([1-9][0-9]{2})", 1),
        "mail domain": when(
            col("email").contains("@"), substring_index("email", "@", -1)
        ),
        "street kind": substring_index(street, " ", -1),
    }
    feature_tokens = (
        concat_ws(":", lit(name), value) for name, value in features.items()
    )
    return silver_df.withColumn("clues", array(*feature_tokens))
