"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
but the last return the schema of `documents`; the last adds `shard` and `slot`.

Every stage processes texts without truncation and returns an empty DataFrame for empty input. Extra
columns are passed through regardless of name, except that `shard` and `slot` are overwritten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cupel.llm.decontamination import drop_contaminated
from cupel.llm.jaccard_join import drop_near_duplicates
from cupel.llm.language import fit_language_model, filter_by_language_score
from cupel.llm.mixing import assign_cyclic_weights, resample_documents, word_count
from cupel.llm.sharding import shuffle_into_shards
from cupel.sources.files import read_input
from cupel.sources.scratch import materialize, release_materialized

SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 16


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the labelled languages or contain no letters.

    A null `lang` is filled with the predicted language. Duplicate rows are kept, and texts that tie
    between two languages are dropped. Raises `SettingError` if there are no `lang` labels to train on.
    """
    return filter_by_language_score(docs, fit_language_model(docs), fill="lang")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near-duplicates.

    Duplicate rows, and near-duplicates that share an id, are reduced to one row. Null and empty
    texts never count as near-duplicates, and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table.

    Rows that share an id, including duplicates, are kept or dropped together. Rows with a null text
    or id are kept.
    """
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source's share of words matches its weight.

    Null is treated as its own source, and a text with no words is kept once. Repeat counts are
    rounded per row, even for duplicate or tied rows.
    """
    return resample_documents(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), word_count(col("text"))
    )


def shuffle_and_shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the documents and split them into shards with equal row counts.

    Every row gets a unique position, including duplicate and all-null rows.
    """
    return shuffle_into_shards(docs, NUM_SHARDS)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", shuffle_and_shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_df = materialize(stage(spark, docs, sf_dir))
        release_materialized(docs)
        docs = stage_df
    return docs
