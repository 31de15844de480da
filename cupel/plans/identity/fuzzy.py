"""Fuzzy matching to find near-duplicate silver customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, length, lit, lower

from cupel.functions.text import UNKNOWN, is_known
from cupel.operators.edit_distance import select_best_match, find_nearest_texts
from cupel.operators.frames import symmetrize_pairs
from cupel.operators.similarity import find_similar_pairs
from cupel.operators.skew import broadcast_or_skew_join
from cupel.sources.files import read_input
from cupel.sources.scratch import materialize

# Shorter names produce too many false positives within an edit distance of 2.
MIN_NAME_LENGTH = 6

MIN_SIMILARITY = 0.7


def near_duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's closest name match in the same city, within an edit distance of 2."""
    return find_nearest_names(read_input(spark, data_dir, "prior_silver"))


def find_nearest_names(silver: DataFrame) -> DataFrame:
    """Return each matched customer's best case-insensitive match, breaking ties by smallest ID.

    Customers with the same name and city are exact matches, and only the smallest ID in each such
    group is included in the fuzzy search.
    """
    city = col("block")
    name = col("text")
    unknown = UNKNOWN.lower()
    lowercased = silver.select(lower("city"), lower("full_name"), "customer_id")
    candidates = lowercased.toDF("block", "text", "id").filter(
        ~city.isin("", unknown)
        & ~name.contains(unknown)
        & (length(name) >= MIN_NAME_LENGTH)
    )
    distinct_names = materialize(
        candidates.groupBy(city, name).agg(
            F.min("id").alias("id"), count("*").alias("bearers")
        )
    )
    duplicate_names = distinct_names.filter(col("bearers") > 1).select(
        city, name, col("id").alias("match_id")
    )
    exact_pairs = (
        broadcast_or_skew_join(candidates, duplicate_names, ["block", "text"], "inner")
        .filter(col("id") != col("match_id"))
        .withColumn("distance", lit(0))
    )
    exact_matches = symmetrize_pairs(
        exact_pairs.drop("block", "text"), "id", "match_id"
    )
    matches = exact_matches.unionByName(
        find_nearest_texts(distinct_names.drop("bearers"))
    )
    return select_best_match(matches).withColumnRenamed("id", "customer_id")


def approx_similar_records(
    spark: SparkSession, data_dir: str, *, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Find pairs of customers with similar names and addresses across the whole silver table.

    Similarity scores are exact, but about 2% of pairs right at the threshold are missed.
    """
    return find_similar_records(
        read_input(spark, data_dir, "prior_silver"), min_similarity
    )


def find_similar_records(
    silver: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Compare name, address and city as one lowercase string, for rows with a known address."""
    text = lower(concat_ws(" ", "full_name", "address", "city"))
    with_address = silver.filter(is_known(col("address")))
    documents = with_address.select(
        col("customer_id").cast("bigint").alias("id"), text.alias("text")
    )
    return find_similar_pairs(documents, min_similarity)
