"""Map cities and countries to their canonical names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    lit,
    lower,
    trim,
    when,
)

from cupel.operators.edit_distance import select_best_match, find_pairs_within_distance
from cupel.operators.latest import keep_first
from cupel.operators.skew import broadcast_or_skew_join
from cupel.sources.files import read_input

# Half of a city name must match a spelling before the two are compared by edit distance.
_CITY_SEGMENTS = 4


def build_country_lookup(countries_df: DataFrame) -> DataFrame:
    """Map each lowercased name or alias to one country, taking the smallest if it is ambiguous."""
    spellings = array_append(coalesce("aliases", array()), col("country"))
    exploded_df = countries_df.select(
        explode(spellings).alias("spelling"), "country", "dial_code"
    )
    lookup_df = exploded_df.select(
        lower("spelling").alias("country_spelling"), "country", "dial_code"
    )
    return keep_first(
        lookup_df.dropna(subset="country_spelling"), ["country_spelling"], ["country"]
    )


def standardize_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map silver's cities and countries to canonical names and flag inconsistent pairs."""
    return resolve_locations(
        read_input(spark, data_dir, "prior_silver", ["customer_id", "city", "country"]),
        read_input(spark, data_dir, "known_country"),
        read_input(spark, data_dir, "known_city"),
    )


def resolve_locations(
    silver_df: DataFrame, countries_df: DataFrame, cities_df: DataFrame
) -> DataFrame:
    """Look up canonical city and country names case-insensitively; unmatched names become null.

    If both match, `status` is `consistent` or `conflict`. A missing country is `filled` if the
    city belongs to exactly one country. All other rows are `unresolved`.
    """
    city_lookup_df = keep_first(
        cities_df.groupBy("city")
        .agg(collect_set("country").alias("lies_in"))
        .withColumn("city_spelling", lower("city")),
        ["city_spelling"],
        ["city"],
    )
    df = silver_df.select("customer_id", lower("city"), lower("country"))
    df = df.toDF("customer_id", "city_spelling", "country_spelling")
    df = broadcast_or_skew_join(
        df, build_country_lookup(countries_df), ["country_spelling"]
    )
    df = broadcast_or_skew_join(df, city_lookup_df, ["city_spelling"])
    city = col("city")
    country = col("country")
    city_countries = col("lies_in")
    inferred_country = when(array_size(city_countries) == 1, get(city_countries, 0))
    status = (
        when(array_contains(city_countries, country), "consistent")
        .when(city.isNotNull() & country.isNotNull(), "conflict")
        .when(inferred_country.isNotNull(), "filled")
        .otherwise("unresolved")
    )
    resolved_country = coalesce(country, inferred_country)
    return df.select(
        "customer_id", city, resolved_country.alias("country"), status.alias("status")
    )


def repair_city_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a canonical city within edit distance 2, if any, for each unknown raw spelling."""
    raw_df = read_input(spark, data_dir, "raw_customer", ["city"])
    return suggest_cities(raw_df, read_input(spark, data_dir, "known_city"))


def suggest_cities(raw_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Fuzzy-match each distinct spelling once, so the search does not grow with the row count."""
    constant_block_key = lit(0).alias("block")
    reference_df = (
        cities_df.select(constant_block_key, lower("city"), "city")
        .toDF("block", "text", "id")
        .distinct()
    )
    spellings_df = (
        raw_df.groupBy(lower(trim("city")).alias("id"))
        .agg(count("*").alias("row_count"))
        .filter(col("id") != "")
    )
    queries_df = spellings_df.select(constant_block_key, col("id").alias("text"), "id")
    best_matches_df = select_best_match(
        find_pairs_within_distance(queries_df, reference_df, _CITY_SEGMENTS)
    )
    return (
        spellings_df.join(best_matches_df, "id", "left")
        .filter(~col("distance").eqNullSafe(0))
        .select(
            col("id").alias("spelling"),
            "row_count",
            col("match_id").alias("suggestion"),
            "distance",
        )
    )
