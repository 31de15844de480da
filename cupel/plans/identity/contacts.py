"""Record linkage on shared emails and phone numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from cupel.errors import SettingError
from cupel.operators.graph import connected_components
from cupel.operators.skew import broadcast_or_skew_join, skew_aware_join
from cupel.plans.customers import (
    CONTACT_CHANNELS,
    clean_contact_column,
    unpivot_contacts,
)
from cupel.sources.files import read_input
from cupel.sources.scratch import materialize

# A value shared by more customers is a placeholder or business number and identifies no one.
MAX_CUSTOMERS_PER_VALUE = 20

_CONTACT_COLUMNS = ("customer_id", *CONTACT_CHANNELS)
_CONTACT_KEY = ("kind", "value")


def shared_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List emails and phones shared by multiple IDs (duplicates, households or placeholders)."""
    return find_shared_contacts(
        read_input(spark, data_dir, "raw_customer", _CONTACT_COLUMNS)
    )


def find_shared_contacts(raw: DataFrame) -> DataFrame:
    """Return one row per cleaned contact value ever used by at least two distinct customers."""
    return (
        _get_customer_contacts(raw)
        .groupBy(*_CONTACT_KEY)
        .agg(
            count_distinct("customer_id").alias("customers"),
            F.min("customer_id").alias("smallest_id"),
            F.max("customer_id").alias("largest_id"),
            count("*").alias("row_count"),
        )
        .filter(col("customers") > 1)
    )


def recover_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing IDs for raw rows whose email or phone matches exactly one customer."""
    return recover_keys(
        read_input(spark, data_dir, "raw_customer", [*_CONTACT_COLUMNS, "created_at"])
    )


def recover_keys(raw: DataFrame) -> DataFrame:
    """Match rows with a null key to a customer by email, falling back to phone.

    `matched_by` is `email`, `phone`, `ambiguous` or `none`. Null keys are rare, so customers are
    only looked up for the contact values that appear in those rows.
    """
    null_key_rows = raw.filter(col("customer_id").isNull())
    cleaned = materialize(
        null_key_rows.select(
            *(clean_contact_column(n).alias(n) for n in CONTACT_CHANNELS), "created_at"
        )
    )
    lookup_keys = unpivot_contacts(cleaned, "kind", []).distinct()
    min_id = F.min("customer_id")
    max_id = F.max("customer_id")
    contact_lookup = materialize(
        broadcast_or_skew_join(
            _get_customer_contacts(raw), lookup_keys, _CONTACT_KEY, "left_semi"
        )
        .groupBy(*_CONTACT_KEY)
        .agg(when(min_id == max_id, min_id).alias("owner"))
    )
    matched = cleaned
    for name in CONTACT_CHANNELS:
        channel_lookup = contact_lookup.filter(col("kind") == name).toDF(
            f"{name}_held", name, f"{name}_owner"
        )
        matched = broadcast_or_skew_join(matched, channel_lookup, [name])
    id_by_email = col("email_owner")
    id_by_phone = col("phone_owner")
    matched_by = (
        when(id_by_email.isNotNull(), "email")
        .when(id_by_phone.isNotNull(), "phone")
        .when(coalesce("email_held", "phone_held").isNotNull(), "ambiguous")
        .otherwise("none")
    )
    recovered_id = coalesce(id_by_email, id_by_phone)
    return matched.select(
        *cleaned.columns,
        recovered_id.alias("recovered_id"),
        matched_by.alias("matched_by"),
    )


def identity_clusters(
    spark: SparkSession, data_dir: str, *, max_holders: int = MAX_CUSTOMERS_PER_VALUE
) -> DataFrame:
    """Cluster customer IDs linked directly or transitively by a shared email or phone."""
    return cluster_customers(
        read_input(spark, data_dir, "raw_customer", _CONTACT_COLUMNS), max_holders
    )


def cluster_customers(
    raw: DataFrame, max_holders: int = MAX_CUSTOMERS_PER_VALUE
) -> DataFrame:
    """Return one row per customer with its cluster ID (the smallest member ID) and cluster size."""
    if max_holders < 2:
        raise SettingError("a value needs at least two holders to link anybody")
    match_keys = materialize(
        find_shared_contacts(raw)
        .filter(col("customers") <= max_holders)
        .select(*_CONTACT_KEY, "smallest_id")
    )
    # Link each customer to the smallest ID sharing the value, to avoid generating all pairs.
    edges = broadcast_or_skew_join(
        _get_customer_contacts(raw), match_keys, _CONTACT_KEY, "inner"
    )
    components = connected_components(edges.select("customer_id", "smallest_id"))
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    members = skew_aware_join(components, clusters, ["component"]).withColumnRenamed(
        "node", "customer_id"
    )
    customers = raw.select("customer_id").dropna().distinct()
    return customers.join(members, "customer_id", "left").select(
        "customer_id",
        coalesce("cluster_id", "customer_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _get_customer_contacts(raw: DataFrame) -> DataFrame:
    return unpivot_contacts(
        raw.filter(col("customer_id").isNotNull()), "kind", ["customer_id"]
    )
