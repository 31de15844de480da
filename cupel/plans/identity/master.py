"""Customer master data: one record per person in silver, with a stable master ID."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    levenshtein,
    lit,
    lower,
    max_by,
    min_by,
    posexplode,
    size,
    struct,
)

from cupel.functions.text import UNKNOWN
from cupel.operators.cleansing import cleanse
from cupel.operators.frames import stack_variants
from cupel.operators.graph import connected_components
from cupel.operators.skew import skew_aware_join
from cupel.operators.slices import Slices, running_sum
from cupel.plans.customers import SILVER_COLUMNS, WIDE_KEY_SILVER
from cupel.schemas import require_columns
from cupel.sources.files import read_input
from cupel.sources.scratch import materialize, release_materialized
from cupel.sources.table_set import TableSet
from cupel.sources.warehouse import Warehouse

MASTER_LAYER = "master.customers"
MASTER_TABLE = "master.customer"
LOOKUP_TABLE = "master.customer_lookup"

LINKING_COLUMNS = ("email", "phone", "address")
# A value shared by more customers is a placeholder or business contact and identifies no one.
MAX_CUSTOMERS_PER_VALUE = 20
MAX_NAME_EDITS = 2


def customer_master_job(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Cleanse the raw customers and merge them into master records, preserving existing IDs.

    Missing master tables are first initialized from `prior_silver`. Returns the lookup table.
    """
    store = Warehouse(spark, warehouse)
    if not TableSet(store, MASTER_LAYER).exists():
        refresh_masters(store, read_input(spark, data_dir, "prior_silver"))
    silver = cleanse(read_input(spark, data_dir, "raw_customer"), WIDE_KEY_SILVER)
    return refresh_masters(store, silver)


def refresh_masters(store: Warehouse, silver: DataFrame) -> DataFrame:
    """Atomically rebuild the master and lookup tables from a table with one row per customer.

    Customers connected transitively by `find_duplicate_links` form a cluster. Its master record
    takes the values of the survivor: the latest member, with ties broken by smallest ID. See
    `assign_master_ids` for how IDs are preserved. An interrupted run leaves both tables unchanged,
    and a rerun does not change any IDs.

    Returns the lookup table: each `customer_id` with its `master_id`, its `previous_master_id` from
    the prior run, and its cluster's size (`members`) and `survivor_id`.
    """
    require_columns(silver, SILVER_COLUMNS)
    key = col("customer_id")
    layer = TableSet(store, MASTER_LAYER)
    with layer.replacing() as write:
        customers = materialize(silver.select(key.cast("bigint"), *SILVER_COLUMNS[1:]))
        previous_lookup = customers.select(key, key.alias("master_id")).limit(0)
        if layer.exists():
            previous_lookup = layer.read()[LOOKUP_TABLE].select(key, "master_id")
        components = connected_components(find_duplicate_links(customers))
        members = materialize(
            customers.select(key, "created_at")
            .join(components.toDF("customer_id", "component"), "customer_id", "left")
            .join(
                previous_lookup.toDF("customer_id", "previous_master_id"),
                "customer_id",
                "left",
            )
            .withColumn("component", coalesce("component", key))
        )
        clusters = assign_master_ids(members)
        survivors = customers.withColumnRenamed("customer_id", "survivor_id")
        master_records = clusters.join(survivors, "survivor_id")
        write(
            MASTER_TABLE,
            master_records.select("master_id", "members", *survivors.columns),
        )
        assignments = skew_aware_join(members, clusters, ["component"])
        columns = (key, "master_id", "previous_master_id", "members", "survivor_id")
        lookup = write(LOOKUP_TABLE, assignments.select(*columns))
    release_materialized(customers, components, members, clusters)
    return lookup


def find_duplicate_links(
    silver: DataFrame,
    max_holders: int = MAX_CUSTOMERS_PER_VALUE,
    max_edits: int = MAX_NAME_EDITS,
) -> DataFrame:
    """Return ID pairs that share an email, phone or address and have names within `max_edits`.

    Matching is case-insensitive. Empty or unknown values, values shared by more than `max_holders`
    customers, and names with an unknown part are excluded.
    """
    unknown, value = UNKNOWN.lower(), col("value")
    person = struct("customer_id", lower("full_name").alias("name"))
    variants = {
        name: {"value": lower(name), "person": person} for name in LINKING_COLUMNS
    }
    contacts = stack_variants(silver, "kind", variants).filter(~value.isin("", unknown))
    # max_holders + 1 rows are enough to exclude a value; Spark drops the rest before the shuffle.
    row_number = F.row_number().over(
        Window.partitionBy("kind", value).orderBy("person.customer_id")
    )
    blocks = (
        contacts.withColumn("place", row_number)
        .filter(col("place") <= max_holders + 1)
        .groupBy("kind", value)
        .agg(collect_list("person").alias("people"))
        .filter(size("people").between(2, max_holders))
        .select(
            F.filter("people", lambda p: ~p["name"].contains(unknown)).alias("people")
        )
    )
    remaining_people = F.slice("people", col("place") + 2, max_holders)
    exploded = blocks.select("people", posexplode("people").alias("place", "one"))
    return (
        exploded.select("one", explode(remaining_people).alias("other"))
        .filter(levenshtein("one.name", "other.name", max_edits) >= 0)
        .select(
            col("one.customer_id").alias("one"), col("other.customer_id").alias("other")
        )
    )


def assign_master_ids(members: DataFrame) -> DataFrame:
    """Return the materialized `master_id`, `members` and `survivor_id` for each `component`.

    Each previous master ID is a candidate for the cluster that now contains its smallest remaining
    customer ID. A cluster takes its smallest candidate, falling back to its smallest customer ID.
    After several runs, the fallback can collide with an ID inherited by another cluster; in that
    case the cluster gets a new ID below all IDs in use.
    """
    key = col("customer_id")
    master_id = col("master_id")
    successors = members.filter(col("previous_master_id").isNotNull()).groupBy(
        "previous_master_id"
    )
    successors = successors.agg(min_by("component", key).alias("component"))
    candidate_ids = successors.groupBy("component").agg(
        F.min("previous_master_id").alias("offer")
    )
    clusters = materialize(
        members.groupBy("component")
        .agg(
            F.min(key).alias("least_id"),
            count("*").alias("members"),
            max_by(key, struct("created_at", bitwise_not(key))).alias("survivor_id"),
        )
        .join(candidate_ids, "component", "left")
        .withColumn("master_id", coalesce("offer", "least_id"))
    )
    inherited_ids = clusters.select(col("offer").alias("least_id")).dropna()
    collisions = clusters.filter(col("offer").isNull()).join(
        inherited_ids, "least_id", "left_semi"
    )
    if collisions.isEmpty():
        return clusters
    min_id = min(0, members.agg(F.min(least(key, "previous_master_id"))).first()[0])
    collisions = collisions.select("least_id")
    ranks = Slices.fit(collisions, [], ["least_id"]).measure(
        collisions, place=running_sum(lit(1))
    )
    ranked = clusters.join(ranks.select("least_id", "place"), "least_id", "left")
    reassigned = ranked.withColumn(
        "master_id", coalesce(min_id - col("place"), master_id)
    )
    result = materialize(reassigned)
    release_materialized(clusters)
    return result
