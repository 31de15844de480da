"""Build a silver layer from related tables while enforcing referential integrity."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from cupel.operators.frames import union_all
from cupel.operators.relations import (
    KEPT,
    OUTCOME,
    ForeignKey,
    RelatedTable,
    classify_rows,
    sort_tables_topologically,
    tables_from_json,
    tidy,
)
from cupel.sources.files import read_input
from cupel.sources.storage import Storage
from cupel.sources.table_set import TableSet
from cupel.sources.warehouse import Warehouse

SALES_LAYER = "silver.sales"

SALES_TABLES = (
    RelatedTable("customer"),
    RelatedTable(
        "orders",
        required=["o_custkey", "o_orderdate"],
        references=[ForeignKey(["o_custkey"], "customer", ["c_custkey"])],
    ),
    RelatedTable(
        "lineitem",
        required=["l_linenumber", "l_shipdate"],
        references=[ForeignKey(["l_orderkey"], "orders", ["o_orderkey"])],
        keys=["l_orderkey", "l_linenumber"],
        newest_by="l_shipdate",
    ),
)


def cleanse_related_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    description: str | None = None,
    layer: str = SALES_LAYER,
) -> DataFrame:
    """Cleanse related tables into one layer, parents first, and count their rows by outcome.

    `description` is the path to a JSON file of tables, rules and foreign keys; the default tables
    are `customer`, `orders` and `lineitem`. Returns, per stored table and outcome, the row count
    and the distinct count of the table's first column.
    """
    tables = SALES_TABLES
    if description:
        tables = tables_from_json(Storage(spark, description).read_text(""))
    input_dfs = {
        table.name: read_input(spark, data_dir, table.name) for table in tables
    }
    stored_dfs = cleanse_layer(
        TableSet(Warehouse(spark, warehouse), layer), tables, input_dfs
    )

    def count_outcomes(name: str) -> DataFrame:
        key = col(input_dfs[name].columns[0]).alias("key")
        valid_df = stored_dfs[f"silver.{name}"].select(key, lit(KEPT).alias(OUTCOME))
        outcomes_df = valid_df.union(
            stored_dfs[f"quarantine.{name}"].select(key, OUTCOME)
        )
        return outcomes_df.groupBy(lit(name).alias("table_name"), OUTCOME).agg(
            count("*").alias("row_count"), count_distinct("key").alias("distinct_keys")
        )

    return union_all(map(count_outcomes, input_dfs))


def cleanse_layer(
    layer: TableSet, tables: Sequence[RelatedTable], input_dfs: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Atomically replace the layer with `silver.<name>` and `quarantine.<name>` for every table.

    The quarantine tables hold all rejected rows, unchanged and with their outcome. Invalid table
    definitions fail before any data is read. Returns the stored tables by name.
    """
    sorted_tables = sort_tables_topologically(
        tables, {name: df.schema for name, df in input_dfs.items()}
    )
    silver_dfs, is_valid = {}, col(OUTCOME) == KEPT
    with layer.replacing() as write:
        for table in sorted_tables:
            df = input_dfs[table.name]
            classified_df = classify_rows(df, table, silver_dfs)
            cleansed_df = tidy(
                classified_df.filter(is_valid).drop(OUTCOME), table.spec(df.schema)
            )
            silver_dfs[table.name] = write(f"silver.{table.name}", cleansed_df)
            write(f"quarantine.{table.name}", classified_df.filter(~is_valid))
    return layer.read()
