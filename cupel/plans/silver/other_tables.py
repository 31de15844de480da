"""Apply the cleansing pipeline to non-customer tables, each with its own `CleansingSpec`."""

from pyspark.sql import DataFrame, SparkSession

from cupel.functions.text import UNKNOWN
from cupel.operators.cleansing import cleanse
from cupel.operators.spec import CleansingSpec, ColumnMerge
from cupel.sources.files import read_input

LATEST_ORDER_SPEC = CleansingSpec(
    columns=[
        "o_custkey",
        "o_orderkey",
        "o_totalprice",
        "o_orderdate",
        "o_orderstatus",
        "o_orderpriority",
    ],
    rules={"o_orderstatus": ["trim"], "o_orderpriority": ["trim", "lower"]},
    required=["o_custkey", "o_orderdate", "o_totalprice"],
    defaults={"o_orderstatus": UNKNOWN, "o_orderpriority": UNKNOWN},
    keys=["o_custkey"],
    newest_by="o_orderdate",
    tie_break=["o_orderkey desc"],
    merges=[ColumnMerge("order_state", ["o_orderstatus", "o_orderpriority"])],
)

LATEST_EVENT_SPEC = CleansingSpec(
    columns=["user_id", "event_type", "event_id", "ts", "value", "props"],
    required=["user_id", "event_type", "ts"],
    keys=["user_id", "event_type"],
    newest_by="ts",
    tie_break=["event_id desc", "value", "props"],
)


def cleanse_orders_by_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each customer's latest complete order, standardizing and merging status and priority."""
    return cleanse(read_input(spark, data_dir, "orders"), LATEST_ORDER_SPEC)


def keep_latest_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the full row of the latest event for each user and event type."""
    return cleanse(read_input(spark, data_dir, "events"), LATEST_EVENT_SPEC)
