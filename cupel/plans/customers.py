"""Raw-to-silver cleansing rules for customer records, shared by all jobs."""

import dataclasses
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cupel.functions.text import UNKNOWN, null_if_empty
from cupel.operators.cleansing import all_not_null
from cupel.operators.frames import stack_variants
from cupel.operators.spec import RULES, CleansingSpec, ColumnMerge
from cupel.schemas import BUSINESS_COLUMNS, CONTACT_COLUMNS

RAW_TABLE = "raw.customer"
SILVER_TABLE = "silver.silver_customer"

REQUIRED_COLUMNS = ("customer_id", "created_at", "phone")
TIE_BREAK = ("email", "phone", "address", "city", "country", "first_name", "last_name")
SILVER_VALUE_COLUMNS = ("email", "phone", "address", "city", "country", "full_name")
SILVER_COLUMNS = (
    "customer_id",
    "email",
    "phone",
    "address",
    "city",
    "country",
    "created_at",
    "full_name",
)

# Contact channels, which also serve as match keys for detecting duplicate customers.
CONTACT_CHANNELS = ("email", "phone")

SILVER_CUSTOMER = CleansingSpec(
    columns=BUSINESS_COLUMNS,
    types={"customer_id": "int", "created_at": "timestamp_ntz"},
    rules={
        name: [name if name in CONTACT_CHANNELS else "trim"] for name in CONTACT_COLUMNS
    },
    required=REQUIRED_COLUMNS,
    defaults={
        name: UNKNOWN for name in CONTACT_COLUMNS if name not in REQUIRED_COLUMNS
    },
    keys=["customer_id"],
    newest_by="created_at",
    tie_break=TIE_BREAK,
    merges=[ColumnMerge("full_name", ["first_name", "last_name"])],
)

# The same spec for tables with a 64-bit key.
WIDE_KEY_SILVER = dataclasses.replace(
    SILVER_CUSTOMER, types={**SILVER_CUSTOMER.types, "customer_id": "bigint"}
)


def clean_contact_column(name: str) -> Column:
    """Apply a contact column's text rules, preserving nulls."""
    rules = (RULES[rule] for rule in SILVER_CUSTOMER.rules[name])
    return reduce(lambda acc, rule: rule.apply(acc), rules, col(name))


def is_eligible() -> Column:
    """Return a predicate that is true when all required columns of a raw row are non-null."""
    return all_not_null(REQUIRED_COLUMNS)


def unpivot_contacts(
    df: DataFrame, channel_col: str, id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot non-empty emails and phones into `channel_col`, a cleaned `value` and `id_cols`."""
    id_exprs = {name: col(name) for name in id_cols}
    variants = {
        name: {"value": null_if_empty(clean_contact_column(name)), **id_exprs}
        for name in CONTACT_CHANNELS
    }
    return stack_variants(df, channel_col, variants).filter(col("value").isNotNull())
