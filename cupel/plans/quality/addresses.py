"""Parse free-text addresses into structured components."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, regexp_replace, split, when

from cupel.functions.text import null_if_empty, null_if_placeholder, single_spaced
from cupel.operators.frames import repartition_small_input
from cupel.sources.files import read_input

UNIT_WORDS = ("unit", "apartment", "apt", "flat", "suite", "ste", "room")

_NUMBER_PATTERN = r"[0-9]++(?:[-/][0-9]++)?(?:\p{L}(?!\p{L}))?"
_UNIT_PREFIX_PATTERN = rf"(?:(?:{'|'.join(UNIT_WORDS)})(?!\p{{L}})\.?|#) ?"

# Address components in order of appearance. Each is optional, and any string matches because the
# street captures everything up to the first comma and the notes capture everything after it.
_ADDRESS_PART_PATTERNS = {
    "building": r'(?:"([^"]*+)"[ ,]*+)?',
    "number_before": rf"(?:({_NUMBER_PATTERN})[ ,]*+)?",
    "street": r"([^,]*?)",
    "number_after": rf"(?: ({_NUMBER_PATTERN}))?",
    "unit": rf"(?:[ ,]++{_UNIT_PREFIX_PATTERN}([0-9][\p{{L}}0-9-]*+|\p{{L}}[0-9]*+))?",
    "delivery_notes": r"(?: ?,[ ,]*+(.*+))?",
}
_ADDRESS_PATTERN = rf"(?is)\A[ ,]*+{''.join(_ADDRESS_PART_PATTERNS.values())}\z"


def parse_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw address into building, house number, street, unit and delivery notes."""
    raw_df = read_input(
        spark, data_dir, "raw_customer", ["customer_id", "created_at", "address"]
    )
    return split_addresses(raw_df)


def split_addresses(df: DataFrame) -> DataFrame:
    """Add a column for each `address` component (null if absent) and a parse `status`.

    The house number may precede or follow the street, and a leading quoted name is the building.
    Text after a further comma or line break is kept unparsed as notes. `status` is `parsed` if both
    number and street are found, `missing` for a blank or placeholder, and `partial` otherwise.
    """
    normalized = single_spaced(
        regexp_replace("address", r"(?<=\S)\h*+\R\s*+(?=\S)", ", ")
    )
    # Whitespace normalization removes all tabs, so a tab is a safe delimiter for capture groups.
    replacement = "\t".join(
        f"${group}" for group in range(1, len(_ADDRESS_PART_PATTERNS) + 1)
    )
    parts_array = split(
        regexp_replace(null_if_placeholder(col("tidy")), _ADDRESS_PATTERN, replacement),
        "\t",
    )
    parts = {
        name: null_if_empty(col("parts")[index])
        for index, name in enumerate(_ADDRESS_PART_PATTERNS)
    }
    # In "12 Route 66" the second number is part of the street name.
    numbered_street = null_if_empty(
        concat_ws(" ", parts["street"], parts["number_after"])
    )
    street = when(parts["number_before"].isNull(), parts["street"]).otherwise(
        numbered_street
    )
    house_number = coalesce(parts["number_before"], parts["number_after"])
    status = (
        when(col("parts").isNull(), "missing")
        .when(house_number.isNotNull() & street.isNotNull(), "parsed")
        .otherwise("partial")
    )
    return (
        repartition_small_input(df)
        .withColumn("tidy", normalized)
        .withColumn("parts", parts_array)
        .select(
            *df.columns,
            parts["building"].alias("building"),
            house_number.alias("house_number"),
            street.alias("street"),
            parts["unit"].alias("unit"),
            parts["delivery_notes"].alias("delivery_notes"),
            status.alias("status"),
        )
    )
