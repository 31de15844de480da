"""Load CSV exports line by line, quarantining malformed lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    trim,
    when,
)

from cupel.functions.conversion import (
    TIME_OF_DAY_PATTERN,
    DATE_PATTERN,
    parse_integer,
    parse_local_timestamp,
)
from cupel.functions.text import matches
from cupel.operators.frames import with_column_evaluated_once, repartition_small_input
from cupel.schemas import RAW_COLUMNS
from cupel.sources.files import read_input
from cupel.sources.landing import append_new_groups
from cupel.sources.warehouse import Warehouse

CSV_HEADER = ",".join(RAW_COLUMNS)

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas. Possessive
# quantifiers prevent backtracking, so a line of any length is matched in one pass.
FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
RECORD_PATTERN = (
    f"(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN})){{{len(RAW_COLUMNS) - 1}}}"
)


def export_files_to_raw(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Append the valid lines of CSV exports to a typed raw table, and quarantine the invalid ones.

    Each table skips the files it already contains, so reruns are idempotent.
    Returns the lines of both tables with their `status`.
    """
    store = Warehouse(spark, warehouse)
    export_lines = read_input(
        spark, data_dir, "export_line", ["line_id", "file_name", "line"]
    )
    parsed = parse_lines(export_lines)
    is_loaded = col("status") == "loaded"
    raw_table = store.table("raw.exported_customer")
    quarantine_table = store.table("quarantine.export_line")
    valid = parsed.filter(is_loaded).select("line_id", "file_name", *RAW_COLUMNS)
    invalid = parsed.filter(~is_loaded).select("line_id", "file_name", "line", "status")
    loaded = raw_table.read(append_new_groups(raw_table, valid, ["file_name"]))
    quarantined = quarantine_table.read(
        append_new_groups(quarantine_table, invalid, ["file_name"])
    )
    return (
        loaded.withColumn("status", lit("loaded"))
        .unionByName(quarantined, allowMissingColumns=True)
        .select("line_id", "file_name", "status", *RAW_COLUMNS)
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line` into `status` and the ten raw columns, dropping blank lines and headers.

    `status` is `loaded`, or the first of `bad_shape`, `bad_key` and `bad_time` that applies, in
    which case the raw columns are null. Spark's CSV reader is not used because it silently repairs
    stray quotes and cannot distinguish an empty quoted field from a missing one.
    """
    line = col("line")
    records = repartition_small_input(
        lines.filter((trim(line) != "") & (line != CSV_HEADER))
    )
    records = with_column_evaluated_once(records, "fields", _fields(line))

    field_values = {
        name: _unquote_field(get("fields", index))
        for index, name in enumerate(RAW_COLUMNS)
    }
    records = records.withColumns(field_values).withColumns(
        {
            "key": parse_integer(trim("customer_id")),
            "time": parse_local_timestamp(
                trim("created_at"), f"{DATE_PATTERN} {TIME_OF_DAY_PATTERN}"
            ),
        }
    )
    status = (
        when(~array_size("fields").eqNullSafe(len(RAW_COLUMNS)), "bad_shape")
        .when(col("customer_id").isNotNull() & col("key").isNull(), "bad_key")
        .when(col("created_at").isNotNull() & col("time").isNull(), "bad_time")
        .otherwise("loaded")
    )
    typed_columns = {"customer_id": "key", "created_at": "time"}
    return with_column_evaluated_once(records, "status", status).select(
        *lines.columns,
        "status",
        *(
            when(col("status") == "loaded", col(typed_columns.get(name, name))).alias(
                name
            )
            for name in RAW_COLUMNS
        ),
    )


def _fields(line: Column) -> Column:
    """Split a line into fields with their quotes intact, or return null if quotes are misplaced.

    Most lines contain no quotes and skip this validation.
    """
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        matches(line, RECORD_PATTERN), quoted_fields
    )


def _unquote_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(field != "", field)
