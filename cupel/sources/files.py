"""Read input tables, each stored as a `<name>.parquet` file or folder in the data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from cupel.schemas import conform_to_schema, require_columns
from cupel.sources.storage import Storage


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the input table `name`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def has_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the input table `name` exists in `data_dir`."""
    return bool(Storage(spark, str(data_dir)).find(f"{name}.parquet"))


def read_input(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read an input table, optionally selecting `columns`. A missing column raises `SchemaError`.

    The schema is inferred, since an explicit one would fill a missing column with nulls.
    """
    df = spark.read.parquet(input_path(data_dir, name))
    if columns is None:
        return df
    require_columns(df, columns, name)
    return df.select(*columns)


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream, including files that are added later.

    Files are processed regardless of modification time, so late-arriving files are not skipped.
    """
    path = input_path(data_dir, name)
    storage = Storage(spark, path)
    if storage.is_file() or storage.find_last("*.parquet"):
        conform_to_schema(spark.read.parquet(path), schema)
    if storage.is_file():
        # The file source accepts a folder or a glob, but not the path of a single file.
        folder, _, file_name = path.rpartition("/")
        path = f"{folder}/{{{file_name}}}"
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(path)


def file_bytes(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return one row with the total size of the data files under `paths`, without opening them."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files.agg(coalesce(F.sum("length"), lit(0)).alias("file_bytes"))
