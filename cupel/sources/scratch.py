"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from cupel.errors import SettingError
from cupel.sources.storage import Storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maps each DataFrame returned by `materialize` to its scratch folder.
_SCRATCH_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder configured in `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise SettingError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="cupel-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a subfolder of the shared folder that is deleted when the application exits."""
    storage = Storage(spark, get_shared_folder(spark))
    name = f"cupel-{uuid.uuid4().hex}"
    storage.make_folder(name)
    storage.discard_at_exit(name)
    return storage.uri(name)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once, write it to a scratch folder and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike an RDD checkpoint, it
    also allows column pruning and gives the planner accurate size statistics for joins.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark)
    with shuffles_freed(spark):
        df.write.parquet(f"{folder}/rows", compression="zstd")
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder}/rows")
    _SCRATCH_FOLDERS[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing `materialize` results, which must not be read afterwards.

    Other DataFrames are ignored.
    """
    for df in dfs:
        if folder := _SCRATCH_FOLDERS.pop(df, None):
            Storage(df.sparkSession, folder).discard("rows")


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files after each action instead of at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
