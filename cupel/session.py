"""Spark session setup and parallelism helpers."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# A sort of this many narrow rows fits in the CPU caches.
ROWS_PER_TASK = 1_000_000
MAX_TASK_WAVES = 32

CATALOG_FOLDER = "_catalog"
_CATALOG_SETTING = "spark.sql.catalogImplementation"


def start_session(
    name: str,
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    warehouse: str | None = None,
) -> SparkSession:
    """Start a session in UTC. Resource sizing is left to `spark-submit` and the cluster defaults.

    If `warehouse` is on a mounted file system, tables are registered in its persistent catalog (see
    `get_persistent_catalog_settings`), unless the settings or the cluster already specify a catalog.
    """
    conf = {
        "spark.app.name": name,
        "spark.sql.session.timeZone": "UTC",
        **(settings or {}),
    }
    if master:
        conf["spark.master"] = master
    context = SparkContext.getOrCreate(SparkConf().setAll(list(conf.items())))
    warehouse_dir = warehouse and _resolve_local_path(context, warehouse)
    if warehouse_dir and not context.getConf().contains(_CATALOG_SETTING):
        _prepare_metastore(context, warehouse_dir / CATALOG_FOLDER)
        # Once the context is running, Spark passes session settings to Hadoop verbatim, so strip the prefix.
        conf |= {
            k.removeprefix("spark.hadoop."): v
            for k, v in get_persistent_catalog_settings(warehouse_dir).items()
        }
    return SparkSession.builder.config(map=conf).getOrCreate()


def get_persistent_catalog_settings(warehouse: str | Path) -> dict[str, str]:
    """Return the settings that let any Spark application query a warehouse's tables by name.

    They select Spark's embedded Hive metastore, stored inside the warehouse. There is no metastore
    server, so only one process can have it open at a time.
    """
    catalog_dir = Path(warehouse).absolute() / CATALOG_FOLDER
    return {
        _CATALOG_SETTING: "hive",
        "spark.sql.warehouse.dir": f"file:{catalog_dir}/namespaces",
        "spark.hadoop.javax.jdo.option.ConnectionURL": f"jdbc:derby:{catalog_dir}/metastore;create=true",
        "spark.hadoop.hive.metastore.disallow.incompatible.col.type.changes": "false",
    }


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to fully utilize the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate the task count for a fan-out step, which Spark would size from its small input."""
    desired_tasks = max(spark.sparkContext.defaultParallelism, rows // ROWS_PER_TASK)
    return min(desired_tasks, MAX_TASK_WAVES * get_parallelism(spark))


@contextmanager
def shuffles_sized_for(spark: SparkSession, rows: int) -> Iterator[int]:
    """Set shuffle partitions to `estimate_task_count` for actions in this block, and yield the count.

    Unlike `repartition`, this preserves map-side partial aggregation before the shuffle.
    """
    num_partitions = estimate_task_count(spark, rows)
    overrides = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    original_settings = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield num_partitions
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _resolve_local_path(context: SparkContext, address: str) -> Path | None:
    path = getattr(context._jvm, "org.apache.hadoop.fs.Path")(address)
    uri = (
        path.getFileSystem(context._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toUri()
    )
    return Path(uri.getPath()) if uri.getScheme() == "file" else None


def _prepare_metastore(context: SparkContext, folder: Path) -> None:
    """Create the Derby database under a temporary name first, as a partial one cannot be opened."""
    folder.mkdir(parents=True, exist_ok=True)
    java_system = getattr(context._jvm, "java.lang.System")
    java_system.setProperty("derby.stream.error.file", str(folder / "derby.log"))
    if (folder / "metastore").exists():
        return
    temp_dir = folder / f"draft-{uuid.uuid4().hex}"
    driver_manager = getattr(context._jvm, "java.sql.DriverManager")
    driver_manager.getConnection(f"jdbc:derby:{temp_dir};create=true").close()
    # Derby signals a successful shutdown by raising an exception.
    with suppress(Py4JJavaError):
        driver_manager.getConnection(f"jdbc:derby:{temp_dir};shutdown=true")
    if not (folder / "metastore").exists():
        temp_dir.rename(folder / "metastore")
