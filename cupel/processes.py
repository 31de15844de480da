"""Run a cupel command in a subprocess as a separate Spark application."""

import os
import re
import shlex
import subprocess
import sys
import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from cupel.errors import CommandError

# Storage access and parallelism settings that child applications inherit.
_INHERITED_SETTING_PREFIXES = (
    "spark.checkpoint.dir",
    "spark.driver.extraClassPath",
    "spark.executor.",
    "spark.hadoop.fs.",
    "spark.jars",
    "spark.sql.shuffle.partitions",
)
_ERROR_TAIL_LINES = 20

# Requests as many executors as the cluster and `spark.cores.max` allow, the default at startup.
_UNLIMITED_EXECUTORS = 2**31 - 1

_LOCAL_CLUSTER_PATTERN = re.compile(
    r"local-cluster\[\s*(\d+)\s*,\s*(\d+)\s*,\s*(\d+)\s*]"
)

# The optimizing JIT compiler is not worth its overhead in a JVM that only plans one short job.
_FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:+UseSerialGC"


def build_command_settings(master: str, settings: Mapping[str, str]) -> dict[str, str]:
    """Build a child command's Spark settings from the parent application's master and settings.

    With a `local-cluster` master, each command starts its own cluster on this machine. All cores
    are assigned to a single executor, so only one executor JVM has to start and warm up.
    """
    child_settings = {
        name: value
        for name, value in settings.items()
        if name.startswith(_INHERITED_SETTING_PREFIXES)
    }
    if cluster_match := _LOCAL_CLUSTER_PATTERN.fullmatch(master):
        executors, cores, memory_mb = map(int, cluster_match.groups())
        master = f"local-cluster[1,{executors * cores},{memory_mb}]"
        child_settings["spark.executor.cores"] = str(executors * cores)
        child_settings["spark.driver.defaultJavaOptions"] = _FAST_STARTUP_JVM_OPTIONS
    return child_settings | {"spark.master": master, "spark.ui.enabled": "false"}


@contextmanager
def room_for_commands(spark: SparkSession) -> Iterator[None]:
    """Free up cores for commands run inside this block while this application waits for them.

    A standalone cluster gives an application all cores by default and never preempts them. The
    executors are therefore released for the duration, and their cached data is recomputed later.
    """
    context = spark.sparkContext
    settings = dict(context.getConf().getAll())
    uses_dynamic_allocation = (
        settings.get("spark.dynamicAllocation.enabled", "").lower() == "true"
    )
    if context.master.startswith("spark://") and not uses_dynamic_allocation:
        with _release_executors(context):
            yield
    else:
        yield


def run_command(spark: SparkSession, arguments: Sequence[str]) -> None:
    """Run `python -m cupel` against the session's master and raise `CommandError` if it fails.

    The cluster must have free capacity for the new application; use `room_for_commands` for that.
    """
    context = spark.sparkContext
    settings = build_command_settings(context.master, dict(context.getConf().getAll()))
    # Under spark-submit, the gateway variables would attach the child process to the parent's JVM.
    env = {k: v for k, v in os.environ.items() if not k.startswith("PYSPARK_GATEWAY_")}
    python_path = [str(Path(__file__).parents[1]), env.get("PYTHONPATH")]
    env["PYTHONPATH"] = os.pathsep.join(filter(None, python_path))
    # Pass settings in a file: they may contain secrets, which the command line would expose.
    with tempfile.NamedTemporaryFile(
        "w", encoding="utf-8", suffix=".conf"
    ) as conf_file:
        for name, value in settings.items():
            print(
                name,
                value.replace("\\", "\\\\").replace("\n", "\\n"),
                file=conf_file,
                flush=True,
            )
        submit_args = [
            "--properties-file",
            conf_file.name,
            "--load-spark-defaults",
            "pyspark-shell",
        ]
        master_args = ["--master", settings["spark.master"]]
        result = subprocess.run(
            [sys.executable, "-m", "cupel", *map(str, arguments), *master_args],
            env={**env, "PYSPARK_SUBMIT_ARGS": shlex.join(submit_args)},
            stdin=subprocess.DEVNULL,
            # The JVM inherits these pipes, so reading them to EOF also waits for it to exit.
            capture_output=True,
            errors="replace",
            check=False,
        )
    if result.returncode:
        stderr_tail = "\n".join(result.stderr.splitlines()[-_ERROR_TAIL_LINES:])
        raise CommandError(
            f"{arguments[0]} exited with status {result.returncode}\n{stderr_tail}"
        )


@contextmanager
def _release_executors(context: SparkContext) -> Iterator[None]:
    jvm_context = context._jsc.sc()
    no_locality_preferences = context._jvm.PythonUtils.toScalaMap({})
    try:
        jvm_context.requestTotalExecutors(0, 0, no_locality_preferences)
        jvm_context.killExecutors(jvm_context.getExecutorIds())
        yield
    finally:
        jvm_context.requestTotalExecutors(
            _UNLIMITED_EXECUTORS, 0, no_locality_preferences
        )
