"""Registry of all jobs that run on a data directory, keyed by function name."""

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

from cupel import plans, streaming

Job = Callable[..., DataFrame]


def _discover_jobs() -> Iterator[Job]:
    """Yield public functions that take exactly `spark` and `data_dir`, plus keyword-only options."""
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                parameters = inspect.signature(function).parameters.values()
                positional = [
                    p.name for p in parameters if p.kind is not p.KEYWORD_ONLY
                ]
                if positional == ["spark", "data_dir"] and not name.startswith("_"):
                    yield function


JOBS: dict[str, Job] = {job.__name__: job for job in _discover_jobs()}


def get_reference_sql(job: Callable) -> str | None:
    """Return the DuckDB reference query stored next to the job's module, or None if it has none.

    Only jobs whose result can be expressed in SQL have one.
    """
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.is_file() else None
