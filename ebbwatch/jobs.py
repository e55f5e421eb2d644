"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from ebbwatch import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Find the public batch and streaming functions that require exactly ``(spark, data_dir)``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module_info.name and _is_job(function):
                    jobs[name] = function
    return jobs


def get_reference_sql(job: Job) -> str | None:
    """Return the job's DuckDB reference query, or None if it has none.

    The query computes the job's default result from views of the input tables.
    """
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    path = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.is_file() else None


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")
