"""Job discovery.

A job is any public function in ``plans`` or ``streaming`` that takes ``(spark, data_dir)`` plus
any keyword-only settings. Matching functions are automatically exposed in the CLI.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from daybook import plans, streaming

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.getfullargspec(func).args == ["spark", "data_dir"]
    }


def equivalent_sql(job: Job) -> str | None:
    """Load the DuckDB query equivalent to the job with default settings, if one exists."""
    if not (package := job.__module__.rpartition(".")[0]):
        return None
    sql_file = resources.files(package) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
