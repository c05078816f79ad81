"""Predefined jobs. Each takes a SparkSession and a directory of tables, and returns a DataFrame.

The directory can be anything that `mailframe.sources.archive.Archive` opens. Jobs that write take an
`output_dir`; if it is omitted, they write to scratch space that lasts for the lifetime of the application.

`sql/` contains DuckDB reference queries for most of these jobs, and the tests compare job output against them.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every job in this package, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    )
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
