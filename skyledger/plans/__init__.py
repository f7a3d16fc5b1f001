"""Ready-to-run jobs: each takes a SparkSession and the input table directory and returns a DataFrame.

Jobs that write also take a ``work_dir`` for their outputs and checkpoints. Rerunning a job with
the same ``work_dir`` resumes it; if omitted, the job starts from scratch under ``spark.checkpoint.dir``.

Where a job can be expressed in plain SQL, a constant next to it holds a DuckDB reference query.
These queries favour readability over performance, and the tests compare job output against them.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions in this package, keyed by name."""
    modules = (
        import_module(module_info.name)
        for module_info in iter_modules(__path__, f"{__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
