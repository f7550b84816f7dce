"""Discover warehouse jobs: public functions that take `(spark, data_dir)` and return a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "goals",
    "gold",
    "ingest",
    "models",
    "plans",
    "quality",
    "reports",
    "scorecard",
    "silver",
    "streaming",
)


def _is_job(name: str, function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        parameter.name
        for parameter in signature.parameters.values()
        if parameter.default is parameter.empty
    ]
    return (
        not name.startswith("_")
        and required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


@cache
def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    jobs = {}
    for package in (
        importlib.import_module(f"tidebook.{name}") for name in JOB_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if function.__module__ == module_info.name and _is_job(name, function):
                    jobs[name] = function
    return jobs
