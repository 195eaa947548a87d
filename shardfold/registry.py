"""Job registry: discovers public functions in the `jobs` and `streaming` packages that take `(spark, source)`."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from shardfold import jobs, streaming


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    jobs_by_name = {}
    for package in (jobs, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if not name.startswith("_") and inspect.getfullargspec(
                    function
                ).args == ["spark", "source"]:
                    jobs_by_name[name] = function
    return jobs_by_name
