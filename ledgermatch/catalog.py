"""Catalog of built-in queries: all functions taking ``(spark, data_dir)`` in the job and report packages."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

PACKAGES = ("plans", "quality", "reports", "risk", "models", "streaming")


@dataclass(frozen=True)
class Query:
    """A query and its DuckDB SQL equivalent, if it can be expressed in SQL."""

    name: str
    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]


def load_builtin_queries() -> dict[str, Query]:
    queries = {}
    for package in (
        importlib.import_module(f"ledgermatch.{name}") for name in PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in vars(module).items():
                defined_in_module = (
                    inspect.isfunction(function)
                    and function.__module__ == module.__name__
                )
                if defined_in_module and list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]:
                    queries[name] = Query(
                        name, function, getattr(module, f"{name.upper()}_SQL", None)
                    )
    return queries
