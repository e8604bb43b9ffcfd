"""Job registry. A job is a public function in a ``jobs`` module that takes ``(spark, source)``."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from shelfline.marts.graph import Source

Job = Callable[[SparkSession, Source], DataFrame]

PACKAGES = (
    "marts",
    "plans",
    "exports",
    "audits",
    "detector",
    "shelves",
    "assortment",
    "fieldwork",
    "answers",
    "models",
    "streaming",
)


def _discover_jobs(package: str) -> dict[str, Job]:
    module = import_module(f"shelfline.{package}.jobs")
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


JOBS = {
    name: job for package in PACKAGES for name, job in _discover_jobs(package).items()
}
