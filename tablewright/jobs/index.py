"""Discover jobs by name and load their companion SQL files."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tablewright import jobs

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all public functions in this package that take ``(spark, folder)``, keyed by name."""
    jobs_by_name = {}
    for module_info in pkgutil.walk_packages(jobs.__path__, f"{jobs.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = list(inspect.signature(function).parameters)
            if parameters == ["spark", "folder"] and not name.startswith("_"):
                jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))


def equivalent_sql(job: Job) -> str | None:
    """Return the job's equivalent SQL query, or ``None`` if it has no SQL file."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
