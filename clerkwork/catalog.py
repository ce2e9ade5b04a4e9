"""The job registry and the reference SQL definitions that jobs are tested against."""

import importlib
import pkgutil
from collections.abc import Callable
from functools import cache
from pathlib import Path
from string import Template
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_PACKAGE = Path(__file__).parent
_JOBS: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a function taking ``(spark, data_dir, ...)`` as a CLI job under its own name."""
    _JOBS[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover and return all batch and streaming jobs, keyed by name."""
    for package in ("clerkwork.plans", "clerkwork.streaming"):
        for module in pkgutil.walk_packages(
            importlib.import_module(package).__path__, f"{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))


@cache
def _sql_files() -> dict[str, Path]:
    return {path.stem: path for path in _PACKAGE.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether the job has a reference SQL definition."""
    return name in _sql_files()


def load_sql_definition(name: str) -> str:
    """Load the DuckDB SQL that defines a job's expected output.

    A definition can include another as a subquery with a ``$definition_name`` placeholder.
    """
    template = Template(_sql_files()[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {ref: f"(\n{load_sql_definition(ref)})" for ref in template.get_identifiers()}
    )
