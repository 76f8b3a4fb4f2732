"""Job registry and loader for the reference SQL that defines each job's expected output."""

from __future__ import annotations

import importlib
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_ROOT = Path(__file__).parent
_JOBS: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a function taking ``(spark, input_dir, ...)`` as a CLI job of the same name."""
    _JOBS[function.__name__] = function
    return function


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for name in ("plans", "streaming"):
        package = importlib.import_module(f"{__package__}.{name}")
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))


@cache
def _sql_files() -> dict[str, Path]:
    return {path.stem: path for path in _ROOT.rglob("*.sql")}


def has_sql(name: str) -> bool:
    """Return whether ``<name>.sql`` exists. Model-based and approximate results have no SQL."""
    return name in _sql_files()


def sql_for(name: str) -> str:
    """Load the DuckDB query ``<name>.sql``, expanding each ``{{other}}`` into that subquery."""
    sql = _sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{sql_for(match[1])})", sql)
