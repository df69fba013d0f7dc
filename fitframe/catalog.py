"""Job registry, plus equivalent SQL queries for the jobs that can be expressed in plain SQL."""

from __future__ import annotations

import importlib
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGES = ("fitframe.plans", "fitframe.streaming")
_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function with signature ``(spark, data_dir, ...)`` as a job under its own name."""
    _JOBS[function.__name__] = function
    return function


def get_jobs() -> dict[str, Job]:
    """Import the job modules and return all registered jobs, sorted by name."""
    for package in _PACKAGES:
        for module in pkgutil.iter_modules(importlib.import_module(package).__path__):
            importlib.import_module(f"{package}.{module.name}")
    return dict(sorted(_JOBS.items()))


def load_equivalent_sql() -> dict[str, str]:
    """Return DuckDB queries over the input tables, keyed by job. ``{{name}}`` in a file includes ``name.sql``."""
    templates = {
        file.name.removesuffix(".sql"): file.read_text()
        for package in _PACKAGES
        for file in (resources.files(package) / "sql").iterdir()
    }

    def render_template(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)}}", lambda match: render_template(match[1]), templates[name]
        )

    return {name: render_template(name) for name in get_jobs() if name in templates}
