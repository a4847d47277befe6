"""Registry of jobs by name, with reference SQL for most of them.

A job is a function that takes a session and a data directory. Its SQL is in its package's `sql/` directory and
is written for DuckDB, for clarity rather than scale, so that tests can validate the job against a second
engine. A `${name}` placeholder expands to the SQL file of that name as a subquery.
"""

import inspect
import re
from collections.abc import Callable, Iterable
from importlib import import_module
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_MODULES = (
    "plans.jobs",
    "quality.jobs",
    "reports.jobs",
    "carriers.jobs",
    "pricing.jobs",
    "network.jobs",
    "changes.jobs",
    "streaming.jobs",
    "models.jobs",
    "plans.steps",
)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in `modules` by name, in definition order."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_jobs() -> dict[str, Job]:
    """Return all freight jobs by name."""
    return discover_jobs(
        *(import_module(f"{__package__}.{name}") for name in JOB_MODULES)
    )


def get_sql_queries(jobs: Iterable[str] | None = None) -> dict[str, str]:
    """Return the fully expanded reference query for each of `jobs` that has one. Defaults to all freight jobs."""
    templates = {
        file.stem: file.read_text("utf-8")
        for file in Path(__file__).parent.glob("*/sql/*.sql")
    }

    def expand_query(name: str) -> str:
        return re.sub(
            r"\$\{(\w+)\}",
            lambda match: f"(\n{expand_query(match[1])})",
            templates[name],
        )

    return {
        name: expand_query(name)
        for name in (all_jobs() if jobs is None else jobs)
        if name in templates
    }
