"""Registry of named queries, discovered from the public functions in each package's `queries` module."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

TOPICS = {
    "plans": "The refresh",
    "sources": "Lookup files",
    "sale_entry": "Sale entry",
    "streaming": "Streams",
    "history": "History",
    "audit": "Audits",
    "reports": "Reports",
    "models": "Models",
}

Query = Callable[[SparkSession, str], DataFrame]


def queries() -> dict[str, Query]:
    """Return all queries keyed by name. Each takes a SparkSession and an extract directory."""
    return {
        name: query
        for package in TOPICS
        for name, query in _discover_queries(package).items()
    }


def render_overview() -> str:
    """Render the query descriptions as Markdown, grouped by topic."""
    lines = ["# Named queries"]
    for package, topic in TOPICS.items():
        lines += ["", f"## {topic}", ""]
        lines += [
            f"- `{name}`: {query.__doc__}"
            for name, query in _discover_queries(package).items()
        ]
    return "\n".join(lines)


def _discover_queries(package: str) -> dict[str, Query]:
    module = importlib.import_module(f"tillhouse.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
