"""Registry of the named queries and their reference SQL implementations."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import resources

from pyspark.sql import DataFrame

from ratingloom.queries import (
    audits,
    catalog,
    collaborative,
    history,
    ingestion,
    streams,
    submissions,
    text,
)

QUERY_MODULES = (
    catalog,
    history,
    text,
    collaborative,
    submissions,
    audits,
    ingestion,
    streams,
)

_USES_PATTERN = re.compile(r"\A-- uses: (.+)\n")


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


@cache
def _sql_files() -> dict[str, str]:
    files = (resources.files(__package__) / "sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def has_sql(name: str) -> bool:
    return name in _sql_files()


def plain_sql(name: str) -> str:
    """Build a self-contained DuckDB reference query that computes ``name`` from the input tables.

    The SQL is independent of the Spark code and serves as its test oracle. A file's first line may
    declare dependencies on other files, which are prepended as common table expressions.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _sql_files()[cte_name]
        for dependency in (
            match[1].split(", ") if (match := _USES_PATTERN.match(sql)) else []
        ):
            add_cte(dependency)
        ctes.setdefault(cte_name, _USES_PATTERN.sub("", sql))

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
