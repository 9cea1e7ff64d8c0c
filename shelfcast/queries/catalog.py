"""Look up queries and their SQL statements by name."""

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources
from string import Template

from pyspark.sql import DataFrame, SparkSession

from shelfcast import queries

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public query functions of all topic packages, keyed by name."""
    return {
        name: function
        for package in _list_topic_packages()
        for name, function in vars(import_module(package)).items()
        if inspect.isfunction(function)
        and function.__module__ == package
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether a SQL template with this name exists."""
    return name in _load_sql_templates()


def render_sql(name: str) -> str:
    """Render a self-contained DuckDB statement over the standard tables, inlining each ``$query`` as a subquery."""
    template = _load_sql_templates()[name]
    return template.substitute(
        {ref: f"(\n{render_sql(ref)})" for ref in template.get_identifiers()}
    )


def _list_topic_packages() -> list[str]:
    return [
        module.name
        for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
        if module.ispkg
    ]


@cache
def _load_sql_templates() -> dict[str, Template]:
    return {
        file.name.removesuffix(".sql"): Template(file.read_text(encoding="utf-8"))
        for package in _list_topic_packages()
        for file in resources.files(package).iterdir()
        if file.name.endswith(".sql")
    }
