"""Discovery of the library's named queries and their reference SQL.

A named query is a public function whose parameters are exactly ``(spark, data_dir)``. If it can be expressed
in SQL, ``sql/<name>.sql`` in its package holds an equivalent DuckDB query over the raw tables. A ``${other}``
placeholder expands to the contents of ``other.sql``. The tests validate each query against its reference SQL.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import resources
from string import Template

from pyspark.sql import DataFrame, SparkSession

NamedQuery = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (
    "lapledger.plans",
    "lapledger.jobs",
    "lapledger.streaming",
    "lapledger.models",
)
_SQL_PACKAGES = ("lapledger.sources", *_QUERY_PACKAGES)


@cache
def named_queries() -> dict[str, NamedQuery]:
    """Return all named queries, keyed by name."""
    queries = {}
    for package in map(importlib.import_module, _QUERY_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if not name.startswith("_") and list(
                    inspect.signature(function).parameters
                ) == ["spark", "data_dir"]:
                    queries[name] = function
    return dict(sorted(queries.items()))


def query_sql() -> dict[str, str]:
    """Return the rendered SQL for every named query that has a template, keyed by name."""
    return {
        name: render_sql(name)
        for name in named_queries()
        if name in _load_sql_templates()
    }


def render_sql(name: str) -> str:
    """Render a SQL template, recursively expanding references to other templates."""
    template = _load_sql_templates()[name]
    return template.safe_substitute(
        {
            placeholder: render_sql(placeholder).strip()
            for placeholder in template.get_identifiers()
        }
    )


@cache
def _load_sql_templates() -> dict[str, Template]:
    files = (
        file
        for package in _SQL_PACKAGES
        for file in (resources.files(package) / "sql").iterdir()
    )
    return {
        file.name.removesuffix(".sql"): Template(file.read_text(encoding="utf-8"))
        for file in files
    }
