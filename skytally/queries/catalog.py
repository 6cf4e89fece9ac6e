"""Look up queries and their reference SQL by name."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERIES_DIR = Path(__file__).parent
_MACRO = re.compile(r"CREATE MACRO (\w+)\((\w+)\) AS\s+(.*?);", re.DOTALL)
_VIEW = re.compile(r"CREATE VIEW (\w+) AS\s+(.*?);\n", re.DOTALL)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query packages, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules([str(_QUERIES_DIR)], f"{__package__}."):
        if module_info.ispkg:
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            for name, function in functions:
                if function.__module__ == module_info.name and not name.startswith("_"):
                    queries[name] = function
    return queries


def load_reference_sql() -> dict[str, str]:
    """Return one DuckDB statement over the raw tables for each query that has a ``.sql`` file.

    Macros and views referenced from ``terms.sql`` are inlined into each statement.
    """
    shared_sql = (_QUERIES_DIR / "terms.sql").read_text()
    sql_by_query = {}
    for path in sorted(_QUERIES_DIR.glob("*/*.sql")):
        statement = f"SELECT * FROM (\n{path.read_text()})"
        ctes = []
        for name, body in reversed(_VIEW.findall(shared_sql)):
            if re.search(rf"\b{name}\b", " ".join([statement, *ctes])):
                ctes.insert(0, f"{name} AS ({body})")
        if ctes:
            statement = "WITH " + ",\n".join(ctes) + "\n" + statement
        for name, parameter, body in reversed(_MACRO.findall(shared_sql)):
            template = re.sub(rf"\b{parameter}\b", r"\\1", body.replace("\\", r"\\"))
            statement = re.sub(rf"\b{name}\(([^()]*)\)", f"({template})", statement)
        sql_by_query[path.stem] = statement
    return sql_by_query
