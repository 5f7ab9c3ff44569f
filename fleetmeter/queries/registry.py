"""Discover queries by name and build the DuckDB statements that cross-check their results."""

import inspect
import pkgutil
import re
from collections.abc import Callable, Mapping
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fleetmeter import queries

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of every query subpackage, keyed by name."""
    module_infos = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    modules = (
        import_module(module_info.name)
        for module_info in module_infos
        if module_info.ispkg
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@cache
def sql_files() -> dict[str, Path]:
    """Return the SQL file paths for all queries and shared views, keyed by name."""
    return {path.stem: path for path in Path(queries.__file__).parent.glob("*/*.sql")}


def duckdb_sql(name: str, extra_files: Mapping[str, Path] | None = None) -> str:
    """Build a self-contained statement for `<name>.sql`, inlining the SQL files it references by name as CTEs."""
    files = sql_files() | dict(extra_files or {})
    ctes = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8").strip()
        for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if table in files and table not in ctes:
                add_cte(table)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
