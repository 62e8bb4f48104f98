"""Reference queries in DuckDB SQL, written independently of the Spark code to verify its results.

Each file in ``sql/`` contains one SELECT and may reference another file by name as a table.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files


@cache
def _load_statements() -> dict[str, str]:
    sql_dir = files(__package__) / "sql"
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in sql_dir.iterdir()
    }


def _find_dependencies(statement: str) -> list[str]:
    tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement)
    return [name for name in tables if name in _load_statements()]


def prepend_ctes(statement: str) -> str:
    """Prepend the statement's transitive dependencies as common table expressions."""
    dependencies = {}
    pending = _find_dependencies(statement)
    while pending:
        name = pending.pop()
        dependencies[name] = _find_dependencies(_load_statements()[name])
        pending += [dep for dep in dependencies[name] if dep not in dependencies]
    sorted_names = TopologicalSorter(dependencies).static_order()
    ctes = [f"{name} AS (\n{_load_statements()[name]})" for name in sorted_names]
    return "WITH " + ",\n".join([*ctes, f"result AS (\n{statement})"]) + "\nFROM result"


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL; samples, estimates and trained models do not."""
    return name in _load_statements()


def sql(name: str) -> str:
    """Return the named SQL statement, including the CTEs it depends on."""
    return prepend_ctes(_load_statements()[name])
