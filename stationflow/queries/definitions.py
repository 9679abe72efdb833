"""Load the reference SQL definitions stored alongside the queries.

A definition declares its dependencies in a line ``-- uses: first, second AS alias``, and each becomes a CTE. The first
definition registered under an alias takes precedence, which lets a definition override the inputs of its dependencies.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def _add_cte(name: str, alias: str, ctes: dict[str, str]) -> None:
    if alias in ctes:
        return
    sql = SQL_FILES[name].read_text(encoding="utf-8")
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            dependency_name, _, dependency_alias = dependency.partition(" AS ")
            _add_cte(dependency_name, dependency_alias or dependency_name, ctes)
    ctes[alias] = sql


def build_sql(name: str) -> str:
    """Build a self-contained SQL statement for ``name``. It reads from views named after the network's tables."""
    ctes: dict[str, str] = {}
    _add_cte(name, name, ctes)
    return (
        "WITH "
        + ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
