"""Reference SQL definitions of the queries, in DuckDB's dialect, used to test the Spark jobs.

Each is in the `sql` directory next to its query. A `-- uses: a, b` line includes other definitions as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path


def load_sql_definition(name: str) -> str:
    """Return a self-contained SQL statement over a data directory's tables, with dependencies included as CTEs."""
    ctes: dict[str, str] = {}
    _collect_sql_dependencies(name, ctes)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"


def has_sql_definition(name: str) -> bool:
    """Return whether the query has a SQL definition. Approximate queries and models have none."""
    return bool(_files(name))


def _collect_sql_dependencies(name: str, ctes: dict[str, str]) -> None:
    (path,) = _files(name)
    sql = path.read_text(encoding="utf-8")
    for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            _collect_sql_dependencies(dependency, ctes)
    ctes[name] = sql


def _files(name: str) -> list[Path]:
    return list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))
