"""Load the reference implementation of each query, written in DuckDB SQL over the raw tables.

The statements live in a ``sql`` directory next to each query's code. They are written for clarity
rather than scale, and the tests compare the Spark jobs against them. A statement declares its
dependencies on other statements in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_statement_files() -> dict[str, Path]:
    """Return a mapping of statement names to SQL file paths."""
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def load_sql(name: str) -> str:
    """Load the named statement with its dependencies prepended as CTEs."""
    return prepend_dependency_ctes(
        list_statement_files()[name].read_text(encoding="utf-8")
    )


def prepend_dependency_ctes(statement: str) -> str:
    """Prepend the direct and transitive dependencies of ``statement`` as CTEs."""
    files, ctes = list_statement_files(), {}

    def collect_dependencies(sql: str) -> None:
        for names in _USES_PATTERN.findall(sql):
            for name in names.split(", "):
                if name not in ctes:
                    dependency_sql = files[name].read_text(encoding="utf-8")
                    collect_dependencies(dependency_sql)
                    ctes[name] = dependency_sql

    collect_dependencies(statement)
    if not ctes:
        return statement
    definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{statement})"
