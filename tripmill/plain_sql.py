"""Independent reference implementations of the tables and reports in DuckDB SQL.

Each package stores them in its `sql` directory, one file per result. They favour readability over
performance, and the tests compare Spark output against them. Definitions may reference each other by name.
"""

import re
from collections.abc import Mapping
from pathlib import Path

SQL_LIBRARY_DIR = Path(__file__).parent


def read_definitions(*directories: Path) -> dict[str, str]:
    """Read every `.sql` file under `directories` (default: `SQL_LIBRARY_DIR`), keyed by file stem."""
    paths = (
        path
        for directory in directories or [SQL_LIBRARY_DIR]
        for path in sorted(directory.rglob("*.sql"))
    )
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def resolve_dependencies(name: str, definitions: Mapping[str, str]) -> list[str]:
    """Return the direct and transitive dependencies of `name` in topological order."""
    direct_deps = [
        table
        for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", definitions[name])
        if table in definitions
    ]
    return list(
        dict.fromkeys(
            dep
            for table in direct_deps
            for dep in (*resolve_dependencies(table, definitions), table)
        )
    )


def build_standalone_query(name: str, definitions: Mapping[str, str]) -> str:
    """Build a single query that computes `name` from the input tables, with its dependencies as CTEs."""
    ctes = (
        f"{cte} AS MATERIALIZED (\n{definitions[cte]})"
        for cte in (*resolve_dependencies(name, definitions), name)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
