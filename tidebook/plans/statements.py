"""Independent DuckDB SQL reference implementations of each job, kept in the `sql` folder of the job's package.

A statement references landed tables and other statements by name. The tests compare each job's output with its
statement; the jobs themselves never run them.
"""

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).resolve().parents[1]


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in _PACKAGE_DIR.glob("*/sql/*.sql")
    }


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _load_sql_files()[cte_name]
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in _load_sql_files() and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
