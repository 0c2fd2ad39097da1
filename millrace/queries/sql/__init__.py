"""Reference implementations of the queries in plain DuckDB SQL, not optimised for scale.

Each file is named after a query and may select from the input tables, other queries and the shared CTEs
in ``parts``. ``@name(column)`` expands to the expression in ``macros/name.sql``.
Timestamps are timezone-naive and in UTC.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    """List the queries that have a reference SQL implementation."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_statement(name: str, *extra_paths: Path) -> str:
    """Build a self-contained SQL statement over the input table views, including dependencies as CTEs.

    The query may be defined in this package or in one of ``extra_paths``.
    """
    files = {
        path.stem: path
        for path in (
            *_SQL_DIR.glob("*.sql"),
            *_SQL_DIR.glob("parts/*.sql"),
            *extra_paths,
        )
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _expand_macros(files[cte_name].read_text(encoding="utf-8"))
        for dependency in re.findall(r"\b(?:FROM|JOIN|UNPIVOT)\s+(\w+)", sql):
            if dependency in files and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _expand_macros(sql: str) -> str:
    def expand(match: re.Match[str]) -> str:
        body = (_SQL_DIR / "macros" / f"{match[1]}.sql").read_text(encoding="utf-8")
        return f"({_expand_macros(re.sub('--.*', '', body).replace('$1', match[2]).strip())})"

    return re.sub(r"@(\w+)\(([\w.\[\]]+)\)", expand, sql)
