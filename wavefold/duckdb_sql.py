"""Reference implementations of the queries in DuckDB SQL, used to verify their results independently.

Each ``<name>.sql`` file is stored next to its query and reads the input tables as views. The directive
``-- uses: a, b`` includes other files as CTEs. ``-- uses: a AS b`` substitutes ``a`` for ``b``, including in
dependencies listed later, so that the same cleaning logic applies to waves, uploads and the feed.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def sql_names() -> set[str]:
    """Return the names accepted by ``load_sql``."""
    return set(_read_sql_files())


def load_sql(name: str, **replacements: str) -> str:
    """Build one SQL statement computing ``name`` from the input tables. ``b="a"`` substitutes ``a`` for ``b``."""
    ctes: dict[str, str] = {}

    def add_cte(sql_name: str, alias: str) -> None:
        if alias in ctes:
            return
        for directive in _USES_DIRECTIVE.findall(_read_sql_files()[sql_name]):
            for entry in directive.split(", "):
                dependency, _, dependency_alias = entry.partition(" AS ")
                add_cte(dependency, dependency_alias or dependency)
        ctes[alias] = _read_sql_files()[sql_name]

    for alias, sql_name in {**replacements, name: name}.items():
        add_cte(sql_name, alias)
    return (
        "WITH "
        + ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
