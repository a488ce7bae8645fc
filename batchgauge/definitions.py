"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each `sql/<name>.sql` next to a query's code defines its result as directly as SQL allows, without optimising for
scale. The files document the rules, and tests compare the Spark jobs against them. They can reference each other:

    -- uses: a, b        on the first line: makes the definitions `a` and `b` available as CTEs.
    {{a}}                inlines the whole definition `a` as a subquery that reads tables from the enclosing scope.
    {{a given b}}        the same, except that its dependency `b` is also resolved from the enclosing scope.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent

_USES_PATTERN = re.compile(r"\A-- uses: (.+)")
_INLINE_PATTERN = re.compile(r"\{\{(\w+)(?: given (\w+))?}}")


def load_sql_definition(name: str, roots: Sequence[Path] = (PACKAGE_DIR,)) -> str:
    """Build a self-contained statement over the input tables from the `sql` directories under `roots`."""
    return _build_statement(name, _files(roots))


def list_definition_names(roots: Sequence[Path] = (PACKAGE_DIR,)) -> set[str]:
    """Return the names of all queries and shared CTEs that have a SQL definition."""
    return set(_files(roots))


def _files(roots: Sequence[Path]) -> dict[str, Path]:
    return {path.stem: path for root in roots for path in root.glob("*/sql/*.sql")}


def _build_statement(
    name: str, files: Mapping[str, Path], outer_cte: str | None = None
) -> str:
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes or cte_name == outer_cte:
            return
        body = files[cte_name].read_text(encoding="utf-8")
        if header := _USES_PATTERN.match(body):
            for dependency in header[1].split(", "):
                add_cte(dependency)
        ctes[cte_name] = _INLINE_PATTERN.sub(
            lambda match: f"({_build_statement(match[1], files, match[2])})", body
        )

    add_cte(name)
    clauses = ",\n".join(f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"
