"""Independent DuckDB SQL implementations of the queries, used to cross-check results outside Spark.

Each package stores its statements in ``sql/NAME.sql``. A statement can select from the input tables and reference
other statements by name, like views.
"""

import re
from collections.abc import Mapping
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_statements(root: Path) -> dict[str, str]:
    """Load the SQL statements of all packages under ``root``, keyed by name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(root.glob("*/sql/*.sql"))
    }


@cache
def library_statements() -> Mapping[str, str]:
    """Return the SQL statements bundled with the library."""
    return load_statements(Path(__file__).parent)


def build_duckdb_sql(name: str, overrides: Mapping[str, str] | None = None) -> str:
    """Build a single query over the input tables, with the named statement and its dependencies as CTEs.

    ``overrides`` adds custom statements or replaces bundled ones.
    """
    statements = {**library_statements(), **(overrides or {})}
    dependencies, pending = {}, [name]
    while pending:
        cte = pending.pop()
        dependencies[cte] = [
            ref
            for ref in _TABLE_REFERENCE_PATTERN.findall(statements[cte])
            if ref in statements
        ]
        pending += [ref for ref in dependencies[cte] if ref not in dependencies]
    ctes = ",\n".join(
        f"{cte} AS (\n{statements[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
