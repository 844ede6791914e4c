"""Reference implementations of the queries in DuckDB SQL, written for clarity rather than scale.

Each file is one SELECT. A ``-- uses: a, b as c`` line declares the other files it reads as tables. The files in
``terms`` hold shared definitions, such as a ray or a geolocated gate.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_PREFIX = "-- uses:"


def names() -> list[str]:
    """List the names of the queries that have a SQL file."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_statement(name: str) -> str:
    """Build a query's SQL with its dependencies as CTEs, so that it reads only the input tables."""
    # DuckDB 2.0 intermittently raises an internal error when it streams a materialized CTE to multiple readers.
    ctes = ",\n".join(
        f"{cte_name} AS NOT MATERIALIZED (\n{sql})"
        for cte_name, sql in _resolve_ctes(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_ctes(reference: str) -> dict[str, str]:
    name, _, alias = reference.partition(" as ")
    (path,) = _SQL_DIR.rglob(f"{name}.sql")
    sql = path.read_text(encoding="utf-8")
    ctes = {}
    for line in sql.splitlines():
        if line.startswith(_USES_PREFIX):
            for dependency in line.removeprefix(_USES_PREFIX).split(","):
                ctes |= _resolve_ctes(dependency.strip())
    return ctes | {alias or name: sql}
