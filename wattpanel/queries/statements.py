"""Reference SQL implementations of the queries, used to validate the Spark jobs independently.

``sql/<query>.sql`` is in DuckDB's dialect and reads the input tables by name. It may also use the
common table expressions of ``sql/_shared.sql``.
"""

from __future__ import annotations

from importlib import resources


def get_sql_statements() -> dict[str, str]:
    """Return a self-contained statement for each query that has a SQL file, keyed by query name."""
    files = (resources.files(__package__) / "sql").iterdir()
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }
    shared_ctes = sql_by_name.pop("_shared")
    return {
        name: f"{shared_ctes}SELECT * FROM (\n{sql})"
        for name, sql in sorted(sql_by_name.items())
    }
