"""Reference SQL of the queries, for DuckDB over the source tables registered as views.

Each ``sql/<query>.sql`` file states what one query returns, independently
of the Spark code; the nine warehouse tables are shared common table
expressions (``sql/warehouse_tables.sql``) placed in front of each query. Where a query
works on changed source tables, ``sql/<query>.source.sql`` states them before all others.
The test suite runs both and compares the results.
"""

from __future__ import annotations

from pathlib import Path

from starloom.functions.text import UNICODE_WHITESPACE

SQL_FOLDER = Path(__file__).with_name("sql")
WAREHOUSE_CTES = "warehouse_tables"

# The white-space set as a DuckDB string expression, one chr() per code point.
WHITESPACE_SQL = "(" + " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE) + ")"


def _read(name: str) -> str:
    return (SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")


def reference_sql(query: str) -> str:
    """The full DuckDB statement for one query, warehouse tables included."""
    ctes = _read(WAREHOUSE_CTES)
    if (SQL_FOLDER / f"{query}.source.sql").exists():
        ctes = f"{_read(f'{query}.source')},\n{ctes}"
    body = _read(query)
    if body[:4].upper() == "WITH":
        text = f"WITH {ctes},\n{body[4:].lstrip()}"
    else:
        text = f"WITH {ctes}\n{body}"
    return text.replace("{WS}", WHITESPACE_SQL)


def reference_sql_by_query() -> dict[str, str]:
    """Reference SQL for every query that has one."""
    names = sorted(p.stem for p in SQL_FOLDER.glob("*.sql") 
                   if p.stem != WAREHOUSE_CTES and not p.stem.endswith(".source"))
    return {name: reference_sql(name) for name in names}
