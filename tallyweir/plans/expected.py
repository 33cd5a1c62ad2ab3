"""DuckDB reference SQL that defines the expected query results."""

from pathlib import Path

SQL_DIR = Path(__file__).parent


def list_queries_with_sql() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(path.stem for path in SQL_DIR.glob("*/*.sql"))


def with_shared_ctes(query: str) -> str:
    """Wrap ``query`` in a statement that defines the shared CTEs for records, lines and words."""
    ctes = (SQL_DIR / "decoded_records.sql").read_text(encoding="utf-8")
    return f"{ctes}SELECT * FROM (\n{query})"


def expected_sql(name: str) -> str:
    """Return the reference SQL statement for query ``name``. It reads views named after the input tables."""
    (path,) = SQL_DIR.glob(f"*/{name}.sql")
    return with_shared_ctes(path.read_text(encoding="utf-8"))
