"""Reference SQL (DuckDB dialect) stating what each line-level query returns.

Each ``sql/<name>.sql`` file reads the tables as views of the same names and
may use three shared relations: ``classified`` (every distinct header-skipped
line with its checks, ``sql/classified_lines.sql``), ``winners`` (the last
valid line per key, ``sql/winners.sql``) and ``loaded`` (stored_orders after
one load of the feed, ``sql/table_after_load.sql``). Tests compare the Spark queries with
this SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _whitespace() -> str:
    """The one-row relation ``ws`` (column ``w``) with the whitespace set, cut from classified_lines.sql."""
    text = _text("classified_lines")
    start = text.index("SELECT chr(1)")
    end = text.index(" AS w", start)
    return text[start:end] + " AS w"


def with_shared(query: str) -> str:
    """``query`` with the shared relations defined in front of it.

    A query that opens with its own WITH clause has its relations appended to
    the shared ones.
    """
    query = query.strip()
    shared = (
        "WITH ws AS (\n" + _whitespace() + "\n),\n"
        "classified AS (\n" + _text("classified_lines") + "\n),\n"
        "winners AS (\n" + _text("winners") + "\n),\n"
        "loaded AS (\n" + _text("table_after_load") + "\n)"
    )
    if query[:4].upper() == "WITH":
        return shared + ",\n" + query[4:]
    return shared + "\n" + query


def reference_sql(name: str) -> str:
    """The full statement for query ``name``, with the shared relations defined."""
    return with_shared(_text(name))


def names() -> list[str]:
    """Queries that have reference SQL here."""
    shared = {"classified_lines", "winners", "table_after_load"}
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in shared)
