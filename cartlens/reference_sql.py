"""Plain-SQL statements of what some jobs return, kept beside their code.

Each ``<job>.sql`` file states a job's result over the shop's tables, written
with ordinary joins, groups and windows in DuckDB's dialect.  The tests run them
against the same tables and compare.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def sql_files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def reference_sql(name: str) -> str:
    """The statement for ``name``; ``{{other}}`` stands for the statement of ``other``."""
    files = sql_files()
    text = files[name].read_text()
    for other in files:
        marker = "{{" + other + "}}"
        if marker in text:
            text = text.replace(marker, "(\n" + reference_sql(other) + "\n)")
    return text
