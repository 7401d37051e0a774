"""Reference SQL (DuckDB dialect) stating what several queries return, kept as .sql files beside the operators.

Each file reads the tables as views named after them.  The SQL is an
independent statement of the rules, used to check the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    """Queries that have a reference statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def text(name: str) -> str:
    """The SQL of query ``name``."""
    return (_HERE / f"{name}.sql").read_text()
