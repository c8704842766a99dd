"""Reference SQL, for DuckDB over the input tables registered as views by name.

Each statement states what a job returns in a different form from the Spark
code, and the tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def _load() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}


ORACLE_SQL: dict[str, str] = _load()
