"""DuckDB statements of what the queries return.

Each ``plans/sql/<query>.sql`` file states one query's result in plain SQL
over the input tables registered as views under their own names. Files
whose names start with ``_`` are shared common table expressions, spliced
in where a statement writes ``{{name}}``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _expand(text: str) -> str:
    while True:
        m = _INCLUDE.search(text)
        if not m:
            return text
        part = (SQL_DIR / f"_{m.group(1)}.sql").read_text().rstrip()
        text = text[:m.start()] + part + text[m.end():]


def oracle_queries() -> dict[str, str]:
    """Query name to complete SQL text."""
    return {p.stem: _expand(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql"))
            if not p.stem.startswith("_")}
