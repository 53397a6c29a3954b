"""Reference SQL (DuckDB dialect) stating what some jobs return, read from the .sql files here."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str, using: tuple[str, ...] = ()) -> str:
    """Text of ``<name>.sql`` beside the job modules; it may select from the results named in ``using``."""
    text = (_HERE / f"{name}.sql").read_text()
    parts = [f"{part} AS (\n{reference_sql(part)})" for part in using]
    return f"WITH {', '.join(parts)}\n{text}" if parts else text
