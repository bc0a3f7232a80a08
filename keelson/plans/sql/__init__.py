"""DuckDB SQL stating what deterministic jobs return, over the input tables registered as views."""

from __future__ import annotations

from pathlib import Path

FOLDER = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL text of ``<name>.sql`` in this folder."""
    return (FOLDER / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in FOLDER.glob("*.sql"))
