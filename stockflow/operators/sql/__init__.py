"""Reference SQL, one file per query, written for DuckDB over the tables
registered as views under their own names.

Each file states what its query returns in plain set-based SQL, as of
2026-07-01T00:00:00Z. The tests compare every query with its file.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL for query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
