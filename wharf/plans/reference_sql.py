"""Reference SQL that states what a report returns, for checking a job against DuckDB.

Each ``sql/<report>.sql`` file is a standalone query over the tables of one data
folder, registered as views under their table names, with the report's default
parameters written in.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(report: str) -> str | None:
    """The reference query of ``report``, or None when the report has none."""
    path = resources.files("wharf.plans").joinpath("sql", f"{report}.sql")
    return path.read_text(encoding="utf-8") if path.is_file() else None


def reference_sql_names() -> list[str]:
    folder = resources.files("wharf.plans").joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
