"""Named jobs: each is a function of ``(spark, source_dir)`` returning a DataFrame."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """Plain SQL stating what the job ``name`` returns, for checking it on another engine."""
    path = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None
