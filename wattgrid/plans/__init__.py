"""Jobs of the library, one function of ``(spark, data_dir)`` per job.

Where plain SQL can state what a job returns, ``sql/<job>.sql`` holds a
DuckDB query over the input tables (registered as views under their names)
that the tests compare the job with.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL of a job, or None if it has none."""
    f = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return f.read_text() if f.is_file() else None


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
