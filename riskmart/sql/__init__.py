"""Reference SQL for the jobs, in DuckDB's dialect, over views named after
the delivered tables.  Each file states what one job returns; the test
suite runs it and compares it with the Spark job."""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name to reference SQL, one ``<job>.sql`` file each."""
    folder = resources.files(__package__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
