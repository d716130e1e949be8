"""Reference SQL that states what a job returns, for checking it with DuckDB.

Each ``<job>.sql`` file beside :mod:`quotewise.plans.jobs` runs over the
stored tables registered as views under their own names, with the same
default parameters as the job.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The SQL text for job ``name``, or None if it has none."""
    path = resources.files("quotewise.plans").joinpath(f"{name}.sql")
    return path.read_text() if path.is_file() else None


def all_reference_sql() -> dict[str, str]:
    """Every job name with reference SQL, mapped to that SQL."""
    out = {}
    for entry in resources.files("quotewise.plans").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
