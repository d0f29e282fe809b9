"""Reference SQL for the jobs, one file per job, for checking results in DuckDB.

Each file states in plain SQL what the job of the same name returns, with
the job's default parameters, over views named after the tables. The
runway files use a recursive query rather than windows, so they check the
projection by a different route.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
