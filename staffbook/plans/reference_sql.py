"""Reference SQL of the jobs, one ``.sql`` file per job beside the job's module.

Each file states in plain SQL (DuckDB dialect, over views named after the
tables) what the job returns, so that tests can compare the Spark job with an
independent engine. Jobs whose results are not fixed (scores, estimates,
surrogate keys) have no file.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    pkg = resources.files("staffbook.plans")
    return sorted(p.name[:-4] for p in pkg.iterdir() if p.name.endswith(".sql"))


def sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files("staffbook.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")
