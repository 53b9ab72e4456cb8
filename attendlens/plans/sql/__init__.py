"""Reference SQL (DuckDB dialect) stating what a job returns, one file per job.

Each file runs over views named after the tables (``disposition_log``, ``cell_edits``, ...)
and computes the job's result with its default parameters.  Tests run these statements and
compare their rows with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
