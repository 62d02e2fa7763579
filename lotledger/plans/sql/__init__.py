"""Reference SQL (DuckDB dialect) stating what some reports return, one file per report.

The files are independent restatements of a report over the stored tables, used to check
the Spark jobs; they are not used to run the jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
