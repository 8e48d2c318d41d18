"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` computes, over the tables registered as views under
their names (``trip_log``, ``metric_objects``, ``lookup_requests``), what the
job of the same name in ``plans.jobs`` returns. They are independent
restatements used to test the Spark jobs; metrics are computed there in exact
integer and decimal arithmetic.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files("ridepulse.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files("ridepulse.plans").joinpath("sql", f"{name}.sql").read_text()
