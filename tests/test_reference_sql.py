"""Each job that has reference SQL returns the same multiset of rows as DuckDB.

Runs on the small and odd tables (nulls, repeated rows, repeated keys); the
metric families compare exactly, since both sides use exact decimals.
"""

from __future__ import annotations

import pytest

from ridepulse.plans import jobs
from ridepulse.plans.reference_sql import available, reference_sql
from tests.frames import assert_same_rows, duck_rows, spark_rows

STREAMED = {"replayed_driver_metrics", "replayed_passenger_metrics", "replayed_location_metrics"}
BATCH_JOBS = [n for n in available() if n not in STREAMED]


@pytest.mark.parametrize("name", BATCH_JOBS)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    got = getattr(jobs, name)(spark, tables_dir)
    cols = got.columns
    assert_same_rows(spark_rows(got, cols), duck_rows(tables_dir, reference_sql(name), cols))
