"""Lookups over stored rows: bounds, containment, optional ids, outcomes."""

from __future__ import annotations

import datetime as dt

import pytest

from ridepulse.functions.timetext import InvalidBound, parse_bound, parse_bound_text
from ridepulse.operators import lookups
from ridepulse.operators.metrics import window_metrics
from ridepulse.sources.metric_store import MetricsNotFound
from tests.test_metrics_golden import trips

BOUNDS = [None, "", "2024-01-01", "2024-01-01 00:05:00", "2024-01-01T00:05:00",
          "2024-01-01T00:05:00.000Z", "2024-01-01T00:05:00.5", "yesterday", "2026-13-01",
          "now", "0", "2024-02-30", "2024-01-01T00:05:00+03:00", " 2024-01-01"]


def test_python_and_spark_bound_rules_agree(spark):
    df = spark.createDataFrame([(b,) for b in BOUNDS], "b string")
    value, ok = parse_bound(df["b"])
    got = {r["b"]: (r["v"], r["ok"]) for r in df.select("b", value.alias("v"), ok.alias("ok")).collect()}
    for b in BOUNDS:
        try:
            want = (parse_bound_text(b), True)
        except InvalidBound:
            want = (None, False)
        assert got[b] == want, b


@pytest.fixture(scope="module")
def stored(spark):
    df = trips(spark)
    return {f: window_metrics(df, f).cache() for f in ("driver", "passenger", "location")}


@pytest.mark.parametrize("start,end,rows", [
    (None, None, 2),
    ("2024-01-01 00:00:00", "2024-01-01 00:05:00", 1),   # both bounds inclusive
    ("2024-01-01 00:01:00", "2024-01-01 00:09:00", 0),   # containment, not overlap
    ("", None, 2),                                       # empty text is no bound
    ("2024-01-01", None, 2),                             # a date means midnight
])
def test_driver_lookup_bounds(stored, start, end, rows):
    assert lookups.driver_lookup(stored["driver"], "D0004", start, end).count() == rows


def test_ids_match_exactly(stored):
    assert lookups.driver_lookup(stored["driver"], "d0004").count() == 0
    assert lookups.driver_lookup(stored["driver"], " D0004").count() == 0
    assert lookups.passenger_lookup(stored["passenger"], "P03415").count() == 2


def test_location_lookup_forms(stored):
    rows = stored["location"]
    assert lookups.location_lookup(rows, start_location_id=0).count() == 2   # zero is a real id
    assert lookups.location_lookup(rows, 2, 0).count() == 1                  # directed pairs
    assert lookups.location_lookup(rows, end_location_id=3).count() == 2
    assert lookups.location_lookup(rows).count() == 4                        # whole table


def test_invalid_bound_fails(stored):
    with pytest.raises(InvalidBound):
        lookups.driver_lookup(stored["driver"], "D0004", "yesterday")


def test_not_found(stored):
    with pytest.raises(MetricsNotFound):
        lookups.require_found(lookups.driver_lookup(stored["driver"], "D9999"))


@pytest.mark.parametrize("rows_per_cell", [1, 3, 1_000_000])
def test_batch_and_outcomes(spark, stored, rows_per_cell):
    requests = spark.createDataFrame([
        (1, dt.datetime(2024, 1, 2), "driver", "D0004", None, None, None, None),
        (2, dt.datetime(2024, 1, 2), "driver", "D0004", None, None, "2024-01-01 00:01:00", None),
        (3, dt.datetime(2024, 1, 2), "location", None, 0, None, None, ""),
        (4, dt.datetime(2024, 1, 2), "location", None, None, None, None, None),
        (5, dt.datetime(2024, 1, 2), "passenger", "P03415", None, None, "yesterday", None),
        (6, dt.datetime(2024, 1, 2), "location", None, 2, 0, None, "2024-01-01T00:10:00Z"),
    ], "request_id long, requested_at timestamp, route string, entity_id string, "
       "start_location_id int, end_location_id int, start_param string, end_param string")
    batch = lookups.lookup_batch(requests, stored["driver"], stored["passenger"], stored["location"],
                                 rows_per_cell=rows_per_cell)
    counts = {}
    for r in batch.collect():
        counts[r["request_id"]] = counts.get(r["request_id"], 0) + 1
    assert counts == {1: 2, 2: 1, 3: 2, 4: 4, 6: 1}
    outcomes = {r["request_id"]: (r["status"], r["matched_rows"])
                for r in lookups.lookup_outcomes(requests, stored["driver"], stored["passenger"],
                                                 stored["location"], rows_per_cell=rows_per_cell).collect()}
    assert outcomes == {1: ("ok", 2), 2: ("ok", 1), 3: ("ok", 2), 4: ("ok", 4),
                        5: ("invalid", 0), 6: ("ok", 1)}


@pytest.mark.parametrize("n_requests, n_rows", [(1000, 1_000_000), (200_000, 500), (1, 3_000_000), (3, 4)])
def test_a_busy_key_is_split_with_few_copies(spark, n_requests, n_rows):
    requests, rows = (spark.range(n).selectExpr("'driver' AS route", "'D1' AS key") for n in (n_requests, n_rows))
    cells = lookups.key_cells(requests, rows).first()
    assert n_requests * n_rows / (cells.across * cells.down) <= 2 * lookups.ROWS_PER_CELL
    assert cells.across <= n_requests and cells.down <= n_rows
    copies = n_requests * cells.down + n_rows * cells.across
    assert copies <= 4 * max(n_requests + n_rows, (n_requests * n_rows) / lookups.ROWS_PER_CELL ** 0.5)
