"""Window metrics on hand-built trips: window edges, rounding ties, nulls and NaN."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from ridepulse.operators.metrics import closed_windows, window_metrics
from ridepulse.schemas import TRIP

DAY = dt.datetime(2024, 1, 1)


def t(minute, second=0, milli=0):
    return DAY + dt.timedelta(minutes=minute, seconds=second, milliseconds=milli)


# trip_id, driver, passenger, start, origin, destination, distance, duration, price
GOLDEN = [
    ("T1", "D0004", "P03415", t(1), 0, 2, 2.5, 10.0, 12.5),
    ("T2", "D0004", "P00001", t(4, 59, 999), 0, 2, 3.25, 10.01, 7.25),
    ("T3", "D0004", "P03415", t(5), 2, 0, 1.0, 4.0, 5.0),
    ("T4", "D0007", "P03415", t(2), 1, 3, 4.0, None, 20.0),
    ("T5", None, "P00001", t(3), 1, 3, 6.0, 8.0, None),
    ("T6", "D0007", "P00001", t(10, 30), 0, 3, 5.0, 15.0, 9.99),
]


def trips(spark, rows=GOLDEN):
    full = [(tid, d, p, s, None, o, e, dist, dur, price, 1.0, "car")
            for tid, d, p, s, o, e, dist, dur, price in rows]
    return spark.createDataFrame(full, TRIP)


def collect(df, keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def test_driver_metrics(spark):
    got = collect(window_metrics(trips(spark), "driver"), ["driver_id", "window_start"])
    assert len(got) == 5
    d4 = got[("D0004", t(0))]
    assert (d4["trip_count"], d4["avg_duration"], d4["total_distance"], d4["total_revenue"]) == (2, 10.01, 5.75, 19.75)
    assert d4["window_end"] == t(5)
    d7 = got[("D0007", t(0))]
    assert d7["avg_duration"] is None and d7["total_revenue"] == 20.0
    assert got[(None, t(0))]["total_revenue"] is None
    assert got[("D0004", t(5))]["trip_count"] == 1
    assert got[("D0007", t(10))]["total_revenue"] == 9.99


def test_passenger_metrics(spark):
    got = collect(window_metrics(trips(spark), "passenger"), ["passenger_id", "window_start"])
    assert len(got) == 4
    p = got[("P00001", t(0))]
    assert (p["trip_count"], p["avg_duration"], p["total_distance"], p["total_spent"]) == (2, 9.01, 9.25, 7.25)
    assert got[("P03415", t(0))]["avg_duration"] == 10.0


def test_location_metrics_are_directed(spark):
    got = collect(window_metrics(trips(spark), "location"),
                  ["start_location_id", "end_location_id", "window_start"])
    assert len(got) == 4
    assert got[(0, 2, t(0))]["avg_distance"] == 2.88  # (2.5 + 3.25) / 2 = 2.875, half away from zero
    assert got[(2, 0, t(5))]["trip_count"] == 1


def test_half_away_from_zero_on_exact_ties(spark):
    rows = [("A", "D", "P", t(1), 1, 1, 1.005, 1.005, -1.005),
            ("B", "D", "P", t(2), 1, 1, 0.0, 0.0, 0.0)]
    r = window_metrics(trips(spark, rows), "driver").collect()[0]
    assert r["total_distance"] == 1.01 and r["total_revenue"] == -1.01
    assert r["avg_duration"] == 0.5  # 0.5025 rounds to 0.50


def test_nan_poisons_and_nulls_are_skipped(spark):
    rows = [("A", "D", "P", t(1), 1, 1, float("nan"), 2.0, None),
            ("B", "D", "P", t(2), 1, 1, 1.0, None, None)]
    r = window_metrics(trips(spark, rows), "driver").collect()[0]
    assert math.isnan(r["total_distance"])
    assert r["avg_duration"] == 2.0 and r["total_revenue"] is None


def test_null_start_time_belongs_to_no_window(spark):
    rows = GOLDEN + [("T7", "D0004", "P1", None, 0, 0, 1.0, 1.0, 1.0)]
    got = window_metrics(trips(spark, rows), "driver")
    assert got.agg(F.sum("trip_count")).first()[0] == 6


def test_result_does_not_depend_on_partitioning(spark):
    df = trips(spark)
    one = sorted(map(tuple, window_metrics(df.coalesce(1), "passenger").collect()), key=str)
    many = sorted(map(tuple, window_metrics(df.repartition(7), "passenger").collect()), key=str)
    assert one == many


def test_closed_windows_follow_the_watermark(spark):
    df = trips(spark)
    closed = closed_windows(window_metrics(df, "driver"), df)
    assert sorted(r["window_start"] for r in closed.collect()) == [t(0), t(0), t(0), t(5)]
