"""Stream results against batch reprocessing of the same topic."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ridepulse.functions.decode import decode_trip_messages, project_passenger_price, segment_records
from ridepulse.operators.lateness import late_trips
from ridepulse.operators.metrics import window_metrics
from ridepulse.operators.segments import fan_out_segments
from ridepulse.plans import jobs
from ridepulse.sources.metric_store import DRIVER
from ridepulse.sources.tables import read_trip_messages


def _same(a: dict | None, b: dict) -> bool:
    if a is None or a.keys() != b.keys():
        return False
    return all(x == y or (isinstance(x, float) and isinstance(y, float) and math.isnan(x) and math.isnan(y))
               for x, y in ((a[k], b[k]) for k in a))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_driver_stream_equals_batch_where_nothing_was_late(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    streamed = {(r["driver_id"], r["window_start"]): r.asDict()
                for r in jobs.driver_metrics_stream(spark, tables_dir).collect()}
    trips = decode_trip_messages(read_trip_messages(spark, tables_dir)).cache()
    batch = {(r["driver_id"], r["window_start"]): r.asDict()
             for r in window_metrics(trips, DRIVER).collect()}
    horizon = trips.agg(F.max("start_time")).first()[0] - dt.timedelta(seconds=30)
    late = {(r["driver_id"], r["window_start"])
            for r in late_trips(trips).join(trips.select("partition", "offset", "driver_id"),
                                            ["partition", "offset"]).collect()}
    closed = {k for k, r in batch.items() if r["window_end"] <= horizon}
    assert set(streamed) <= closed                       # only closed windows are emitted
    for key in closed - late:
        assert _same(streamed.get(key), batch[key]), key  # exact where no trip was late
    for key in set(streamed) & late:                     # late trips may be counted or dropped
        assert streamed[key]["trip_count"] <= batch[key]["trip_count"]


def test_segment_stream_equals_batch_on_closed_windows(spark, small_dir):
    streamed = {(r["segment"], r["segment_key"], r["window_start"]): r.asDict()
                for r in jobs.segment_metrics_stream(spark, small_dir).collect()}
    records = segment_records(read_trip_messages(spark, small_dir))
    latest = records.agg(F.max("arrival")).first()[0]
    batch = {(r["segment"], r["segment_key"], r["window_start"]): r.asDict()
             for r in fan_out_segments(records).collect() if r["window_end"] <= latest}
    assert streamed.keys() == batch.keys()
    for key, want in batch.items():
        got = streamed[key]
        assert got["count"] == want["count"] and got["window_end"] == want["window_end"]
        for m in ("avg_duration", "total_distance", "total_price"):
            assert (math.isnan(got[m]) and math.isnan(want[m])) or math.isclose(got[m], want[m], rel_tol=1e-9)


def test_debug_stream_equals_batch_projection(spark, small_dir):
    def bag(df):
        return sorted(("" if r[0] is None else r[0], "null" if r[1] is None else repr(r[1])) for r in df.collect())
    want = project_passenger_price(read_trip_messages(spark, small_dir))
    assert bag(jobs.debug_projection_stream(spark, small_dir)) == bag(want)
