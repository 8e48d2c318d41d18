"""Replay jobs: send order, slices, export layout and the publish/decode round trip."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridepulse.functions.decode import decode_trip_messages
from ridepulse.operators.metrics import closed_windows, window_metrics
from ridepulse.operators.replay import (ordered_export, publish_messages, slice_counts,
                                        with_send_order, write_ordered_export)
from ridepulse.schemas import TRIP, TRIP_COLUMNS
from ridepulse.sources.metric_store import DRIVER, read_family_directory
from ridepulse.sources.tables import read_trip_history
from ridepulse.streaming.replay import replay_metrics
from tests.frames import assert_same_rows, spark_rows

FIVE_MIN = dt.timedelta(minutes=5)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_send_order_is_a_time_ordered_permutation(spark, request, which):
    trips = read_trip_history(spark, request.getfixturevalue(which))
    rows = ordered_export(trips).select("seq", "slice_index", "slice_start", "start_time").collect()
    n = trips.where(F.col("start_time").isNotNull()).count()
    assert sorted(r["seq"] for r in rows) == list(range(1, n + 1))
    rows.sort(key=lambda r: r["seq"])
    t0 = rows[0]["start_time"]
    for a, b in zip(rows, rows[1:]):
        assert a["start_time"] <= b["start_time"] and a["slice_index"] <= b["slice_index"]
    for r in rows:
        assert r["slice_index"] == (r["start_time"] - t0) // FIVE_MIN
        assert r["slice_start"] == t0 + r["slice_index"] * FIVE_MIN


def test_small_buckets_give_the_same_order(spark, small_dir):
    trips = read_trip_history(spark, small_dir)
    coarse = {r["seq"]: r["start_time"] for r in with_send_order(trips).collect()}
    fine = {r["seq"]: r["start_time"] for r in with_send_order(trips, bucket_micros=1000).collect()}
    assert coarse == fine


def test_slice_counts_cover_every_slice(spark):
    base = dt.datetime(2026, 3, 2, 0, 0, 7)
    starts = [base, base + dt.timedelta(minutes=4, seconds=59), base + dt.timedelta(minutes=15),
              base + dt.timedelta(minutes=15), None]
    rows = [(f"T{i}", "D", "P", s, None, 1, 2, 1.0, 1.0, 1.0, 1.0, "car") for i, s in enumerate(starts)]
    got = [(r["slice_index"], r["slice_start"], r["trip_count"])
           for r in slice_counts(spark.createDataFrame(rows, TRIP)).orderBy("slice_index").collect()]
    assert got == [(0, base, 2), (1, base + FIVE_MIN, 0), (2, base + 2 * FIVE_MIN, 0),
                   (3, base + 3 * FIVE_MIN, 2)]


def _key(values):
    out = []
    for v in values:
        if isinstance(v, float) and math.isnan(v):
            out.append("NaN")
        elif isinstance(v, dt.datetime):
            out.append(v.replace(microsecond=v.microsecond // 1000 * 1000))
        else:
            out.append(v)
    return tuple(out)


def test_published_messages_decode_to_the_rows(spark, odd_dir):
    trips = read_trip_history(spark, odd_dir)
    published = publish_messages(trips)
    messages = published.select(F.lit("trip-events").alias("topic"), F.lit(0).alias("partition"),
                                F.col("seq").alias("offset"), F.col("slice_start").alias("timestamp"),
                                "value")
    decoded = decode_trip_messages(messages)
    assert decoded.count() == published.count()
    got = sorted((_key([r[c] for c in TRIP_COLUMNS]) for r in decoded.collect()), key=repr)
    want = sorted((_key([r[c] for c in TRIP_COLUMNS])
                   for r in trips.where(F.col("start_time").isNotNull()).collect()), key=repr)
    assert got == want


def test_export_is_written_by_slice_in_time_order(spark, small_dir, scratch):
    out = os.path.join(scratch, "export")
    write_ordered_export(ordered_export(read_trip_history(spark, small_dir)), out)
    folders = glob.glob(os.path.join(out, "slice_index=*"))
    assert folders
    for path in glob.glob(os.path.join(out, "slice_index=*", "*.parquet")):
        times = pq.read_table(path, columns=["start_time"]).column(0).to_pylist()
        assert times == sorted(times)


def test_replay_resumes_without_repeating_rows(spark, small_dir, scratch):
    trips = read_trip_history(spark, small_dir)
    sinks = replay_metrics(spark, trips, ["driver"], scratch, slices_per_batch=200)
    first = spark_rows(read_family_directory(spark, sinks["driver"], DRIVER))
    replay_metrics(spark, trips, ["driver"], scratch, slices_per_batch=200)   # a restart on the same folder
    assert_same_rows(spark_rows(read_family_directory(spark, sinks["driver"], DRIVER)), first)
    want = closed_windows(window_metrics(trips, DRIVER), trips)
    assert len(first) == want.count()
