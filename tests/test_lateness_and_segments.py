"""Late-trip audit and segment aggregates against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ridepulse.functions.decode import decode_trip_messages, reject_trip_messages, segment_records
from ridepulse.operators.lateness import late_trips
from ridepulse.operators.quality import reject_summary
from ridepulse.operators.segments import SEGMENT_KEYS, fan_out_segments, segment_metrics
from ridepulse.sources.tables import read_trip_messages

FIVE_MIN = dt.timedelta(minutes=5)
DELAY = dt.timedelta(seconds=30)
EPOCH = dt.datetime(1970, 1, 1)


def window_start(t):
    return EPOCH + (t - EPOCH) // FIVE_MIN * FIVE_MIN


def brute_late(rows):
    rows = sorted((r for r in rows if r["start_time"] is not None),
                  key=lambda r: (r["arrival"], r["partition"], r["offset"]))
    latest, out = None, []
    for r in rows:
        if latest is not None and window_start(r["start_time"]) + FIVE_MIN <= latest - DELAY:
            out.append((r["partition"], r["offset"], r["trip_id"], r["start_time"],
                        window_start(r["start_time"]), latest - DELAY))
        latest = r["start_time"] if latest is None else max(latest, r["start_time"])
    return sorted(out)


@pytest.mark.parametrize("one_minute", [False, True])
def test_late_trips_match_a_sequential_scan(spark, mid_dir, one_minute):
    trips = decode_trip_messages(read_trip_messages(spark, mid_dir))
    if one_minute:  # a replayed history arrives within minutes
        trips = trips.withColumn("arrival", F.lit(dt.datetime(2026, 3, 9)))
    trips = trips.cache()
    want = brute_late(trips.collect())
    got = sorted((r["partition"], r["offset"], r["trip_id"], r["start_time"], r["window_start"],
                  r["watermark"]) for r in late_trips(trips).collect())
    assert want and got == want


def brute_segments(records, key):
    acc = defaultdict(lambda: [0, 0.0, 0.0, 0.0])
    for r in records:
        a = acc[(r[key], window_start(r["arrival"]))]
        a[0] += 1
        a[1] += r["duration_min"]
        a[2] += r["distance_km"]
        a[3] += r["price"]
    return {k: (n, d / n, dist, p) for k, (n, d, dist, p) in acc.items()}


def close(a, b):
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("segment", sorted(SEGMENT_KEYS))
def test_segments_match_brute_force(spark, odd_dir, segment):
    records = segment_records(read_trip_messages(spark, odd_dir)).cache()
    key = SEGMENT_KEYS[segment]
    want = brute_segments(records.collect(), key)
    got = {(r[key], r["window_start"]): (r["count"], r["avg_duration"], r["total_distance"], r["total_price"])
           for r in segment_metrics(records, key).collect()}
    assert got.keys() == want.keys()
    for k, (n, *vals) in want.items():
        assert got[k][0] == n and all(close(a, b) for a, b in zip(got[k][1:], vals)), k


def test_fan_out_equals_single_segments(spark, small_dir):
    records = segment_records(read_trip_messages(spark, small_dir)).cache()
    fanned = {(r["segment"], r["segment_key"], r["window_start"]): r["count"]
              for r in fan_out_segments(records).collect()}
    single = {}
    for segment, key in SEGMENT_KEYS.items():
        for r in segment_metrics(records, key).collect():
            single[(segment, None if r[key] is None else str(r[key]), r["window_start"])] = r["count"]
    assert fanned == single


def test_reject_summary_counts_every_reject(spark, odd_dir):
    messages = read_trip_messages(spark, odd_dir)
    want = defaultdict(int)
    totals = defaultdict(int)
    hour = dt.timedelta(hours=1)
    for r in messages.select("timestamp").collect():
        totals[EPOCH + (r["timestamp"] - EPOCH) // hour * hour] += 1
    for r in reject_trip_messages(messages).collect():
        want[(EPOCH + (r["arrival"] - EPOCH) // hour * hour, r["reason"])] += 1
    got = {(r["window_start"], r["reason"]): (r["rejected"], r["share"]) for r in reject_summary(messages).collect()}
    assert {k: v[0] for k, v in got.items()} == dict(want)
    for (start, _), (n, share) in got.items():
        assert math.isclose(share, n / totals[start])
