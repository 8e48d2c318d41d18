"""The metric store: which objects are data files, how lines are read, not-found."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from py4j.protocol import Py4JJavaError

from ridepulse.schemas import METRIC_OBJECT
from ridepulse.sources.metric_store import (DRIVER, LOCATION, MetricsNotFound, list_data_files,
                                            read_store_objects, require_data_files, scan_family)

WHEN = dt.datetime(2026, 3, 1)
LINE_A = ('{"driver_id":"D1","trip_count":2,"avg_duration":3.5,"total_distance":4.0,'
          '"total_revenue":5.25,"window_start":"2026-02-28 10:00:00","window_end":"2026-02-28 10:05:00"}')
LINE_B = ('{"driver_id":"D2","trip_count":1,"avg_duration":null,"extra":1,'
          '"window_start":"2026-02-28T10:05:00.000","window_end":"2026-02-28T10:10:00.000"}')


def objects(spark, items):
    return spark.createDataFrame([(k, len(b), WHEN, b) for k, b in items], METRIC_OBJECT)


BUCKET = [
    ("driver-metrics-5min/", ""),                                        # directory marker
    ("driver-metrics-5min/part-1-0-0", LINE_A + "\n" + LINE_B + "\n" + LINE_A + "\n"),
    ("driver-metrics-5min/part-1-0-1", ""),                              # empty committed file
    ("driver-metrics-5min/.part-1-0-2.inprogress.x", LINE_A + "\n" + LINE_A[:30]),
    ("driver-metrics-5min-backup/part-1-0-0", LINE_A + "\n"),
    ("debug/part-9", '{"passenger_id":"P1","price":1.0}\n'),
    ("driver_metrics/part-123.json", '{"count": 1}'),
]


def test_listing_counts_non_empty_lines_of_data_files(spark):
    got = {r["object_key"]: (r["prefix"], r["line_count"])
           for r in list_data_files(objects(spark, BUCKET)).collect()}
    assert got == {
        "driver-metrics-5min/part-1-0-0": ("driver-metrics-5min", 3),
        "driver-metrics-5min/part-1-0-1": ("driver-metrics-5min", 0),
        "driver-metrics-5min-backup/part-1-0-0": ("driver-metrics-5min-backup", 1),
        "debug/part-9": ("debug", 1),
        "driver_metrics/part-123.json": ("driver_metrics", 1),
    }


def test_scan_reads_committed_lines_by_name(spark):
    rows = scan_family(objects(spark, BUCKET), DRIVER).collect()
    assert sorted(r["driver_id"] for r in rows) == ["D1", "D1", "D2"]
    d2 = next(r for r in rows if r["driver_id"] == "D2")
    assert d2["avg_duration"] is None and d2["total_revenue"] is None
    assert d2["window_start"] == dt.datetime(2026, 2, 28, 10, 5)
    d1 = next(r for r in rows if r["driver_id"] == "D1")
    assert (d1["trip_count"], d1["total_revenue"], d1["window_end"]) == (2, 5.25, dt.datetime(2026, 2, 28, 10, 5))


def test_a_broken_committed_line_fails_the_scan(spark):
    broken = BUCKET + [("driver-metrics-5min/part-1-0-3", LINE_A[:40] + "\n")]
    with pytest.raises(Py4JJavaError):
        scan_family(objects(spark, broken), DRIVER).collect()


def test_no_data_file_is_not_found(spark):
    only_markers = [("location-metrics-5min/", ""), ("location-metrics-5min/.part-0.inprogress", "")]
    with pytest.raises(MetricsNotFound):
        require_data_files(objects(spark, only_markers), LOCATION.prefix)
    require_data_files(objects(spark, BUCKET), DRIVER.prefix)


def test_bucket_folder_reads_as_objects(spark, scratch):
    for key, body in BUCKET:
        path = os.path.join(scratch, key)
        if key.endswith("/"):
            os.makedirs(path, exist_ok=True)
            continue
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write(body)
    listed = read_store_objects(spark, scratch)
    keys = {r["object_key"] for r in listed.collect()}
    assert "driver-metrics-5min/part-1-0-0" in keys
    assert not any(k.split("/")[-1].startswith(".") for k in keys)   # hidden in-progress files skipped
    assert sorted(r["driver_id"] for r in scan_family(listed, DRIVER).collect()) == ["D1", "D1", "D2"]
