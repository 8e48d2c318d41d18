"""Streaming behaviour on a file-backed topic: lateness, restart, commit log, quarantine.

Each message file is one micro-batch (``maxFilesPerTrigger=1``); files are
written one after another so the source sees them in order. Payloads are made
up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time

from ridepulse.functions.decode import decode_trip_messages
from ridepulse.operators.metrics import window_metrics
from ridepulse.schemas import TOPIC_MESSAGE
from ridepulse.session import state_partitions
from ridepulse.sources.metric_store import DRIVER, read_family_directory
from ridepulse.streaming.metric_streams import (CLASSIFIED, QUARANTINE, run_trip_metrics_pipeline,
                                               start_metric_queries)
from ridepulse.streaming.sinks import UNTIL_CAUGHT_UP, await_all

DAY = dt.datetime(2024, 1, 1)


def payload(driver, minute, second=0.0):
    start = DAY + dt.timedelta(minutes=minute, seconds=second)
    return json.dumps({"trip_id": f"T-{driver}-{minute}-{second}", "driver_id": driver,
                       "passenger_id": "P1", "start_time": start.isoformat(sep=" "),
                       "end_time": None, "start_location_id": 1, "end_location_id": 2,
                       "distance_km": 1.0, "duration_min": 2.0, "price": 3.0,
                       "surge_multiplier": 1.0})


class Topic:
    """A folder of message files, one file per batch, offsets counting up."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.offset = spark, folder, 0
        os.makedirs(folder, exist_ok=True)

    def append(self, values):
        rows = []
        for v in values:
            rows.append(("trip-events", 0, self.offset, DAY + dt.timedelta(hours=1), v))
            self.offset += 1
        out = f"{self.folder}/batch-{self.offset:06d}"
        self.spark.createDataFrame(rows, TOPIC_MESSAGE).coalesce(1).write.parquet(out)
        time.sleep(0.05)

    def stream(self):
        return (self.spark.readStream.schema(TOPIC_MESSAGE).option("maxFilesPerTrigger", "1")
                .option("recursiveFileLookup", "true").parquet(self.folder))


def run(spark, topic, work):
    queries = start_metric_queries(topic.stream(), f"{work}/sink", f"{work}/checkpoints",
                                   families=["driver"], trigger=UNTIL_CAUGHT_UP)
    await_all(queries)
    return {(r["driver_id"], r["window_start"].minute): r["trip_count"]
            for r in read_family_directory(spark, f"{work}/sink/{DRIVER.prefix}", DRIVER).collect()}


def test_lateness_restart_and_commit_log(spark, scratch):
    topic = Topic(spark, f"{scratch}/topic")
    topic.append([payload("a", 1), payload("a", 5, 30)])         # watermark moves to 00:05:00
    topic.append([payload("late1", 2)])                            # still counted: the filter lags a batch
    topic.append([payload("late2", 3), payload("late2", 3, 1), payload("open", 5, 1)])
    topic.append([payload("a", 11)])                               # closes the 00:05 window
    got = run(spark, topic, scratch)
    assert got == {("a", 0): 1, ("late1", 0): 1, ("a", 5): 1, ("open", 5): 1}

    topic.append([payload("a", 16)])                               # restart on the same checkpoint
    got = run(spark, topic, scratch)
    assert got == {("a", 0): 1, ("late1", 0): 1, ("a", 5): 1, ("open", 5): 1, ("a", 10): 1}

    sink = f"{scratch}/sink/{DRIVER.prefix}"
    with open(f"{sink}/part-orphan.json", "w") as f:               # a file no batch committed
        f.write('{"driver_id": "ghost", "trip_count": 9, "window_start": "2024-01-01 00:00:00",'
                ' "window_end": "2024-01-01 00:05:00"}\n')
    assert read_family_directory(spark, sink, DRIVER).count() == 5


def test_closing_edge_needs_the_full_delay(spark, scratch):
    topic = Topic(spark, f"{scratch}/topic")
    topic.append([payload("a", 1), payload("a", 5, 29.999)])
    assert run(spark, topic, scratch) == {}
    topic.append([payload("a", 5, 30)])
    assert run(spark, topic, scratch) == {("a", 0): 1}


def test_rejected_messages_are_quarantined(spark, scratch):
    topic = Topic(spark, f"{scratch}/topic")
    topic.append([payload("a", 1), "{broken", payload("a", 9).replace('"price": 3.0', '"price": "n/a"')])
    run(spark, topic, scratch)
    rejected = spark.read.json(f"{scratch}/sink/{QUARANTINE}").collect()
    assert sorted(r["reason"] for r in rejected) == ["bad_price", "not_object"]


def test_stream_equals_batch_on_closed_windows(spark, scratch):
    times = [(0, 5), (1, 0), (4, 59), (6, 0), (12, 0)]
    values = [payload(d, m, s) for m, s in times for d in ("x", "y")]   # arrivals in time order
    topic = Topic(spark, f"{scratch}/topic")
    for i in range(0, len(values), 3):
        topic.append(values[i:i + 3])
    streamed = run(spark, topic, scratch)
    batch = window_metrics(decode_trip_messages(spark.read.parquet(f"{scratch}/topic/*")), DRIVER)
    want = {(r["driver_id"], r["window_start"].minute): r["trip_count"]
            for r in batch.collect() if r["window_end"] <= DAY + dt.timedelta(minutes=11, seconds=30)}
    assert streamed == want


def test_pipeline_parses_once_and_matches_single_queries(spark, scratch):
    topic = Topic(spark, f"{scratch}/topic")
    topic.append([payload("a", 1), payload("b", 2), "{broken"])
    topic.append([payload("a", 6), payload("c", 7, 1.5)])
    topic.append([payload("b", 12), payload("a", 12).replace('"price": 3.0', '"price": "n/a"')])
    single = run(spark, topic, f"{scratch}/single")
    run_trip_metrics_pipeline(spark, topic.stream(), f"{scratch}/pipe/sink", f"{scratch}/pipe/ck",
                              trigger=UNTIL_CAUGHT_UP)
    classified = spark.read.parquet(f"{scratch}/pipe/sink/{CLASSIFIED}")
    assert classified.count() == 7
    assert sorted(r["reason"] for r in classified.where("NOT accepted").collect()) == ["bad_price", "not_object"]
    piped = {(r["driver_id"], r["window_start"].minute): r["trip_count"]
             for r in read_family_directory(spark, f"{scratch}/pipe/sink/{DRIVER.prefix}", DRIVER).collect()}
    assert piped == single == {("a", 0): 1, ("b", 0): 1, ("a", 5): 1, ("c", 5): 1}


def test_state_partitions_are_restored(spark):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    with state_partitions(spark, 3):
        assert spark.conf.get(key) == "3"
    assert spark.conf.get(key) == before


def test_no_price_stops_a_stream(spark, scratch):
    topic = Topic(spark, f"{scratch}/topic")
    topic.append([payload("a", 1).replace('"price": 3.0', '"price": 1e25'), payload("a", 2), payload("b", 2), payload("b", 9)])
    assert run(spark, topic, scratch) == {("a", 0): 1 + 1, ("b", 0): 1}
    rows = read_family_directory(spark, f"{scratch}/sink/{DRIVER.prefix}", DRIVER).collect()
    assert {r.driver_id: r.total_revenue for r in rows} == {"a": 1e25, "b": 3.0}


def test_a_running_job_takes_new_files_and_goes_on_after_a_restart(spark, scratch):
    """The job as deployed: it isn't bounded, and messages arrive while it runs."""
    topic = Topic(spark, f"{scratch}/topic")

    def run_until(expected):
        with state_partitions(spark, 2):
            queries = run_trip_metrics_pipeline(spark, topic.stream(), f"{scratch}/sink", f"{scratch}/checkpoints",
                                                families=["driver"], trigger={"processingTime": "1 second"})
        try:
            deadline = time.time() + 90
            while time.time() < deadline:
                for minute in waiting[:1]:
                    topic.append([payload("a", waiting.pop(0)), payload(f"d{minute}", minute)])
                time.sleep(1)
                if os.path.exists(f"{scratch}/sink/{DRIVER.prefix}/_spark_metadata/0"):
                    rows = read_family_directory(spark, f"{scratch}/sink/{DRIVER.prefix}", DRIVER).collect()
                    if len(rows) >= expected:
                        return sorted((r.driver_id, r.window_start.minute, r.trip_count) for r in rows)
        finally:
            for query in queries:
                query.stop()
        raise AssertionError("the expected windows were not written")

    waiting = [1, 6, 12]
    assert run_until(4) == [("a", 0, 1), ("a", 5, 1), ("d1", 0, 1), ("d6", 5, 1)]
    waiting = [18]
    assert run_until(6) == [("a", 0, 1), ("a", 5, 1), ("a", 10, 1), ("d1", 0, 1), ("d12", 10, 1), ("d6", 5, 1)]
