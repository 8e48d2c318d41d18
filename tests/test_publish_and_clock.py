"""Ordered publishing, multi-root scans and wall-clock segment windows."""

from __future__ import annotations

import os
import shutil
import time

from pyspark.sql import functions as F

from ridepulse import session
from ridepulse.operators.replay import publish_messages
from ridepulse.sources.metric_store import DRIVER, scan_family_roots
from ridepulse.sources.tables import read_trip_history
from ridepulse.streaming.replay import publish_in_order, publish_to_folder
from ridepulse.streaming.segment_stream import segment_stream
from tests.test_streams import Topic, payload


def test_groups_are_sent_in_slice_order(spark, small_dir, scratch):
    sent = []

    def send(group):
        rows = group.select("seq", "slice_start").collect()
        sent.append((min(r["seq"] for r in rows), max(r["seq"] for r in rows), len(rows)))

    messages = publish_messages(read_trip_history(spark, small_dir))
    groups = publish_in_order(spark, messages, send, scratch, slices_per_send=72)
    assert groups == len(sent) > 1
    assert sum(n for _, _, n in sent) == messages.count()
    for (_, hi, _), (lo, _, _) in zip(sent, sent[1:]):
        assert hi < lo   # every message of a group precedes the next group


def test_slices_are_published_with_one_call_each_and_resumed(spark, small_dir, scratch, monkeypatch):
    handles = []
    monkeypatch.setattr(session, "_file_system", lambda *a, old=session._file_system: handles.append(a) or old(*a))
    messages, topic = publish_messages(read_trip_history(spark, small_dir)), f"{scratch}/topic"
    slices = publish_to_folder(spark, messages, topic, scratch)
    assert slices > 100 and len(handles) < 10
    sent = sorted(os.listdir(topic))
    times = {name: os.stat(f"{topic}/{name}").st_ino for name in sent}
    # Stopped before one slice was sent, and while another one was copied.
    os.rename(f"{topic}/{sent[3]}", f"{scratch}/publish-staged/send_group={int(sent[3][6:])}")
    shutil.copytree(f"{topic}/{sent[5]}", f"{scratch}/publish-staged/send_group={int(sent[5][6:])}")
    assert publish_to_folder(spark, messages, topic, scratch) == slices
    assert {name: os.stat(f"{topic}/{name}").st_ino for name in sent if name != sent[5]} == {
        name: time for name, time in times.items() if name != sent[5]}
    assert spark.read.option("recursiveFileLookup", "true").parquet(topic).count() == messages.count()


def test_union_of_store_roots_keeps_repeats(spark, scratch):
    line = ('{"driver_id":"D1","trip_count":1,"avg_duration":1.0,"total_distance":2.0,'
            '"total_revenue":3.0,"window_start":"2026-03-01 00:00:00","window_end":"2026-03-01 00:05:00"}\n')
    roots = []
    for name in ("a", "b"):
        root = f"{scratch}/{name}"
        spark.createDataFrame([(line.strip(),)], "value string").write.text(root)
        roots.append(root)
    for root in roots:   # the text writer names files part-*.txt, which the family reader accepts
        assert any(f.startswith("part-") for f in os.listdir(root))
    rows = scan_family_roots(spark, roots, DRIVER).collect()
    assert [r["driver_id"] for r in rows] == ["D1", "D1"]


def test_wall_clock_windows_close_with_a_heartbeat(spark, scratch):
    topic = Topic(spark, f"{scratch}/topic")
    topic.append([payload("a", 1), payload("b", 2), payload("a", 3)])
    frame = segment_stream(topic.stream(), wall_clock=True, width="2 seconds", heartbeat=True)
    query = (frame.writeStream.format("memory").queryName("clock_segments")
             .outputMode("append").trigger(processingTime="1 second").start())
    deadline = time.time() + 60
    while time.time() < deadline:
        time.sleep(2)
        if spark.table("clock_segments").where(F.col("segment") == "driver").count() >= 2:
            break
    query.stop()
    rows = spark.table("clock_segments")
    counts = {r["segment_key"]: r["count"] for r in rows.where(F.col("segment") == "driver").collect()}
    assert counts == {"a": 2, "b": 1}
    assert rows.where(F.col("segment_key").isNull() & (F.col("segment") == "driver")).count() == 0
