"""Idle alerts against a walk through all messages in order of arrival, and across restarts."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest

from ridepulse.plans import jobs
from ridepulse.schemas import TOPIC_MESSAGE
from ridepulse.sources.tables import read_trip_messages
from ridepulse.streaming.idle_alerts import ALERT, start_idle_alerts
from ridepulse.streaming.sinks import EXACT_TIME_FORMAT, UNTIL_CAUGHT_UP, await_all

IDLE = dt.timedelta(minutes=30)
DAY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def walk(trips: list[tuple], latest: dt.datetime) -> list[tuple]:
    """Alerts of ``(driver, arrival, end)`` rows, one driver and one trip at a time."""
    drivers = defaultdict(dict)
    for driver, arrival, end in trips:
        drivers[driver][arrival] = max(end, drivers[driver].get(arrival, end))
    alerts = []
    for driver, ends in drivers.items():
        since = due = None
        for arrival, end in sorted(ends.items()):
            if since is None or end > since:
                if since is not None and due < arrival:
                    alerts.append((driver, since, due))
                since, due = end, max(end + IDLE, arrival)
        if due <= latest:
            alerts.append((driver, since, due))
    return sorted(alerts)


def found(frame) -> list[tuple]:
    return sorted((row.driver_id, row.idle_since.astimezone(dt.timezone.utc), row.alerted_at.astimezone(dt.timezone.utc))
                  for row in frame.collect())


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_alerts_are_those_of_a_walk_through_the_topic(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    trips = [(r.driver_id, r.arrival.astimezone(dt.timezone.utc), r.end_time.astimezone(dt.timezone.utc))
             for r in jobs.trip_message_decode(spark, tables_dir).where("driver_id IS NOT NULL AND end_time IS NOT NULL").collect()]
    latest = read_trip_messages(spark, tables_dir).agg({"timestamp": "max"}).first()[0].astimezone(dt.timezone.utc)
    want = walk(trips, latest)
    assert found(jobs.driver_idle_alerts(spark, tables_dir)) == want and want


def at(minute: float) -> dt.datetime:
    return DAY + dt.timedelta(minutes=minute)


def message(offset: int, arrival: float, driver: str | None, end: float | None) -> tuple:
    trip = json.dumps({"driver_id": driver, "end_time": at(end).isoformat() if end is not None else None})
    return "trips", 0, offset, at(arrival), trip if driver else "no trip"


def run(spark, folder: str, batches: list[list[tuple]]) -> list[list[tuple]]:
    """Alerts so far after each batch; every batch is a new start on the same checkpoint. Rows are made up."""
    so_far = []
    for rows in batches:
        spark.createDataFrame(rows, TOPIC_MESSAGE).coalesce(1).write.mode("append").parquet(f"{folder}/topic")
        await_all([start_idle_alerts(spark.readStream.schema(TOPIC_MESSAGE).parquet(f"{folder}/topic"),
                                     f"{folder}/sink", f"{folder}/checkpoint", UNTIL_CAUGHT_UP, delay="0 seconds")])
        so_far.append(found(spark.read.schema(ALERT).option("timestampFormat", EXACT_TIME_FORMAT).json(f"{folder}/sink")))
    return so_far


def test_alerts_come_when_due_and_once_across_restarts(spark, scratch):
    first = ("a", at(10), at(40))
    late = ("b", at(5), at(50))  # this trip arrived more than 30 minutes after its end
    again = ("a", at(70), at(100))
    assert run(spark, scratch, [
        [message(0, 1, "a", 10), message(1, 39, None, None)],
        [message(2, 40, None, None)],                              # only the clock moves: the alert is due
        [message(3, 45, "a", 10), message(4, 46, "a", 9)],         # repeated and earlier trips change nothing
        [message(5, 50, "b", 5), message(6, 60, "a", 70)],
        [message(7, 99, "a", 70), message(8, 100, None, None)],
    ]) == [[], [first], [first], [first, late], [first, again, late]]


def test_a_trip_that_arrives_just_in_time_prevents_the_alert(spark, scratch):
    assert run(spark, scratch, [
        [message(0, 1, "a", 10), message(1, 39, None, None)],
        [message(2, 40, "a", 41), message(3, 70, None, None)],
    ]) == [[], []]
