"""Alerts for drivers without a trip for a while, raised while the trip topic runs.

The clock is the arrival of messages. Each driver's state is small: since when
they are idle, when that alert is due, and whether it was raised. A timer on the
state raises the alert once the clock passes its due time, without waiting for
the driver's next trip. State and timers are part of the query's checkpoint, so a
restart neither loses nor repeats an alert.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ridepulse.functions.decode import classify_trip_messages
from ridepulse.streaming.sinks import EXACT_TIME_FORMAT, start_json_sink

IDLE_MINUTES = 30

ALERT = "driver_id string, idle_since timestamp, alerted_at timestamp"
_MICROS = "driver_id string, idle_since long, alerted_at long"


def latest_ends(arrived: np.ndarray, ended: np.ndarray, idle_since: int | None) -> tuple[np.ndarray, np.ndarray]:
    """In order of arrival, the trips that end later than ``idle_since`` and all trips before them."""
    order = np.lexsort((-ended, arrived))
    arrived, ended = arrived[order], ended[order]
    before = np.maximum.accumulate(np.concatenate([[np.iinfo(np.int64).min if idle_since is None else idle_since], ended]))
    later = ended > before[:-1]
    return arrived[later], ended[later]


def _follow_driver(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState, idle: int) -> Iterator[pd.DataFrame]:
    """Alerts of one driver that are settled by new trips or by the clock. Times are in microseconds."""
    since, due, raised = state.get if state.exists else (None, None, True)
    alerts = []
    if state.hasTimedOut:
        alerts, raised = [(since, due)], True
    else:
        trips = [(batch["arrived"].to_numpy(), batch["ended"].to_numpy()) for batch in batches]
        arrived, ended = latest_ends(*map(np.concatenate, zip(*trips, strict=True)), since)
        if len(ended):
            dues = np.maximum(ended + idle, arrived)
            if not raised and due < arrived[0]:
                alerts.append((since, due))
            in_time = np.flatnonzero(dues[:-1] < arrived[1:])
            alerts += zip(ended[in_time].tolist(), dues[in_time].tolist(), strict=True)
            since, due, raised = int(ended[-1]), int(dues[-1]), False
        # A timer goes off once the clock, in whole milliseconds, is past it.
        timer = -(-due // 1000) - 1
        if not raised and timer < state.getCurrentWatermarkMs():
            alerts, raised = [*alerts, (since, due)], True
        elif not raised:
            state.setTimeoutTimestamp(timer)
    state.update((since, due, raised))
    if alerts:
        yield pd.DataFrame([(key[0], *alert) for alert in alerts], columns=["driver_id", "idle_since", "alerted_at"])


def idle_alerts(messages: DataFrame, minutes: int = IDLE_MINUTES, delay: str = "0 seconds") -> DataFrame:
    """``driver_id, idle_since, alerted_at`` from a stream of trip messages.

    ``idle_since`` is the latest end among a driver's trips that have arrived. An
    alert is due ``minutes`` later, or when that trip arrives if this is later
    still, and is raised once unless a trip with a later end arrives by then. Repeated
    messages and trips that end earlier change nothing. Messages that don't decode, or
    without a driver or an end, only move the clock, which counts whole milliseconds.

    Where parts of the topic are read unevenly, ``delay`` holds alerts back for so
    long, so that trips which arrived in time but are read late still count. Trips
    read later than that are dropped.
    """
    # Spark's clock drops fractions of a millisecond; rounded up, it reaches the last message's arrival.
    clock = F.timestamp_millis(F.ceil(F.unix_micros("arrival") / 1000))
    trips = classify_trip_messages(messages).withColumn("clock", clock).withWatermark("clock", delay)
    # Every condition names the clock. Spark would test others before it reads
    # the clock, which would then stand still while no message is a trip.
    for condition in ("reason IS NULL", "driver_id IS NOT NULL", "end_time IS NOT NULL"):
        trips = trips.where(f"{condition} OR clock IS NULL")
    trips = trips.select("driver_id", "clock", F.unix_micros("arrival").alias("arrived"), F.unix_micros("end_time").alias("ended"))
    idle = minutes * 60_000_000

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        return _follow_driver(key, batches, state, idle)

    alerts = trips.groupBy("driver_id").applyInPandasWithState(
        follow, _MICROS, "since long, due long, raised boolean", "append", GroupStateTimeout.EventTimeTimeout)
    return alerts.select("driver_id", *[F.timestamp_micros(name).alias(name) for name in ("idle_since", "alerted_at")])


def start_idle_alerts(messages: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None,
                      minutes: int = IDLE_MINUTES, delay: str = "10 seconds") -> StreamingQuery:
    """Start the alert query; each alert is a JSON line in the ``sink`` folder, written exactly once."""
    return start_json_sink(idle_alerts(messages, minutes, delay), sink, checkpoint,
                           trigger or {"processingTime": "10 seconds"}, time_format=EXACT_TIME_FORMAT)
