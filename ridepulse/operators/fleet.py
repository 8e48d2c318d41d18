"""Who is where and when: drivers' busy stretches, vehicle flow per zone, passengers on two trips at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.operators.metrics import WINDOW

_SO_FAR = (Window.unboundedPreceding, -1)


def _merge_overlaps(spans: DataFrame, within: list[str]) -> DataFrame:
    """Merge spans (``busy_start, busy_end, trip_count``) that overlap or touch, apart for each ``within``."""
    order = Window.partitionBy(*within).orderBy("busy_start", "busy_end")
    begins = ~(F.max("busy_end").over(order.rowsBetween(*_SO_FAR)) >= F.col("busy_start"))
    stretch = F.count_if(F.coalesce(F.col("_begins"), F.lit(True))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (spans.withColumn("_begins", begins).withColumn("_stretch", stretch).groupBy(*within, "_stretch")
            .agg(F.min("busy_start").alias("busy_start"), F.max("busy_end").alias("busy_end"),
                 F.sum("trip_count").alias("trip_count")).drop("_stretch"))


def busy_stretches(trips: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """``driver_id, busy_start, busy_end, trip_count, idle_since``: each driver's trips as unbroken stretches.

    Trips that overlap or touch belong together. Those without a driver, or that
    don't end after they start, occupy nobody. ``idle_since`` is the end of the
    stretch before. Trips are merged per driver and hour first, so the trips of a
    fleet that drives under one id are spread over tasks and only its few hourly
    stretches meet in one.
    """
    spans = trips.where("driver_id IS NOT NULL AND end_time > start_time").select(
        "driver_id", F.col("start_time").alias("busy_start"), F.col("end_time").alias("busy_end"),
        F.lit(1).cast("long").alias("trip_count"), F.window("start_time", bucket)["start"].alias("_bucket"))
    merged = _merge_overlaps(_merge_overlaps(spans, ["driver_id", "_bucket"]).drop("_bucket"), ["driver_id"])
    before = F.lag("busy_end").over(Window.partitionBy("driver_id").orderBy("busy_start"))
    return merged.withColumn("idle_since", before)


def zone_flow(trips: DataFrame, width: str = WINDOW) -> DataFrame:
    """Departures, arrivals and running vehicle balance per zone and window.

    A trip departs from its origin at its start and arrives at its destination at
    its end; a missing zone or time drops that side only. ``balance`` is arrivals
    less departures up to and including the window. Only one row per zone and
    window reaches the running sum.
    """
    def side(zone: str, time: str, departures: int) -> DataFrame:
        return trips.where(F.col(zone).isNotNull() & F.col(time).isNotNull()).select(
            F.col(zone).alias("location_id"), F.col(time).alias("time"), F.lit(departures).alias("departs"))

    def total(departs: int) -> Column:
        return F.count_if(F.col("departs") == departs)

    moves = side("start_location_id", "start_time", 1).union(side("end_location_id", "end_time", 0))
    flow = (moves.groupBy("location_id", F.window("time", width).alias("w"))
            .agg(total(1).alias("departures"), total(0).alias("arrivals")))
    so_far = Window.partitionBy("location_id").orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    return flow.select("location_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                       "departures", "arrivals").withColumn(
        "balance", F.sum(F.col("arrivals") - F.col("departures")).over(so_far))


def trip_conflicts(trips: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Trips whose passenger was on another trip at the same time: ``passenger_id, trip_id, start_time, end_time, other_trips``.

    Rows of one passenger and trip are one trip, from their earliest start to their
    latest end. Rows without one of these four values, or that don't end after they
    start, are left out. A trip overlaps all that start before it ends, less those
    that end before it starts, so two running counts tell how many, and no pairs are made.
    The counts run within passenger and hour, and only one row per hour reaches the
    passenger's own running sum; an account with very many trips is thus spread over tasks.
    """
    trips = (trips.where("trip_id IS NOT NULL AND passenger_id IS NOT NULL AND end_time > start_time")
             .groupBy("passenger_id", "trip_id").agg(F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time")))
    # At equal times ends come first: a trip may start when another one ends.
    moments = trips.select("*", F.expr("inline(array(struct(end_time AS time, false AS starts), struct(start_time AS time, true AS starts)))"))
    moments = moments.withColumn("_bucket", F.window("time", bucket)["start"])
    counts = moments.groupBy("passenger_id", "_bucket").agg(
        F.count_if("starts").alias("_starts"), F.count_if(~F.col("starts")).alias("_ends"))
    earlier = Window.partitionBy("passenger_id").orderBy("_bucket").rowsBetween(*_SO_FAR)
    before = counts.select("passenger_id", "_bucket", *[
        F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(name) for name in ("_starts", "_ends")])
    so_far = Window.partitionBy("passenger_id", "_bucket").orderBy("time", "starts").rowsBetween(Window.unboundedPreceding, 0)
    passed = (moments.withColumn("_started", F.count_if("starts").over(so_far))
              .withColumn("_ended", F.count_if(~F.col("starts")).over(so_far)).join(before, ["passenger_id", "_bucket"]))
    others = F.sum(F.expr("if(starts, -_ended - _ends, _started + _starts)")) - 1
    return (passed.groupBy("passenger_id", "trip_id", "start_time", "end_time").agg(others.alias("other_trips"))
            .where("other_trips > 0"))
