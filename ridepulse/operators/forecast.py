"""How many trips will start in each zone in each hour of the coming day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.session import written

HOURS = 24


def latest_day(trips: DataFrame) -> dt.datetime | None:
    """The start (UTC) of the latest day on which a trip with a known zone started."""
    days = trips.where("start_location_id IS NOT NULL").agg(F.max(F.floor(F.unix_seconds("start_time") / 86400)).alias("day"))
    day = days.first()["day"]
    return None if day is None else dt.datetime.fromtimestamp(day * 86400, dt.timezone.utc)


def demand_forecast(trips: DataFrame, cutoff: dt.datetime | None = None) -> DataFrame:
    """``start_location_id, hour_start, actual, forecast`` for the 24 hours from ``cutoff`` on, a UTC midnight.

    A zone's trips of the days before are spread over the day as the whole city's are.
    Its own trips in the same hour of those days then correct this expectation, the more
    the further zones are found to differ from the city beyond what chance explains.
    Zones without a trip before the cutoff have no rows, and trips from the cutoff on
    only count in ``actual``. By default the latest day with trips is forecast. Trips
    without a zone or a start don't count.
    """
    cutoff = cutoff or latest_day(trips) or dt.datetime.fromtimestamp(0, dt.timezone.utc)
    start = int(cutoff.timestamp()) // 3600
    hourly = (trips.where("start_location_id IS NOT NULL AND start_time IS NOT NULL")
              .select("start_location_id", F.floor(F.unix_seconds("start_time") / 3600).alias("at")).where(F.col("at") < start + HOURS)
              .withColumn("hour", F.pmod(F.col("at") - start, F.lit(HOURS)).cast("int")))
    # Written, since the steps below read these few rows several times: one per zone and hour of day.
    counts = written(hourly.groupBy("start_location_id", "hour").agg(
        F.count_if(F.col("at") >= start).alias("actual"), F.count_if(F.col("at") < start).alias("n"),
        F.min(F.when(F.col("at") < start, F.col("at"))).alias("first")), "zone-hours")
    city_n, first = counts.agg(F.sum("n"), F.min("first")).first()
    days = -((first - start) // HOURS) if city_n else 1
    zones = counts.groupBy("start_location_id").agg(F.sum("n").alias("zone_n")).where("zone_n > 0")
    city = counts.groupBy("hour").agg(F.sum("n").alias("hour_n"))
    grid = (zones.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(HOURS - 1))))
            .join(counts, ["start_location_id", "hour"], "left").join(city, "hour", "left")
            .fillna(0, ["actual", "n", "hour_n"])
            .withColumn("expected", F.col("zone_n") * F.col("hour_n") / F.lit(city_n or 1)))
    # Counts scatter around their expectation by its own size; what they scatter beyond is the zones' own habit.
    chance, found = grid.agg(F.sum("expected"), F.sum(F.pow(F.col("n") - F.col("expected"), 2))).first()
    trust = max(0.0, 1 - chance / found) if found else 0.0
    return grid.select(
        "start_location_id", F.timestamp_seconds((F.col("hour") + start) * 3600).alias("hour_start"), "actual",
        ((F.col("expected") + trust * (F.col("n") - F.col("expected"))) / days).alias("forecast"))
