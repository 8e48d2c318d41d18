"""Which trips a 30-second event-time watermark would find too late.

Trips are taken in arrival order (message timestamp, then partition, then
offset). A trip's watermark is the latest ``start_time`` among trips that
arrived before it, minus the delay; the trip is late when its 5-minute window
ends at or before that watermark. The first trip has no watermark.

The running maximum over the arrival order is computed in two levels, so no
step puts all trips in one task: the trips are range-partitioned by arrival
order into parts of about equal row counts, however many arrive in one minute;
a small table of per-part maxima gives each part the maximum of all earlier
parts, and a window within the part that of its earlier trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.session import written

WINDOW_MICROS = 5 * 60 * 1_000_000
DELAY_MICROS = 30 * 1_000_000
ARRIVAL_ORDER = ["arrival", "partition", "offset"]


def with_watermark_at_arrival(trips: DataFrame, delay_micros: int = DELAY_MICROS) -> DataFrame:
    """Decoded trips with a ``watermark`` column: what the watermark was when each arrived.

    The trips are written once in arrival order, with their part number; both
    levels read that copy, so messages are decoded once.
    """
    timed = (trips.where(F.col("start_time").isNotNull()).repartitionByRange(*ARRIVAL_ORDER)
             .withColumn("_part", F.spark_partition_id()))
    timed = written(timed, "trips-by-arrival")
    maxima = timed.groupBy("_part").agg(F.max("start_time").alias("_part_max"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    maxima = maxima.select("_part", F.max("_part_max").over(earlier).alias("_before_part"))
    order = Window.partitionBy("_part").orderBy(*ARRIVAL_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    latest = F.greatest(F.col("_before_part"), F.max("start_time").over(order))
    return (timed.join(F.broadcast(maxima), "_part")  # one row per part
            .withColumn("watermark", F.timestamp_micros(F.unix_micros(latest) - F.lit(delay_micros)))
            .drop("_part", "_before_part"))


def late_trips(trips: DataFrame, window_micros: int = WINDOW_MICROS,
               delay_micros: int = DELAY_MICROS) -> DataFrame:
    """One row per late trip: position, trip id, start, arrival, window start and watermark."""
    marked = with_watermark_at_arrival(trips.select("partition", "offset", "trip_id", "start_time", "arrival"), delay_micros)
    start_us = F.unix_micros("start_time")
    window_start_us = start_us - F.pmod(start_us, F.lit(window_micros))
    window_end = F.timestamp_micros(window_start_us + F.lit(window_micros))
    return (marked.where(window_end <= F.col("watermark"))
            .select("partition", "offset", "trip_id", "start_time", "arrival",
                    F.timestamp_micros(window_start_us).alias("window_start"), "watermark"))
