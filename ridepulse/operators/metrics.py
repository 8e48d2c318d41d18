"""Five-minute event-time metrics per driver, passenger and origin-destination pair.

One aggregate per family: group by the family key and the epoch-aligned
tumbling window holding ``start_time`` (half-open ``[start, end)``), count the
trips and aggregate the measures exactly (see ``functions.exact``). The same
function serves batch input and a watermarked stream; the stream only adds
``withWatermark`` before it.

Keys group as exact text (case and white space matter) and a null key is a
group of its own. Trips without a ``start_time`` belong to no window.

Scale: the aggregate is partial on the map side, so a hot key (a partner
fleet's driver id) contributes one partial row per task and window before the
shuffle on ``(key, window)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.exact import exact_aggs, exact_finish
from ridepulse.sources.metric_store import DRIVER, FAMILIES, LOCATION, PASSENGER, MetricFamily

WINDOW = "5 minutes"
WATERMARK_DELAY = "30 seconds"

# measure name -> (trip column, aggregate) for each family
MEASURES = {
    "driver": {"avg_duration": ("duration_min", "avg"), "total_distance": ("distance_km", "sum"),
               "total_revenue": ("price", "sum")},
    "passenger": {"avg_duration": ("duration_min", "avg"), "total_distance": ("distance_km", "sum"),
                  "total_spent": ("price", "sum")},
    "location": {"avg_distance": ("distance_km", "avg"), "total_revenue": ("price", "sum")},
}


def family(name_or_family: str | MetricFamily) -> MetricFamily:
    if isinstance(name_or_family, MetricFamily):
        return name_or_family
    return FAMILIES[name_or_family]


def window_metrics(trips: DataFrame, fam: str | MetricFamily, width: str = WINDOW) -> DataFrame:
    """Metric rows of one family over typed trips (batch, or a stream with a watermark)."""
    fam = family(fam)
    measures = MEASURES[fam.name]
    aggs = [F.count(F.lit(1)).alias("trip_count")]
    for out, (src, how) in measures.items():
        aggs += exact_aggs(F.col(src), out, how)
    grouped = (trips.where(F.col("start_time").isNotNull())
               .groupBy(*fam.keys, F.window("start_time", width).alias("w"))
               .agg(*aggs))
    return grouped.select(*fam.keys, "trip_count",
                          *[exact_finish(m, how) for m, (_, how) in measures.items()],
                          F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"))


def driver_metrics(trips: DataFrame, width: str = WINDOW) -> DataFrame:
    return window_metrics(trips, DRIVER, width)


def passenger_metrics(trips: DataFrame, width: str = WINDOW) -> DataFrame:
    return window_metrics(trips, PASSENGER, width)


def location_metrics(trips: DataFrame, width: str = WINDOW) -> DataFrame:
    return window_metrics(trips, LOCATION, width)


def closed_windows(metrics: DataFrame, trips: DataFrame, delay_seconds: int = 30) -> DataFrame:
    """Rows whose window ends at or before the latest trip start minus the watermark delay.

    That is what an append-mode stream has emitted once it has seen all of
    ``trips``; later windows are still open.
    """
    horizon = trips.select(F.max("start_time") - F.make_interval(secs=F.lit(delay_seconds))).scalar()
    return metrics.where(F.col("window_end") <= horizon)
