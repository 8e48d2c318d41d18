"""Processing-time segment aggregates: trips per key and 5-minute arrival window.

A segment record (see ``functions.decode.segment_records``) is windowed on its
arrival time, so no record is ever late. Per key and window: ``count``,
``avg_duration`` (sum of minutes over count, 0.0 for no records),
``total_distance`` and ``total_price``, unrounded doubles in which any NaN
input yields NaN.

``segment_metrics`` serves one key; ``fan_out_segments`` serves all four
segments from a single read and a single shuffle by tagging each record with
its four (segment, key) pairs first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = "5 minutes"

# segment name -> key column of the record
SEGMENT_KEYS = {"driver": "driver_id", "passenger": "passenger_id", "region": "region",
                "vehicle": "vehicle_type"}


def _aggs(marker: str | None = None) -> list[Column]:
    counted = F.col(marker) if marker else F.lit(1)
    return [F.count(counted).alias("count"),
            F.sum("duration_min").alias("_duration"),
            F.sum("distance_km").alias("total_distance"),
            F.sum("price").alias("total_price")]


def _finish(*keys: Column | str) -> list:
    avg = F.coalesce(F.try_divide(F.col("_duration"), F.col("count")), F.lit(0.0))
    return [*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            "count", avg.alias("avg_duration"), "total_distance", "total_price"]


def segment_metrics(records: DataFrame, key: str, time_col: str = "arrival",
                    width: str = WINDOW) -> DataFrame:
    """Aggregates of one segment, keyed by column ``key``, windowed on ``time_col``."""
    grouped = records.groupBy(key, F.window(time_col, width).alias("w")).agg(*_aggs())
    return grouped.select(*_finish(key))


def tag_segments(records: DataFrame, segments: dict[str, str] = SEGMENT_KEYS,
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per record and segment: ``segment``, ``segment_key`` plus the measures."""
    pairs = F.array(*[F.struct(F.lit(name).alias("segment"), F.col(col).cast("string").alias("segment_key"))
                      for name, col in segments.items()])
    return records.select(F.col("arrival"), "duration_min", "distance_km", "price", *extra,
                          F.inline(pairs))


def fan_out_segments(records: DataFrame, time_col: str = "arrival", width: str = WINDOW,
                     segments: dict[str, str] = SEGMENT_KEYS, marker: str | None = None) -> DataFrame:
    """All segments in one aggregate: ``segment, segment_key, window_start, ...``.

    With ``marker``, only rows where that column is non-null are counted and
    groups without such rows are dropped after the aggregate; rows without it
    (heartbeats) then only move the watermark.
    """
    if time_col != "arrival":
        records = records.withColumn("arrival", F.col(time_col))
    tagged = tag_segments(records, segments, (marker,) if marker else ())
    grouped = (tagged.groupBy("segment", "segment_key", F.window("arrival", width).alias("w"))
               .agg(*_aggs(marker)))
    if marker:
        grouped = grouped.where(F.col("count") > 0)
    return grouped.select(*_finish("segment", "segment_key"))
