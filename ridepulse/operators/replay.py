"""Replay and backfill of the trip history in event-time order.

A replay sends the history to the trip topic slice by slice: slice ``k``
covers ``[t0 + k*width, t0 + (k+1)*width)`` where ``t0`` is the earliest trip
start (slices are anchored at the first trip, not at the epoch), and the last
slice always holds the latest trip. Rows without a start time are in no slice.

The anchor is a scalar subquery, so every job here stays one lazy plan. The
global send position ``seq`` is computed without a single-partition window:
trips are counted per one-second bucket, bucket offsets are prefix sums (per
slice, then across slices, both over tables whose size is bounded by the time
span, not by the data), and each bucket numbers its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.functions.encode import trip_json
from ridepulse.schemas import TRIP_COLUMNS

SLICE_MICROS = 5 * 60 * 1_000_000
BUCKET_MICROS = 1_000_000


def time_extent(trips: DataFrame) -> DataFrame:
    """One row: earliest and latest start time and the number of rows that have one."""
    return trips.agg(F.min("start_time").alias("first_start_time"),
                     F.max("start_time").alias("last_start_time"),
                     F.count("start_time").alias("trip_rows"))


def _anchor_micros(trips: DataFrame) -> Column:
    return trips.select(F.unix_micros(F.min("start_time"))).scalar()


def _micros_to_ts(c: Column) -> Column:
    return F.timestamp_micros(c)


def slice_counts(trips: DataFrame, slice_micros: int = SLICE_MICROS) -> DataFrame:
    """Trips per replay slice, empty slices included with 0."""
    t0 = _anchor_micros(trips)
    timed = trips.where(F.col("start_time").isNotNull())
    counts = (timed.groupBy(((F.unix_micros("start_time") - t0) / F.lit(slice_micros))
                            .cast("long").alias("slice_index"))
              .agg(F.count(F.lit(1)).alias("trip_count")))
    last = F.floor((F.unix_micros(F.max("start_time")) - F.unix_micros(F.min("start_time")))
                   / F.lit(slice_micros)).cast("long")
    every = timed.agg(last.alias("_last")).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("_last"))).alias("slice_index"))
    start = t0 + F.col("slice_index") * F.lit(slice_micros)
    return (every.join(counts, "slice_index", "left")
            .select("slice_index", _micros_to_ts(start).alias("slice_start"),
                    _micros_to_ts(start + F.lit(slice_micros)).alias("slice_end"),
                    F.coalesce("trip_count", F.lit(0)).cast("long").alias("trip_count")))


def with_slice(trips: DataFrame, slice_micros: int = SLICE_MICROS) -> DataFrame:
    """Trips with a start time, tagged ``slice_index`` and ``slice_start`` (no send position)."""
    t0 = _anchor_micros(trips)
    index = F.floor((F.unix_micros("start_time") - t0) / F.lit(slice_micros)).cast("long")
    return (trips.where(F.col("start_time").isNotNull())
            .withColumn("slice_index", index)
            .withColumn("slice_start", _micros_to_ts(t0 + F.col("slice_index") * F.lit(slice_micros))))


def with_send_order(trips: DataFrame, slice_micros: int = SLICE_MICROS,
                    bucket_micros: int = BUCKET_MICROS) -> DataFrame:
    """Trips with a start time, tagged ``slice_index``, ``slice_start`` and ``seq``.

    ``seq`` is a 1-based permutation ascending with ``start_time`` (ties broken
    by the other columns), so ``slice_index`` never decreases as ``seq`` grows.
    """
    if slice_micros % bucket_micros:
        raise ValueError("the slice width must be a multiple of the bucket width")
    per_slice = slice_micros // bucket_micros
    t0 = _anchor_micros(trips)
    rel = F.unix_micros("start_time") - t0
    base = (trips.where(F.col("start_time").isNotNull())
            .withColumn("_bucket", F.floor(rel / F.lit(bucket_micros)).cast("long"))
            .withColumn("slice_index", F.floor(rel / F.lit(slice_micros)).cast("long")))

    counts = (base.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_slice", F.floor(F.col("_bucket") / F.lit(per_slice)).cast("long")))
    before = Window.partitionBy("_slice").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_in_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    slices = counts.groupBy("_slice").agg(F.sum("_n").alias("_slice_n"))
    slices = slices.withColumn(
        "_slice_offset",
        F.coalesce(F.sum("_slice_n").over(Window.orderBy("_slice")
                                          .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    offsets = (counts.join(slices, "_slice")
               .select("_bucket", (F.col("_slice_offset") + F.col("_in_slice")).alias("_offset")))

    # Every column breaks ties, so a retried task numbers revised rows the same way.
    in_bucket = Window.partitionBy("_bucket").orderBy("start_time", *[c for c in TRIP_COLUMNS if c != "start_time"])
    slice_start = _micros_to_ts(t0 + F.col("slice_index") * F.lit(slice_micros))
    return (base.join(offsets, "_bucket")
            .withColumn("seq", (F.row_number().over(in_bucket) + F.col("_offset")).cast("long"))
            .withColumn("slice_start", slice_start)
            .drop("_bucket", "_offset"))


def ordered_export(trips: DataFrame, slice_micros: int = SLICE_MICROS) -> DataFrame:
    """The history in event-time order, tagged with its replay slice and send position."""
    return with_send_order(trips, slice_micros).select("seq", "slice_index", "slice_start", *TRIP_COLUMNS)


def write_ordered_export(export: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write an export partitioned by slice, each slice's rows ordered by start time.

    Range partitioning on the slice keeps a slice's rows together and the
    output folders in slice order; no row passes through the driver. Works for
    frames with or without ``seq``.
    """
    order = ["slice_index", "start_time"] + (["seq"] if "seq" in export.columns else [])
    (export.repartitionByRange("slice_index")
     .sortWithinPartitions(*order)
     .write.mode(mode).partitionBy("slice_index").parquet(path))


def publish_messages(trips: DataFrame, slice_micros: int = SLICE_MICROS) -> DataFrame:
    """One JSON message per trip with a start time, in send order: ``seq, slice_start, trip_id, value``."""
    ordered = with_send_order(trips, slice_micros)
    return ordered.select("seq", "slice_start", "trip_id", trip_json().alias("value"))
