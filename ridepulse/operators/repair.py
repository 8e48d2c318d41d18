"""Repairing what streams and producers left behind: late trips, repeated messages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.operators.lateness import WINDOW_MICROS, with_watermark_at_arrival
from ridepulse.operators.metrics import MEASURES, family, window_metrics
from ridepulse.schemas import TRIP_COLUMNS
from ridepulse.sources.metric_store import FAMILIES


def latest_trips(trips: DataFrame) -> DataFrame:
    """Each trip once, as its last message in arrival order has it, with its ``message_count``.

    ``trips`` are decoded messages. Ids compare as exact text; messages without a
    trip id can't be matched and stay rows of their own. Nulls of the last message
    are kept. The last message is found by a partial maximum, so a trip that is
    sent again and again costs one row per task in the shuffle.
    """
    order = ["arrival", "partition", "offset"]
    others = [name for name in TRIP_COLUMNS if name != "trip_id"]
    alone = F.when(F.col("trip_id").isNull(), F.struct("partition", "offset"))
    last = (trips.groupBy("trip_id", alone.alias("_alone"))
            .agg(F.max(F.struct(*order, *others)).alias("last"), F.count("*").alias("message_count")))
    return last.select("trip_id", *[F.col(f"last.{name}").alias(name) for name in others], "message_count")


def late_corrections(trips: DataFrame) -> DataFrame:
    """Complete metric rows of every key and window that a late trip belongs to, for all families.

    A trip is late if the watermark had passed its window when it arrived. The
    rows count all trips of their window, late or not, and say how many were late.
    """
    start = F.unix_micros("start_time")
    window_start = start - F.pmod(start, F.lit(WINDOW_MICROS))
    trips = (with_watermark_at_arrival(trips).withColumn("_window", F.timestamp_micros(window_start))
             .withColumn("_late", F.coalesce(
                 F.timestamp_micros(window_start + F.lit(WINDOW_MICROS)) <= F.col("watermark"), F.lit(False))))

    def corrected(name: str) -> DataFrame:
        fam = family(name)
        mean, *_, amount = MEASURES[name]
        keys = [*fam.keys, "_window"]
        late = trips.where("_late").groupBy(*[F.col(key).alias(f"late_{key}") for key in keys]).agg(
            F.count("*").alias("late_count"))
        touched = trips.join(late, [F.col(key).eqNullSafe(F.col(f"late_{key}")) for key in keys], "left_semi")
        rows = window_metrics(touched, fam).withColumn("_window", F.col("window_start"))
        rows = rows.join(late, [F.col(key).eqNullSafe(F.col(f"late_{key}")) for key in keys])

        def column(source: str, kind: str):
            return F.col(source) if source in rows.columns else F.lit(None).cast(kind)

        return rows.select(
            F.lit(name).alias("family"), column(f"{name}_id", "string").alias("entity_id"),
            column("start_location_id", "int").alias("start_location_id"),
            column("end_location_id", "int").alias("end_location_id"), "window_start", "window_end", "trip_count",
            "late_count", F.col(mean).alias("avg_value"), column("total_distance", "double").alias("total_distance"),
            F.col(amount).alias("total_amount"))

    return reduce(DataFrame.unionByName, map(corrected, FAMILIES))
