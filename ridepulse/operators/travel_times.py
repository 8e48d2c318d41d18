"""Travel times between all zones, worked out through other zones where no trip was made."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.session import written

#: The zone that stands for everywhere outside the service area.
OUTSIDE = 0


def travel_times(trips: DataFrame) -> DataFrame:
    """``start_location_id, end_location_id, minutes, trip_count`` per ordered pair of zones.

    A pair with trips has their mean duration. Any other pair has the least sum of
    such means along a chain of zones, and a ``trip_count`` of 0; pairs that no chain
    links are absent. The outside zone is no single place and only begins or ends a chain.
    Trips within a zone, or without both zones and a finite duration above 0, don't count.

    After the mean, tables have a row per pair of zones, however many trips there are.
    Chains grow by one measured pair a pass, and only from pairs that the last pass improved.
    """
    measured = written(
        trips.where("start_location_id != end_location_id AND duration_min > 0").where(F.col("duration_min") < float("inf"))
        .groupBy(F.col("start_location_id").alias("a"), F.col("end_location_id").alias("b"))
        .agg(F.avg("duration_min").alias("minutes"), F.count("*").alias("trip_count")), "measured-pairs")
    onward = measured.where(F.col("a") != OUTSIDE).select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("minutes").alias("more"))
    best = measured.select("a", "b", "minutes", F.lit(True).alias("better"))
    while not best.where("better").isEmpty():
        longer = (best.where("better").join(onward, "b").where("a != c")
                  .groupBy("a", F.col("c").alias("b")).agg(F.min(F.col("minutes") + F.col("more")).alias("found")))
        best = written(best.drop("better").join(longer, ["a", "b"], "full").select(
            "a", "b", F.least("minutes", "found").alias("minutes"),
            F.expr("found IS NOT NULL AND (minutes IS NULL OR found < minutes)").alias("better")), "travel-times")
    return (best.select("a", "b", F.col("minutes").alias("chained")).join(measured, ["a", "b"], "left")
            .select(F.col("a").alias("start_location_id"), F.col("b").alias("end_location_id"),
                    F.coalesce("minutes", "chained").alias("minutes"), F.coalesce("trip_count", F.lit(0)).alias("trip_count")))
