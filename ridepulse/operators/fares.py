"""The usual fare of a trip, learned from all trips, and how far each price is off it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.session import written

#: Passes over the trips, and the difference (in currency) below which all prices count alike.
PASSES, CENT = 12, 0.01
#: Larger measures count as this large, so that every fare is a finite number.
LARGEST = 1e100

_PARTS = ["base", "far", "long"]


def usual_fare(trips: DataFrame) -> np.ndarray:
    """What the typical fare charges for a trip, a kilometre and a minute, from ``price`` and the three parts.

    Minimises the sum of absolute differences, as a median does, by least squares
    that weigh each trip by its last difference. A wrong price then pulls no harder
    than a slightly wrong one, and a very long trip no harder than a short one. Each
    pass brings nine sums to the driver.
    """
    rates = np.zeros(3)
    size = F.greatest(*[F.abs(part) for part in _PARTS], F.lit(CENT))
    scaled = trips.select((F.col("price") / size).alias("price"), size.alias("size"), *[(F.col(part) / size).alias(part) for part in _PARTS])
    pairs = [(row, column) for row in range(3) for column in range(row, 3)]
    for _ in range(PASSES):
        fare = sum(F.col(part) * float(rate) for part, rate in zip(_PARTS, rates, strict=True))
        weight = 1 / F.greatest(F.abs(F.col("price") - fare), CENT / F.col("size"))
        sums = scaled.agg(*[F.sum(weight * F.col(_PARTS[row]) * F.col(_PARTS[column])) for row, column in pairs],
                          *[F.sum(weight * F.col("price") * F.col(part)) for part in _PARTS]).first()
        if sums[0] is None:
            break
        squares = np.zeros((3, 3))
        for (row, column), total in zip(pairs, sums, strict=False):
            squares[row, column] = squares[column, row] = total
        rates = np.linalg.lstsq(squares, np.array(sums[len(pairs):]), rcond=1e-12)[0]
    return rates


def fare_audit(trips: DataFrame) -> DataFrame:
    """Every trip with a finite price, distance and duration, its ``expected_fare`` and the ``deviation`` from it.

    A fare is a base, a rate per kilometre and a rate per minute, times the surge
    multiplier (1 if unknown). Repeated and revised trips each have a row, and negative
    and zero prices stay.
    """
    def bounded(column: Column) -> Column:
        return F.greatest(F.least(column, F.lit(LARGEST)), F.lit(-LARGEST))

    for name in ("price", "distance_km", "duration_min"):
        trips = trips.where(F.abs(name) < float("inf"))  # NaN is larger than infinity
    surge = bounded(F.coalesce(F.nanvl("surge_multiplier", F.lit(1.0)), F.lit(1.0)))
    parts = [surge.alias("base"), (surge * bounded(F.col("distance_km"))).alias("far"), (surge * bounded(F.col("duration_min"))).alias("long")]
    rates = usual_fare(written(trips.select(bounded(F.col("price")).alias("price"), *parts), "fare-parts"))
    fare = sum(part * float(rate) for part, rate in zip(parts, rates, strict=True))
    return (trips.select("trip_id", "driver_id", "passenger_id", "start_time", "price", fare.alias("expected_fare"))
            .withColumn("deviation", F.col("price") - F.col("expected_fare")))
