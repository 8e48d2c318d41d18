"""Coarser periods from finer ones: stored metrics per hour and day, fares from mergeable summaries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.operators.metrics import MEASURES, WINDOW
from ridepulse.sources.metric_store import FAMILIES, MetricFamily, scan_family

#: Size of a fare summary. Quantiles of larger groups are then off by well under a hundredth of the ranks.
SUMMARY_SIZE = 1000
FARE_QUANTILES = {"fare_p10": 0.1, "fare_p50": 0.5, "fare_p90": 0.9}

_KEYS = ["family", "entity_id", "start_location_id", "end_location_id"]
_SUMS = ["trip_count", "weight", "weighted", "total_distance", "total_amount"]


def _family_rows(lines: DataFrame, family: MetricFamily) -> DataFrame:
    """Stored rows of a family with the columns that all families share."""
    objects = lines.select(F.concat("prefix", F.lit("/part-")).alias("object_key"), F.col("line").alias("body"))
    rows = scan_family(objects, family)
    mean, *_, amount = MEASURES[family.name]

    def column(name: str, kind: str):
        return (F.col(name) if name in family.columns else F.lit(None).cast(kind))

    weight = F.when(F.col(mean).isNotNull(), F.col("trip_count"))
    return rows.where("window_start IS NOT NULL").select(
        F.lit(family.name).alias("family"), column(f"{family.name}_id", "string").alias("entity_id"),
        column("start_location_id", "int").alias("start_location_id"),
        column("end_location_id", "int").alias("end_location_id"), "window_start", "trip_count",
        weight.alias("weight"), (weight * F.col(mean)).alias("weighted"),
        column("total_distance", "double").alias("total_distance"), F.col(amount).alias("total_amount"))


def _add_up(rows: DataFrame, period: str) -> DataFrame:
    grouped = rows.groupBy(*_KEYS, F.window("window_start", f"1 {period}").alias("w")).agg(
        *[F.sum(name).alias(name) for name in _SUMS])
    return grouped.select(*_KEYS, F.lit(period).alias("period"), F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"), *_SUMS)


def roll_up_metrics(lines: DataFrame) -> DataFrame:
    """Stored 5-minute metrics of all families added up per hour and day (UTC).

    ``lines`` has every stored line once, as ``sources.metric_store.distinct_lines``
    returns them. Days are made from the hours. Means are weighted by their trips;
    null values count for nothing, and a null id is a key of its own.
    """
    hours = _add_up(reduce(DataFrame.unionByName, [_family_rows(lines, family) for family in FAMILIES.values()]), "hour")
    periods = hours.unionByName(_add_up(hours, "day"))
    mean = F.try_divide(F.col("weighted"), F.col("weight"))
    return periods.select(
        *_KEYS, "period", F.col("window_start").alias("period_start"), F.col("window_end").alias("period_end"),
        "trip_count", mean.alias("avg_value"), "total_distance", "total_amount")


def summarize_fares(trips: DataFrame, width: str = WINDOW) -> DataFrame:
    """``start_location_id, window_start, window_end, fare_count, fares`` per zone and window.

    ``fares`` is a summary of bounded size from which quantiles are read, and which
    combines with others. Trips without a start time or a fare are left out.
    """
    fares = trips.where("start_time IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)")
    grouped = fares.groupBy("start_location_id", F.window("start_time", width).alias("w")).agg(
        F.count("*").alias("fare_count"), F.kll_sketch_agg_double("price", SUMMARY_SIZE).alias("fares"))
    return grouped.select("start_location_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "fare_count", "fares")


def merge_fares(summaries: DataFrame, width: str) -> DataFrame:
    """The summaries of shorter windows combined to longer ones."""
    grouped = summaries.groupBy("start_location_id", F.window("window_start", width).alias("w")).agg(
        F.sum("fare_count").alias("fare_count"), F.kll_merge_agg_double("fares", SUMMARY_SIZE).alias("fares"))
    return grouped.select("start_location_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "fare_count", "fares")


def fare_quantiles(summaries: DataFrame) -> DataFrame:
    """Low, typical and high fares of ``summaries`` for their own windows, hours and days."""
    hours = merge_fares(summaries, "1 hour")
    periods = {"5min": summaries, "hour": hours, "day": merge_fares(hours, "1 day")}
    return reduce(DataFrame.union, [rows.select(
        "start_location_id", F.lit(period).alias("period"), "window_start", "window_end", "fare_count",
        *[F.kll_sketch_get_quantile_double("fares", F.lit(share)).alias(name) for name, share in FARE_QUANTILES.items()])
        for period, rows in periods.items()])
