"""Hours and days of stored metrics, and fare quantiles, against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ridepulse.operators import rollup
from ridepulse.plans import jobs
from ridepulse.schemas import TRIP
from ridepulse.sources.metric_store import FAMILIES, scan_family
from ridepulse.sources.tables import read_metric_objects, read_trip_history

PERIODS = {"5min": 300, "hour": 3600, "day": 86400}


def start_of(time: dt.datetime, period: str) -> dt.datetime:
    seconds = (time - dt.datetime(1970, 1, 1)).total_seconds()
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds // PERIODS[period] * PERIODS[period])


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_stored_metrics_add_up_to_hours_and_days(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    groups = defaultdict(list)
    for name, family in FAMILIES.items():
        # Lines that repeat give equal rows here; no two different lines of the tables do.
        for row in scan_family(read_metric_objects(spark, tables_dir), family).distinct().collect():
            for period in ("hour", "day"):
                if row.window_start:
                    groups[(name, *[row[key] for key in family.keys], period, start_of(row.window_start, period))].append(row)

    def total(values):
        values = [value for value in values if value is not None]
        return sum(values) if values else None

    found = {(r.family, *([r.start_location_id, r.end_location_id] if r.family == "location" else [r.entity_id]), r.period, r.period_start): r
             for r in jobs.metric_store_rollup(spark, tables_dir).collect()}
    assert set(found) == set(groups)
    for key, rows in groups.items():
        mean, *_, amount = rollup.MEASURES[key[0]]
        both = [row for row in rows if row.trip_count is not None and row[mean] is not None]
        weight = sum(row.trip_count for row in both)
        expected = [total(row.trip_count for row in rows), sum(row.trip_count * row[mean] for row in both) / weight if weight else None,
                    None if key[0] == "location" else total(row.total_distance for row in rows), total(row[amount] for row in rows)]
        own = found[key]
        for value, wanted in zip([own.trip_count, own.avg_value, own.total_distance, own.total_amount], expected, strict=True):
            assert value == wanted or math.isclose(value, wanted, rel_tol=1e-9)


def check_quantiles(rows, fares):
    assert {(r.start_location_id, r.period, r.window_start): r.fare_count for r in rows} == {
        key: len(own) for key, own in fares.items()}
    for r in rows:
        own = sorted(fares[r.start_location_id, r.period, r.window_start])
        for name, share in rollup.FARE_QUANTILES.items():
            assert r[name] in own
            assert bisect_left(own, r[name]) <= (share + 0.01) * len(own) and bisect_right(own, r[name]) >= (share - 0.01) * len(own)


def fares_by_window(trips):
    fares = defaultdict(list)
    for r in trips.collect():
        if r.start_time and r.price is not None and not math.isnan(r.price):
            for period in PERIODS:
                fares[r.start_location_id, period, start_of(r.start_time, period)].append(r.price)
    return fares


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_fare_quantiles_are_within_a_hundredth_of_the_ranks(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    check_quantiles(jobs.zone_fare_quantiles(spark, tables_dir).collect(), fares_by_window(read_trip_history(spark, tables_dir)))


def test_merged_summaries_of_many_fares_stay_accurate(spark):
    trips = spark.range(200_000).select(
        F.lit(17).alias("start_location_id"), F.timestamp_seconds(1_772_000_000 + F.col("id") % 80_000).alias("start_time"),
        F.round(F.pow(F.rand(5), 3) * 90, 2).alias("price"))
    trips = trips.select(*[F.col(f.name) if f.name in trips.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in TRIP])
    trips = trips.checkpoint()
    rows = rollup.fare_quantiles(rollup.summarize_fares(trips))
    check_quantiles(rows.where("period != '5min'").collect(), {k: v for k, v in fares_by_window(trips).items() if k[1] != "5min"})
