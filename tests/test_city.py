"""Demand forecast, fare audit and travel times against plain Python and the laws they promise."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from ridepulse.operators.fares import fare_audit
from ridepulse.operators.forecast import demand_forecast, latest_day
from ridepulse.operators.travel_times import travel_times
from ridepulse.schemas import TRIP, TRIP_COLUMNS
from ridepulse.sources.tables import read_trip_history

UTC = dt.timezone.utc
HOUR = dt.timedelta(hours=1)


def trips_of(spark, rows: list[dict]):
    """Made-up trips; fields that a row leaves out are null."""
    return spark.createDataFrame([tuple(row.get(name) for name in TRIP_COLUMNS) for row in rows], TRIP)


# ---------------------------------------------------------------- demand forecast


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_the_forecast_beats_simple_means(spark, request, which):
    trips = read_trip_history(spark, request.getfixturevalue(which))
    cutoff = latest_day(trips)
    starts = [(r[0], r[1].astimezone(UTC).replace(minute=0, second=0, microsecond=0)) for r in
              trips.select("start_location_id", "start_time").dropna().collect()]
    before, after = (Counter(s for s in starts if (s[1] < cutoff) == early) for early in (True, False))
    days = math.ceil((cutoff - min(hour for _, hour in before)) / dt.timedelta(days=1))
    by_zone, by_hour = Counter(), Counter()
    for (zone, hour), n in before.items():
        by_zone[zone] += n
        by_hour[zone, hour.hour] += n
    rows = {(r.start_location_id, r.hour_start.astimezone(UTC)): r for r in demand_forecast(trips).collect()}
    assert set(rows) == {(zone, cutoff + k * HOUR) for zone in by_zone for k in range(24)}
    assert all(r.actual == after[key] and 0 <= r.forecast < math.inf for key, r in rows.items())
    error = sum((r.forecast - r.actual) ** 2 for r in rows.values())
    assert error <= sum((by_zone[zone] / days / 24 - r.actual) ** 2 for (zone, _), r in rows.items())
    assert error <= sum((by_hour[zone, hour.hour] / days - r.actual) ** 2 for (zone, hour), r in rows.items())


def test_trips_after_the_cutoff_change_only_what_happened(spark, small_dir):
    trips, cutoff = read_trip_history(spark, small_dir), dt.datetime(2026, 3, 4, tzinfo=UTC)
    known = trips.where(F.col("start_time") < F.lit(cutoff))

    def forecasts(frame):
        return {(r.start_location_id, r.hour_start): r.forecast for r in demand_forecast(frame, cutoff).collect()}

    assert forecasts(trips) == forecasts(known) != {}
    assert {r.actual for r in demand_forecast(known, cutoff).collect()} == {0}


def test_no_history_gives_no_forecast(spark):
    assert demand_forecast(trips_of(spark, [])).collect() == []
    assert demand_forecast(trips_of(spark, [{"start_location_id": 3, "start_time": dt.datetime(2026, 3, 2, 5, tzinfo=UTC)}])).collect() == []


# ---------------------------------------------------------------- fares


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_usual_fares_are_close_to_most_prices(spark, request, which):
    trips = read_trip_history(spark, request.getfixturevalue(which))
    rows = fare_audit(trips).collect()
    finite = [r for r in trips.collect() if all(v is not None and math.isfinite(v) for v in (r.price, r.distance_km, r.duration_min))]
    assert Counter((r.trip_id, r.driver_id, r.passenger_id, r.start_time, r.price) for r in rows) == Counter(
        (r.trip_id, r.driver_id, r.passenger_id, r.start_time, r.price) for r in finite)
    assert all(math.isfinite(r.expected_fare) and r.deviation == r.price - r.expected_fare for r in rows)
    assert median(abs(r.deviation) for r in rows) <= 0.02 * median(r.price for r in rows)


def test_no_price_vouches_for_itself(spark):
    rows = [{"trip_id": str(k), "distance_km": k % 37 / 2, "duration_min": 3.0 + k % 23, "surge_multiplier": [1.0, 1.5, None, math.nan][k % 4]}
            for k in range(600)]
    rows.append({"trip_id": "far", "distance_km": 5000.0, "duration_min": 4000.0})
    for row in rows:
        surge = 1.5 if row.get("surge_multiplier") == 1.5 else 1.0
        row["price"] = surge * (3 + row["distance_km"] + row["duration_min"] / 4)
    wild = [{"trip_id": "wild", "distance_km": 1.7e308, "duration_min": -1.0, "surge_multiplier": 2.0, "price": -1.7e308},
            {"trip_id": "nothing", "distance_km": 0.0, "duration_min": 0.0, "surge_multiplier": 0.0, "price": 1.7e308}]

    def fares(changed: list[dict]) -> dict[str, float]:
        return {r.trip_id: r.expected_fare for r in fare_audit(trips_of(spark, changed + wild)).collect()}

    usual = fares(rows)
    assert all(math.isfinite(fare) for fare in usual.values())
    assert all(math.isclose(usual[row["trip_id"]], row["price"], rel_tol=0.01) for row in rows)
    for free in ("0", "far"):
        changed = fares([row | {"price": 0.0} if row["trip_id"] == free else row for row in rows])
        assert all(math.isclose(changed[row["trip_id"]], usual[row["trip_id"]], rel_tol=0.05) for row in rows)


def test_an_audit_without_trips_is_empty(spark):
    assert fare_audit(trips_of(spark, [{"trip_id": "a", "price": 3.0}])).collect() == []


# ---------------------------------------------------------------- travel times


def shortest(rows) -> dict[tuple[int, int], tuple[float, int]]:
    """Every zone tried as a stop between every two others."""
    durations = defaultdict(list)
    for r in rows:
        a, b, minutes = r.start_location_id, r.end_location_id, r.duration_min
        if None not in (a, b, minutes) and a != b and 0 < minutes < math.inf:
            durations[a, b].append(minutes)
    means = {pair: mean(found) for pair, found in durations.items()}
    onward = defaultdict(dict)
    for (a, b), minutes in means.items():
        onward[a][b] = minutes
    for stop in sorted({zone for pair in means for zone in pair} - {0}):
        for a in list(onward):
            if a != stop and stop in onward[a]:
                for b, minutes in onward[stop].items():
                    if a != b:
                        onward[a][b] = min(onward[a].get(b, math.inf), onward[a][stop] + minutes)
    return {(a, b): (means.get((a, b), minutes), len(durations.get((a, b), [])))
            for a, ends in onward.items() for b, minutes in ends.items()}


def check_times(trips) -> dict:
    got = {(r.start_location_id, r.end_location_id): (r.minutes, r.trip_count) for r in travel_times(trips).collect()}
    want = shortest(trips.collect())
    assert set(got) == set(want)
    assert all(math.isclose(got[pair][0], want[pair][0], rel_tol=1e-9) and got[pair][1] == want[pair][1] for pair in want)
    return got


def test_times_are_those_of_trying_every_stop(spark, small_dir):
    assert check_times(read_trip_history(spark, small_dir))


def test_chains_avoid_the_outside_and_leave_measured_pairs_alone(spark):
    legs = [(1, 2, 5.0), (2, 3, 5.0), (1, 3, 60.0), (3, 4, 5.0), (4, 0, 5.0), (0, 9, 5.0), (9, 8, 1.0), (3, 4, 7.0),
            (5, 5, 1.0), (5, None, 1.0), (5, 1, math.nan), (5, 1, math.inf), (5, 1, 0.0), (5, 1, None)]
    legs += [(k, k + 1, 1.0) for k in range(20, 32)]
    got = check_times(trips_of(spark, [{"start_location_id": a, "end_location_id": b, "duration_min": m} for a, b, m in legs]))
    assert got[1, 3] == (60.0, 1) and got[1, 4] == (16.0, 0) and got[1, 0] == (21.0, 0) and got[0, 8] == (6.0, 0)
    assert (1, 9) not in got and (4, 9) not in got and got[20, 32] == (12.0, 0)


def test_no_trips_give_no_times(spark):
    assert travel_times(trips_of(spark, [])).collect() == []
