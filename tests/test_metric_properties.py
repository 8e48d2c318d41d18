"""Properties of the window metrics on generated trips."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ridepulse.operators.metrics import window_metrics
from ridepulse.schemas import TRIP

BASE = dt.datetime(2026, 3, 2)
EPOCH = dt.datetime(1970, 1, 1)
FIVE = dt.timedelta(minutes=5)

measure = st.one_of(st.none(), st.just(float("nan")),
                    st.integers(min_value=-5000, max_value=200000).map(lambda c: c / 100),
                    st.floats(min_value=0, max_value=1000, allow_nan=False).map(lambda x: round(x, 3)),
                    st.floats(min_value=-1000, max_value=1000, allow_nan=False))   # many decimal places
trip = st.tuples(
    st.sampled_from(["D1", "D2", "d1", "D1 ", None]),
    st.sampled_from(["P1", "P2", None]),
    st.one_of(st.none(), st.integers(min_value=0, max_value=3 * 3600 * 1000)
              .map(lambda ms: BASE + dt.timedelta(milliseconds=ms))),
    st.sampled_from([0, 1, 17, None]), st.sampled_from([0, 2, None]),
    measure, measure, measure)


def frame(spark, rows):
    full = [(f"T{i}", d, p, s, None, o, e, dist, dur, price, 1.0, "car")
            for i, (d, p, s, o, e, dist, dur, price) in enumerate(rows)]
    return spark.createDataFrame(full, TRIP)


def rounded(values, how):
    present = [v for v in values if v is not None]
    if any(math.isnan(v) for v in present):
        return "nan"
    if not present:
        return None
    # inputs are taken at their shortest decimal form, held to twelve places
    total = sum(Decimal(repr(v)).quantize(Decimal("1e-12"), rounding=ROUND_HALF_UP) for v in present)
    value = total / len(present) if how == "avg" else total
    return float(value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def expected_driver(rows):
    groups = defaultdict(list)
    for d, _, s, _, _, dist, dur, price in rows:
        if s is not None:
            groups[(d, EPOCH + (s - EPOCH) // FIVE * FIVE)].append((dist, dur, price))
    return {k: (len(v), rounded([x[1] for x in v], "avg"), rounded([x[0] for x in v], "sum"),
                rounded([x[2] for x in v], "sum")) for k, v in groups.items()}


def norm(v):
    return "nan" if isinstance(v, float) and math.isnan(v) else v


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(trip, min_size=0, max_size=40))
def test_driver_metrics_equal_exact_decimal_arithmetic(spark, rows):
    got = {(r["driver_id"], r["window_start"]):
           (r["trip_count"], norm(r["avg_duration"]), norm(r["total_distance"]), norm(r["total_revenue"]))
           for r in window_metrics(frame(spark, rows), "driver").collect()}
    assert got == expected_driver(rows)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(trip, min_size=0, max_size=40))
def test_every_family_counts_every_timed_trip(spark, rows):
    df = frame(spark, rows)
    timed = sum(1 for r in rows if r[2] is not None)
    for fam in ("driver", "passenger", "location"):
        counts = [r["trip_count"] for r in window_metrics(df, fam).select("trip_count").collect()]
        assert sum(counts) == timed
