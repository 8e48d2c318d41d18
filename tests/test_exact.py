"""Sums and means equal decimal arithmetic on any input size; no value is an error."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from ridepulse.functions.exact import exact_aggs, exact_finish


def aggregate(spark, groups):
    rows = [(group, value) for group, values in groups.items() for value in values]
    found = (spark.createDataFrame(rows, "g int, x double").groupBy("g")
             .agg(*exact_aggs(F.col("x"), "total", "sum"), *exact_aggs(F.col("x"), "mean", "avg"))
             .select("g", exact_finish("total"), exact_finish("mean", "avg")).collect())
    return {r.g: (r.total, r.mean) for r in found}


def by_hand(values):
    with localcontext() as context:
        context.prec = 80
        total = sum(Decimal(repr(value)) for value in values)
        return tuple(float(x.quantize(Decimal("0.01"), ROUND_HALF_UP)) for x in (total, total / len(values)))


def test_large_tiny_and_mixed_values_are_exact(spark):
    rng = random.Random(1)
    groups = {0: [1e19], 1: [5e18, 5e18], 2: [0.00499999999999999], 3: [1.2345678901234567e-5] * 3,
              4: [0.1 + 0.2, -0.3, 1.005], 5: [-1e19, 1e19, 0.005], 6: [1e-30], 7: [-0.00499999999999999, -1e-17]}
    for group in range(10, 200):
        groups[group] = [rng.choice([rng.uniform(-9, 9), round(rng.uniform(-99, 99), rng.randrange(6)),
                                     rng.uniform(-1e12, 1e12), rng.random() * 1e-3]) for _ in range(rng.randrange(1, 6))]
    assert aggregate(spark, groups) == {group: by_hand(values) for group, values in groups.items()}
    assert aggregate(spark, groups)[1][0] == 1e19 and aggregate(spark, groups)[2][0] == 0.0


def test_values_beyond_decimals_are_added_as_doubles(spark):
    groups = {0: [1e20], 1: [9e19] * 5, 2: [1e300, 2.5, -3e299], 3: [-1e20, 1e20, 7.25], 4: [1e20, 0.1 + 0.2],
              5: [1.7e308, 1.7e308], 6: [float("inf"), 1e25], 7: [float("nan"), 1e25]}
    found = aggregate(spark, groups)
    for group in range(5):
        values = [Decimal(value) for value in groups[group]]
        assert found[group] == pytest.approx((float(sum(values)), float(sum(values) / len(values))), rel=1e-15)
    assert found[5][0] == found[6][0] == float("inf") and found[7][0] != found[7][0]


def test_digits_beyond_the_eighteenth_place_settle_ties(spark):
    groups = {0: [0.005, 1e-30], 1: [0.005, -1e-30], 2: [-0.005, 1e-30], 3: [-0.005, -1e-30], 4: [0.015, -1e-25, 1e-26]}
    assert {group: total for group, (total, _) in aggregate(spark, groups).items()} == {
        0: 0.01, 1: 0.0, 2: 0.0, 3: -0.01, 4: 0.01}
