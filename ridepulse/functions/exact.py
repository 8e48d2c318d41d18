"""Exact decimal aggregation with half-away-from-zero rounding.

Double sums depend on summation order, and rounding a double mean to two
places disagrees across engines on ties (1.005 is 1.00499999... as a double).
The metric families therefore aggregate exactly: each input is taken at its
shortest decimal form, summed without error, and rounded half away from zero.
NaN and infinities are tracked beside the sums, since decimals cannot hold them.

Two paths keep this cheap:

* **Fast path.** A value whose shortest decimal form has at most four decimal
  places (fares, distances and minutes always do) is summed as a long count
  of 1e-4 units. The test is exact: for ``|x| < 1e9`` the doubles are spaced
  finer than 1e-4, so ``round(x * 1e4) / 1e4 == x`` holds exactly when ``x``
  is the double nearest to a four-place decimal. Groups holding only such
  values finish in integer arithmetic.
* **Decimal path.** Any other finite value below 1e20 is cast to decimal(38, 18),
  which Spark does through its shortest string, and summed as four longs of nine
  or more digits each. Groups holding such values finish in whole-number decimal
  arithmetic. Of digits beyond the 18th place the sign of their sum is kept, which
  settles rounding ties.
* **Beyond decimals.** Values of 1e20 or more, whose doubles lie thousands apart, are
  added up as doubles, and so is the total of a group from 1e19. No value stops a job.

Every aggregation buffer slot is a number of fixed width, so the hash aggregate keeps
its fixed-width fast path; the rounding work is done once per group.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

DECIMAL = DecimalType(38, 18)
UNITS = 10_000          # fast-path units per 1.0
FAST_LIMIT = 1e9        # |x| below this has a double spacing finer than 1 / UNITS
DECIMAL_LIMIT = 1e20    # decimal-path values must keep 18 decimal places
TOTAL_LIMIT = 1e19      # totals below this can be rounded in decimal arithmetic
_INF = float("inf")
_NAN, _POS, _NEG = 4, 1, 2     # bits of the per-measure flags aggregate


def _units(c: Column) -> Column:
    # rint, not round: Spark's round on doubles goes through BigDecimal. An exact
    # .5 in x * UNITS means a fifth decimal place, which fails the check anyway.
    return F.rint(c * F.lit(float(UNITS)))


def _fast(c: Column) -> Column:
    return (F.abs(c) < F.lit(FAST_LIMIT)) & (_units(c) / F.lit(float(UNITS)) == c)


def _limbs(dec: Column) -> dict[str, Column]:
    """A decimal(38, 18) as longs: billions, the rest of the whole part, and two times nine decimal places.

    Each limb has the sign of the value.
    """
    billion, one = F.lit(10**9).cast("decimal(10,0)"), F.lit(1).cast("decimal(1,0)")
    places = (dec % one) * billion
    return {"high": F.call_function("div", dec, billion), "low": F.call_function("div", dec % billion, one),
            "milli": F.call_function("div", places, one),
            "nano": F.call_function("div", (places % one) * billion, one)}


def exact_aggs(c: Column, name: str, how: str) -> list[Column]:
    """Partial aggregate columns for an exact ``sum`` or ``avg`` of double column ``c``.

    Per measure: fast units, decimal-path limbs and what they leave out, values
    beyond decimals, flags, and for a mean the count; pass them to :func:`exact_finish`.
    """
    finite = ~F.isnan(c) & (F.abs(c) < F.lit(_INF))
    fast = _fast(c)
    huge = finite & (F.abs(c) >= F.lit(DECIMAL_LIMIT))
    dec = F.when(finite & ~fast & ~huge, c.cast(DECIMAL))
    flags = (F.when(F.isnan(c), F.lit(_NAN)).when(c == _INF, F.lit(_POS)).when(c == -_INF, F.lit(_NEG))
             .otherwise(F.lit(0)))
    aggs = [F.sum(F.when(fast, _units(c).cast("long"))).alias(f"{name}__units"),
            *[F.sum(limb).alias(f"{name}__{part}") for part, limb in _limbs(dec).items()],
            F.sum(c - dec.cast("double")).alias(f"{name}__rest"),
            F.sum(F.when(huge, c)).alias(f"{name}__huge"),
            F.bit_or(flags).alias(f"{name}__flags")]
    if how == "avg":
        aggs.append(F.count(F.when(finite, F.lit(1))).alias(f"{name}__n"))
    return aggs


def _rounded_sql(total: str, rest: str, count: str, places: int) -> str:
    """``total`` (in 1e-18 units) over ``count``, rounded half away from zero, as a double.

    Whole numbers throughout: (2|t| + step) div (2 step), with step the units of one result step.
    The sign of ``rest``, which is less than a unit, decides between both sides of a tie.
    """
    step = f"({10 ** (18 - places)}BD * {count})"
    tie = f"CASE WHEN {rest} * sign({total}) < 0 THEN 1BD ELSE 0BD END"
    doubled = f"(2BD * abs({total}) + {step} - {tie})"
    steps = f"(({doubled} - {doubled} % (2BD * {step})) / (2BD * {step}))"
    sign = f"CASE WHEN {total} < 0 THEN -1BD ELSE 1BD END"  # sign() would return a double
    result = f"CAST({sign} * {steps} AS DECIMAL(35,0)) * {Decimal(1).scaleb(-places)}BD"
    return f"CAST(CAST({result} AS STRING) AS DOUBLE)"  # a direct cast rounds twice


def exact_finish(name: str, how: str = "sum", places: int = 2) -> Column:
    """The rounded double from :func:`exact_aggs` columns.

    Null when no input was non-null; NaN when any input was NaN (or both
    infinities occur); an infinity when one occurs; otherwise the exact
    result rounded half away from zero to ``places``: in integer arithmetic
    when every value took the fast path, else in decimal. Results too large for
    that are doubles, where decimal places have no meaning.
    """
    units, high, flags = (F.col(f"{name}__{s}") for s in ("units", "high", "flags"))
    bit = {k: (flags.bitwiseAND(F.lit(v)) != 0)
           for k, v in (("nan", _NAN), ("pos", _POS), ("neg", _NEG))}
    step = UNITS // 10 ** places                     # fast-path units per result step
    count = f"{name}__n" if how == "avg" else "1"
    # |units| / (step * count), rounded half up, in long arithmetic
    magnitude = F.expr(f"(abs({name}__units) * 2 + {step} * {count}) div ({2 * step} * {count})")
    fast = (F.signum(units).cast("long") * magnitude).cast("double") / F.lit(float(10 ** places))

    def whole(part: str) -> str:
        return f"CAST(coalesce({name}__{part}, 0) AS DECIMAL(38,0))"

    total = (f"((({whole('high')} * {10**9}BD + {whole('low')}) * {10**9}BD + {whole('milli')}) * {10**9}BD"
             f" + {whole('nano')} + {whole('units')} * {10**18 // UNITS}BD)")
    count = f"CAST({count} AS DECIMAL(19,0))"
    slow = F.expr(_rounded_sql(total, f"coalesce({name}__rest, 0D)", count, places))
    parts = {"huge": 1, "high": 1e9, "low": 1, "milli": 1e-9, "nano": 1e-18, "units": 1 / UNITS}
    rough = sum((F.coalesce(F.col(f"{name}__{part}").cast("double"), F.lit(0.0)) * F.lit(float(size)) for part, size in parts.items()),
                F.lit(0.0))
    large = F.col(f"{name}__huge").isNotNull() | (F.abs(rough) >= F.lit(TOTAL_LIMIT))
    return (F.when(bit["nan"] | (bit["pos"] & bit["neg"]), F.lit(float("nan")))
            .when(bit["pos"], F.lit(_INF))
            .when(bit["neg"], F.lit(-_INF))
            .when(large, rough / F.expr(f"CAST({count} AS DOUBLE)"))
            .when(units.isNull() & high.isNull(), F.lit(None).cast("double"))
            .when(high.isNull(), fast)
            .otherwise(slow)
            .alias(name))
