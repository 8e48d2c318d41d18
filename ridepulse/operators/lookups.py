"""Lookups over stored metric rows: one request at a time, or a whole request log.

A lookup returns the stored rows of one driver or passenger (exact, case- and
space-sensitive id), or of origin-destination pairs filtered by an optional
origin and an optional destination (each independent, zone 0 is real, a stored
null never matches a given id). Optional time bounds keep windows contained in
``[start, end]``: ``window_start >= start`` and ``window_end <= end``. A bound
is null or '' for none, else a date (midnight) or a date-time in UTC; other
text makes the request invalid. Stored rows are returned as they are: no
re-aggregation, repeats kept, order open. No row is the not-found outcome.

The batch form joins the request log to the stored rows by one text key per
request. A key's result has (its requests) x (its stored rows) rows, and that
product decides into how many cells the key is cut, one for every
``ROWS_PER_CELL`` result rows. Cells form a grid: requests are dealt to its columns
and stored rows to its lines, in such numbers that few of either have to be copied.
Location requests with a missing origin or destination match on key variants:
each stored row is offered under its (origin, destination), (origin, any),
(any, destination) and (any, any) keys, so every request kind is an equi-join.
Outcomes need counts only: identical requests are counted once as a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.timetext import bound_literal, parse_bound, parse_bound_text
from ridepulse.sources.metric_store import DRIVER, LOCATION, PASSENGER, MetricsNotFound

ROWS_PER_CELL = 100_000   # result rows of a key that one join task may produce

BATCH_COLUMNS = ["request_id", "route", "entity_id", "start_location_id", "end_location_id",
                 "window_start", "window_end", "trip_count", "avg_value", "total_distance",
                 "total_amount"]


def _time_filter(rows: DataFrame, start: str | None, end: str | None) -> DataFrame:
    lo, hi = bound_literal(parse_bound_text(start)), bound_literal(parse_bound_text(end))
    if lo is not None:
        rows = rows.where(F.col("window_start") >= lo)
    if hi is not None:
        rows = rows.where(F.col("window_end") <= hi)
    return rows


def driver_lookup(rows: DataFrame, driver_id: str, start: str | None = None,
                  end: str | None = None) -> DataFrame:
    """Stored driver rows of one driver inside the optional bounds (raises InvalidBound)."""
    return _time_filter(rows.where(F.col("driver_id") == F.lit(driver_id)), start, end)


def passenger_lookup(rows: DataFrame, passenger_id: str, start: str | None = None,
                     end: str | None = None) -> DataFrame:
    return _time_filter(rows.where(F.col("passenger_id") == F.lit(passenger_id)), start, end)


def location_lookup(rows: DataFrame, start_location_id: int | None = None,
                    end_location_id: int | None = None, start: str | None = None,
                    end: str | None = None) -> DataFrame:
    if start_location_id is not None:
        rows = rows.where(F.col("start_location_id") == F.lit(int(start_location_id)))
    if end_location_id is not None:
        rows = rows.where(F.col("end_location_id") == F.lit(int(end_location_id)))
    return _time_filter(rows, start, end)


def require_found(rows: DataFrame, what: str = "metrics") -> DataFrame:
    """Return ``rows`` or raise MetricsNotFound when none matched (a limit-1 probe)."""
    if rows.isEmpty():
        raise MetricsNotFound(f"no {what} found")
    return rows


def _pair_key(start: Column, end: Column, any_start: str, any_end: str) -> Column:
    return F.concat_ws(">", F.coalesce(start.cast("string"), F.lit(any_start)), F.coalesce(end.cast("string"), F.lit(any_end)))


def _keyed_requests(requests: DataFrame) -> DataFrame:
    """Requests with parsed bounds, validity and join key; '*' stands for any origin or destination."""
    lo, lo_ok = parse_bound(F.col("start_param"))
    hi, hi_ok = parse_bound(F.col("end_param"))
    key = F.when(F.col("route") == "location",
                 _pair_key(F.col("start_location_id"), F.col("end_location_id"), "*", "*")).otherwise(F.col("entity_id"))
    return requests.select("request_id", "route", key.alias("key"), lo.alias("lo"), hi.alias("hi"),
                           (lo_ok & hi_ok).alias("valid"))


def _keyed_rows(driver_rows: DataFrame, passenger_rows: DataFrame, location_rows: DataFrame) -> DataFrame:
    """All stored rows in the result's columns, with the route and key that ask for them."""
    def entity(rows: DataFrame, route: str, total: str) -> DataFrame:
        return rows.select(
            F.lit(route).alias("route"), F.col(f"{route}_id").alias("key"), F.col(f"{route}_id").alias("entity_id"),
            F.lit(None).cast("int").alias("start_location_id"), F.lit(None).cast("int").alias("end_location_id"),
            "window_start", "window_end", "trip_count", F.col("avg_duration").alias("avg_value"), "total_distance",
            F.col(total).alias("total_amount"))

    start, end, anywhere = F.col("start_location_id"), F.col("end_location_id"), F.lit("*")
    # A stored null is '-', which no request names: it matches 'any' only.
    keys = F.array(_pair_key(start, end, "-", "-"), _pair_key(start, anywhere, "-", "-"),
                   _pair_key(anywhere, end, "-", "-"), _pair_key(anywhere, anywhere, "-", "-"))
    pairs = location_rows.select(
        F.lit("location").alias("route"), F.explode(keys).alias("key"), F.lit(None).cast("string").alias("entity_id"),
        "start_location_id", "end_location_id", "window_start", "window_end", "trip_count",
        F.col("avg_distance").alias("avg_value"), F.lit(None).cast("double").alias("total_distance"),
        F.col("total_revenue").alias("total_amount"))
    return (entity(driver_rows, "driver", "total_revenue").unionByName(entity(passenger_rows, "passenger", "total_spent"))
            .unionByName(pairs))


def key_cells(requests: DataFrame, rows: DataFrame, rows_per_cell: int = ROWS_PER_CELL) -> DataFrame:
    """Per (route, key) asked for and stored, the columns (``across``) and lines (``down``) of its grid of cells.

    A stored row is copied to every column and a request to every line, so a side
    has at most as many as it has rows, and the larger side the more.
    """
    asked = requests.groupBy("route", "key").agg(F.count("*").alias("n_requests"))
    stored = rows.groupBy("route", "key").agg(F.count("*").alias("n_rows"))
    cells = F.expr(f"ceil(n_requests * n_rows / {rows_per_cell})")
    across = F.expr("int(least(n_requests, greatest(1, round(sqrt(cells * n_requests / n_rows)))))")
    return (asked.join(stored, ["route", "key"]).withColumn("cells", cells).withColumn("across", across)
            .select("route", "key", "across", F.expr("int(least(n_rows, ceil(cells / across)))").alias("down")))


def _matches(requests: DataFrame, rows: DataFrame, id_column: str, rows_per_cell: int) -> DataFrame:
    """Every (request, stored row inside its bounds) pair."""
    def dealt(columns: list[str], parts: str) -> Column:
        return F.pmod(F.xxhash64(*columns), F.col(parts)).cast("int")

    def every(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))

    cells = key_cells(requests, rows, rows_per_cell)
    asked = (requests.join(cells, ["route", "key"])
             .withColumn("column", dealt([id_column], "across")).withColumn("line", every("down")).drop("across", "down"))
    stored = (rows.join(cells, ["route", "key"])
              .withColumn("line", dealt(rows.columns, "down")).withColumn("column", every("across")).drop("across", "down"))
    inside = ((F.col("lo").isNull() | (F.col("window_start") >= F.col("lo")))
              & (F.col("hi").isNull() | (F.col("window_end") <= F.col("hi"))))
    return asked.join(stored, ["route", "key", "column", "line"]).where(inside)


def lookup_batch(requests: DataFrame, driver_rows: DataFrame, passenger_rows: DataFrame,
                 location_rows: DataFrame, rows_per_cell: int = ROWS_PER_CELL) -> DataFrame:
    """One row per (request, stored row it returns); invalid and not-found requests give none."""
    asked = _keyed_requests(requests).where("valid")
    rows = _keyed_rows(driver_rows, passenger_rows, location_rows)
    return _matches(asked, rows, "request_id", rows_per_cell).select(*BATCH_COLUMNS)


def lookup_outcomes(requests: DataFrame, driver_rows: DataFrame, passenger_rows: DataFrame,
                    location_rows: DataFrame, rows_per_cell: int = ROWS_PER_CELL) -> DataFrame:
    """Per request: ``ok`` with its row count, ``not_found``, or ``invalid`` (an unreadable bound)."""
    asked = _keyed_requests(requests).withColumn("question", F.xxhash64("route", "key", "lo", "hi"))
    question = ["question", "route", "key", "lo", "hi"]
    rows = _keyed_rows(driver_rows, passenger_rows, location_rows).select("route", "key", "window_start", "window_end")
    counts = (_matches(asked.where("valid").select(*question).distinct(), rows, "question", rows_per_cell)
              .groupBy(*[F.col(c).alias(f"same_{c}") for c in question]).agg(F.count("*").alias("n")))
    # Bounds may be null; the other columns of an answered request are not.
    same = [F.col(c).eqNullSafe(F.col(f"same_{c}")) if c in ("lo", "hi") else F.col(c) == F.col(f"same_{c}")
            for c in question]
    n = F.when(F.col("valid"), F.coalesce("n", F.lit(0))).otherwise(F.lit(0)).cast("long")
    status = F.when(~F.col("valid"), F.lit("invalid")).when(n == 0, F.lit("not_found")).otherwise(F.lit("ok"))
    return asked.join(counts, same, "left").select(
        "request_id", "route", status.alias("status"), n.alias("matched_rows"))


__all__ = ["driver_lookup", "passenger_lookup", "location_lookup", "require_found",
           "lookup_batch", "lookup_outcomes", "DRIVER", "PASSENGER", "LOCATION"]
