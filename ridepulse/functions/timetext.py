"""Time text rules, as Spark column expressions (plus one Python twin).

All parsing here is independent of the session time zone: text without an
offset is read as UTC by appending an explicit ``Z`` before the cast.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payload times: date, T or one space, time, optional fraction, optional Z or +-HH:MM.
PAYLOAD_TIME_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
                        r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z")
_HAS_ZONE = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"

# Lookup bounds: a bare date (midnight), or date, T or one space, time, optional
# fraction and optional Z. No other offsets.
BOUND_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?)?\z"
_BOUND_RE = re.compile(BOUND_PATTERN.replace(r"\z", r"\Z"))

# Stored metric windows: 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-ddTHH:mm:ss.SSS', UTC.
STORED_WINDOW_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def _cast_utc(text: Column) -> Column:
    """Cast ISO text that carries a zone (or gets ``Z``) to a timestamp; null if impossible."""
    zoned = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return zoned.try_cast("timestamp")


def truncate_to_millis(ts: Column) -> Column:
    return F.timestamp_millis(F.unix_millis(ts))


def parse_payload_time(raw: Column) -> tuple[Column, Column]:
    """(value, ok) for a payload time field given its raw JSON text.

    Null or ``NaT`` read as null. Anything else must match the payload pattern
    and name a real instant; it is truncated to milliseconds.
    """
    is_null = raw.isNull() | (raw == F.lit("NaT"))
    parsed = F.when(raw.rlike(PAYLOAD_TIME_PATTERN), _cast_utc(raw))
    value = F.when(~is_null, truncate_to_millis(parsed))
    ok = is_null | parsed.isNotNull()
    return value, ok


def parse_bound(raw: Column) -> tuple[Column, Column]:
    """(value, ok) for a lookup bound column. Null or '' mean no bound (value null, ok)."""
    empty = raw.isNull() | (raw == F.lit(""))
    dated = F.when(F.length(raw) == 10, F.concat(raw, F.lit("T00:00:00Z"))).otherwise(raw)
    parsed = F.when(raw.rlike(BOUND_PATTERN), _cast_utc(dated))
    return F.when(~empty, parsed), empty | parsed.isNotNull()


def parse_stored_window(raw: Column) -> Column:
    """A stored window bound, read as UTC; null when the text is not a window time."""
    return F.when(raw.rlike(STORED_WINDOW_PATTERN), _cast_utc(raw))


class InvalidBound(ValueError):
    """A lookup bound that is neither empty nor a readable UTC time."""


def parse_bound_text(text: str | None) -> datetime | None:
    """Python twin of :func:`parse_bound` for a single request parameter.

    Returns a naive UTC datetime, None for no bound, or raises InvalidBound.
    """
    if text is None or text == "":
        return None
    if not _BOUND_RE.match(text):
        raise InvalidBound(f"unreadable time bound {text!r}")
    body = text.rstrip("Z").replace(" ", "T")
    if len(body) == 10:
        body += "T00:00:00"
    main, _, frac = body.partition(".")
    try:
        value = datetime.strptime(main, "%Y-%m-%dT%H:%M:%S")
    except ValueError as exc:
        raise InvalidBound(f"impossible time bound {text!r}") from exc
    if frac:
        value = value.replace(microsecond=int(frac[:6].ljust(6, "0")))
    return value


def bound_literal(value: datetime | None) -> Column | None:
    """A timestamp literal for a parsed bound, independent of the session zone."""
    if value is None:
        return None
    aware = value.replace(tzinfo=timezone.utc)
    micros = int(aware.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def iso_utc_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` in UTC, with ``.ffffff`` only when the fraction is non-zero.

    Built from epoch arithmetic so the session time zone does not matter.
    """
    micros = F.unix_micros(ts)
    secs = F.floor(micros / F.lit(1_000_000)).cast("long")
    frac = (micros - secs * F.lit(1_000_000)).cast("long")
    days = F.floor(secs / F.lit(86_400)).cast("int")
    sod = (secs - days.cast("long") * F.lit(86_400)).cast("int")

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    clock = F.concat_ws(":", two(F.floor(sod / 3600)), two(F.floor((sod % 3600) / 60)), two(sod % 60))
    text = F.concat(F.date_from_unix_date(days).cast("string"), F.lit("T"), clock,
                    F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0")))
                    .otherwise(F.lit("")))
    return F.when(ts.isNotNull(), text)
