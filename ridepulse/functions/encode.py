"""Trip to JSON message encoding.

The message is one flat JSON object with every trip column by name: nulls are
JSON null, NaN is a bare ``NaN`` (what the topic's readers accept), and times
are UTC ISO-8601 text with a fraction only when it is non-zero. The object is
assembled from per-field JSON text so that numbers keep their exact double
text and strings get full JSON escaping from Spark itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridepulse.functions.timetext import iso_utc_text
from ridepulse.schemas import TRIP_FIELD_KINDS


def json_string(c: Column) -> Column:
    """JSON text of a string column: a quoted, escaped literal, or ``null``."""
    wrapped = F.to_json(F.array(c.cast("string")))
    return wrapped.substr(F.lit(2), F.length(wrapped) - F.lit(2))


def json_number(c: Column) -> Column:
    """JSON text of a numeric column; NaN stays bare, null is ``null``."""
    text = F.when(F.isnan(c), F.lit("NaN")).otherwise(c.cast("string"))
    return F.coalesce(text, F.lit("null"))


def trip_json(columns: list[tuple[str, str]] = TRIP_FIELD_KINDS) -> Column:
    """One JSON object per row from the named trip columns and their kinds."""
    parts = []
    for name, kind in columns:
        c = F.col(name)
        if kind in ("text",):
            text = json_string(c)
        elif kind == "time":
            text = json_string(iso_utc_text(c))
        else:
            text = json_number(c)
        parts.append(F.concat(F.lit(f'"{name}":'), text))
    return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))
