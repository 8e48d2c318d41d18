"""Trip payload decoding rules.

A payload is one flat JSON object. It is parsed as the only element of an
array, which Spark's reader refuses if anything follows the object. The reader
hands every field over as text when the target type is a string: a JSON string
loses its quotes, a number is rewritten (12.50 as 12.5, 1e7 as 1.0E7), a nested
value comes back as compact JSON, and a bare ``NaN`` as the quoted text
``"NaN"``. The rules below read the trip fields from that text, so one JSON
parse per message serves the typed values and the rejection reason. In the few
cases where the text alone can't tell a string from another value, the payload
is searched for the field's own token.

Field rules:
    text    a JSON string kept exactly; a number or boolean becomes its JSON text
    double  a JSON number, a bare NaN, or a string holding a plain decimal number
    int     an integral JSON number or a string holding an integer (12, 12.0, "12")
    time    yyyy-MM-dd, T or one space, HH:mm:ss, optional fraction, optional Z or
            +-HH:MM (none means UTC), truncated to milliseconds; "NaT" is null
Absent and JSON-null fields read as null; unknown fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from ridepulse.functions.timetext import parse_payload_time
from ridepulse.schemas import TRIP_COLUMNS, TRIP_FIELD_KINDS

# Reader options: strict JSON apart from the non-numeric numbers it allows by default.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}

# Raw text of the non-numeric tokens (NaN, Infinity) that the reader tolerates.
_NON_NUMERIC_TOKEN = r'^"[+-]?(NaN|Infinity|INF)"\z'
_BARE_NAN = '"NaN"'
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_INTEGER_TEXT = r"^[+-]?[0-9]+(\.0+)?\z"
# The reader's form of large and small number tokens. In a JSON string this form is no plain decimal.
_EXPONENT_TEXT = r"^-?[0-9]\.[0-9]+E-?[0-9]+\z"


def raw_schema(names: list[str]) -> ArrayType:
    return ArrayType(StructType([StructField(n, StringType()) for n in names]))


def _strict_object(value: Column) -> Column:
    """Whether a text is one strict JSON value, but for a bare NaN in a numeric trip field.

    The text is parsed again between two fields of an object, of which the last is only
    reached if the text ends where its value does.
    """
    doubles = "|".join(name for name, kind in TRIP_FIELD_KINDS if kind == "double")
    plain = F.regexp_replace(value, rf'("(?:{doubles})"\s*:\s*)NaN\b', "$1null")
    found = F.from_json(F.concat(F.lit('{"value": '), plain, F.lit(', "end": 1}')), "value string, end int",
                        {**JSON_OPTIONS, "allowNonNumericNumbers": "false"})
    return F.coalesce(found["end"] == 1, F.lit(False))


def single_object(value: Column, names: list[str]) -> Column:
    """The fields of a text that is one JSON object, as raw text; null for any other text.

    The closing brace is looked for because the reader stops after the array. The few
    texts that may close the array themselves, or hold a number that JSON doesn't
    know in any field, are parsed a second time.
    """
    parsed = F.from_json(F.concat(F.lit("["), value, F.lit("]")), raw_schema(names), JSON_OPTIONS)
    alone = F.flatten(F.filter(F.array(parsed), lambda found: F.size(found) == 1))  # names the parse, so it runs once
    doubtful = value.rlike(r"\}\s*\]") | value.contains("NaN") | value.contains("INF") | value.contains("Infinity")
    return F.when(value.rlike(r"\}\s*\z") & (~doubtful | _strict_object(value)), F.get(alone, F.lit(0)))


def _token(value: Column, name: str, pattern: str) -> Column:
    """The field's token in the payload if it has the pattern, else an empty text."""
    return F.regexp_extract(value, rf'"{name}"\s*:\s*({pattern})', 1)


def _number_token(value: Column, name: str) -> Column:
    return _token(value, name, "-?[0-9][0-9.eE+-]*")


def _nested(raw: Column) -> Column:
    first = F.substring(raw, 1, 1)
    return (first.isin("{", "[")
            & (F.json_array_length(raw).isNotNull() | F.json_object_keys(raw).isNotNull()))


def read_field(raw: Column, kind: str, value: Column, name: str) -> tuple[Column, Column, Column]:
    """(value, ok, invalid_json) for one field's raw text; ``value`` is the whole payload.

    ``ok`` is false when the field breaks its rule. ``invalid_json`` flags a
    non-numeric token where JSON does not allow one (anywhere but a bare NaN in
    a double field), which makes the whole message not an object.
    """
    token = F.coalesce(raw.rlike(_NON_NUMERIC_TOKEN), F.lit(False))
    exponent = raw.rlike(_EXPONENT_TEXT)
    if kind == "text":
        # Only what looks like a nested value or a rewritten number is looked up in the payload.
        number = F.when(raw.rlike(r"^-?[0-9]+\.[0-9]") | exponent, F.nullif(_number_token(value, name), F.lit("")))
        ok = raw.isNull() | ~_nested(raw) | (_token(value, name, '"') != "")
        return F.coalesce(number, raw), ok, token & (_token(value, name, '"') == "")
    if kind == "double":
        bare_nan = F.coalesce(raw == F.lit(_BARE_NAN), F.lit(False))
        number = raw.rlike(_DECIMAL_TEXT) | (exponent & (_number_token(value, name) != ""))
        found = F.when(bare_nan, F.lit(float("nan"))).when(number, raw.try_cast("double"))
        ok = raw.isNull() | bare_nan | number
        return found, ok, token & ~bare_nan
    if kind == "int":
        digits = F.regexp_extract(raw, r"^([+-]?[0-9]+)", 1)
        large = F.when(exponent & (_number_token(value, name) != ""), raw.try_cast("double"))
        found = (F.when(raw.rlike(_INTEGER_TEXT), digits.try_cast("int"))
                 .when(large == F.floor(large), large.try_cast("int")))
        return found, raw.isNull() | found.isNotNull(), token
    if kind == "time":
        found, ok = parse_payload_time(raw)
        return found, ok, token
    raise ValueError(f"unknown field kind {kind!r}")


def _parsed(messages: DataFrame, names: list[str]) -> DataFrame:
    return messages.withColumn("_raw", single_object(F.col("value"), names))


def _emit(df: DataFrame, head: list, fields: Column, keep=None) -> DataFrame:
    """Project ``head`` and the fields of struct ``fields``, keeping rows where ``keep`` holds.

    The struct is unpacked by a generator (``inline``) rather than a projection
    followed by a filter: a filter on derived columns would be pushed below the
    projection and re-evaluate the JSON parse, once per reference.
    """
    rows = F.array(fields)
    if keep is not None:
        rows = F.filter(rows, keep)
    return df.select(*head, F.inline(rows))


def _trip_struct() -> Column:
    values, bad_fields, invalid_json = [], [], []
    for name, kind in TRIP_FIELD_KINDS:
        value, ok, token = read_field(F.col("_raw")[name], kind, F.col("value"), name)
        values.append(value.alias(name))
        bad_fields.append(F.when(~ok, F.lit(f"bad_{name}")))
        invalid_json.append(token)
    not_object = F.col("_raw").isNull() | F.greatest(*invalid_json)
    reason = F.when(not_object, F.lit("not_object")).otherwise(F.coalesce(*bad_fields))
    return F.struct(reason.alias("reason"), *values)


def _head() -> list:
    return [F.col("partition"), F.col("offset"), F.col("timestamp").alias("arrival")]


def classify_trip_messages(messages: DataFrame) -> DataFrame:
    """Every message with its typed trip fields and a reject ``reason`` (null when accepted).

    ``messages`` has Kafka-style columns ``partition, offset, timestamp, value``
    (value as text). One JSON parse per message.
    """
    return _emit(_parsed(messages, TRIP_COLUMNS), _head() + [F.col("value")], _trip_struct())


def classified_rows(messages: DataFrame) -> DataFrame:
    """One row per message for a table partitioned by ``accepted``: its typed trip, or its payload and the reason."""
    return classify_trip_messages(messages).select(
        "partition", "offset", "arrival", *TRIP_COLUMNS,
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"), "reason",
        F.col("reason").isNull().alias("accepted"))


def decode_trip_messages(messages: DataFrame) -> DataFrame:
    """Typed trips of the messages that decode, with their position and arrival time."""
    out = _emit(_parsed(messages, TRIP_COLUMNS), _head(), _trip_struct(),
                lambda r: r["reason"].isNull())
    return out.drop("reason")


def reject_trip_messages(messages: DataFrame) -> DataFrame:
    """Messages that do not decode, with the payload unchanged and the reason."""
    out = _emit(_parsed(messages, TRIP_COLUMNS), _head() + [F.col("value")],
                F.struct(_trip_struct()["reason"].alias("reason")),
                lambda r: r["reason"].isNotNull())
    return out.select("partition", "offset", "arrival", "value", "reason")


def project_passenger_price(messages: DataFrame) -> DataFrame:
    """``passenger_id, price`` of every message that is an object and reads those two fields.

    No other field is read, so a bad time or id elsewhere does not drop the message.
    """
    names = ["passenger_id", "price"]
    df = _parsed(messages, names)
    pid, pid_ok, pid_tok = read_field(F.col("_raw")["passenger_id"], "text", F.col("value"), "passenger_id")
    price, price_ok, price_tok = read_field(F.col("_raw")["price"], "double", F.col("value"), "price")
    keep = (F.col("_raw").isNotNull() & ~pid_tok & ~price_tok & pid_ok & price_ok)
    fields = F.struct(F.coalesce(keep, F.lit(False)).alias("_keep"),
                      pid.alias("passenger_id"), price.alias("price"))
    return _emit(df, [], fields, lambda r: r["_keep"]).drop("_keep")


# Keys a segment record must carry (a JSON null value still counts as present).
SEGMENT_REQUIRED_KEYS = ["trip_id", "driver_id", "passenger_id", "start_location_id",
                         "duration_min", "distance_km", "price"]
SEGMENT_MEASURES = ["duration_min", "distance_km", "price"]


def segment_records(messages: DataFrame) -> DataFrame:
    """Strict segment records: ids, three measures, vehicle type (default car), region.

    A message is kept when it is a JSON object holding all required keys, its
    three measures are non-null doubles and its origin is null or an int; times
    are not read. ``region`` is the origin zone as decimal text.

    Fields are read with one struct parse. Absent and JSON-null keys both read
    as null there, so only messages with a null required field are parsed a
    second time, as a map, to tell the two apart.
    """
    names = SEGMENT_REQUIRED_KEYS + ["vehicle_type"]
    df = _parsed(messages, names)
    raw = F.col("_raw")
    typed = {}
    conditions = [raw.isNotNull()]
    for name, kind in [("trip_id", "text"), ("driver_id", "text"), ("passenger_id", "text"),
                       ("duration_min", "double"), ("distance_km", "double"), ("price", "double"),
                       ("start_location_id", "int"), ("vehicle_type", "text")]:
        value, ok, token = read_field(raw[name], kind, F.col("value"), name)
        typed[name] = value
        conditions += [~token] if name == "vehicle_type" else [ok, ~token]
    conditions += [typed[k].isNotNull() for k in SEGMENT_MEASURES]
    some_null = F.greatest(*[raw[k].isNull() for k in SEGMENT_REQUIRED_KEYS])
    as_map = F.from_json(F.col("value"), MapType(StringType(), StringType()), {"allowSingleQuotes": "false"})
    all_present = F.size(F.array_intersect(F.map_keys(as_map), F.array(*map(F.lit, SEGMENT_REQUIRED_KEYS))))
    conditions.append(F.when(some_null, all_present == len(SEGMENT_REQUIRED_KEYS)).otherwise(F.lit(True)))
    keep = conditions[0]
    for c in conditions[1:]:
        keep = keep & F.coalesce(c, F.lit(False))
    fields = F.struct(
        F.coalesce(keep, F.lit(False)).alias("_keep"),
        typed["trip_id"].alias("trip_id"), typed["driver_id"].alias("driver_id"),
        typed["passenger_id"].alias("passenger_id"),
        typed["duration_min"].alias("duration_min"), typed["distance_km"].alias("distance_km"),
        typed["price"].alias("price"),
        F.coalesce(typed["vehicle_type"], F.lit("car")).alias("vehicle_type"),
        typed["start_location_id"].cast("string").alias("region"))
    return _emit(df, _head(), fields, lambda r: r["_keep"]).drop("_keep")
