"""Decoding rules on hand-built payloads (all made up for these tests)."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from ridepulse.functions.decode import (classify_trip_messages, decode_trip_messages,
                                        project_passenger_price, reject_trip_messages,
                                        segment_records)

ARRIVAL = dt.datetime(2026, 3, 2, 8, 0, 0)

GOOD = ('{"trip_id": "T1", "driver_id": "D0000001", "passenger_id": "P00000001", '
        '"start_time": "2026-03-02T08:15:00.123456", "end_time": "2026-03-02 08:30:00", '
        '"start_location_id": 17, "end_location_id": 0, "distance_km": 5.5, '
        '"duration_min": 15.0, "price": 12.5, "surge_multiplier": 1.0, "vehicle_type": "car"}')


def frame(spark, values):
    rows = [("trip-events", 0, i, ARRIVAL, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, "
                                       "timestamp timestamp, value string")


def with_field(name, raw):
    """GOOD with one field's JSON text replaced (or removed when raw is None)."""
    obj = json.loads(GOOD)
    if raw is None:
        obj.pop(name)
        return json.dumps(obj)
    text = json.dumps(obj)
    old = json.dumps({name: obj[name]})[1:-1]
    return text.replace(old, f'"{name}": {raw}')


def reasons(spark, values):
    rows = classify_trip_messages(frame(spark, values)).orderBy("offset").collect()
    return [r["reason"] for r in rows]


def test_good_payload_decodes_with_utc_millisecond_times(spark):
    row = decode_trip_messages(frame(spark, [GOOD])).collect()[0]
    assert row["start_time"] == dt.datetime(2026, 3, 2, 8, 15, 0, 123000)
    assert row["end_time"] == dt.datetime(2026, 3, 2, 8, 30, 0)
    assert (row["start_location_id"], row["end_location_id"]) == (17, 0)
    assert (row["distance_km"], row["price"], row["vehicle_type"]) == (5.5, 12.5, "car")
    assert row["arrival"] == ARRIVAL and row["offset"] == 0


@pytest.mark.parametrize("text,expected", [
    ('"2026-03-02T11:15:00+03:00"', dt.datetime(2026, 3, 2, 8, 15)),
    ('"2026-03-02T08:15:00Z"', dt.datetime(2026, 3, 2, 8, 15)),
    ('"2026-03-02T08:15:00.999999Z"', dt.datetime(2026, 3, 2, 8, 15, 0, 999000)),
    ('"2026-03-02 08:15:00"', dt.datetime(2026, 3, 2, 8, 15)),
    ('"NaT"', None),
    ("null", None),
])
def test_time_forms(spark, text, expected):
    row = decode_trip_messages(frame(spark, [with_field("start_time", text)])).collect()[0]
    assert row["start_time"] == expected


def test_absent_fields_read_as_null(spark):
    row = decode_trip_messages(frame(spark, [with_field("vehicle_type", None)])).collect()[0]
    assert row["vehicle_type"] is None


@pytest.mark.parametrize("field,raw,value", [
    ("price", '"12.5"', 12.5),
    ("price", "-3", -3.0),
    ("price", '"-12.5"', -12.5),
    ("start_location_id", "12.0", 12),
    ("start_location_id", '"12"', 12),
    ("driver_id", "5", "5"),
    ("driver_id", "true", "true"),
    ("driver_id", '"d0000001 "', "d0000001 "),
    ("vehicle_type", '"Car"', "Car"),
])
def test_lenient_field_forms(spark, field, raw, value):
    row = decode_trip_messages(frame(spark, [with_field(field, raw)])).collect()[0]
    assert row[field] == value


def test_bare_nan_in_double_field(spark):
    row = decode_trip_messages(frame(spark, [with_field("price", "NaN")])).collect()[0]
    assert math.isnan(row["price"])


@pytest.mark.parametrize("field,raw", [
    ("price", '"12,50"'),
    ("distance_km", '"n/a"'),
    ("start_location_id", '"zone-17"'),
    ("start_location_id", "12.5"),
    ("start_time", '"02/03/2026 08:15"'),
    ("start_time", '"2026-02-30T08:15:00"'),
    ("end_time", "1772438100"),
    ("trip_id", '{"a": 1}'),
    ("surge_multiplier", '"NaN"'),
])
def test_bad_fields_are_rejected_with_their_name(spark, field, raw):
    assert reasons(spark, [with_field(field, raw)]) == [f"bad_{field}"]


def test_first_bad_field_in_schema_order_is_the_reason(spark):
    bad_both = with_field("price", '"n/a"').replace('"driver_id": "D0000001"', '"driver_id": [1]')
    assert reasons(spark, [bad_both]) == ["bad_driver_id"]


@pytest.mark.parametrize("value", [
    None, "", "null", "[1, 2]", GOOD[:40], "{bad", GOOD + " trailing",
    "{'trip_id': 'T1'}", with_field("driver_id", "NaN"),
])
def test_not_objects(spark, value):
    assert reasons(spark, [value]) == ["not_object"]


def test_every_message_is_decoded_or_rejected(spark):
    values = [GOOD, "", with_field("price", '"x"'), None, GOOD, with_field("start_time", '"NaT"')]
    messages = frame(spark, values)
    kept = decode_trip_messages(messages).count()
    rejected = reject_trip_messages(messages).collect()
    assert kept + len(rejected) == len(values)
    assert {r["reason"] for r in rejected} == {"not_object", "bad_price"}
    assert rejected[0]["value"] in values


def test_debug_projection_reads_only_two_fields(spark):
    values = [GOOD, with_field("start_time", '"garbage"'), with_field("price", '"n/a"'),
              "[]", with_field("passenger_id", "null")]
    rows = project_passenger_price(frame(spark, values)).collect()
    assert sorted((r["passenger_id"] or "", r["price"]) for r in rows) == [
        ("", 12.5), ("P00000001", 12.5), ("P00000001", 12.5)]


def test_segment_records_need_keys_and_measures(spark):
    values = [
        GOOD,
        with_field("vehicle_type", None),            # absent type becomes car
        with_field("vehicle_type", "null"),          # null type becomes car
        with_field("start_location_id", "null"),     # null region is allowed
        with_field("driver_id", "null"),             # a null id stays null
        with_field("start_time", '"garbage"'),       # times are not read
        with_field("driver_id", None),               # missing key: rejected
        with_field("price", "null"),                 # null measure: rejected
        with_field("duration_min", '"n/a"'),         # non-numeric measure: rejected
        with_field("start_location_id", '"zone-1"'),  # unreadable origin: rejected
        "not json",
    ]
    rows = segment_records(frame(spark, values)).orderBy("offset").collect()
    assert [r["offset"] for r in rows] == [0, 1, 2, 3, 4, 5]
    assert [r["vehicle_type"] for r in rows][:3] == ["car", "car", "car"]
    assert rows[0]["region"] == "17" and rows[3]["region"] is None
    assert rows[4]["driver_id"] is None


def test_exponents_only_as_number_tokens(spark):
    number = decode_trip_messages(frame(spark, [with_field("price", "1e-5")])).collect()
    assert number[0]["price"] == 1e-5
    assert reasons(spark, [with_field("price", '"1e-5"')]) == ["bad_price"]


def test_only_one_strict_object_is_accepted(spark):
    inside = with_field("vehicle_type", '"a }], [{ NaN b"')
    nested = GOOD[:-1] + ', "route": [{"zone": 17}, {"zone": 4}], "note": "NaN"}'
    bare, unread = with_field("price", "NaN"), GOOD[:-1] + ', "bonus": NaN}'
    assert reasons(spark, [GOOD, inside, nested, bare]) == [None] * 4
    broken = [f"{GOOD}],[{GOOD}", f"{GOOD}] }}", f'{GOOD}, "end": 1, "more": {GOOD}', unread,
              unread.replace("NaN", "-Infinity"), bare[:-1] + ', "bonus": NaN}', f"{bare}],[{GOOD}"]
    assert reasons(spark, broken) == ["not_object"] * len(broken)
