"""Record shapes shared by readers, jobs and sinks."""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

# The trip record, in payload order. Kinds drive the decoding rules.
TRIP_FIELD_KINDS: list[tuple[str, str]] = [
    ("trip_id", "text"),
    ("driver_id", "text"),
    ("passenger_id", "text"),
    ("start_time", "time"),
    ("end_time", "time"),
    ("start_location_id", "int"),
    ("end_location_id", "int"),
    ("distance_km", "double"),
    ("duration_min", "double"),
    ("price", "double"),
    ("surge_multiplier", "double"),
    ("vehicle_type", "text"),
]

_SPARK_TYPE = {"text": StringType(), "time": TimestampType(), "int": IntegerType(),
               "double": DoubleType()}

TRIP_COLUMNS = [name for name, _ in TRIP_FIELD_KINDS]

TRIP = StructType([StructField(n, _SPARK_TYPE[k]) for n, k in TRIP_FIELD_KINDS])

# A topic record as a Kafka-style source delivers it (value already text).
TOPIC_MESSAGE = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("value", StringType()),
])

DECODED_TRIP = StructType([
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("arrival", TimestampType()),
    *TRIP.fields,
])

# An object of the metric bucket, as listed with its content.
METRIC_OBJECT = StructType([
    StructField("object_key", StringType()),
    StructField("size", LongType()),
    StructField("last_modified", TimestampType()),
    StructField("body", StringType()),
])

LOOKUP_REQUEST = StructType([
    StructField("request_id", LongType()),
    StructField("requested_at", TimestampType()),
    StructField("route", StringType()),
    StructField("entity_id", StringType()),
    StructField("start_location_id", IntegerType()),
    StructField("end_location_id", IntegerType()),
    StructField("start_param", StringType()),
    StructField("end_param", StringType()),
])
