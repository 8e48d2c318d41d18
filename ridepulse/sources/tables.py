"""Parquet tables of a folder: trip history, topic dump, metric bucket, lookup log.

Every reader passes an explicit schema, so a scan reads only the columns a job
selects and filters reach the Parquet reader as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridepulse.schemas import LOOKUP_REQUEST, METRIC_OBJECT, TOPIC_MESSAGE, TRIP

TABLE_SCHEMAS = {
    "trip_log": TRIP,
    "trip_messages": TOPIC_MESSAGE,
    "metric_objects": METRIC_OBJECT,
    "lookup_requests": LOOKUP_REQUEST,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of ``tables_dir`` (``<name>.parquet``) with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_trip_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip history as typed trips; times are UTC instants, nothing dropped or merged."""
    return read_table(spark, tables_dir, "trip_log")


def read_trip_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The retained trip topic as a batch table of Kafka-style records."""
    return read_table(spark, tables_dir, "trip_messages")


def read_metric_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An object listing of the metric bucket with each object's content."""
    return read_table(spark, tables_dir, "metric_objects")


def read_lookup_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lookup_requests")
