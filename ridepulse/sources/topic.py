"""The trip topic as a stream or a batch of Kafka-style records.

Live jobs read the topic with Spark's Kafka source; every job downstream only
needs the columns ``partition, offset, timestamp, value`` with ``value`` as
text, so a retained copy of the topic (a Parquet dump, or files landed by a
connector) can drive the same code in batch or as a file stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.schemas import TOPIC_MESSAGE
from ridepulse.session import session_cores
from ridepulse.sources.tables import table_path

TRIP_TOPIC = "trip_topic"


def kafka_options(servers: str, topic: str = TRIP_TOPIC, starting_offsets: str = "earliest",
                  max_offsets_per_trigger: int | None = None, min_partitions: int | None = None,
                  **extra: str) -> dict[str, str]:
    """Options of the Kafka source for the trip topic.

    ``max_offsets_per_trigger`` bounds a micro-batch, which keeps a backlog
    replay from becoming one giant batch. ``min_partitions`` splits topic
    partitions into more Spark tasks, since decoding costs far more than
    reading and a topic often has fewer partitions than the cluster has cores.
    Each query keeps its own position in its checkpoint, so two queries never
    share a consumer position.
    """
    options = {"kafka.bootstrap.servers": servers, "subscribe": topic,
               "startingOffsets": starting_offsets, "failOnDataLoss": "true"}
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        options["minPartitions"] = str(min_partitions)
    options.update(extra)
    return options


def as_messages(kafka_frame: DataFrame) -> DataFrame:
    """Kafka source rows to the message columns used by every job (value as UTF-8 text)."""
    return kafka_frame.select("topic", "partition", "offset", "timestamp",
                              F.col("value").cast("string").alias("value"))


def read_topic_stream(spark: SparkSession, servers: str, topic: str = TRIP_TOPIC,
                      **options: str) -> DataFrame:
    """The live trip topic as a streaming DataFrame (needs the Kafka connector on the classpath)."""
    options.setdefault("min_partitions", session_cores(spark))
    reader = spark.readStream.format("kafka").options(**kafka_options(servers, topic, **options))
    return as_messages(reader.load())


def read_topic_dump_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A retained topic dump (``trip_messages.parquet`` of ``tables_dir``) read as a stream.

    The dump is one file or a folder of any number of files; a path pattern
    makes the file stream source take either. It tracks what it has read in the
    query checkpoint, which is the consumer position of a file-backed topic.
    All files that are there when a batch starts belong to it: cutting a backlog
    by files could let old trips arrive after the watermark has passed them.
    """
    path = table_path(tables_dir, "trip_messages")
    return spark.readStream.schema(TOPIC_MESSAGE).parquet(f"{path[:-1]}[{path[-1]}]")


def publish_to_kafka(messages: DataFrame, servers: str, topic: str = TRIP_TOPIC) -> None:
    """Send a frame with a text ``value`` column to a topic, one unkeyed message per row."""
    (messages.select(F.col("value").cast("binary").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())
