"""Streaming 5-minute event-time metrics from the trip topic.

Per family one query: decode the messages with the trip schema, set a
30-second watermark on ``start_time``, aggregate per key and tumbling window,
and append each window once it closes (the watermark passes its end) to the
family's JSON-lines folder. Trips behind the watermark for a closed window are
dropped by Spark's late-row filter. Rejected messages go to a quarantine
folder through a query of their own, so no bad payload is lost silently.

Every query reads the source itself and keeps its own position in its
checkpoint; a restart on the same checkpoint resumes without losing or
repeating rows.

``run_trip_metrics_pipeline`` parses each message only once: a classify
query writes every message, typed or with its reject reason, to an
exactly-once Parquet table, and the family queries stream the accepted trips
from that table. That is the form for running all families together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from ridepulse.functions.decode import (classified_rows, decode_trip_messages,
                                        reject_trip_messages)
from ridepulse.operators.metrics import WATERMARK_DELAY, WINDOW, family, window_metrics
from ridepulse.schemas import DECODED_TRIP, TRIP_COLUMNS
from ridepulse.session import state_partitions
from ridepulse.sources.metric_store import FAMILIES
from ridepulse.sources.topic import read_topic_stream
from ridepulse.streaming.sinks import (EXACT_TIME_FORMAT, METRIC_TRIGGER, UNTIL_CAUGHT_UP,
                                       await_all, start_json_sink)

QUARANTINE = "quarantine/trip-messages"
CLASSIFIED = "classified/trip-messages"


def metric_stream(trips: DataFrame, fam, delay: str = WATERMARK_DELAY,
                  width: str = WINDOW) -> DataFrame:
    """The watermarked, windowed aggregate of one family over a stream of typed trips."""
    return window_metrics(trips.withWatermark("start_time", delay), family(fam), width)


def start_metric_queries(messages: DataFrame, sink_root: str, checkpoint_root: str,
                         families=tuple(FAMILIES), trigger: dict | None = None,
                         quarantine: bool = True, delay: str = WATERMARK_DELAY) -> list[StreamingQuery]:
    """Start one query per family (and the quarantine query) over a message stream.

    Sinks go to ``<sink_root>/<family prefix>`` and ``<sink_root>/quarantine/...``;
    checkpoints to the same relative paths under ``checkpoint_root``.
    """
    trips = decode_trip_messages(messages).select(*TRIP_COLUMNS)
    queries = []
    for name in families:
        fam = family(name)
        queries.append(start_json_sink(metric_stream(trips, fam, delay),
                                       f"{sink_root}/{fam.prefix}",
                                       f"{checkpoint_root}/{fam.prefix}", trigger))
    if quarantine:
        queries.append(start_json_sink(reject_trip_messages(messages), f"{sink_root}/{QUARANTINE}",
                                       f"{checkpoint_root}/{QUARANTINE}", trigger,
                                       time_format=EXACT_TIME_FORMAT))
    return queries


def classified_schema() -> StructType:
    """Rows of the classified message table (``accepted`` is its partition column)."""
    return StructType([*DECODED_TRIP.fields, StructField("value", StringType()),
                       StructField("reason", StringType())])


def start_classify_query(messages: DataFrame, table: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Parse every message once into a Parquet table partitioned by ``accepted``.

    Accepted rows carry the typed trip; rejected rows (``accepted=false``) keep
    the payload and the reason and are the quarantine. The file sink's commit
    log makes the table exactly once, and streams reading the table folder
    read only committed files.
    """
    return (classified_rows(messages).writeStream.format("parquet").outputMode("append")
            .option("path", table).option("checkpointLocation", checkpoint)
            .partitionBy("accepted").trigger(**(trigger or METRIC_TRIGGER)).start())


def read_classified_stream(spark: SparkSession, table: str) -> DataFrame:
    """Accepted trips of the classified table, as a stream of typed trips."""
    return (spark.readStream.schema(classified_schema().add("accepted", "boolean"))
            .parquet(table).where(F.col("accepted")).select(*TRIP_COLUMNS))


def run_trip_metrics_pipeline(spark: SparkSession, messages: DataFrame, sink_root: str,
                              checkpoint_root: str, families=tuple(FAMILIES),
                              trigger: dict | None = None,
                              delay: str = WATERMARK_DELAY) -> list[StreamingQuery]:
    """Metric streams fed by one parse of each message.

    The classify query writes ``<sink_root>/classified/...``; one query per
    family reads its accepted trips and writes the family folder. With a
    bounded trigger (``availableNow``) the classify query finishes first and
    the family queries then run until caught up; otherwise all run together
    and the queries are returned running.
    """
    table = f"{sink_root}/{CLASSIFIED}"
    classify = start_classify_query(messages, table, f"{checkpoint_root}/{CLASSIFIED}", trigger)
    bounded = trigger == UNTIL_CAUGHT_UP
    if bounded:
        await_all([classify])
    trips = read_classified_stream(spark, table)
    queries = [start_json_sink(metric_stream(trips, family(name), delay),
                               f"{sink_root}/{family(name).prefix}",
                               f"{checkpoint_root}/{family(name).prefix}", trigger)
               for name in families]
    if bounded:
        await_all(queries)
    return [classify, *queries]


def run_trip_metrics_job(spark: SparkSession, servers: str, sink_root: str, checkpoint_root: str,
                         topic: str = "trip_topic", trigger: dict | None = None,
                         partitions: int | None = None) -> None:
    """The long-running job: the three metric streams from one topic, until stopped.

    ``partitions`` is the number of state partitions, fixed at the first start;
    by default the session's shuffle partitions.
    """
    messages = read_topic_stream(spark, servers, topic)
    with state_partitions(spark, partitions):
        run_trip_metrics_pipeline(spark, messages, sink_root, checkpoint_root,
                                  trigger=trigger or METRIC_TRIGGER)
    spark.streams.awaitAnyTermination()
