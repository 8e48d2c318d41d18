"""Exactly-once JSON-lines sinks for streaming queries.

Spark's file sink writes each micro-batch's files and then records them in the
sink's commit log (``_spark_metadata``); readers of the sink folder see only
committed files, and the query checkpoint makes a restart neither lose nor
repeat a batch. Each query needs its own checkpoint folder.

Stored rows keep null fields (``ignoreNullFields=false``) and write times as
``yyyy-MM-dd HH:mm:ss`` in UTC, the form the lookups read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

STORE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Full-precision form for records whose times are not window bounds.
EXACT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Roll intervals of the deployed sinks: metric files every minute, debug files every 5 s.
METRIC_TRIGGER = {"processingTime": "60 seconds"}
DEBUG_TRIGGER = {"processingTime": "5 seconds"}
UNTIL_CAUGHT_UP = {"availableNow": True}


def start_json_sink(frame: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                    name: str | None = None, partition_by: list[str] | None = None,
                    time_format: str = STORE_TIME_FORMAT) -> StreamingQuery:
    """Append a streaming frame to a JSON-lines folder, exactly once."""
    writer = (frame.writeStream.format("json").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint)
              .option("ignoreNullFields", "false")
              .option("timestampFormat", time_format).option("timeZone", "UTC")
              .trigger(**(trigger or METRIC_TRIGGER)))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for bounded queries (``availableNow``) and re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        error = q.exception()
        if error is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {error}")
