"""Processing-time segment aggregates from one read of the topic.

The messages are read once and projected to strict segment records; each
record is tagged with its four (segment, key) pairs and one stateful aggregate
groups by segment, key and 5-minute arrival window. A zero-delay watermark on
the arrival time closes a window as soon as a later record arrives past its
end. The file sink is partitioned by segment, which gives one JSON-lines folder
per segment (``segment=driver/`` ...) under one commit log, so the four outputs
commit together and exactly once.

The arrival time is the message timestamp by default; ``wall_clock=True`` uses
the clock of the running job instead (Spark's batch time), as a live
processing-time job does. On an idle source such windows stay open until data
arrives again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridepulse.functions.decode import segment_records
from ridepulse.operators.segments import WINDOW, fan_out_segments
from ridepulse.streaming.sinks import EXACT_TIME_FORMAT, METRIC_TRIGGER, start_json_sink


def with_heartbeat(records: DataFrame, rows_per_second: int = 1) -> DataFrame:
    """Records plus a ``rate`` source of empty heartbeat rows, marked by a null ``_record``.

    On the wall clock a window closes only when a later row arrives; the
    heartbeat provides such rows while the topic is idle. Its rows carry no
    measures and are not counted (see ``fan_out_segments(marker=...)``).
    """
    spark = records.sparkSession
    beats = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load()
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in records.schema.fields]
    return (records.withColumn("_record", F.lit(1))
            .unionByName(beats.select(*empty, F.lit(None).cast("int").alias("_record"))))


def segment_stream(messages: DataFrame, wall_clock: bool = False, width: str = WINDOW,
                   heartbeat: bool = False) -> DataFrame:
    records = segment_records(messages)
    marker = None
    if heartbeat:
        records, marker = with_heartbeat(records), "_record"
    if wall_clock:
        records = records.withColumn("arrival", F.current_timestamp())
    return fan_out_segments(records.withWatermark("arrival", "0 seconds"), width=width, marker=marker)


def start_segment_query(messages: DataFrame, sink: str, checkpoint: str,
                        trigger: dict | None = None, wall_clock: bool = False,
                        heartbeat: bool = False) -> StreamingQuery:
    """Start the segment query. A heartbeat only makes sense on the wall clock of a live run."""
    return start_json_sink(segment_stream(messages, wall_clock, heartbeat=heartbeat), sink, checkpoint,
                           trigger or METRIC_TRIGGER, partition_by=["segment"],
                           time_format=EXACT_TIME_FORMAT)
