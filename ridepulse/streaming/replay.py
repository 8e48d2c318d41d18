"""Backfill: replay the trip history through the streaming metric path, in order.

The history is written once, range-partitioned by start time into one folder per
replay group (consecutive ``slices_per_batch`` slices). The finished folders are
then moved to the stream's folder in ascending order; after each move the
metric queries run until caught up (``availableNow`` on their checkpoints), so
each group is one micro-batch and groups arrive in event-time order. Since
every row of a later group starts no earlier than any row of an earlier group,
no row is ever behind the watermark: the backfill equals the batch metrics on
every window it closes, and the last windows stay open as in a live stream.

The loop on the driver only sequences the groups; the rows are written and
aggregated by Spark jobs, and the number of groups is the time span divided by
the group width, not a function of the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.operators.metrics import WATERMARK_DELAY, family
from ridepulse.operators.replay import SLICE_MICROS, with_slice
from ridepulse.schemas import TRIP_COLUMNS
from ridepulse.session import exists, move_folders, move_once, write_once
from ridepulse.streaming.metric_streams import metric_stream
from ridepulse.streaming.sinks import UNTIL_CAUGHT_UP, await_all, start_json_sink

SLICES_PER_BATCH = 288  # one day of 5-minute slices per micro-batch


def replay_metrics(spark: SparkSession, trips: DataFrame, families, work_dir: str,
                   slices_per_batch: int = SLICES_PER_BATCH, slice_micros: int = SLICE_MICROS,
                   delay: str = WATERMARK_DELAY) -> dict[str, str]:
    """Replay ``trips`` into the metric streams; returns each family's sink folder.

    Re-running with the same ``work_dir`` resumes: a finished staging and every
    group already fed are kept, an unfinished one is written anew, and the metric
    queries continue from their checkpoints, so a restart neither loses nor
    repeats a group.
    """
    staged_dir, feed_dir = f"{work_dir}/staged", f"{work_dir}/feed"
    sinks = {family(f).name: f"{work_dir}/sink/{family(f).prefix}" for f in families}
    width = slice_micros * slices_per_batch
    span = trips.agg((F.unix_micros(F.max("start_time")) - F.unix_micros(F.min("start_time"))).alias("span")).first()[0]
    if span is None:
        return sinks
    group = F.floor(F.col("slice_index") / F.lit(slices_per_batch)).cast("long")
    staged = with_slice(trips, slice_micros).select(*TRIP_COLUMNS, group.alias("replay_group"))
    write_once(staged.repartitionByRange("replay_group", "start_time"), staged_dir, "replay_group")
    schema = staged.select(*TRIP_COLUMNS).schema
    last = span // width
    for index in range(last + 1):
        fed = move_once(spark, f"{staged_dir}/replay_group={index}", f"{feed_dir}/group-{index:06d}")
        if not fed and index < last:
            continue  # no trips in this time, or fed before a restart
        trips_stream = (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
                        .parquet(feed_dir))
        queries = [start_json_sink(metric_stream(trips_stream, f, delay), sinks[family(f).name],
                                   f"{work_dir}/checkpoints/{family(f).prefix}", UNTIL_CAUGHT_UP)
                   for f in families]
        await_all(queries)
    return sinks


def _stage_messages(spark: SparkSession, messages: DataFrame, staged_dir: str, slices_per_send: int) -> int:
    """Write messages once, a folder per group of slices; returns the number of groups."""
    first, last = messages.agg(F.unix_micros(F.min("slice_start")), F.unix_micros(F.max("slice_start"))).first()
    if first is None:
        return 0
    width = SLICE_MICROS * slices_per_send
    group = F.floor((F.unix_micros("slice_start") - F.lit(first)) / F.lit(width)).cast("long")
    staged = messages.withColumn("send_group", group).repartitionByRange("send_group", "seq")
    write_once(staged.sortWithinPartitions("send_group", "seq"), staged_dir, "send_group")
    return (last - first) // width + 1


def publish_to_folder(spark: SparkSession, messages: DataFrame, topic_dir: str, work_dir: str) -> int:
    """Send messages to a file-backed topic, slice by slice in time order.

    A slice is sent by moving its finished folder into the topic, so it appears
    as a whole and before the next one. Re-running with the same folders sends
    only what is missing. Returns the number of slices.
    """
    staged_dir = f"{work_dir}/publish-staged"
    slices = _stage_messages(spark, messages, staged_dir, 1)
    move_folders(spark, staged_dir, topic_dir, {f"send_group={index}": f"slice-{index:08d}" for index in range(slices)})
    return slices


def publish_in_order(spark: SparkSession, messages: DataFrame, send, work_dir: str,
                     slices_per_send: int = 1) -> int:
    """Send published messages group by group of slices, each group finished before the next.

    ``messages`` is the output of ``operators.replay.publish_messages``;
    ``send`` takes a DataFrame of one group (``seq, slice_start, trip_id,
    value``) and writes it, e.g. ``lambda df: publish_to_kafka(df, servers)``.
    The messages are staged once, and a group's folder is moved aside when it has
    been sent. Re-running with the same ``work_dir`` goes on with the group that
    was stopped, whose messages may then arrive twice. Returns the number of groups.
    """
    staged_dir = f"{work_dir}/publish-staged"
    groups = _stage_messages(spark, messages, staged_dir, slices_per_send)
    for index in range(groups):
        folder = f"{staged_dir}/send_group={index}"
        if exists(spark, folder):
            send(spark.read.schema(messages.schema).parquet(folder).orderBy("seq"))
            move_once(spark, folder, f"{work_dir}/publish-sent/group-{index:08d}")
    return groups
