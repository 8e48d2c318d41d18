"""Named jobs over a folder of tables, each ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds ``trip_log.parquet`` (trip history), ``trip_messages.parquet``
(a retained copy of the trip topic), ``metric_objects.parquet`` (the metric
bucket's objects with their content) and ``lookup_requests.parquet`` (the log of
metric lookups). Batch jobs return lazy DataFrames. Streaming jobs run their
queries until caught up, writing sinks and checkpoints under the session's
shared checkpoint folder, and return their sink read back as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ridepulse.functions.decode import (classified_rows, decode_trip_messages,
                                        segment_records as strict_segment_records)
from ridepulse.operators import fares, fleet, forecast, lateness, lookups, metrics, quality, repair, replay, rollup, segments, travel_times
from ridepulse.schemas import DECODED_TRIP
from ridepulse.session import discard, new_work_dir, state_partitions, written
from ridepulse.sources.metric_store import (DRIVER, FAMILIES, LOCATION, PASSENGER,
                                            distinct_lines, list_data_files, read_family_directory,
                                            require_data_files, scan_family, write_compacted)
from ridepulse.sources.tables import (read_lookup_requests, read_metric_objects,
                                      read_trip_history, read_trip_messages)
from ridepulse.sources.topic import read_topic_dump_stream
from ridepulse.streaming.debug_stream import start_debug_projection
from ridepulse.streaming.idle_alerts import ALERT, start_idle_alerts
from ridepulse.streaming.metric_streams import CLASSIFIED, run_trip_metrics_pipeline
from ridepulse.streaming.replay import publish_to_folder, replay_metrics
from ridepulse.streaming.segment_stream import start_segment_query
from ridepulse.streaming.sinks import EXACT_TIME_FORMAT, UNTIL_CAUGHT_UP, await_all

# ---------------------------------------------------------------- topic decoding


def _classified_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message parsed once into a table partitioned by ``accepted``; the other part is the quarantine."""
    path = new_work_dir(spark, "classified-messages")
    rows = classified_rows(read_trip_messages(spark, tables_dir))
    rows.write.partitionBy("accepted").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def trip_message_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trips of the topic's messages, with partition, offset and arrival time; the rest is quarantined."""
    return _classified_table(spark, tables_dir).where("accepted").select(*DECODED_TRIP.names)


def trip_message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: every message that does not decode, its payload and the reason."""
    return (_classified_table(spark, tables_dir).where("NOT accepted")
            .select("partition", "offset", "arrival", "value", "reason"))


def segment_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict segment records of the topic's messages."""
    return strict_segment_records(read_trip_messages(spark, tables_dir))


# ---------------------------------------------------------------- trip history


def trip_history_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip history as typed trips, nothing dropped or corrected."""
    return read_trip_history(spark, tables_dir)


def driver_metrics_5min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch 5-minute driver metrics over the whole history, every window included."""
    return metrics.window_metrics(read_trip_history(spark, tables_dir), DRIVER)


def passenger_metrics_5min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch 5-minute passenger metrics over the whole history, every window included."""
    return metrics.window_metrics(read_trip_history(spark, tables_dir), PASSENGER)


def location_metrics_5min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch 5-minute origin-destination metrics over the whole history, every window included."""
    return metrics.window_metrics(read_trip_history(spark, tables_dir), LOCATION)


def trip_time_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest trip start of the history and the rows that have one."""
    return replay.time_extent(read_trip_history(spark, tables_dir))


def trip_slice_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per 5-minute replay slice anchored at the first trip, empty slices included."""
    return replay.slice_counts(read_trip_history(spark, tables_dir))


def trip_ordered_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history written slice by slice in event-time order, with slice and send position."""
    export, path = replay.ordered_export(read_trip_history(spark, tables_dir)), new_work_dir(spark, "ordered-export")
    replay.write_ordered_export(export, path)
    return spark.read.schema(export.schema).parquet(path).select(*export.columns)


def trip_replay_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history sent as messages to a file-backed topic, slice by slice, and the topic read back."""
    messages, work = replay.publish_messages(read_trip_history(spark, tables_dir)), new_work_dir(spark, "publish")
    if not publish_to_folder(spark, messages, f"{work}/topic", work):
        return messages
    return spark.read.schema(messages.schema).option("recursiveFileLookup", "true").parquet(f"{work}/topic")


def driver_busy_stretches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driver's trips merged into unbroken busy stretches, with the idle time before each."""
    return fleet.busy_stretches(read_trip_history(spark, tables_dir))


def zone_flow_5min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures, arrivals and running vehicle balance of every zone per 5 minutes."""
    return fleet.zone_flow(read_trip_history(spark, tables_dir))


def passenger_trip_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose passenger was on another trip at the same time, with the number of those."""
    return fleet.trip_conflicts(read_trip_history(spark, tables_dir))


def zone_fare_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low, typical and high fares per zone for 5 minutes, hours and days, from summaries kept per 5 minutes."""
    return rollup.fare_quantiles(written(rollup.summarize_fares(read_trip_history(spark, tables_dir)), "fare-summaries"))


def zone_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected and actual departures per zone and hour of the history's latest day."""
    return forecast.demand_forecast(read_trip_history(spark, tables_dir))


def fare_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip's price beside the usual fare of such a trip."""
    return fares.fare_audit(read_trip_history(spark, tables_dir))


def zone_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes from each zone to every other, through other zones where no trip was made."""
    return travel_times.travel_times(read_trip_history(spark, tables_dir))


# ---------------------------------------------------------------- topic reprocessing


def trip_history_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip history written from the topic, each trip once; undecodable messages are quarantined."""
    trips = _classified_table(spark, tables_dir).where("accepted").select(*DECODED_TRIP.names)
    return written(repair.latest_trips(trips), "trip-history")


def late_metric_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete metric rows of all windows that late trips belong to, written per family."""
    path = new_work_dir(spark, "metric-corrections")
    rows = repair.late_corrections(decode_trip_messages(read_trip_messages(spark, tables_dir)))
    rows.write.partitionBy("family").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def _topic_metrics(spark: SparkSession, tables_dir: str, fam) -> DataFrame:
    trips = decode_trip_messages(read_trip_messages(spark, tables_dir))
    return metrics.window_metrics(trips, fam)


def topic_driver_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The retained topic reprocessed in batch into driver metrics; nothing is late."""
    return _topic_metrics(spark, tables_dir, DRIVER)


def topic_passenger_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The retained topic reprocessed in batch into passenger metrics; nothing is late."""
    return _topic_metrics(spark, tables_dir, PASSENGER)


def topic_location_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The retained topic reprocessed in batch into origin-destination metrics; nothing is late."""
    return _topic_metrics(spark, tables_dir, LOCATION)


def trip_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages per reason and arrival hour, with their share of that hour's messages."""
    return quality.reject_summary(read_trip_messages(spark, tables_dir))


def late_trip_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip messages a 30-second watermark on the topic would find too late."""
    return lateness.late_trips(decode_trip_messages(read_trip_messages(spark, tables_dir)))


# ---------------------------------------------------------------- segments (batch)


def _segment(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    records = strict_segment_records(read_trip_messages(spark, tables_dir))
    return segments.segment_metrics(records, segments.SEGMENT_KEYS[name])


def segment_driver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processing-time 5-minute aggregates per driver, windowed on arrival."""
    return _segment(spark, tables_dir, "driver")


def segment_passenger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processing-time 5-minute aggregates per passenger, windowed on arrival."""
    return _segment(spark, tables_dir, "passenger")


def segment_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processing-time 5-minute aggregates per region (origin zone as text), windowed on arrival."""
    return _segment(spark, tables_dir, "region")


def segment_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processing-time 5-minute aggregates per vehicle type, windowed on arrival."""
    return _segment(spark, tables_dir, "vehicle")


def segment_metrics_wallclock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four segments windowed on this job's clock instead of the recorded arrival.

    Processed as one batch, every record is seen at the same instant, so each
    key falls in the wall-clock window of the run.
    """
    records = strict_segment_records(read_trip_messages(spark, tables_dir))
    return segments.fan_out_segments(records.withColumn("clock", F.current_timestamp()),
                                     time_col="clock")


# ---------------------------------------------------------------- metric store and lookups


def metric_store_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed data files of every prefix in the metric bucket, with line counts."""
    return list_data_files(read_metric_objects(spark, tables_dir))


def _store_scan(spark: SparkSession, tables_dir: str, fam) -> DataFrame:
    objects = read_metric_objects(spark, tables_dir)
    require_data_files(objects, fam.prefix)
    return scan_family(objects, fam)


def driver_metric_store_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored driver metric row of the committed files."""
    return _store_scan(spark, tables_dir, DRIVER)


def passenger_metric_store_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored passenger metric row of the committed files."""
    return _store_scan(spark, tables_dir, PASSENGER)


def location_metric_store_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored origin-destination metric row of the committed files."""
    return _store_scan(spark, tables_dir, LOCATION)


def metric_store_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metric files rewritten as few large ones, each line once."""
    lines = written(distinct_lines(read_metric_objects(spark, tables_dir)), "metric-lines")
    write_compacted(lines, new_work_dir(spark, "compacted-store"))
    return lines


def metric_store_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored metrics per hour and day, written in a folder per family and period."""
    rows, path = rollup.roll_up_metrics(distinct_lines(read_metric_objects(spark, tables_dir))), new_work_dir(spark, "metric-rollup")
    rows.write.partitionBy("family", "period").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


# Representative single lookups: the partner fleet's driver id, the corporate
# passenger account, and trips leaving the busiest zone.
SAMPLE_DRIVER = "D9000017"
SAMPLE_PASSENGER = "P99999901"
SAMPLE_ORIGIN = 17


def driver_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored windows of one driver (the partner fleet), no time bounds."""
    rows = scan_family(read_metric_objects(spark, tables_dir), DRIVER)
    return lookups.driver_lookup(rows, SAMPLE_DRIVER)


def passenger_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored windows of one passenger (the corporate account), no time bounds."""
    rows = scan_family(read_metric_objects(spark, tables_dir), PASSENGER)
    return lookups.passenger_lookup(rows, SAMPLE_PASSENGER)


def location_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored origin-destination windows leaving the busiest zone, any destination, no bounds."""
    rows = scan_family(read_metric_objects(spark, tables_dir), LOCATION)
    return lookups.location_lookup(rows, start_location_id=SAMPLE_ORIGIN)


def _stored(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    objects = read_metric_objects(spark, tables_dir)
    return {name: scan_family(objects, fam) for name, fam in FAMILIES.items()}


def lookup_request_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole lookup log answered at once: one row per (request, returned row)."""
    stored = _stored(spark, tables_dir)
    return lookups.lookup_batch(read_lookup_requests(spark, tables_dir),
                                stored["driver"], stored["passenger"], stored["location"])


def lookup_request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per logged request: ok with its row count, not_found, or invalid."""
    stored = _stored(spark, tables_dir)
    return lookups.lookup_outcomes(read_lookup_requests(spark, tables_dir),
                                   stored["driver"], stored["passenger"], stored["location"])


# ---------------------------------------------------------------- streaming jobs


def _metric_stream_job(spark: SparkSession, tables_dir: str, fam) -> DataFrame:
    work = new_work_dir(spark, f"{fam.name}-metrics-stream")
    with state_partitions(spark):
        run_trip_metrics_pipeline(spark, read_topic_dump_stream(spark, tables_dir), f"{work}/sink",
                                  f"{work}/checkpoints", families=[fam.name], trigger=UNTIL_CAUGHT_UP)
    discard(spark, f"{work}/checkpoints")
    discard(spark, f"{work}/sink/{CLASSIFIED}")
    return read_family_directory(spark, f"{work}/sink/{fam.prefix}", fam)


def driver_metrics_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver metrics from the topic as a stream: closed windows, each written once."""
    return _metric_stream_job(spark, tables_dir, DRIVER)


def passenger_metrics_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passenger metrics from the topic as a stream: closed windows, each written once."""
    return _metric_stream_job(spark, tables_dir, PASSENGER)


def location_metrics_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin-destination metrics from the topic as a stream: closed windows, each written once."""
    return _metric_stream_job(spark, tables_dir, LOCATION)


def trip_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three metric streams from one read and one parse of the topic, run until caught up.

    Returns what the job wrote: per family the stored rows, trips counted and
    first and last window start, and the number of quarantined messages.
    """
    work = new_work_dir(spark, "trip-metrics-job")
    with state_partitions(spark):
        run_trip_metrics_pipeline(spark, read_topic_dump_stream(spark, tables_dir), f"{work}/sink",
                                  f"{work}/checkpoints", trigger=UNTIL_CAUGHT_UP)
    parts = [read_family_directory(spark, f"{work}/sink/{fam.prefix}", fam)
             .agg(F.lit(name).alias("family"), F.count(F.lit(1)).alias("rows"),
                  F.sum("trip_count").alias("trips"), F.min("window_start").alias("first_window_start"),
                  F.max("window_start").alias("last_window_start"))
             for name, fam in FAMILIES.items()]
    quarantine = (spark.read.parquet(f"{work}/sink/{CLASSIFIED}").where(~F.col("accepted"))
                  .agg(F.lit("quarantine").alias("family"), F.count(F.lit(1)).alias("rows"),
                       F.lit(None).cast("long").alias("trips"),
                       F.lit(None).cast("timestamp").alias("first_window_start"),
                       F.lit(None).cast("timestamp").alias("last_window_start")))
    out = parts[0]
    for p in parts[1:] + [quarantine]:
        out = out.unionByName(p)
    out = written(out.coalesce(1), "trip-metrics-summary")
    discard(spark, work)
    return out


DEBUG_SCHEMA = StructType([StructField("passenger_id", StringType()), StructField("price", DoubleType())])


def debug_projection_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passenger id and price of every message, streamed to a JSON-lines folder."""
    work = new_work_dir(spark, "debug-stream")
    query = start_debug_projection(read_topic_dump_stream(spark, tables_dir), f"{work}/sink",
                                   f"{work}/checkpoint", UNTIL_CAUGHT_UP)
    await_all([query])
    discard(spark, f"{work}/checkpoint")
    return spark.read.schema(DEBUG_SCHEMA).json(f"{work}/sink")


SEGMENT_SINK_SCHEMA = ("segment_key string, window_start timestamp, window_end timestamp, "
                       "count long, avg_duration double, total_distance double, total_price double, "
                       "segment string")


def segment_metrics_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four segments from one read of the topic, one folder per segment."""
    work = new_work_dir(spark, "segment-stream")
    with state_partitions(spark):
        query = start_segment_query(read_topic_dump_stream(spark, tables_dir), f"{work}/sink",
                                    f"{work}/checkpoint", UNTIL_CAUGHT_UP)
        await_all([query])
    discard(spark, f"{work}/checkpoint")
    rows = (spark.read.schema(SEGMENT_SINK_SCHEMA).option("timestampFormat", EXACT_TIME_FORMAT)
            .json(f"{work}/sink"))
    return rows.select("segment", "segment_key", "window_start", "window_end", "count",
                       "avg_duration", "total_distance", "total_price")


def driver_idle_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for drivers who had no trip for 30 minutes, raised from the topic as a stream."""
    work = new_work_dir(spark, "idle-alerts")
    with state_partitions(spark):
        await_all([start_idle_alerts(read_topic_dump_stream(spark, tables_dir), f"{work}/sink",
                                     f"{work}/checkpoint", UNTIL_CAUGHT_UP, delay="0 seconds")])
    discard(spark, f"{work}/checkpoint")
    return spark.read.schema(ALERT).option("timestampFormat", EXACT_TIME_FORMAT).json(f"{work}/sink")


def _replayed(spark: SparkSession, tables_dir: str, fam) -> DataFrame:
    work = new_work_dir(spark, f"replay-{fam.name}")
    with state_partitions(spark):
        sinks = replay_metrics(spark, read_trip_history(spark, tables_dir), [fam.name], work)
    for copy in ("staged", "feed", "checkpoints"):
        discard(spark, f"{work}/{copy}")
    return read_family_directory(spark, sinks[fam.name], fam)


def replayed_driver_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver metrics backfilled by replaying the history through the stream path."""
    return _replayed(spark, tables_dir, DRIVER)


def replayed_passenger_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passenger metrics backfilled by replaying the history through the stream path."""
    return _replayed(spark, tables_dir, PASSENGER)


def replayed_location_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin-destination metrics backfilled by replaying the history through the stream path."""
    return _replayed(spark, tables_dir, LOCATION)
