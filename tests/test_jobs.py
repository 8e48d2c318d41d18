"""The named jobs do their writes, resume after a stop, and read tables of any number of files."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from ridepulse.operators.metrics import closed_windows, window_metrics
from ridepulse.operators.replay import publish_messages, with_slice
from ridepulse.plans import jobs
from ridepulse.schemas import TRIP_COLUMNS
from ridepulse.session import discard, new_work_dir
from ridepulse.sources.metric_store import DRIVER, read_family_directory
from ridepulse.sources.tables import read_trip_history
from ridepulse.streaming.metric_streams import run_trip_metrics_pipeline
from ridepulse.streaming.replay import publish_to_folder, replay_metrics
from ridepulse.streaming.sinks import UNTIL_CAUGHT_UP
from tests.frames import assert_same_rows, spark_rows
from tests.test_streams import Topic, payload


@pytest.fixture(scope="module")
def many_files(spark, small_dir, tmp_path_factory):
    """The message table as a folder of several part files."""
    folder = tmp_path_factory.mktemp("tables")
    (spark.read.parquet(f"{small_dir}/trip_messages.parquet").repartition(4, "offset")
     .write.parquet(f"{folder}/trip_messages.parquet"))
    return str(folder)


@pytest.mark.parametrize("job", [
    jobs.debug_projection_stream, jobs.driver_metrics_stream, jobs.passenger_metrics_stream,
    jobs.location_metrics_stream, jobs.segment_metrics_stream, jobs.trip_metrics_job])
def test_streams_read_a_folder_like_a_file(spark, small_dir, many_files, job):
    def rows(tables_dir):  # plain double sums depend on the order of rows
        found = job(spark, tables_dir)
        return spark_rows(found.select(*[F.round(c, 6).alias(c) if kind == "double" else c for c, kind in found.dtypes]))

    whole = rows(small_dir)
    assert whole
    assert_same_rows(rows(many_files), whole)


def test_wall_clock_segments_count_every_record(spark, small_dir):
    rows = jobs.segment_metrics_wallclock(spark, small_dir)
    counts = {r.segment: r.n for r in rows.groupBy("segment").agg(F.sum("count").alias("n")).collect()}
    assert set(counts.values()) == {jobs.segment_records(spark, small_dir).count()} and len(counts) == 4


def test_a_stopped_staging_or_feed_is_written_anew(spark, small_dir, scratch):
    trips = read_trip_history(spark, small_dir)
    staged = with_slice(trips).select(*TRIP_COLUMNS, F.lit(0).cast("long").alias("replay_group"))
    staged.limit(100).write.partitionBy("replay_group").parquet(f"{scratch}/staged")
    os.remove(f"{scratch}/staged/_SUCCESS")  # as if the write had been stopped
    trips.limit(50).write.parquet(f"{scratch}/feed/group-000000")
    os.remove(f"{scratch}/feed/group-000000/_SUCCESS")
    sinks = replay_metrics(spark, trips, ["driver"], scratch)
    want = closed_windows(window_metrics(trips, DRIVER), trips)
    assert_same_rows(spark_rows(read_family_directory(spark, sinks["driver"], DRIVER)), spark_rows(want))


def test_publishing_resumes_with_the_missing_slices(spark, small_dir, scratch):
    messages = publish_messages(read_trip_history(spark, small_dir))
    slices = publish_to_folder(spark, messages, f"{scratch}/topic", scratch)
    sent = sorted(os.listdir(f"{scratch}/topic"))
    shutil.move(f"{scratch}/topic/{sent[-1]}", f"{scratch}/publish-staged/send_group={int(sent[-1][6:])}")
    assert publish_to_folder(spark, messages, f"{scratch}/topic", scratch) == slices
    assert sorted(os.listdir(f"{scratch}/topic")) == sent
    topic = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/topic")
    assert_same_rows(spark_rows(topic), spark_rows(messages))


def test_the_pipeline_restarts_with_new_data(spark, scratch):
    topic = Topic(spark, f"{scratch}/topic")
    counts = []
    for minute in (1, 7, 13):
        topic.append([payload("a", minute), payload("b", minute)])
        run_trip_metrics_pipeline(spark, topic.stream(), f"{scratch}/sink", f"{scratch}/ck", ["driver"], UNTIL_CAUGHT_UP)
        rows = read_family_directory(spark, f"{scratch}/sink/{DRIVER.prefix}", DRIVER).collect()
        counts.append(sorted((r.driver_id, r.window_start.minute, r.trip_count) for r in rows))
    assert counts == [[], [("a", 0, 1), ("b", 0, 1)], [("a", 0, 1), ("a", 5, 1), ("b", 0, 1), ("b", 5, 1)]]


def test_only_own_folders_are_discarded(spark, scratch):
    own = new_work_dir(spark, "test")
    spark.range(1).write.parquet(f"{own}/part")
    discard(spark, f"{own}/part")
    for path in (scratch, f"{own}/../x", "/"):
        with pytest.raises(ValueError):
            discard(spark, path)
