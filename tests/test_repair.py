"""Archive and late corrections against plain Python over the same messages."""

from __future__ import annotations

from collections import Counter

import pytest

from ridepulse.operators.lateness import late_trips
from ridepulse.plans import jobs
from ridepulse.schemas import TRIP_COLUMNS
from ridepulse.session import new_work_dir
from ridepulse.sources.metric_store import LOCATION, distinct_lines, read_store_objects, scan_family, write_compacted
from ridepulse.sources.tables import read_metric_objects
from tests.frames import assert_same_rows, spark_rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_archive_keeps_each_trips_last_message(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    messages = sorted(jobs.trip_message_decode(spark, tables_dir).collect(), key=lambda r: (r.arrival, r.partition, r.offset))
    last, counts = {}, Counter()
    for row in messages:
        key = row.trip_id if row.trip_id is not None else (row.partition, row.offset)
        last[key] = tuple(row[c] for c in TRIP_COLUMNS)
        counts[key] += 1
    want = sorted((repr((*row, counts[key])) for key, row in last.items()))
    assert sorted(repr(tuple(r)) for r in jobs.trip_history_archive(spark, tables_dir).collect()) == want


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_corrections_are_the_full_rows_of_late_windows(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    trips = jobs.trip_message_decode(spark, tables_dir)
    late = {(r.partition, r.offset) for r in late_trips(trips).collect()}
    rows = jobs.late_metric_corrections(spark, tables_dir).collect()
    full = {"driver": jobs.topic_driver_metrics, "passenger": jobs.topic_passenger_metrics,
            "location": jobs.topic_location_metrics}
    for name, job in full.items():
        keys = ["start_location_id", "end_location_id"] if name == "location" else [f"{name}_id"]
        want = Counter((*[r[k] for k in keys], r.start_time.replace(minute=r.start_time.minute // 5 * 5, second=0, microsecond=0))
                       for r in trips.collect() if (r.partition, r.offset) in late)
        own = [r for r in rows if r.family == name]
        found = {(*([r.entity_id] if name != "location" else [r.start_location_id, r.end_location_id]), r.window_start): r for r in own}
        assert {key: r.late_count for key, r in found.items()} == want and sum(want.values()) == len(late) > 0
        for r in job(spark, tables_dir).collect():
            key = (*[r[k] for k in keys], r.window_start)
            if key in found:
                amount = r["total_spent" if name == "passenger" else "total_revenue"]
                mean = r["avg_distance" if name == "location" else "avg_duration"]
                assert repr((r.trip_count, mean, amount)) == repr(
                    (found[key].trip_count, found[key].avg_value, found[key].total_amount))


def test_a_compacted_store_reads_like_the_original(spark, small_dir):
    objects, root = read_metric_objects(spark, small_dir), new_work_dir(spark, "compacted")
    lines = distinct_lines(objects)
    write_compacted(lines, root)
    compacted = read_store_objects(spark, root)
    assert_same_rows(spark_rows(distinct_lines(compacted).select("prefix", "line")), spark_rows(lines.select("prefix", "line")))
    stored = scan_family(objects, LOCATION)
    assert scan_family(compacted, LOCATION).count() == stored.distinct().count()
