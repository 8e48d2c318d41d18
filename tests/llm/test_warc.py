"""Pages survive the archive; repeated payloads are stored once."""

from __future__ import annotations

import hashlib

from ridepulse.llm.warc import compress_archive, make_record, read_archives, read_records, write_archives
from tests.llm.conftest import prose


def test_archives_give_back_every_page(spark, scratch):
    pages = [(i, f"http://a.example/{i}", f"<p>{prose(i % 40, 60)}</p>") for i in range(300)]
    pages += [(-5, None, pages[3][2]), (900, "", None), (901, "x\r\ny", ""), (902, "u", "short"), (903, "u", "short"),
              (904, "u", "é" * 60), (905, "u", "é" * 60), (906, "long", "WARC/1.1\r\n\r\n" * 200_000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    archives = write_archives(frame.selectExpr("*", "1 AS part", "2 AS archive"), scratch)
    found = {r.page_id: r for r in read_archives(archives, scratch).collect()}
    assert len(found) == len(pages)
    first = {}
    for page_id, _, html in sorted(pages, key=lambda page: page[0]):
        payload = (html or "").encode()
        original = first.setdefault(payload, page_id) if len(payload) >= 100 else page_id
        row = found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (
            ("response", None) if original == page_id else ("revisit", original))


def test_no_pages_write_no_archive(spark, scratch):
    archives = write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch)
    assert archives.count() == 0 and read_archives(archives, scratch).count() == 0


def test_a_task_reads_several_archives_once_there_are_many(spark, scratch):
    def tasks(count):
        return read_archives(spark.range(count).selectExpr("string(id) AS archive"), scratch).rdd.getNumPartitions()

    assert [tasks(3), tasks(100), tasks(6400)] == [3, 8, 100]


def test_records_are_frames_with_their_payload():
    pages = [{"page_id": i, "url": "u", "html": prose(i, 300), "payload_digest": "d", "payload_bytes": 1,
              "refers_to": None} for i in range(200)]
    archive = compress_archive([make_record(page, "2026-01-01T00:00:00Z") for page in pages])
    assert [payload.decode() for _, payload in read_records(archive)] == [page["html"] for page in pages]
    assert archive.count(b"\x28\xb5\x2f\xfd") >= len(pages)
