"""Web archives (WARC 1.1) with a compression dictionary of their own.

Each task writes its pages to archive files of bounded size. An archive starts
with a skippable Zstandard frame that holds a dictionary built from its first
records; every record is then a frame by itself, so that a reader can start at
any record. Pages whose payload was archived before become revisit records,
which refer to the first one instead of storing the payload again.
"""

from __future__ import annotations

import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.session import written

#: Bytes of the records that a dictionary is built from, of the dictionary, and of an archive (before compression).
SAMPLE_BYTES, DICTIONARY_BYTES, ARCHIVE_BYTES = 2 << 20, 64 << 10, 16 << 20
#: Archives that a task reads, one after the other, where there are more than shuffle partitions.
READ_TOGETHER = 64
#: Payloads shorter than this are always stored.
LEAST_REVISIT_BYTES = 100
#: Rows of one popular payload are spread over this many join keys.
SPREAD = 16
#: Marks a skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def record_id(page_id: int) -> str:
    """The record's URN; the page id can be read back from it."""
    return f"<urn:uuid:{uuid.UUID(int=page_id % 2**64)}>"


def page_of(urn: str) -> int:
    number = uuid.UUID(urn[10:-1]).int
    return number - 2**64 if number >= 2**63 else number


def make_record(page: dict, date: str) -> bytes:
    """One WARC record of a page, its payload left out if it refers to another."""
    revisit = page["refers_to"] is not None
    block = HTTP_HEAD + (b"" if revisit else page["html"].encode())
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((page["url"] or "about:blank").split()),
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "Payload-Length": page["payload_bytes"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        head |= {"WARC-Refers-To": record_id(page["refers_to"]), "WARC-Profile": REVISIT_PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.1\r\n%s\r\n%s\r\n\r\n" % (lines.encode(), block)


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on records, or their own beginning where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[:DICTIONARY_BYTES],
                                             dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def compress_archive(records: list[bytes]) -> bytes:
    sample, size = [], 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    dictionary = build_dictionary(sample)
    content = dictionary.as_bytes()
    compress = zstandard.ZstdCompressor(level=3, dict_data=dictionary).compress
    return b"".join([struct.pack("<II", DICTIONARY_FRAME, len(content)), content, *map(compress, records)])


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and payload of every record of an archive."""
    mark, size = struct.unpack_from("<II", archive)
    if mark != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't start with a dictionary frame")
    dictionary = zstandard.ZstdCompressionDict(archive[8:8 + size])
    frames = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
        archive[8 + size:], read_across_frames=True)
    lines = io.BufferedReader(frames)
    while lines.readline():
        head = {}
        while line := lines.readline().strip():
            name, _, value = line.decode().partition(": ")
            head[name] = value
        block = lines.read(int(head["Content-Length"]))
        lines.read(4)
        yield head, block.partition(b"\r\n\r\n")[2]


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def _write_archives(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    store, path = open_folder(folder)

    def write(records: list[bytes]) -> pa.RecordBatch:
        name = f"{path}/{uuid.uuid4().hex}.warc.zst"  # a repeated task writes anew; only listed files count
        store.create_dir(path, recursive=True)
        with store.open_output_stream(name, compression=None) as out:
            out.write(compress_archive(records))
        return pa.RecordBatch.from_pydict({"archive": [name], "records": pa.array([len(records)], pa.int64())})

    records, size = [], 0
    for batch in batches:
        for page in (row for at in range(0, len(batch), 256) for row in batch.slice(at, 256).to_pylist()):
            records.append(make_record(page, date))
            size += len(records[-1])
            if size >= ARCHIVE_BYTES:
                yield write(records)
                records, size = [], 0
    if records:
        yield write(records)


def _read_archives(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, _ = open_folder(folder)
    for name in (name for batch in batches for name in batch["archive"].to_pylist()):
        with store.open_input_stream(name, compression=None) as archive:
            content = archive.read()
        rows = []
        for head, payload in read_records(content):
            digest, size = head["WARC-Payload-Digest"].removeprefix("sha256:"), int(head["Payload-Length"])
            refers_to = head.get("WARC-Refers-To")
            if not refers_to and (hashlib.sha256(payload).hexdigest(), len(payload)) != (digest, size):
                raise ValueError(f"{name}: {head['WARC-Record-ID']} doesn't match its digest")
            rows.append({"page_id": page_of(head["WARC-Record-ID"]), "payload_bytes": size,
                         "payload_digest": digest, "record_type": head["WARC-Type"],
                         "refers_to": page_of(refers_to) if refers_to else None})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
            ("record_type", pa.string()), ("refers_to", pa.int64())]))


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Archive ``page_id, url, html`` rows in ``folder``; returns ``archive, records`` per file.

    Among equal payloads of at least ``LEAST_REVISIT_BYTES``, the page with the
    smallest id is stored and the others refer to it. A null ``html`` is an
    empty payload and a null ``url`` is written as about:blank; a page needs an
    id. An empty table writes no file.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.where("page_id IS NOT NULL").select(
        F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"),
        F.octet_length(html).cast("long").alias("payload_bytes"),
        F.sha2(html.cast("binary"), 256).alias("payload_digest"))
    first = (pages.where(f"payload_bytes >= {LEAST_REVISIT_BYTES}").groupBy("payload_digest")
             .agg(F.min("page_id").alias("first_page"), F.count("*").alias("pages")).where("pages > 1")
             .select("payload_digest", "first_page", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")))
    marked = (pages.withColumn("part", F.pmod("page_id", F.lit(SPREAD)).cast("int"))
              .join(first, ["payload_digest", "part"], "left")
              .withColumn("refers_to", F.expr("nullif(first_page, page_id)")).drop("part", "first_page"))
    return written(marked.mapInArrow(partial(_write_archives, folder=folder, date=date),
                                     "archive string, records long"), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The records of listed archives, one row each, stored payloads checked against their digest.

    ``page_id, payload_bytes, payload_digest`` (of the full payload),
    ``record_type`` (response or revisit), ``refers_to`` (a revisit's original).
    """
    count, least = archives.count(), int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(1, min(count, max(least, count // READ_TOGETHER)))
    return archives.select("archive").repartition(tasks).mapInArrow(
        partial(_read_archives, folder=folder),
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
