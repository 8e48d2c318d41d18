"""Corpus-wide answers about fingerprints, without a row for every fingerprint.

Documents are dealt to chunks of bounded size by their id. A chunk gathers its
fingerprints, keeps each once, and sends them to parts of the fingerprint
space as packed arrays. A part sees all that the corpus holds of its
fingerprints and answers each chunk in the order of what it sent. A
fingerprint that a third of all documents share thus reaches its part once
per chunk, not once per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.blocks import blocks, text_bytes

#: Text bytes in a chunk.
CHUNK_BYTES = 4 << 20
#: Chunks for each part. A part holds about as many fingerprints as these chunks send. Every chunk sends
#: a row to every part, so larger parts mean fewer rows, and longer ones, which pack better.
CHUNKS_PER_PART = 4


def count_chunks(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> int:
    """Chunks that the table's text fills."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return int(total // chunk_bytes) + 1


def parts_for(chunks: int) -> int:
    """Parts of the fingerprint space for what so many chunks send."""
    return -(-chunks // CHUNKS_PER_PART)


def chunk_of(doc_id: str, chunks: int) -> Column:
    """The chunk that a document is dealt to."""
    return F.pmod(F.xxhash64(doc_id), F.lit(chunks)).cast("int")


def deal(docs: DataFrame, chunks: int, *columns: str | Column) -> DataFrame:
    """The columns, dealt out by ``chunk``. Plans that use the result twice shuffle it once."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return docs.select(chunk_of("doc_id", chunks).alias("chunk"), *columns).repartition(partitions, "chunk")


def text_blocks(table: pa.Table) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """The texts of a chunk in blocks: which rows, their bytes, and the offsets in these."""
    data, offsets = text_bytes(table["text"])
    for start, stop in blocks(offsets):
        yield slice(start, stop), data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start]


def to_parts(chunk: int, keys: np.ndarray, parts: int, columns: dict[str, tuple[np.ndarray, Callable]],
             schema: pa.Schema) -> pa.Table:
    """A row per part with its share of every column, packed; ``keys`` ascend and split the columns.

    Each part has an equal share of the 64-bit key space. The work depends on the keys
    sent, not on the number of parts, of which a large corpus has more than a chunk has keys.
    """
    part = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    new = np.ones(len(keys), dtype=bool)
    new[1:] = part[1:] != part[:-1]
    starts = np.flatnonzero(new)
    shares = list(map(slice, starts, [*starts[1:], len(keys)]))
    return pa.table({
        "part": pa.array(part[starts].astype(np.int32), pa.int32()),
        "chunk": pa.array(np.full(len(starts), chunk), pa.int32()),
        **{name: pa.array([packed(values[share]) for share in shares], pa.binary())
           for name, (values, packed) in columns.items()}}, schema=schema)
