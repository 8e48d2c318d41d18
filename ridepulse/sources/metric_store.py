"""The metric store: JSON-lines files of metric rows under one prefix per family.

The store is addressed as an object listing with content
(``object_key, size, last_modified, body``). On a real bucket that listing comes
from :func:`read_store_objects` (Spark's ``binaryFile`` source); a table of
objects serves equally. Only committed data files count: an object whose key
is ``<prefix>/part-...``. Directory markers (``prefix/``), hidden in-progress
files (``prefix/.part-...``) and other prefixes (``prefix-backup/...``) are not
data files of the prefix.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from ridepulse.functions.timetext import parse_stored_window


@dataclass(frozen=True)
class MetricFamily:
    """One metric family: its store prefix, key columns and measure columns."""
    name: str
    prefix: str
    keys: tuple[str, ...]
    measures: tuple[str, ...]
    key_types: tuple = ()

    @property
    def columns(self) -> list[str]:
        return [*self.keys, "trip_count", *self.measures, "window_start", "window_end"]

    def schema(self) -> StructType:
        key_fields = [StructField(k, t) for k, t in zip(self.keys, self.key_types)]
        return StructType([*key_fields, StructField("trip_count", LongType()),
                           *[StructField(m, DoubleType()) for m in self.measures],
                           StructField("window_start", TimestampType()),
                           StructField("window_end", TimestampType())])


DRIVER = MetricFamily("driver", "driver-metrics-5min", ("driver_id",),
                      ("avg_duration", "total_distance", "total_revenue"), (StringType(),))
PASSENGER = MetricFamily("passenger", "passenger-metrics-5min", ("passenger_id",),
                         ("avg_duration", "total_distance", "total_spent"), (StringType(),))
LOCATION = MetricFamily("location", "location-metrics-5min",
                        ("start_location_id", "end_location_id"),
                        ("avg_distance", "total_revenue"), (IntegerType(), IntegerType()))
FAMILIES = {f.name: f for f in (DRIVER, PASSENGER, LOCATION)}


class MetricsNotFound(LookupError):
    """No data file under a prefix, or no stored row matching a lookup."""


def object_prefix(key: Column) -> Column:
    """The key's text before its first '/'."""
    return F.substring_index(key, "/", 1)


def is_data_file(key: Column) -> Column:
    return key.rlike(r"^[^/]*/part-")


def _non_empty_lines(body: Column) -> Column:
    return F.filter(F.split(body, "\n"), lambda line: line != F.lit(""))


def list_data_files(objects: DataFrame) -> DataFrame:
    """One row per committed data file: prefix, key, size and non-empty line count."""
    key = F.col("object_key")
    return (objects.where(is_data_file(key))
            .select(object_prefix(key).alias("prefix"), key.alias("object_key"),
                    F.col("size"),
                    F.size(_non_empty_lines(F.col("body"))).cast("long").alias("line_count")))


def family_files(objects: DataFrame, prefix: str) -> DataFrame:
    key = F.col("object_key")
    return objects.where(key.startswith(f"{prefix}/part-"))


def require_data_files(objects: DataFrame, prefix: str) -> None:
    """Raise MetricsNotFound when the prefix holds no data file (a cheap limit-1 probe)."""
    if family_files(objects, prefix).select("object_key").isEmpty():
        raise MetricsNotFound(f"no data files under prefix {prefix!r}")


def _line_schema(family: MetricFamily) -> StructType:
    """The schema a stored line is read with: windows as text, read as UTC afterwards."""
    fields = [f if f.name not in ("window_start", "window_end")
              else StructField(f.name, StringType()) for f in family.schema().fields]
    return StructType(fields)


def _window_or_fail(text: Column, line: Column) -> Column:
    """A stored window bound; text that is none makes the scan fail."""
    bad = F.raise_error(F.concat(F.lit("unreadable window time in stored line: "), line)).cast("timestamp")
    return F.when(text.isNotNull(), F.coalesce(parse_stored_window(text), bad))


def scan_family(objects: DataFrame, family: MetricFamily) -> DataFrame:
    """Every stored row of a family: one row per non-empty line of its data files.

    Fields are taken by name (absent or null fields give null, unknown fields
    are ignored). A line that isn't exactly one metric object, or whose window
    text is in neither stored format, makes the scan fail instead of being
    skipped. Repeated lines stay repeated. The parsed object is unpacked by a
    generator, so that a later filter doesn't parse the line once more.
    """
    lines = (family_files(objects, family.prefix)
             .select(F.explode(_non_empty_lines(F.col("body"))).alias("line")))
    # The line is parsed as an array, which the reader refuses if it holds anything but objects.
    parsed = F.from_json(F.concat(F.lit("["), F.col("line"), F.lit("]")), ArrayType(_line_schema(family)),
                         {"mode": "FAILFAST"})
    bad = F.raise_error(F.concat(F.lit("stored line is not one metric object: "), F.col("line")))
    single = F.transform(F.array(parsed), lambda found: F.when(
        (F.size(found) == 1) & F.get(found, F.lit(0)).isNotNull() & F.col("line").rlike(r"\}\s*\z"), F.get(found, F.lit(0)))
        .otherwise(bad.cast(_line_schema(family))))
    rows = F.transform(single, lambda row: F.struct(
        *[row[c].alias(c) for c in family.columns if not c.startswith("window_")],
        *[_window_or_fail(row[c], F.col("line")).alias(c) for c in ("window_start", "window_end")]))
    return lines.select(F.inline(rows))


def read_store_objects(spark: SparkSession, root: str) -> DataFrame:
    """A bucket folder as an object listing with content, keys relative to ``root``.

    Spark's file listing skips hidden names, which are in-progress files of
    the sinks; metric files are small rolled files, so each is read whole.
    """
    base = root.rstrip("/") + "/"
    base_path = urlparse(base).path if "://" in base else base
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base))
    return files.select(
        F.regexp_extract("path", r"\Q" + base_path + r"\E(.*)$", 1).alias("object_key"),
        F.col("length").alias("size"),
        F.col("modificationTime").alias("last_modified"),
        F.decode(F.col("content"), "UTF-8").alias("body"))


def read_family_directory(spark: SparkSession, family_root: str, family: MetricFamily) -> DataFrame:
    """Metric rows straight from a family's sink folder, line by line.

    Reading the folder (not a ``part-*`` glob) lets a streaming sink's commit
    log exclude files of uncommitted batches.
    """
    raw = (spark.read.schema(_line_schema(family)).option("mode", "FAILFAST")
           .option("pathGlobFilter", "part-*").json(family_root))
    cols = [F.col(c) for c in family.columns if not c.startswith("window_")]
    return raw.select(*cols, parse_stored_window(F.col("window_start")).alias("window_start"),
                      parse_stored_window(F.col("window_end")).alias("window_end"))


def scan_family_roots(spark: SparkSession, roots: list[str], family: MetricFamily) -> DataFrame:
    """Stored rows of a family from several sink folders, concatenated by column name.

    Repeated rows are kept (a union all); folders written by older versions
    that lack a column contribute nulls for it.
    """
    frames = [read_family_directory(spark, root, family) for root in roots]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def distinct_lines(objects: DataFrame) -> DataFrame:
    """``prefix, line, copies`` of every distinct line that the data files of the metric families hold."""
    files = objects.where(is_data_file(F.col("object_key"))).withColumn("prefix", object_prefix(F.col("object_key")))
    files = files.where(F.col("prefix").isin([family.prefix for family in FAMILIES.values()]))
    return (files.select("prefix", F.explode(_non_empty_lines(F.col("body"))).alias("line"))
            .groupBy("prefix", "line").agg(F.count("*").alias("copies")))


def write_compacted(lines: DataFrame, root: str, file_bytes: int = 128 << 20) -> None:
    """Write lines as few large data files under ``<root>/<prefix>/``, which the scans read like the originals."""
    sizes = lines.groupBy("prefix").agg(F.sum(F.octet_length("line") + 1).alias("bytes"))
    for prefix, size in sizes.collect():  # one row per metric family
        (lines.where(F.col("prefix") == prefix).select("line").repartition(size // file_bytes + 1)
         .write.text(f"{root}/{prefix}"))
