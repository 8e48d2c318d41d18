"""Contiguous shards of nearly equal byte size.

Documents are put in id order by range partitioning. Each partition adds up
its sizes, the few partition totals are summed from the left, and every
document then knows how many bytes precede it in the whole table. Cutting that
running total at equal targets gives shards that differ by about one document.
No text is moved, only ids and sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.session import written


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 length plus 1 (its line end in a text file);
    a null text counts as empty. ``slot`` numbers the documents of a shard from
    0 in id order; a null id comes first and repeated ids stay neighbours. With
    fewer documents than shards, or a document larger than a shard's share,
    some shards stay empty. An empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    order = ["doc_id", "size", "text_crc32"]
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
    sized = written(sized.repartitionByRange(*order).withColumn("part", F.spark_partition_id()),
                    "shard-sizes")

    # One row per partition, so this window is small whatever the table's size.
    left = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sized.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    parts = parts.select(
        "part", F.coalesce(F.sum("bytes").over(left), F.lit(0)).alias("bytes_left"),
        F.coalesce(F.sum("rows").over(left), F.lit(0)).alias("rows_left"),
        F.sum("bytes").over(Window.orderBy("part").rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"))

    within = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = (sized.withColumns({"bytes_to": F.sum("size").over(within),
                                 "rows_to": F.count("*").over(within)})
              .join(F.broadcast(parts), "part")
              .withColumn("middle", 2 * (F.col("bytes_left") + F.col("bytes_to")) - F.col("size"))
              .select(*order, (F.col("rows_left") + F.col("rows_to") - 1).alias("position"),
                      F.expr(f"int(middle * {shards} div (2 * total))").alias("shard")))
    first = placed.groupBy("shard").agg(F.min("position").alias("first"))  # a row per shard
    return (placed.join(F.broadcast(first), "shard")
            .select(*order, "shard", (F.col("position") - F.col("first")).alias("slot")))


def write_shards(docs: DataFrame, assigned: DataFrame, path: str) -> None:
    """Write the documents (unique ids) as one Parquet folder per shard, in slot order."""
    placed = docs.join(assigned.select("doc_id", "shard", "slot"), "doc_id")
    (placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .drop("slot").write.partitionBy("shard").parquet(path))
