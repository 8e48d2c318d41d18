"""Producer quality: how many messages of the topic fail to decode, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.functions.decode import classify_trip_messages


def reject_summary(messages: DataFrame, width: str = "1 hour") -> DataFrame:
    """Rejected messages per reason and arrival window, with their share of the window's traffic.

    One parse per message; the per-window totals come from the same aggregate,
    whose output is as small as the number of windows times reasons.
    """
    counts = (classify_trip_messages(messages)
              .groupBy(F.window("arrival", width).alias("w"), F.col("reason"))
              .agg(F.count(F.lit(1)).alias("messages")))
    per_window = Window.partitionBy("w")
    return (counts.withColumn("window_messages", F.sum("messages").over(per_window))
            .where(F.col("reason").isNotNull())
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "reason", F.col("messages").alias("rejected"),
                    (F.col("messages") / F.col("window_messages")).alias("share")))
