"""The live trip metrics job for ``spark-submit``: topic in, metric files out, until stopped.

    spark-submit --packages <Kafka and S3A connectors> --py-files ridepulse.zip ridepulse/submit.py \\
        --servers kafka:9092 --sink s3a://metrics --checkpoints s3a://metrics/_checkpoints/trips --store http://store:9000

The master and resources are those of ``spark-submit``. Starting it again with the same
checkpoints goes on where the last run stopped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ridepulse.session import RECOMMENDED_CONF
from ridepulse.sources.object_store import s3a_conf
from ridepulse.sources.topic import TRIP_TOPIC
from ridepulse.streaming.metric_streams import run_trip_metrics_job


def parse_arguments(arguments: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description="Driver, passenger and location metrics from the trip topic.")
    parser.add_argument("--servers", required=True, help="Kafka bootstrap servers")
    parser.add_argument("--sink", required=True, help="folder of the metric files")
    parser.add_argument("--checkpoints", required=True, help="shared folder of the streams' checkpoints")
    parser.add_argument("--topic", default=TRIP_TOPIC)
    parser.add_argument("--store", help="address of an S3-compatible store that holds the folders")
    parser.add_argument("--partitions", type=int, help="state partitions, fixed at the first start")
    return parser.parse_args(arguments)


def main() -> None:
    given = parse_arguments()
    settings = {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(s3a_conf(given.store) if given.store else {})}
    spark = SparkSession.builder.appName("trip-metrics").config(map=settings).getOrCreate()
    run_trip_metrics_job(spark, given.servers, given.sink, given.checkpoints, given.topic, partitions=given.partitions)


if __name__ == "__main__":
    main()
