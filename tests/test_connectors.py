"""Connector option builders, checked as plain values (no broker or store is reached)."""

from __future__ import annotations

import pytest

from ridepulse.sources.object_store import bucket_path, s3a_conf
from ridepulse.sources.topic import kafka_options
from ridepulse.submit import parse_arguments


def test_kafka_options_read_from_the_earliest_offset():
    opts = kafka_options("broker:9092")
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "trip_topic",
                    "startingOffsets": "earliest", "failOnDataLoss": "true"}


def test_kafka_options_bound_batches_and_split_partitions():
    opts = kafka_options("b1:9092,b2:9092", "trips", max_offsets_per_trigger=500_000,
                         min_partitions=64, **{"kafka.group.id": "metrics"})
    assert opts["maxOffsetsPerTrigger"] == "500000"
    assert opts["minPartitions"] == "64"
    assert opts["subscribe"] == "trips" and opts["kafka.group.id"] == "metrics"


def test_s3a_conf_follows_the_endpoint_scheme(monkeypatch):
    # made-up credentials for the test
    monkeypatch.setenv("TEST_KEY", "example-access")
    monkeypatch.setenv("TEST_SECRET", "example-secret")
    conf = s3a_conf("http://store:9000", access_key_env="TEST_KEY", secret_key_env="TEST_SECRET")
    assert conf["spark.hadoop.fs.s3a.endpoint"] == "http://store:9000"
    assert conf["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert conf["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert conf["spark.hadoop.fs.s3a.access.key"] == "example-access"
    assert s3a_conf("https://s3.example.com")["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "true"


def test_s3a_conf_leaves_credentials_to_the_default_chain(monkeypatch):
    monkeypatch.delenv("AWS_ACCESS_KEY_ID", raising=False)
    monkeypatch.delenv("AWS_SECRET_ACCESS_KEY", raising=False)
    assert "spark.hadoop.fs.s3a.access.key" not in s3a_conf("http://store:9000")


def test_bucket_paths():
    assert bucket_path("metrics", "driver-metrics-5min/") == "s3a://metrics/driver-metrics-5min"
    assert bucket_path("metrics") == "s3a://metrics"


def test_the_submitted_job_needs_servers_sink_and_checkpoints():
    given = parse_arguments(["--servers", "kafka:9092", "--sink", "s3a://metrics", "--checkpoints", "s3a://metrics/_c"])
    assert (given.topic, given.store, given.partitions) == ("trip_topic", None, None)
    with pytest.raises(SystemExit):
        parse_arguments(["--servers", "kafka:9092"])
