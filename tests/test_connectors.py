"""Tests for the calls made to the Kafka and table-format connectors, using mocked connectors."""

import json

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from freshet.plans import recovery, topics
from freshet.schemas import INT, NUMBERED_MESSAGE, ORDER_TOPIC, STRING, build_schema
from freshet.sinks.spec import TableSpec
from freshet.sources.kafka import KafkaBroker
from tests.feeds import parse_utc, frame

# Placeholder address; the tests never connect to it.
SERVERS = "broker.invalid:9092"

KAFKA_RECORD_SCHEMA = """key binary, value binary, topic string, partition int, offset long,
    timestamp timestamp, headers array<struct<key: string, value: binary>>"""


@pytest.fixture
def asked(spark, monkeypatch):
    """Mock the Kafka connector, capturing options and written rows. Reads return one record."""
    captured = {}
    headers = [{"key": "trace", "value": b"x"}, {"key": "serial", "value": b"42"}]
    records_df = frame(
        spark,
        [(b"k", b"{}", "orders", 3, 7, parse_utc("2025-01-01"), headers)],
        KAFKA_RECORD_SCHEMA,
    )

    def capture_options(self, **options):
        captured.update(options)
        return self

    for connector in (DataStreamReader, DataFrameReader, DataFrameWriter):
        monkeypatch.setattr(connector, "options", capture_options)
    for reader in (DataStreamReader, DataFrameReader):
        monkeypatch.setattr(reader, "load", lambda _: records_df)
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda self: captured.update(sent=self._df.collect())
    )
    return captured


def test_replay_assigns_only_partitions_with_starting_offsets(spark, asked):
    KafkaBroker(spark, SERVERS).read_from({"orders": {2: 10, 0: 5}})
    assert json.loads(asked["assign"]) == {"orders": [0, 2]}
    assert json.loads(asked["startingOffsets"]) == {"orders": {"0": 5, "2": 10}}


def test_publish_uses_acks_all_and_sends_serial_header(spark, asked):
    messages_df = frame(
        spark, [{"msg_value": b"{}", "msg_serial": 9}], NUMBERED_MESSAGE
    )
    KafkaBroker(spark, SERVERS).publish("orders", [(0, messages_df)])
    assert (asked["topic"], asked["kafka.acks"]) == ("orders", "all")
    assert asked["kafka.enable.idempotence"] == "true"
    assert asked["sent"] == [(None, b"{}", [("serial", b"9")])]


def test_publish_and_replay_jobs_accept_bootstrap_servers(spark, odd_dir, asked):
    topics.order_publish(spark, odd_dir, kafka=SERVERS)
    assert asked["topic"] == asked["subscribe"] == ORDER_TOPIC and asked["sent"]
    assert recovery.offset_replay(spark, odd_dir, kafka=SERVERS).first().msg_offset == 7
    assert list(json.loads(asked["assign"])) == [ORDER_TOPIC]


SCHEMA = build_schema(key=STRING, version=INT, shelf=STRING)
SPEC = TableSpec(SCHEMA, "shelf", keys=("key",), precedence=("version",))
