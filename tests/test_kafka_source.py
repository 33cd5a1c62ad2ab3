"""Tests for the Kafka source's connector options and record conversion. No broker is required."""

import json
from collections import namedtuple
from datetime import datetime
from unittest.mock import MagicMock

import pytest

from tallyweir import schemas
from tallyweir.sources import KafkaSource
from tallyweir.sources.kafka import as_records
from tests.support import listing, make_positions_df, collect_sorted_rows


class StubKafkaSource(KafkaSource):
    """Stub with a fake three-partition topic that returns the connector options instead of a stream."""

    def listing(self, topics):
        return listing(self.spark, dict.fromkeys(range(3), (5, 50)))

    def _stream(self, subscription_options):
        return self._settings() | subscription_options


@pytest.fixture
def source(spark):
    return StubKafkaSource(
        spark, "broker.invalid:9092", {"maxOffsetsPerTrigger": "100"}
    )


def test_subscribe_sets_topics_starting_offsets_and_fail_on_data_loss(source):
    assert source.subscribe(["a", "b"], "latest") == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": "100",
        "subscribe": "a,b",
        "startingOffsets": "latest",
    }
    assert "subscribePattern" in source.subscribe(None)


def test_assign_includes_only_partitions_in_offset_table(spark, source):
    options = source.assign(make_positions_df(spark, {0: 2**40, 2: 0, 3: None}))
    assert json.loads(options["assign"]) == {"logs": [0, 2, 3]}
    assert json.loads(options["startingOffsets"]) == {
        "logs": {"0": 2**40, "2": 0, "3": -2}
    }
    with pytest.raises(ValueError, match="seed the offset table"):
        source.assign(make_positions_df(spark, {}))


def test_resume_starts_new_partitions_at_earliest_and_skips_deleted_partitions(
    spark, source
):
    options = source.resume(["logs"], make_positions_df(spark, {1: 7, 9: 3}))
    assert json.loads(options["startingOffsets"]) == {
        "logs": {"0": -2, "1": 7, "2": -2}
    }


def test_listing_creates_consumer_with_client_options_and_closes_it():
    session = MagicMock()
    kafka = session._jvm.org.apache.kafka
    partition_cls = namedtuple("Partition", "topic partition")
    kafka.common.TopicPartition = lambda topic, partition_id: partition_cls(
        lambda: topic, lambda: partition_id
    )
    consumer = kafka.clients.consumer.KafkaConsumer.return_value
    consumer.listTopics.return_value = {"logs": [], "__internal": []}
    consumer.partitionsFor = lambda topic: [kafka.common.TopicPartition(topic, 3)]
    consumer.beginningOffsets = lambda partitions: dict.fromkeys(partitions, 5)
    consumer.endOffsets = lambda partitions: dict.fromkeys(partitions, 50)

    KafkaSource(
        session,
        "broker.invalid:9092",
        {"kafka.client.id": "test", "minPartitions": "9"},
    ).listing(None)

    session.createDataFrame.assert_called_once_with(
        [("logs", 3, 5, 50)], schemas.LISTING_SCHEMA
    )
    consumer_config = kafka.clients.consumer.KafkaConsumer.call_args.args[0]
    assert set(consumer_config) == {
        "bootstrap.servers",
        "client.id",
        "allow.auto.create.topics",
    }
    consumer.close.assert_called_once()


def test_converts_messages_to_records_with_utc_timestamps(spark):
    messages_df = spark.sql(
        """SELECT X'6B' AS key, X'76' AS value, 'logs' AS topic, 3 AS partition, 9L AS offset,
                  TIMESTAMP '2024-03-10 02:30:00.125Z' AS timestamp"""
    )
    records_df = as_records(messages_df)
    assert ", ".join(map(" ".join, records_df.dtypes)) == schemas.RECORDS_SCHEMA
    assert collect_sorted_rows(records_df) == [
        ("logs", 3, 9, b"k", b"v", datetime(2024, 3, 10, 2, 30, 0, 125_000))
    ]
