"""Kafka streaming source built on Spark's connector (the ``spark-sql-kafka-0-10`` package)."""

import json
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir import schemas
from tallyweir.functions.clock import utc_time
from tallyweir.sources.base import RecordSource, Topics, validate_start_mode

# The connector's sentinel value for the earliest retained offset.
EARLIEST_OFFSET = -2
# Excludes Kafka's internal topics, whose names start with two underscores.
USER_TOPICS_PATTERN = "(?!__).*"
CLIENT_PREFIX = "kafka."


def subscription_options(topics: Topics) -> dict[str, str]:
    """Return the connector option that subscribes to ``topics``, or to all user topics if ``None``."""
    return (
        {"subscribePattern": USER_TOPICS_PATTERN}
        if topics is None
        else {"subscribe": ",".join(topics)}
    )


def starting_offsets(positions: DataFrame) -> dict[str, dict[int, int]]:
    """Convert positions to the connector's ``startingOffsets`` format: ``{topic: {partition: offset}}``.

    Only partitions with no saved offset start from earliest. A saved offset, including 0, must still be available.
    """
    offsets: dict[str, dict[int, int]] = defaultdict(dict)
    for row in positions.toLocalIterator():
        offsets[row.topic][row.partition_id] = (
            EARLIEST_OFFSET if row.next_offset is None else row.next_offset
        )
    return dict(offsets)


def as_records(messages: DataFrame) -> DataFrame:
    """Convert connector rows to the record schema, with ``append_time`` as UTC wall-clock time."""
    return messages.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        F.col("key").alias("record_key"),
        F.col("value").alias("payload"),
        utc_time("timestamp").alias("append_time"),
    )


@dataclass(frozen=True, eq=False)
class KafkaSource(RecordSource):
    """Reads records from the topics of a Kafka cluster.

    ``options`` are passed to the connector: ``maxOffsetsPerTrigger`` caps the batch size, ``minPartitions`` splits
    high-volume partitions across tasks, and options prefixed with ``kafka.`` configure the client. Offsets are
    never committed to the broker, and the job fails if a requested offset is no longer available.
    """

    spark: SparkSession
    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    ordered = True
    cache_batches = True

    def listing(self, topics: Topics) -> DataFrame:
        jvm = self.spark._jvm
        consumer = self._consumer()
        try:
            if topics is None:
                topics = [
                    name for name in consumer.listTopics() if not name.startswith("__")
                ]
            partitions = [
                jvm.org.apache.kafka.common.TopicPartition(topic, info.partition())
                for topic in topics
                for info in consumer.partitionsFor(topic)
            ]
            earliest = consumer.beginningOffsets(partitions)
            latest = consumer.endOffsets(partitions)
            rows = [
                (tp.topic(), tp.partition(), earliest[tp], latest[tp])
                for tp in partitions
            ]
        finally:
            consumer.close()
        return self.spark.createDataFrame(rows, schemas.LISTING_SCHEMA)

    def subscribe(self, topics: Topics, start: str = "earliest") -> DataFrame:
        validate_start_mode(start)
        return self._stream(subscription_options(topics) | {"startingOffsets": start})

    def assign(self, positions: DataFrame) -> DataFrame:
        offsets = starting_offsets(positions)
        if not offsets:
            raise ValueError(
                "no partition has a usable position; seed the offset table first"
            )
        partitions = {
            topic: list(partition_offsets)
            for topic, partition_offsets in offsets.items()
        }
        return self._stream(
            {"assign": json.dumps(partitions), "startingOffsets": json.dumps(offsets)}
        )

    def resume(self, topics: Topics, positions: DataFrame) -> DataFrame:
        # startingOffsets must list exactly the existing partitions. Partitions added later start from earliest.
        partition_positions = self.listing(topics).join(
            positions, schemas.PARTITION_KEYS, "left"
        )
        offsets_json = json.dumps(starting_offsets(partition_positions))
        return self._stream(
            subscription_options(topics) | {"startingOffsets": offsets_json}
        )

    def _settings(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "failOnDataLoss": "true",
            **self.options,
        }

    def _stream(self, read_options: Mapping[str, str]) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **{**self._settings(), **read_options}
        )
        return as_records(reader.load())

    def _consumer(self):
        """Create a metadata-only consumer using the Kafka client bundled with the connector."""
        kafka = self.spark._jvm.org.apache.kafka
        config = {
            name.removeprefix(CLIENT_PREFIX): value
            for name, value in self._settings().items()
            if name.startswith(CLIENT_PREFIX)
        }
        deserializer = kafka.common.serialization.ByteArrayDeserializer()
        return kafka.clients.consumer.KafkaConsumer(
            config | {"allow.auto.create.topics": "false"}, deserializer, deserializer
        )
