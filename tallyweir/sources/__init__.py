"""Record sources: stored tables, directories of record files, and Kafka."""

from tallyweir.sources.base import RecordSource, Topics
from tallyweir.sources.files import FileSource
from tallyweir.sources.kafka import KafkaSource

__all__ = ["FileSource", "KafkaSource", "RecordSource", "Topics"]
