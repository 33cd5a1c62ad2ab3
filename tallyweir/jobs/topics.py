"""Streaming jobs for raw records: decoding, deduplication and throughput metrics."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyweir import schemas
from tallyweir.operators import duplicates, partitions
from tallyweir.operators.records import decode_records, deduplicate_records
from tallyweir.sources import RecordSource, Topics
from tallyweir.stores import Combine, FolderStore, Store, Table, Transaction
from tallyweir.streaming.deliveries import process_new_records
from tallyweir.streaming.exactly_once import Partitions, start_positions
from tallyweir.streaming.views import RunningView, StreamView

DECODED_RECORDS = Table(
    "decoded_records",
    f"{schemas.RECORD_ID_SCHEMA}, key_text string, payload_text string, append_time timestamp_ntz",
)
CLEAN_RECORDS = Table("clean_records", schemas.RECORDS_SCHEMA)
REDELIVERIES = Table(
    "redeliveries", f"{schemas.RECORD_ID_SCHEMA}, extra bigint", Combine(extra="sum")
)
BATCH_OFFSET_RANGES = Table(
    "batch_spans",
    f"batch_time timestamp_ntz, {schemas.RANGES_SCHEMA}, record_count bigint",
    Combine(from_offset="min", until_offset="max", record_count="sum"),
)
BATCH_LOADS = Table(
    "batch_loads",
    "topic string, batch_time timestamp_ntz, record_count bigint, payload_bytes bigint",
    Combine(record_count="sum", payload_bytes="sum"),
)
ACTIVE_HOURS = Table(
    "active_hours",
    "topic string, partition_id bigint, hour_start timestamp_ntz",
    lambda df: df.distinct(),
)


class DecodedRecords(StreamView):
    """Deduplicated records with the key and payload decoded as text."""

    name = "decoded_records"
    columns = ("record_key", "payload", "append_time")

    def fold(self, records_df: DataFrame, transaction: Transaction) -> None:
        transaction.add(DECODED_RECORDS, decode_records(records_df))

    def report(self, snapshot: Transaction) -> DataFrame:
        return snapshot.read(DECODED_RECORDS)


def start_resumed_scan(
    source: RecordSource,
    topics: Topics,
    offsets: Store,
    output: FolderStore,
    *,
    interval: float = 5,
    drain: bool = False,
) -> RunningView:
    """Decode records starting at the offsets saved in the ``offsets`` store, without updating them.

    Partitions without a saved offset aren't read, and expired offsets are reported and skipped.
    """
    stream = source.assign(start_positions(source, topics, offsets, Partitions.SAVED))
    return DecodedRecords().follow(
        source, stream, output, interval=interval, drain=drain
    )


class CleanCopy(StreamView):
    """Writes deduplicated records unchanged to ``CLEAN_RECORDS`` and reports redeliveries per partition."""

    name = "clean_copy"
    columns = ("record_key", "payload", "append_time")
    takes_redeliveries = True

    def fold(self, records_df: DataFrame, transaction: Transaction) -> None:
        def write_new_records(new_records_df: DataFrame) -> None:
            written_df = transaction.add(
                CLEAN_RECORDS, deduplicate_records(new_records_df)
            )
            transaction.add(
                REDELIVERIES, duplicates.count_redeliveries(records_df, written_df)
            )

        process_new_records(
            records_df, transaction, self.name, write_new_records, ordered=False
        )

    def report(self, snapshot: Transaction) -> DataFrame:
        return duplicates.summarize_redeliveries(
            snapshot.read(CLEAN_RECORDS), snapshot.read(REDELIVERIES)
        )


@dataclass(frozen=True)
class BatchRanges(StreamView):
    """Offset range per partition for each ``interval``-second window of append time."""

    interval: float = 5

    name = "batch_ranges"
    columns = ("append_time",)

    def fold(self, records_df: DataFrame, transaction: Transaction) -> None:
        transaction.add(
            BATCH_OFFSET_RANGES, partitions.get_batch_ranges(records_df, self.interval)
        )

    def report(self, snapshot: Transaction) -> DataFrame:
        return snapshot.read(BATCH_OFFSET_RANGES)


@dataclass(frozen=True)
class TopicThroughput(StreamView):
    """Hourly throughput per topic, including the peak ``interval``-second batch."""

    interval: float = 5

    name = "topic_throughput"
    columns = ("payload", "append_time")

    def fold(self, records_df: DataFrame, transaction: Transaction) -> None:
        transaction.add(
            BATCH_LOADS, partitions.compute_batch_sizes(records_df, self.interval)
        )
        transaction.add(ACTIVE_HOURS, partitions.get_active_hours(records_df))

    def report(self, snapshot: Transaction) -> DataFrame:
        return partitions.compute_hourly_throughput(
            snapshot.read(BATCH_LOADS), snapshot.read(ACTIVE_HOURS)
        )
