"""Topics: scanning, resuming from saved offsets, deduplication and metrics."""

from pyspark.sql import DataFrame, SparkSession

from tallyweir.jobs.topics import (
    BatchRanges,
    CleanCopy,
    DecodedRecords,
    TopicThroughput,
    start_resumed_scan,
)
from tallyweir.operators import partitions
from tallyweir.operators.duplicates import find_producer_retries
from tallyweir.schemas import RECORD_ID_COLUMNS
from tallyweir.sources import Topics
from tallyweir.sources.tables import (
    RECORD_TABLES,
    read_all_records,
    create_archive_source,
    read_table,
)
from tallyweir.stores import OFFSETS, scratch_store

DEFAULT_SUBSCRIPTION = ("app_logs", "db_logs", "chat_text")


def topic_scan(
    spark: SparkSession,
    data_dir: str,
    topics: Topics = DEFAULT_SUBSCRIPTION,
    start: str = "earliest",
) -> DataFrame:
    """Stream every partition of the given topics and decode keys and payloads to text."""
    listing = (
        read_table(spark, data_dir, "topic_partitions") if start == "latest" else None
    )
    return DecodedRecords().run(
        create_archive_source(spark, data_dir, *RECORD_TABLES, listing=listing),
        topics,
        start,
    )


def resume_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume streaming the log partitions that have a saved offset, rejecting expired offsets."""
    source = create_archive_source(
        spark,
        data_dir,
        "log_records",
        listing=read_table(spark, data_dir, "topic_partitions"),
    )
    store = scratch_store(
        spark, "resumed-scan", {OFFSETS: read_table(spark, data_dir, "saved_offsets")}
    )
    scan = start_resumed_scan(source, None, offsets=store, output=store, drain=True)
    return scan.result().select(*RECORD_ID_COLUMNS, "payload_text")


def batch_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the offset range of each 5-second batch in each log partition."""
    return BatchRanges().run(create_archive_source(spark, data_dir, "log_records"))


def drop_redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a deduplicated copy of the log records and report redeliveries per partition."""
    return CleanCopy().run(create_archive_source(spark, data_dir, "log_records"))


def sender_retry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log records duplicated by producer retries, which have new offsets and so look new to consumers."""
    return find_producer_retries(read_table(spark, data_dir, "log_records"))


def offset_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset gaps in each partition's archived records."""
    return partitions.offset_holes(read_all_records(spark, data_dir))


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each log topic's partition skew and the hottest key in each partition."""
    return partitions.compute_partition_skew(read_table(spark, data_dir, "log_records"))


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each topic's hourly throughput and peak 5-second batch size, for sizing streaming jobs."""
    return TopicThroughput().run(create_archive_source(spark, data_dir, *RECORD_TABLES))
