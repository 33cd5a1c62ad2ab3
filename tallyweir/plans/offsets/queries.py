"""The offset table: starting offsets, offset commits and remaining backlog."""

from pyspark.sql import DataFrame, SparkSession
from tallyweir.operators import offsets, partitions
from tallyweir.operators.records import filter_topics
from tallyweir.schemas import PARTITION_KEYS
from tallyweir.sources import Topics
from tallyweir.sources.tables import create_archive_source, read_table
from tallyweir.stores import OFFSETS, FolderStore, maintenance, scratch_store


def _create_offset_store(spark: SparkSession, data_dir: str) -> FolderStore:
    return scratch_store(
        spark, "offsets", {OFFSETS: read_table(spark, data_dir, "saved_offsets")}
    )


def _load_start_offsets(
    spark: SparkSession, data_dir: str, topics: Topics
) -> DataFrame:
    listing = filter_topics(read_table(spark, data_dir, "topic_partitions"), topics)
    return offsets.reconcile_offsets(
        listing, filter_topics(read_table(spark, data_dir, "saved_offsets"), topics)
    )


def reconcile_start_offsets(
    spark: SparkSession, data_dir: str, topics: Topics = None
) -> DataFrame:
    """Resolve each partition's starting offset from the broker's partition listing and the saved offsets."""
    return _load_start_offsets(spark, data_dir, topics).select(
        *PARTITION_KEYS, "start_offset", "origin"
    )


def start_offset_check(
    spark: SparkSession, data_dir: str, topics: Topics = None
) -> DataFrame:
    """Validate the saved offsets against the broker's partition listing and measure data loss and backlog."""
    checked_offsets = offsets.check_start_offsets(
        _load_start_offsets(spark, data_dir, topics)
    )
    return checked_offsets.select(
        *PARTITION_KEYS, "verdict", "lost_offsets", "backlog_offsets"
    )


def seed_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert an initial offset for each new partition in a pending batch, leaving existing rows unchanged."""
    ranges = read_table(spark, data_dir, "pending_ranges")
    return maintenance.seed_positions(_create_offset_store(spark, data_dir), ranges)


def advance_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which offsets the pending ranges would advance and which topics' batches would fail."""
    saved_offsets = read_table(spark, data_dir, "saved_offsets")
    ranges = read_table(spark, data_dir, "pending_ranges")
    return offsets.advance_offsets(saved_offsets, ranges)


def seed_and_advance_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit each topic's pending batch: seed missing offsets, then advance all of its offsets atomically."""
    ranges = read_table(spark, data_dir, "pending_ranges")
    return maintenance.commit_pending_batches(
        _create_offset_store(spark, data_dir), ranges
    )


def migrate_group_offsets(
    spark: SparkSession, data_dir: str, group: str = "alerting"
) -> DataFrame:
    """Migrate a consumer group's offsets to the offset table so its job can resume with exactly-once semantics."""
    commits = read_table(spark, data_dir, "group_commits")
    return maintenance.migrate_group(
        _create_offset_store(spark, data_dir), commits, group
    )


def catch_up_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each log partition's backlog into contiguous offset ranges of 100 records."""
    records = read_table(spark, data_dir, "log_records")
    saved_offsets = read_table(spark, data_dir, "saved_offsets")
    return partitions.catch_up_plan(records, saved_offsets)


def offsets_for_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index of the offsets for replaying the log topics from each midnight."""
    return partitions.offsets_for_times(read_table(spark, data_dir, "log_records"))
