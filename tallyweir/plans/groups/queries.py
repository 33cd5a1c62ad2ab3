"""Consumer groups: committed offsets, lag and record retention."""

from pyspark.sql import DataFrame, SparkSession

from tallyweir.jobs.mirror import mirror_and_translate
from tallyweir.operators import groups, retention
from tallyweir.sources.tables import (
    read_all_records,
    create_archive_source,
    read_table,
    stream_table,
)
from tallyweir.stores import scratch_store
from tallyweir.streaming.at_least_once import GROUP_POSITIONS, follow_commits
from tallyweir.workspace import work_folder, write_and_read


def group_positions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the commit stream into a table of each group's current offset per partition."""
    store = scratch_store(spark, "group-positions")
    follow_commits(
        stream_table(spark, data_dir, "group_commits"), store, drain=True
    ).awaitTermination()
    return store.read(GROUP_POSITIONS)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's lag in records and bytes for every partition of the topics it consumes."""
    return groups.compute_consumer_lag(
        read_all_records(spark, data_dir), read_table(spark, data_dir, "group_commits")
    )


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each group's lag per log topic at the end of every hour."""
    records = read_table(spark, data_dir, "log_records")
    commits = read_table(spark, data_dir, "group_commits")
    return groups.compute_lag_history(records, commits)


def commit_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency from when a log record is appended until a group commits past its offset."""
    records = read_table(spark, data_dir, "log_records")
    commits = read_table(spark, data_dir, "group_commits")
    return groups.compute_commit_latency(records, commits)


def commit_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits below a group's previously committed offset, caused by out-of-order commits or a rewind."""
    return groups.find_commit_regressions(read_table(spark, data_dir, "group_commits"))


def mirror_and_translate_offsets(
    spark: SparkSession, data_dir: str, mirror_dir: str | None = None
) -> DataFrame:
    """Replicate the log topics to a mirror with its own offsets and translate each committed offset to it."""
    source = create_archive_source(spark, data_dir, "log_records")
    commits = read_table(spark, data_dir, "group_commits")
    return mirror_and_translate(
        source, None, commits, mirror_dir or work_folder(spark, "mirror")
    )


def purge_consumed_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a new log archive without the old records that all consumers have passed, and summarize the purge."""
    records = read_table(spark, data_dir, "log_records")
    commits = read_table(spark, data_dir, "group_commits")
    saved_offsets = read_table(spark, data_dir, "saved_offsets")
    retained = retention.apply_retention(records, commits, saved_offsets)
    return retention.summarize_purge(
        records, write_and_read(retained, output_dir or work_folder(spark, "archive"))
    )
