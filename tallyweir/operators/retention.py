"""Apply the retention policy to archived records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.clock import HOUR, duration
from tallyweir.operators.groups import get_group_positions, get_consumer_groups
from tallyweir.operators.records import (
    count_records,
    latest_append_time,
    deduplicate_records,
)
from tallyweir.operators.sizing import join_lookup
from tallyweir.schemas import PARTITION_KEYS
from tallyweir.workspace import materialize


def get_min_consumed_offsets(commits: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each partition's minimum position across the topic's consumer groups and any saved position.

    A partition is omitted if any of the topic's consumer groups has never committed an offset for it.
    """
    group_counts = (
        get_consumer_groups(commits).groupBy("topic").agg(F.count("*").alias("readers"))
    )
    min_group_offsets = (
        get_group_positions(commits)
        .groupBy(*PARTITION_KEYS)
        .agg(
            F.count("*").alias("readers"), F.min("next_offset").alias("slowest_offset")
        )
    )
    return (
        min_group_offsets.join(group_counts, ["topic", "readers"])
        .join(positions, PARTITION_KEYS, "left")
        .select(
            *PARTITION_KEYS,
            F.least("slowest_offset", "next_offset").alias("passed_offset")
        )
    )


def apply_retention(
    records: DataFrame,
    commits: DataFrame,
    positions: DataFrame,
    retention_hours: float = 72,
) -> DataFrame:
    """Return distinct records that some consumer has yet to read or that are within ``retention_hours`` of the latest."""
    consumed_offsets = materialize(
        get_min_consumed_offsets(commits, positions), "passed-offsets"
    )
    is_recent = F.col("append_time") >= latest_append_time(records) - duration(
        retention_hours * HOUR
    )
    is_unread = F.col("passed_offset").isNull() | (
        F.col("record_offset") >= F.col("passed_offset")
    )
    return deduplicate_records(
        join_lookup(records, consumed_offsets, PARTITION_KEYS, "left").filter(
            is_recent | is_unread
        )
    )


def summarize_purge(
    original_records: DataFrame, retained_records: DataFrame
) -> DataFrame:
    """Return the deleted and retained record counts and the earliest retained offset per partition."""
    retained_stats = retained_records.groupBy(*PARTITION_KEYS).agg(
        F.count("*").alias("kept_records"),
        F.min("record_offset").alias("first_kept_offset"),
    )
    deleted_count = F.col("records") - F.col("kept_records")
    return (
        count_records(original_records, PARTITION_KEYS, "records")
        .join(retained_stats, PARTITION_KEYS, "left")
        .fillna(0, ["kept_records"])
        .select(
            *PARTITION_KEYS,
            deleted_count.alias("deleted_records"),
            "kept_records",
            "first_kept_offset"
        )
    )
