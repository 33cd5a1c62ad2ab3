"""Consumer group progress, lag and latency, derived from committed offsets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions.clock import (
    HOUR,
    MICROSECOND,
    micros_between,
    period_start,
    period_index,
    to_seconds,
)
from tallyweir.functions.text import byte_length
from tallyweir.operators.ranges import count_in_ranges, join_records_to_ranges
from tallyweir.operators.records import (
    count_records,
    select_distinct_records,
    offset_bitmaps,
)
from tallyweir.operators.selection import build_coarse_histogram, exact_percentile
from tallyweir.operators.sizing import join_lookup
from tallyweir.operators.windows import MICROSECOND_BUCKET_BITS, with_preceding
from tallyweir.schemas import MAX_OFFSET, MIN_OFFSET, PARTITION_KEYS, RECORD_ID_COLUMNS
from tallyweir.workspace import materialize

GROUP_TOPIC_KEYS = ["group_id", "topic"]
GROUP_PARTITION_KEYS = ["group_id", *PARTITION_KEYS]


def filter_successful_commits(commits: DataFrame) -> DataFrame:
    """Drop failed commits, which have a null offset."""
    return commits.filter(F.col("committed_offset").isNotNull())


def get_consumer_groups(commits: DataFrame) -> DataFrame:
    """Return the distinct group and topic pairs that have at least one successful commit."""
    return filter_successful_commits(commits).select(*GROUP_TOPIC_KEYS).distinct()


def get_group_positions(commits: DataFrame) -> DataFrame:
    """Return each group's highest committed offset per partition, regardless of commit time."""
    return (
        filter_successful_commits(commits)
        .groupBy(*GROUP_PARTITION_KEYS)
        .agg(F.max("committed_offset").alias("next_offset"))
    )


def commits_to_progress(commits: DataFrame) -> DataFrame:
    """Convert each successful commit to a progress row."""
    return filter_successful_commits(commits).select(
        *GROUP_PARTITION_KEYS,
        F.col("committed_offset").alias("next_offset"),
        F.col("commit_time").alias("reached_time"),
        F.col("commit_time").alias("last_commit_time"),
    )


def furthest_progress(progress: DataFrame) -> DataFrame:
    """Return the highest offset, when it was first reached, and the last commit time per group and partition."""
    return progress.groupBy(*GROUP_PARTITION_KEYS).agg(
        F.max("next_offset").alias("next_offset"),
        F.min_by("reached_time", F.struct(-F.col("next_offset"), "reached_time")).alias(
            "reached_time"
        ),
        F.max("last_commit_time").alias("last_commit_time"),
    )


def find_commit_regressions(commits: DataFrame) -> DataFrame:
    """Find commits below the highest offset the group had committed for the partition at a strictly earlier time."""
    distinct_commits = (
        filter_successful_commits(commits)
        .select(*GROUP_PARTITION_KEYS, "commit_time", "committed_offset")
        .distinct()
    )
    history = with_preceding(
        distinct_commits,
        GROUP_PARTITION_KEYS,
        period_index("commit_time", MICROSECOND),
        bucket_bits=MICROSECOND_BUCKET_BITS,
        previous_high=(F.max, F.col("committed_offset")),
    )
    with_regression = history.withColumn(
        "step_back", F.col("previous_high") - F.col("committed_offset")
    )
    return with_regression.filter(F.col("step_back") > 0)


def compute_consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each consumer group's lag in every partition of its topics.

    Each partition is split into offset ranges at the groups' committed positions. Records are aggregated once per
    range, and a group's lag is the sum of the ranges at or after its position.
    """
    positions = materialize(get_group_positions(commits), "group-positions")
    # The array size is bounded by the number of groups consuming the partition, not by the number of commits.
    boundaries = positions.groupBy(*PARTITION_KEYS).agg(
        F.collect_set("next_offset").alias("cuts")
    )
    record_sizes = select_distinct_records(
        records, byte_length("payload").alias("size"), "append_time"
    )
    lower_boundaries = F.filter(
        "cuts", lambda boundary: boundary <= F.col("record_offset")
    )
    range_stats = (
        join_lookup(record_sizes, boundaries, PARTITION_KEYS, "left")
        .groupBy(*PARTITION_KEYS, F.array_max(lower_boundaries).alias("from_offset"))
        .agg(
            F.count("*").alias("records"),
            F.sum("size").alias("size"),
            F.min("append_time").alias("oldest_time"),
            F.max("record_offset").alias("last_offset"),
        )
    )
    is_unread = F.col("next_offset").isNull() | (
        F.col("from_offset") >= F.col("next_offset")
    )
    return (
        range_stats.join(positions.select(*GROUP_TOPIC_KEYS).distinct(), "topic")
        .join(positions, GROUP_PARTITION_KEYS, "left")
        .groupBy(*GROUP_PARTITION_KEYS, "next_offset")
        .agg(
            (F.max("last_offset") + 1).alias("end_offset"),
            F.sum(F.when(is_unread, F.col("records")).otherwise(0)).alias(
                "unread_records"
            ),
            F.sum(F.when(is_unread, F.col("size")).otherwise(0)).alias("unread_bytes"),
            F.min(F.when(is_unread, F.col("oldest_time"))).alias("oldest_unread_time"),
        )
    )


def get_first_commit_times(commits: DataFrame) -> DataFrame:
    """Split each group's partitions into offset ranges, each with the time of the earliest commit that covers it."""
    boundaries = (
        filter_successful_commits(commits)
        .withColumn(
            "from_offset", F.explode(F.array("committed_offset", F.lit(MIN_OFFSET)))
        )
        .groupBy(*GROUP_PARTITION_KEYS, "from_offset")
        .agg(F.min("commit_time").alias("commit_time"))
    )
    ranges = with_preceding(
        boundaries,
        GROUP_PARTITION_KEYS,
        -F.col("from_offset"),
        until_offset=(F.min, F.col("from_offset")),
        cover_time=(F.min, F.col("commit_time")),
    )
    return ranges.filter(F.col("cover_time").isNotNull()).drop("commit_time")


def compute_commit_latency(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Summarize the latency from a record's append to the first commit that covers it, per group and topic.

    There is one latency per record and group, so latencies are aggregated in the tasks that compute them. Only
    their histogram is materialized.
    """
    committed_ranges = materialize(get_first_commit_times(commits), "cover-times")
    latencies = join_records_to_ranges(
        records.select(*RECORD_ID_COLUMNS, "append_time"), committed_ranges
    ).select(
        *GROUP_TOPIC_KEYS, micros_between("append_time", "cover_time").alias("wait")
    )
    histogram = materialize(
        build_coarse_histogram(latencies, GROUP_TOPIC_KEYS, "wait"), "commit-waits"
    )
    summary = histogram.groupBy(*GROUP_TOPIC_KEYS).agg(
        F.sum("count").alias("covered"),
        (F.sum("total") / F.sum("count")).alias("mean_wait"),
        F.max("highest").alias("max_wait"),
    )
    covered_count = F.coalesce("covered", F.lit(0))
    return (
        get_consumer_groups(commits)
        .join(count_records(records, ["topic"], "records"), "topic")
        .join(summary, GROUP_TOPIC_KEYS, "left")
        .join(
            exact_percentile(latencies, GROUP_TOPIC_KEYS, "wait", 95, histogram),
            GROUP_TOPIC_KEYS,
            "left",
        )
        .select(
            *GROUP_TOPIC_KEYS,
            covered_count.alias("covered_records"),
            (F.col("records") - covered_count).alias("waiting_records"),
            to_seconds("mean_wait").alias("mean_seconds"),
            to_seconds("wait").alias("p95_seconds"),
            to_seconds("max_wait").alias("max_seconds"),
        )
    )


def _compute_backlog_deltas(
    hourly_bitmaps: DataFrame, commits: DataFrame, group_partitions: DataFrame
) -> DataFrame:
    """Compute the net change in backlog per group, partition and clock hour.

    A record enters the backlog in the hour it is appended and leaves in the hour of the first commit that covers it.
    """
    uncommitted_ranges = group_partitions.join(
        get_group_positions(commits), GROUP_PARTITION_KEYS, "left"
    ).select(
        *GROUP_PARTITION_KEYS,
        F.coalesce("next_offset", F.lit(MIN_OFFSET)).alias("from_offset"),
        F.lit(MAX_OFFSET).alias("until_offset"),
    )
    ranges = get_first_commit_times(commits).unionByName(
        uncommitted_ranges, allowMissingColumns=True
    )
    backlog_intervals = count_in_ranges(
        hourly_bitmaps, ranges.withColumn("leaves", period_index("cover_time", HOUR))
    ).filter("records > 0 AND (leaves IS NULL OR leaves > joins)")
    deltas = F.array(
        F.struct(F.col("joins").alias("hour"), F.col("records").alias("change")),
        F.struct(F.col("leaves").alias("hour"), (-F.col("records")).alias("change")),
    )
    return (
        backlog_intervals.select(*GROUP_PARTITION_KEYS, F.inline(deltas))
        .filter(F.col("hour").isNotNull())
        .groupBy(*GROUP_PARTITION_KEYS, "hour")
        .agg(F.sum("change").alias("change"))
    )


def compute_lag_history(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each group's lag per topic at the end of every clock hour in which any record was appended.

    The records are scanned once to build a bitmap per partition, offset block and hour. Later steps reuse the bitmaps.
    """
    hourly_records = records.withColumn("joins", period_index("append_time", HOUR))
    hourly_bitmaps = materialize(
        offset_bitmaps(hourly_records, ["joins"]), "hourly-offsets"
    )
    group_partitions = (
        hourly_bitmaps.select(*PARTITION_KEYS)
        .distinct()
        .join(get_consumer_groups(commits), "topic")
    )

    backlog = F.sum("change").over(
        Window.partitionBy(*GROUP_PARTITION_KEYS).orderBy("hour")
    )
    lagging_delta = (backlog > 0).cast("int") - (backlog - F.col("change") > 0).cast(
        "int"
    )
    deltas = _compute_backlog_deltas(hourly_bitmaps, commits, group_partitions).select(
        *GROUP_TOPIC_KEYS, "hour", "change", lagging_delta.alias("lagging_change")
    )

    # The array size is bounded by the number of calendar hours, not by the number of records.
    hours = hourly_bitmaps.agg(F.collect_set("joins")).scalar()
    snapshot_hours = (
        group_partitions.select(*GROUP_TOPIC_KEYS)
        .distinct()
        .withColumn("hours", hours)
        .select(
            *GROUP_TOPIC_KEYS,
            F.explode("hours").alias("hour"),
            F.lit(True).alias("is_check"),
        )
    )

    cumulative_window = Window.partitionBy(*GROUP_TOPIC_KEYS).orderBy("hour")
    return (
        deltas.unionByName(snapshot_hours, allowMissingColumns=True)
        .groupBy(*GROUP_TOPIC_KEYS, "hour")
        .agg(
            F.sum("change").alias("change"),
            F.sum("lagging_change").alias("lagging_change"),
            F.bool_or("is_check").alias("is_check"),
        )
        .select(
            *GROUP_TOPIC_KEYS,
            period_start("hour + 1", HOUR).alias("check_time"),
            F.coalesce(F.sum("change").over(cumulative_window), F.lit(0)).alias(
                "unread_records"
            ),
            F.coalesce(F.sum("lagging_change").over(cumulative_window), F.lit(0)).alias(
                "lagging_partitions"
            ),
            "is_check",
        )
        .filter("is_check")
        .drop("is_check")
    )
