"""Partition analysis: offset gaps, skew, throughput, backlog and replay offsets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions.clock import DAY, HOUR, floor_time
from tallyweir.functions.text import byte_length, utf8_text
from tallyweir.operators.pages import in_offset_order
from tallyweir.operators.ranges import with_records_below
from tallyweir.operators.records import count_records, select_distinct_records
from tallyweir.operators.sizing import join_lookup
from tallyweir.schemas import PARTITION_KEYS, RECORD_ID_COLUMNS
from tallyweir.workspace import materialize


def _payload_size() -> Column:
    return byte_length("payload").alias("size")


def offset_holes(records: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive records, with the append times before and after each gap."""
    offset = F.col("record_offset")
    with_previous = in_offset_order(records.select(*RECORD_ID_COLUMNS, "append_time"))
    gap_start = F.col("previous.record_offset") + 1
    return with_previous.filter(gap_start < offset).select(
        *PARTITION_KEYS,
        gap_start.alias("from_offset"),
        offset.alias("until_offset"),
        (offset - gap_start).alias("missing_offsets"),
        F.col("previous.append_time").alias("time_before"),
        F.col("append_time").alias("time_after"),
    )


def catch_up_plan(
    records: DataFrame, positions: DataFrame, batch_size: int = 100
) -> DataFrame:
    """Split each partition's backlog into contiguous offset ranges of at most ``batch_size`` records."""
    offset = F.col("record_offset")
    backlog = (
        join_lookup(records, positions, PARTITION_KEYS, "left")
        .fillna(0, ["next_offset"])
        .filter(offset >= F.col("next_offset"))
    )
    ranked = in_offset_order(
        backlog.select(*RECORD_ID_COLUMNS, "next_offset", _payload_size())
    )
    batch_number = F.call_function("div", F.col("rank"), F.lit(batch_size)) + 1
    return ranked.groupBy(*PARTITION_KEYS, batch_number.alias("batch_number")).agg(
        F.min(F.coalesce(F.col("previous.record_offset") + 1, "next_offset")).alias(
            "from_offset"
        ),
        (F.max(offset) + 1).alias("until_offset"),
        F.count("*").alias("record_count"),
        F.sum("size").alias("payload_bytes"),
    )


def offsets_for_times(records: DataFrame, period_seconds: float = DAY) -> DataFrame:
    """Return each partition's start offset for replaying all records appended since the start of each period.

    This is the lowest offset appended at or after ``target_time``, even if append times are out of order.
    """
    period_offsets = records.groupBy(
        *PARTITION_KEYS, floor_time("append_time", period_seconds).alias("target_time")
    ).agg(
        F.min("record_offset").alias("start_offset"),
        F.max("record_offset").alias("last_offset"),
    )
    period_offsets = materialize(period_offsets, "partition-periods")
    # The collected array has one entry per calendar period, regardless of the record count.
    target_times = period_offsets.agg(F.collect_set("target_time")).scalar()
    end_offsets = (
        period_offsets.groupBy(*PARTITION_KEYS)
        .agg((F.max("last_offset") + 1).alias("start_offset"))
        .withColumn("targets", target_times)
        .select(
            *PARTITION_KEYS, F.explode("targets").alias("target_time"), "start_offset"
        )
    )
    time_desc_window = Window.partitionBy(*PARTITION_KEYS).orderBy(
        F.desc("target_time")
    )
    start_offsets = (
        end_offsets.unionByName(period_offsets.drop("last_offset"))
        .groupBy(*PARTITION_KEYS, "target_time")
        .agg(F.min("start_offset").alias("start_offset"))
        .withColumn("start_offset", F.min("start_offset").over(time_desc_window))
    )
    replay_count = F.col("records") - F.col("records_below")
    return (
        with_records_below(start_offsets, "start_offset", records)
        .join(count_records(records, PARTITION_KEYS, "records"), PARTITION_KEYS)
        .select(
            *PARTITION_KEYS,
            "target_time",
            "start_offset",
            replay_count.alias("replay_records"),
        )
    )


def compute_partition_skew(records: DataFrame) -> DataFrame:
    """Compute each partition's record count relative to the topic mean, and find its most frequent key."""
    key_stats = (
        select_distinct_records(records, "record_key", _payload_size())
        .groupBy(*PARTITION_KEYS, "record_key")
        .agg(F.count("*").alias("records"), F.sum("size").alias("size"))
    )
    sort_key = F.struct(-F.col("records"), "record_key", "records")
    partition_stats = key_stats.groupBy(*PARTITION_KEYS).agg(
        F.sum("records").alias("record_count"),
        F.sum("size").alias("payload_bytes"),
        F.min(F.when(F.col("record_key").isNotNull(), sort_key)).alias("top"),
    )
    partition_stats = materialize(partition_stats, "partition-loads")
    topic_means = partition_stats.groupBy("topic").agg(
        F.avg("record_count").alias("topic_mean")
    )
    return join_lookup(
        partition_stats, topic_means, ["topic"], spread_by="partition_id"
    ).select(
        *PARTITION_KEYS,
        "record_count",
        "payload_bytes",
        (F.col("record_count") / F.col("topic_mean")).alias("load_ratio"),
        utf8_text("top.record_key").alias("top_key"),
        F.coalesce("top.records", F.lit(0)).alias("top_key_records"),
    )


def get_batch_ranges(records: DataFrame, interval_seconds: float) -> DataFrame:
    """Return the offset range and record count per partition and ``interval_seconds`` window of append time."""
    batched = select_distinct_records(
        records, floor_time("append_time", interval_seconds).alias("batch_time")
    )
    return batched.groupBy("batch_time", *PARTITION_KEYS).agg(
        F.min("record_offset").alias("from_offset"),
        (F.max("record_offset") + 1).alias("until_offset"),
        F.count("*").alias("record_count"),
    )


def compute_batch_sizes(records: DataFrame, interval_seconds: float) -> DataFrame:
    """Compute the record count and payload bytes per topic and ``interval_seconds`` window of append time."""
    return (
        select_distinct_records(
            records,
            floor_time("append_time", interval_seconds).alias("batch_time"),
            _payload_size(),
        )
        .groupBy("topic", "batch_time")
        .agg(F.count("*").alias("record_count"), F.sum("size").alias("payload_bytes"))
    )


def get_active_hours(records: DataFrame) -> DataFrame:
    """Return the distinct hours in which each partition received records."""
    return records.select(
        *PARTITION_KEYS, floor_time("append_time", HOUR).alias("hour_start")
    ).distinct()


def compute_hourly_throughput(
    batch_sizes: DataFrame, active_hours: DataFrame
) -> DataFrame:
    """Compute hourly throughput and peak batch per topic from :func:`compute_batch_sizes` and :func:`get_active_hours`."""
    hourly_stats = batch_sizes.groupBy(
        "topic", floor_time("batch_time", HOUR).alias("hour_start")
    ).agg(
        F.sum("record_count").alias("record_count"),
        F.sum("payload_bytes").alias("payload_bytes"),
        F.max("record_count").alias("peak_records"),
        F.min_by("batch_time", F.struct(-F.col("record_count"), "batch_time")).alias(
            "peak_time"
        ),
    )
    partition_counts = active_hours.groupBy("topic", "hour_start").agg(
        F.count("*").alias("active_partitions")
    )
    return hourly_stats.join(partition_counts, ["topic", "hour_start"]).select(
        "topic",
        "hour_start",
        "record_count",
        "payload_bytes",
        "active_partitions",
        "peak_records",
        "peak_time",
    )
