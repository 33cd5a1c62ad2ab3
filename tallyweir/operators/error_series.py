"""Aggregations and anomaly detection over the per-minute ERROR time series.

These functions take the output of ``errors_per_minute``, so they work on a streaming job's stored totals as
well as on freshly computed counts. The size of the series depends on the time range, not on the record volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    duration,
    floor_time,
    period_start,
    period_index,
)
from tallyweir.operators.sizing import join_large_lookup
from tallyweir.operators.windows import with_trailing

ALL_TOPICS = "*"
MINUTES_PER_DAY = DAY // MINUTE
GRAINS = {"hour": HOUR, "day": DAY}


def roll_up_error_counts(minute_counts: DataFrame) -> DataFrame:
    """Compute hourly and daily totals, active minutes and peak per-minute counts, per topic and across all topics."""
    with_overall = (
        minute_counts.withColumn(
            "topic", F.explode(F.array("topic", F.lit(ALL_TOPICS)))
        )
        .groupBy("topic", "log_time")
        .agg(F.sum("log_count").alias("minute_count"))
    )
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            floor_time("log_time", seconds).alias("period_start"),
        )
        for grain, seconds in GRAINS.items()
    ]
    return (
        with_overall.select("topic", "minute_count", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start", "topic")
        .agg(
            F.sum("minute_count").alias("log_count"),
            F.count("*").alias("error_minutes"),
            F.max("minute_count").alias("peak_minute_count"),
        )
    )


def build_dense_series(minute_counts: DataFrame, window_minutes: int = 15) -> DataFrame:
    """Zero-fill the missing minutes of each date with errors, and add a daily running total and a moving average."""
    minute = period_index("log_time", MINUTE)
    day_start = period_index("log_time", DAY) * MINUTES_PER_DAY
    day_window = Window.partitionBy(F.to_date("log_time")).orderBy("log_time")
    # Each row fills the gap after it. The first row of a date also fills back to midnight.
    fill_start = F.when(F.lag(minute).over(day_window).isNull(), day_start).otherwise(
        minute
    )
    fill_end = (
        F.coalesce(F.lead(minute).over(day_window), day_start + MINUTES_PER_DAY) - 1
    )
    dense = (
        minute_counts.withColumn("filled", F.sequence(fill_start, fill_end))
        .withColumn("filled", F.explode("filled"))
        .select(
            period_start("filled", MINUTE).alias("log_time"),
            F.when(F.col("filled") == minute, F.col("log_count"))
            .otherwise(0)
            .alias("log_count"),
        )
    )
    rolling_counts = with_trailing(
        dense,
        [],
        period_index("log_time", MINUTE),
        (1 - window_minutes, 0),
        recent_count=F.sum("log_count"),
    )
    return rolling_counts.select(
        "log_time",
        "log_count",
        F.sum("log_count").over(day_window).alias("day_total"),
        (F.col("recent_count") / window_minutes).alias("moving_mean"),
    )


def detect_spikes(
    minute_counts: DataFrame,
    baseline_minutes: int = 60,
    z_threshold: int = 3,
    min_count: int = 5,
) -> DataFrame:
    """Return the minutes whose count is over ``z_threshold`` standard deviations above the topic's trailing mean.

    Missing minutes count as zero. The inequality is squared and rearranged to use only integer arithmetic, so
    floating-point error never flags a count that is exactly on the threshold.
    """
    count = F.col("log_count").cast("decimal(19, 0)")
    with_baseline = with_trailing(
        minute_counts,
        ["topic"],
        period_index("log_time", MINUTE),
        (-baseline_minutes, -1),
        total=F.sum(count),
        squares=F.sum(count * count),
    )
    total = F.coalesce("total", F.lit(0))
    sum_of_squares = F.coalesce("squares", F.lit(0))
    scaled_diff = count * baseline_minutes - total
    scaled_variance = sum_of_squares * baseline_minutes - total * total
    is_spike = (
        (count >= min_count)
        & (scaled_diff > 0)
        & (scaled_diff * scaled_diff > scaled_variance * z_threshold**2)
    )
    return with_baseline.filter(is_spike).select(
        "topic",
        "log_time",
        "log_count",
        (total.cast("double") / baseline_minutes).alias("baseline_mean"),
        (F.sqrt(scaled_variance) / baseline_minutes).alias("baseline_stddev"),
    )


def detect_bursts(minute_counts: DataFrame, factor: int = 2) -> DataFrame:
    """Find runs of consecutive minutes in which a topic's count exceeds ``factor`` times its mean."""
    topic_window = Window.partitionBy("topic")
    is_elevated = (
        F.col("log_count") * F.count("*").over(topic_window)
        > F.sum("log_count").over(topic_window) * factor
    )
    # Gaps and islands: the minute index minus the row number is constant within a run, so it identifies the run.
    run_id = period_index("log_time", MINUTE) - F.row_number().over(
        topic_window.orderBy("log_time")
    )
    return (
        minute_counts.withColumn("is_raised", is_elevated)
        .filter("is_raised")
        .withColumn("run", run_id)
        .groupBy("topic", "run")
        .agg(
            F.min("log_time").alias("burst_start"),
            F.max("log_time").alias("burst_end"),
            F.sum("log_count").alias("log_count"),
            F.max("log_count").alias("peak_count"),
            F.min_by("log_time", F.struct(-F.col("log_count"), "log_time")).alias(
                "peak_time"
            ),
        )
        .drop("run")
    )


def _explode_shifted_times(time_col: str, minute_shifts: range) -> Column:
    return F.explode(
        F.array(
            *(F.col(time_col) + duration(MINUTE * shift) for shift in minute_shifts)
        )
    )


def recount_windows(
    host_counts: DataFrame, changed_counts: DataFrame, window_minutes: int
) -> DataFrame:
    """Recompute line and distinct host counts for each sliding window that contains a changed minute.

    Both inputs hold line counts per topic, ``record_key`` and minute. Only the minutes near a change are exploded
    into windows, each ``window_minutes`` long.
    """
    start_shifts = range(1 - window_minutes, 1)
    changed_minutes = changed_counts.select("topic", "log_time").distinct()
    nearby_minutes = changed_minutes.select(
        "topic",
        _explode_shifted_times(
            "log_time", range(1 - window_minutes, window_minutes)
        ).alias("log_time"),
    )
    affected_windows = changed_minutes.select(
        "topic", _explode_shifted_times("log_time", start_shifts).alias("window_start")
    )
    return (
        join_large_lookup(
            host_counts,
            nearby_minutes.distinct(),
            ["topic", "log_time"],
            spread_by=["record_key"],
        )
        .withColumn("window_start", _explode_shifted_times("log_time", start_shifts))
        .groupBy("topic", "window_start")
        .agg(
            F.sum("log_count").alias("log_count"),
            F.count_distinct("record_key").alias("host_count"),
        )
        .join(affected_windows, ["topic", "window_start"], "left_semi")
    )
