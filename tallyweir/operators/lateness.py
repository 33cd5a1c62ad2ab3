"""Late data and clock skew analysis, comparing each log line's event time with its broker append time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    duration,
    floor_time,
    micros_between,
    period_index,
    to_seconds,
)
from tallyweir.operators.hosts import parse_host_lines
from tallyweir.operators.logs import (
    ERROR,
    parse_error_lines,
    parse_log_lines,
    truncate_to_minute,
)
from tallyweir.operators.records import select_distinct_records
from tallyweir.operators.selection import exact_percentile
from tallyweir.operators.windows import with_preceding
from tallyweir.workspace import materialize

WATERMARK_DELAYS = (MINUTE, 10 * MINUTE, HOUR, DAY)


def summarize_late_updates(
    records: DataFrame, late_threshold: float = 120, batch_interval: float = 5
) -> DataFrame:
    """Summarize each minute's ERROR lines: total, late and early counts, number of batches and last append time."""
    lines = select_distinct_records(
        truncate_to_minute(parse_error_lines(records)), "log_time", "append_time"
    )
    append_time = F.col("append_time")
    minute_start = F.col("log_time")
    return lines.groupBy("log_time").agg(
        F.count("*").alias("log_count"),
        F.count_if(append_time >= minute_start + duration(late_threshold)).alias(
            "late_count"
        ),
        F.count_if(append_time < minute_start).alias("early_count"),
        F.count_distinct(period_index("append_time", batch_interval)).alias(
            "batch_count"
        ),
        F.max(append_time).alias("settled_time"),
    )


def compute_watermark_loss(
    records: DataFrame,
    delays: Sequence[int] = WATERMARK_DELAYS,
    batch_interval: float = 5,
) -> DataFrame:
    """Count the ERROR lines that a per-minute aggregation would drop, per topic and watermark delay.

    Assumes one job per topic, with a micro-batch every ``batch_interval`` seconds of append time. Spark filters late
    rows using the previous batch's watermark, so a line is dropped if its minute ended at least the delay before the
    maximum event time seen two or more batches earlier. A single clock that runs far ahead can thus close every
    window, so ``dropped_if_capped`` reports the loss if no line can advance the watermark past its own append time.
    """
    is_error = (F.col("log_level") == ERROR).alias("is_error")
    arrivals = (
        select_distinct_records(
            parse_log_lines(records), "log_time", "append_time", is_error
        )
        .groupBy(
            "topic",
            period_index("append_time", batch_interval).alias("batch"),
            floor_time("log_time", MINUTE).alias("minute"),
        )
        .agg(
            F.count_if("is_error").alias("errors"),
            F.max("log_time").alias("latest"),
            F.max(F.least("log_time", "append_time")).alias("latest_capped"),
        )
    )
    arrivals = materialize(arrivals, "arrivals")
    watermark_updates = arrivals.selectExpr(
        "topic", "batch + 1 AS batch", "latest", "latest_capped"
    )
    history = with_preceding(
        arrivals.drop("latest", "latest_capped").unionByName(
            watermark_updates, allowMissingColumns=True
        ),
        ["topic"],
        F.col("batch"),
        seen=(F.max, F.col("latest")),
        capped=(F.max, F.col("latest_capped")),
    )
    window_close_time = F.col("minute") + duration(SECOND) * (
        F.col("delay_seconds") + MINUTE
    )

    def count_dropped(max_event_time_col: str) -> Column:
        return F.sum(
            F.when(
                F.col(max_event_time_col) >= window_close_time, F.col("errors")
            ).otherwise(0)
        )

    return (
        history.filter(F.col("errors") > 0)
        .withColumn("delay_seconds", F.explode(F.lit(list(delays))))
        .groupBy("topic", "delay_seconds")
        .agg(
            F.sum("errors").alias("error_count"),
            count_dropped("seen").alias("dropped_count"),
            count_dropped("capped").alias("dropped_if_capped"),
        )
    )


def estimate_clock_skew(records: DataFrame, tolerance: float = 30) -> DataFrame:
    """Estimate and classify each host's clock skew from the median seconds between event time and append time.

    The median is robust to occasional late lines, so a large one indicates a clock that is ``behind`` or ``ahead``,
    which causes errors to be counted in the wrong minutes.
    """
    delay = micros_between("log_time", "append_time").alias("delay")
    delays = materialize(
        select_distinct_records(parse_host_lines(records), "host", delay).select(
            "host", "delay"
        ),
        "delays",
    )
    median = to_seconds("delay")
    skew_status = (
        F.when(median > tolerance, "behind")
        .when(median < -tolerance, "ahead")
        .otherwise("ok")
    )
    return (
        delays.groupBy("host")
        .agg(F.count("*").alias("line_count"))
        .join(exact_percentile(delays, ["host"], "delay", 50), "host")
        .select(
            "host",
            "line_count",
            median.alias("median_seconds"),
            skew_status.alias("verdict"),
        )
    )
