"""Sessionize events into spans with ``first_time``, ``last_time`` and ``event_count``.

Events are first pre-aggregated into time buckets as wide as the allowed gap, since events in the same bucket
always belong to the same span. This leaves at most one row per key and bucket, and only those rows are sorted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions.clock import duration, period_index


def bucket_events_into_spans(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: float
) -> DataFrame:
    """Aggregate events into one span per key and non-empty time bucket (``cell``) of ``gap`` seconds."""
    return events.groupBy(*keys, period_index(time_col, gap).alias("cell")).agg(
        F.min(time_col).alias("first_time"),
        F.max(time_col).alias("last_time"),
        F.count("*").alias("event_count"),
    )


def with_span_start(spans: DataFrame, keys: Sequence[str], gap: float) -> DataFrame:
    """Add ``span_start``, the start time of the merged span that each input span belongs to."""
    window = Window.partitionBy(*keys).orderBy("first_time")
    max_previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = max_previous_end.isNull() | (
        F.col("first_time") > max_previous_end + duration(gap)
    )
    marked = spans.withColumn("span_start", F.when(is_new_span, F.col("first_time")))
    return marked.withColumn("span_start", F.max("span_start").over(window))


def merge_spans(spans: DataFrame, keys: Sequence[str], gap: float) -> DataFrame:
    """Merge spans with the same key that overlap or are at most ``gap`` seconds apart.

    The result can be merged incrementally with new spans, so late events extend or connect existing spans.
    """
    return (
        with_span_start(spans, keys, gap)
        .groupBy(*keys, F.col("span_start").alias("first_time"))
        .agg(
            F.max("last_time").alias("last_time"),
            F.sum("event_count").alias("event_count"),
        )
    )
