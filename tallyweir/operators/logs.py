"""Parse raw records into log lines and aggregate log metrics."""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions import loglines
from tallyweir.functions.clock import HOUR, MINUTE, duration, floor_time, period_index
from tallyweir.functions.text import split_on_blanks, byte_length, mask_numbers
from tallyweir.operators.records import count_records, select_distinct_records
from tallyweir.schemas import PARTITION_KEYS

ERROR = "ERROR"


def extract_log_fields(records: DataFrame) -> DataFrame:
    """Filter to valid log lines and extract ``stamp``, ``log_level`` and ``message``."""
    return (
        records.filter(loglines.is_valid("payload"))
        .withColumns(
            {
                "stamp": loglines.extract_timestamp("payload"),
                "log_level": loglines.extract_level("payload"),
            }
        )
        .withColumn("message", loglines.extract_message("payload", "log_level"))
    )


def parse_log_times(lines: DataFrame) -> DataFrame:
    """Parse ``stamp`` into a timezone-naive ``log_time`` and drop the original column."""
    return lines.withColumn("log_time", loglines.parse_timestamp("stamp")).drop("stamp")


def parse_log_lines(records: DataFrame) -> DataFrame:
    """Parse valid log lines into ``log_time``, ``log_level`` and ``message``, without deduplicating.

    Spark prunes any fields that the downstream query does not use.
    """
    return parse_log_times(extract_log_fields(records))


def filter_level(records: DataFrame, *levels: str) -> DataFrame:
    """Filter raw records to the given log ``levels`` to avoid parsing the rest."""
    return records.filter(
        functools.reduce(
            operator.or_, (loglines.has_level("payload", level) for level in levels)
        )
    )


def parse_error_lines(records: DataFrame) -> DataFrame:
    """Parse valid log lines whose level is exactly ERROR, without deduplicating."""
    return parse_log_lines(filter_level(records, ERROR))


def truncate_to_minute(lines: DataFrame) -> DataFrame:
    """Truncate ``log_time`` to the minute."""
    return lines.withColumn("log_time", floor_time("log_time", MINUTE))


def with_log_date(lines: DataFrame) -> DataFrame:
    """Add ``log_date``, the date of ``log_time``."""
    return lines.withColumn("log_date", F.to_date("log_time"))


def with_log_hour(lines: DataFrame) -> DataFrame:
    """Add ``log_hour``, the index of the hourly bucket containing ``log_time``."""
    return lines.withColumn("log_hour", period_index("log_time", HOUR))


def filter_nearby_hours(
    history: DataFrame, lines: DataFrame, margin_seconds: float
) -> DataFrame:
    """Filter ``history`` to rows whose ``log_hour`` is within ``margin_seconds`` of any row in ``lines``.

    If the history is partitioned by hour, partition pruning skips the other hours.
    """
    log_time = F.col("log_time")
    bounds = lines.select(
        (log_time - duration(margin_seconds)).alias("earliest"),
        (log_time + duration(margin_seconds)).alias("latest"),
    )
    hours = bounds.select(
        F.explode(
            F.sequence(period_index("earliest", HOUR), period_index("latest", HOUR))
        ).alias("hour")
    )
    return history.filter(
        F.array_contains(hours.agg(F.collect_set("hour")).scalar(), F.col("log_hour"))
    )


def parse_logs(records: DataFrame) -> DataFrame:
    """Return the log time and level of each distinct record that is a valid log line."""
    return select_distinct_records(parse_log_lines(records), "log_time", "log_level")


def errors_per_minute(records: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count ERROR lines per minute of event time as ``log_count``. Minutes without errors are omitted."""
    return count_records(
        truncate_to_minute(parse_error_lines(records)),
        [*group_cols, "log_time"],
        "log_count",
    )


def find_malformed_records(records: DataFrame) -> DataFrame:
    """Return the records that fail parsing, with their raw payload and the first matching ``reason``."""
    reason = (
        F.when(F.isnull("payload"), "null_payload")
        .when(byte_length("payload") == 0, "empty_payload")
        .when(~loglines.has_timestamp("payload"), "bad_time")
        .when(~loglines.has_header("payload"), "no_level")
        .otherwise("line_break")
    )
    malformed = records.filter(F.isnull("payload") | ~loglines.is_valid("payload"))
    return select_distinct_records(malformed, "payload", reason.alias("reason"))


def _sum_records_where(condition: Column, output_col: str) -> Column:
    return F.sum(F.when(condition, F.col("records")).otherwise(0)).alias(output_col)


def count_multiline_errors(records: DataFrame) -> DataFrame:
    """Count, per minute, valid ERROR lines and ERROR records that are invalid only because of a line break."""
    errors_with_header = (
        filter_level(records, ERROR)
        .filter(loglines.has_header("payload"))
        .withColumns(
            {
                "stamp": loglines.extract_timestamp("payload"),
                "strict": loglines.is_valid("payload"),
            }
        )
    )
    counts = count_records(
        truncate_to_minute(parse_log_times(errors_with_header)),
        ["log_time", "strict"],
        "records",
    )
    return counts.groupBy("log_time").agg(
        _sum_records_where(F.col("strict"), "strict_count"),
        _sum_records_where(~F.col("strict"), "multiline_count"),
    )


def compute_error_rate_per_minute(records: DataFrame) -> DataFrame:
    """Compute valid line counts (total, WARN, ERROR and FATAL) and the ERROR rate per topic and minute."""
    counts = count_records(
        truncate_to_minute(parse_log_lines(records)),
        ["topic", "log_time", "log_level"],
        "records",
    )
    level = F.col("log_level")
    return (
        counts.groupBy("topic", "log_time")
        .agg(
            F.sum("records").alias("line_count"),
            _sum_records_where(level == "WARN", "warn_count"),
            _sum_records_where(level == ERROR, "error_count"),
            _sum_records_where(level == "FATAL", "fatal_count"),
        )
        .withColumn("error_rate", F.col("error_count") / F.col("line_count"))
    )


def compute_read_metrics(records: DataFrame) -> DataFrame:
    """Count total records, invalid records and ERROR lines per partition."""
    is_error = F.when(
        loglines.is_valid("payload"), loglines.has_level("payload", ERROR)
    )
    counts = count_records(
        records.withColumn("is_error", is_error),
        [*PARTITION_KEYS, "is_error"],
        "records",
    )
    return counts.groupBy(*PARTITION_KEYS).agg(
        F.sum("records").alias("records_read"),
        _sum_records_where(F.col("is_error").isNull(), "invalid_count"),
        _sum_records_where(F.col("is_error"), "error_count"),
    )


def count_error_words(records: DataFrame) -> DataFrame:
    """Count occurrences in ERROR and non-ERROR lines, per topic, for each word found in an ERROR message."""
    lines = select_distinct_records(
        parse_log_lines(records),
        (F.col("log_level") == ERROR).alias("is_error"),
        "message",
    )
    return (
        lines.select(
            "topic", "is_error", F.explode(split_on_blanks("message")).alias("word")
        )
        .groupBy("topic", "word")
        .agg(
            F.count_if("is_error").alias("error_count"),
            F.count_if(~F.col("is_error")).alias("other_count"),
        )
        .filter(F.col("error_count") > 0)
    )


def summarize_error_patterns(records: DataFrame) -> DataFrame:
    """Return the ERROR count and first and last append times per topic and pattern (message with numbers masked)."""
    lines = select_distinct_records(
        parse_error_lines(records),
        mask_numbers("message").alias("pattern"),
        "append_time",
    )
    return lines.groupBy("pattern", "topic").agg(
        F.count("*").alias("log_count"),
        F.min("append_time").alias("first_seen"),
        F.max("append_time").alias("last_seen"),
    )


def build_pattern_catalog(patterns: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`summarize_error_patterns` across topics."""
    return patterns.groupBy("pattern").agg(
        F.sum("log_count").alias("log_count"),
        F.count("*").alias("topic_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def to_archive_lines(records: DataFrame) -> DataFrame:
    """Return deduplicated valid log lines in the archive schema, with ``log_date`` derived from event time."""
    return with_log_date(
        select_distinct_records(
            parse_log_lines(records), "log_time", "log_level", "message"
        )
    )


def summarize_archive(lines: DataFrame) -> DataFrame:
    """Summarize the archived output of :func:`to_archive_lines` by topic, date and level."""
    return lines.groupBy("topic", "log_date", "log_level").agg(
        F.count("*").alias("line_count"),
        F.min("log_time").alias("first_time"),
        F.max("log_time").alias("last_time"),
    )
