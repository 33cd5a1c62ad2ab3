"""Per-host analysis of log records. The host is the record key decoded as UTF-8."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions.clock import SECOND, duration, period_index
from tallyweir.functions.text import utf8_text
from tallyweir.operators.logs import (
    ERROR,
    parse_error_lines,
    filter_level,
    parse_log_lines,
    with_log_date,
)
from tallyweir.operators.records import count_records, select_distinct_records
from tallyweir.operators.sizing import join_large_lookup
from tallyweir.operators.spans import bucket_events_into_spans
from tallyweir.operators.windows import top_per_group, with_trailing
from tallyweir.schemas import RECORD_ID_COLUMNS
from tallyweir.workspace import materialize

WARN = "WARN"


def with_host(records: DataFrame) -> DataFrame:
    """Add ``host``, which is null for a record without a key."""
    return records.withColumn("host", utf8_text("record_key"))


def filter_known_hosts(records: DataFrame) -> DataFrame:
    """Keep the records that have a key, and add ``host``."""
    return with_host(records.filter(F.col("record_key").isNotNull()))


def parse_host_lines(records: DataFrame) -> DataFrame:
    """Parse the valid log lines of known hosts, without deduplicating."""
    return parse_log_lines(filter_known_hosts(records))


def top_error_hosts(records: DataFrame, limit: int = 10) -> DataFrame:
    """Return the hosts with the most ERROR lines per log date, with their share of the daily total."""
    lines = with_log_date(parse_error_lines(filter_known_hosts(records)))
    counts = count_records(lines, ["log_date", "host"], "log_count")
    day_totals = counts.groupBy("log_date").agg(F.sum("log_count").alias("day_total"))
    ranked = top_per_group(
        counts, ["log_date"], [F.desc("log_count"), "host"], limit, "host_rank"
    )
    share = F.col("log_count") / F.col("day_total")
    return ranked.join(day_totals, "log_date").select(
        "log_date", "host", "host_rank", "log_count", share.alias("day_share")
    )


def latest_per_host(lines: DataFrame) -> DataFrame:
    """Return each host's latest line by ``append_time``, breaking ties by the highest record ID."""
    latest = F.max(F.struct("append_time", *RECORD_ID_COLUMNS, "log_time", "log_level"))
    return lines.groupBy("host").agg(latest.alias("line")).select("host", "line.*")


def build_error_spans(records: DataFrame, gap: float) -> DataFrame:
    """Bucket each host's ERROR lines into short spans that can be merged into sessions."""
    lines = select_distinct_records(
        parse_error_lines(filter_known_hosts(records)), "host", "log_time"
    )
    return bucket_events_into_spans(lines, ["host"], "log_time", gap)


def build_activity_spans(records: DataFrame, gap: float) -> DataFrame:
    """Bucket each host's records into short spans, keeping null-key records as they advance the latest append time."""
    return bucket_events_into_spans(with_host(records), ["host"], "append_time", gap)


def find_inactivity_gaps(activity_spans: DataFrame, gap: float) -> DataFrame:
    """Find the gaps between each host's merged activity spans, including an ongoing gap after the last span."""
    latest_time = activity_spans.agg(F.max("last_time")).scalar()
    resumed_time = F.lead("first_time").over(
        Window.partitionBy("host").orderBy("first_time")
    )
    return (
        activity_spans.filter(F.col("host").isNotNull())
        .select(
            "host",
            F.col("last_time").alias("silent_from"),
            resumed_time.alias("resumed_time"),
        )
        .filter(
            F.coalesce("resumed_time", latest_time)
            > F.col("silent_from") + duration(gap)
        )
    )


def alarm_lines(records: DataFrame) -> DataFrame:
    """Return the host, log time and level of each distinct WARN or ERROR record."""
    lines = parse_host_lines(filter_level(records, WARN, ERROR))
    return select_distinct_records(lines, "host", "log_time", "log_level")


def count_warnings_before_errors(
    lines: DataFrame, changed_lines: DataFrame, lookback: int
) -> DataFrame:
    """Count same-host warnings in the ``lookback`` seconds up to each ERROR line that ``changed_lines`` can affect.

    Both inputs come from :func:`alarm_lines`. To avoid a pairwise join of lines, warnings are counted
    per host and second, summed over a trailing window and joined back with a salted join, so even a host in a crash
    loop is distributed across tasks. Time is split into buckets of ``lookback`` seconds: a line affects its own bucket
    and the next, and recomputing those only requires reading one bucket further back.
    """
    bucket = period_index("log_time", lookback)
    changed_buckets = changed_lines.select("host", bucket.alias("cell")).distinct()

    def filter_near_changes(df: DataFrame, buckets_before: int) -> DataFrame:
        nearby_buckets = changed_buckets.withColumn(
            "cell",
            F.explode(F.sequence(F.col("cell") - buckets_before, F.col("cell") + 1)),
        )
        return (
            df.withColumn("cell", bucket)
            .join(nearby_buckets, ["host", "cell"], "left_semi")
            .drop("cell")
        )

    warning_counts = lines.groupBy("host", "log_time").agg(
        F.count_if(F.col("log_level") == WARN).alias("warnings")
    )
    rolling_counts = with_trailing(
        filter_near_changes(warning_counts, buckets_before=1),
        ["host"],
        period_index("log_time", SECOND),
        (-lookback, 0),
        warn_count=F.sum("warnings"),
        last_warn_time=F.max(F.when(F.col("warnings") > 0, F.col("log_time"))),
    )
    affected_counts = materialize(
        filter_near_changes(rolling_counts, buckets_before=0), "recent-warnings"
    )
    matched = join_large_lookup(
        lines.filter(F.col("log_level") == ERROR),
        affected_counts,
        ["host", "log_time"],
        spread_by=RECORD_ID_COLUMNS,
    )
    return matched.select(
        *RECORD_ID_COLUMNS, "host", "log_time", "warn_count", "last_warn_time"
    )
