"""Per-minute ERROR counts: aggregation, exactly-once totals, auditing and time series analysis."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tallyweir.models.forecast import forecast_last_day
from tallyweir.operators import duplicates, error_series, lateness, logs
from tallyweir.operators.offsets import (
    check_start_offsets,
    filter_consumed_records,
    reconcile_offsets,
)
from tallyweir.operators.records import filter_topics
from tallyweir.operators.totals import audit_totals
from tallyweir.schemas import PARTITION_KEYS
from tallyweir.sources import FileSource
from tallyweir.sources.tables import create_archive_source, read_table
from tallyweir.stores import (
    ERROR_TOTALS,
    OFFSETS,
    FolderStore,
    Store,
    maintenance,
    scratch_store,
)

DEFAULT_REPAIR_DAY = datetime.date(2024, 3, 4)


def errors_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ERROR lines per minute of event time across all log topics."""
    return logs.errors_per_minute(read_table(spark, data_dir, "log_records"))


def _copy_stopped_job_store(spark: SparkSession, data_dir: str) -> FolderStore:
    """Copy the stopped counting job's totals and offsets into a scratch store."""
    tables = {
        OFFSETS: read_table(spark, data_dir, "saved_offsets"),
        ERROR_TOTALS: read_table(spark, data_dir, "stored_totals"),
    }
    return scratch_store(spark, "error-totals", tables)


def _log_archive_source(spark: SparkSession, data_dir: str) -> FileSource:
    return create_archive_source(
        spark,
        data_dir,
        "log_records",
        listing=read_table(spark, data_dir, "topic_partitions"),
    )


def merge_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ERROR counts of all log records to the stored totals and report each minute's merge action."""
    store = scratch_store(
        spark,
        "error-totals",
        {ERROR_TOTALS: read_table(spark, data_dir, "stored_totals")},
    )
    return maintenance.merge_error_counts(
        store, read_table(spark, data_dir, "log_records")
    )


def audit_error_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored totals with totals recomputed from the records below the saved offsets."""
    records = read_table(spark, data_dir, "log_records")
    saved_offsets = read_table(spark, data_dir, "saved_offsets")
    recomputed = logs.errors_per_minute(filter_consumed_records(records, saved_offsets))
    return audit_totals(read_table(spark, data_dir, "stored_totals"), recomputed)


def backfill_error_totals(
    spark: SparkSession, data_dir: str, day: datetime.date = DEFAULT_REPAIR_DAY
) -> DataFrame:
    """Backfill one day of the stored totals from the records below the saved offsets."""
    records = read_table(spark, data_dir, "log_records")
    return maintenance.backfill_day(
        _copy_stopped_job_store(spark, data_dir), records, day
    )


def multiline_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ERROR records per minute that strict parsing drops because of stack traces and line breaks."""
    return logs.count_multiline_errors(read_table(spark, data_dir, "log_records"))


def error_rate_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each topic's per-minute ERROR count with its warning, fatal and total line counts."""
    return logs.compute_error_rate_per_minute(
        read_table(spark, data_dir, "log_records")
    )


def _count_errors_per_topic_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.errors_per_minute(read_table(spark, data_dir, "log_records"), ["topic"])


def error_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up ERROR counts by hour and day, both per topic and across all topics (topic ``*``)."""
    return error_series.roll_up_error_counts(
        _count_errors_per_topic_minute(spark, data_dir)
    )


def dense_error_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill gaps in the ERROR time series and add a daily running total and a 15-minute moving average."""
    return error_series.build_dense_series(errors_per_minute(spark, data_dir))


def error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag minutes where a topic's ERROR count spikes three standard deviations above the preceding hour's mean."""
    return error_series.detect_spikes(_count_errors_per_topic_minute(spark, data_dir))


def error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive minutes with more than twice the topic's mean ERROR count into outages."""
    return error_series.detect_bursts(_count_errors_per_topic_minute(spark, data_dir))


def late_error_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each minute's ERROR total kept updating and how many lines arrived late or early."""
    return lateness.summarize_late_updates(read_table(spark, data_dir, "log_records"))


def watermark_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ERROR lines a streaming job would drop with watermark delays from one minute to one day."""
    return lateness.compute_watermark_loss(read_table(spark, data_dir, "log_records"))


def retry_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes whose ERROR totals are inflated by producer retries, even when each record is read once."""
    return duplicates.retry_overcount(read_table(spark, data_dir, "log_records"))


def error_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each topic's hourly ERROR counts for the last day from prior days, alongside the actuals."""
    return forecast_last_day(read_table(spark, data_dir, "log_records"))
