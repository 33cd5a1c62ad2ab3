"""Hosts: latest status, failures, inactivity and anomalies."""

from pyspark.sql import DataFrame, SparkSession

from tallyweir.jobs.hosts import (
    HostErrorSessions,
    HostStatus,
    SilentHosts,
    WarningsBeforeErrors,
)
from tallyweir.models.anomalies import score_host_hours
from tallyweir.operators import cascades, hosts, lateness
from tallyweir.sources.tables import create_archive_source, read_table


def host_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each host's latest valid log line from the stream into a status table."""
    return HostStatus().run(create_archive_source(spark, data_dir, "log_records"))


def top_error_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten hosts by ERROR count for each day."""
    return hosts.top_error_hosts(read_table(spark, data_dir, "log_records"))


def host_error_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each host's error stream with a maximum gap of five minutes, e.g. to detect crash loops."""
    return HostErrorSessions().run(
        create_archive_source(spark, data_dir, "log_records")
    )


def warnings_before_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each ERROR line with its host's warning count for the preceding five minutes."""
    return WarningsBeforeErrors().run(
        create_archive_source(spark, data_dir, "log_records")
    )


def silent_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream periods of host inactivity longer than six hours, which error counts cannot reveal."""
    return SilentHosts().run(create_archive_source(spark, data_dir, "log_records"))


def host_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts with clock skew, which causes their errors to be counted in the wrong minutes."""
    return lateness.estimate_clock_skew(read_table(spark, data_dir, "log_records"))


def failure_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ERROR lines into cascades linked by shared requests or by a host failing again within seconds."""
    return cascades.find_failure_cascades(read_table(spark, data_dir, "log_records"))


def anomalous_host_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly anomaly scores for each host against its baseline volume and log level distribution."""
    return score_host_hours(read_table(spark, data_dir, "log_records"))
