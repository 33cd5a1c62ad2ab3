"""Streaming views for monitoring the hosts that produce to log topics."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyweir.functions.clock import HOUR
from tallyweir.operators import hosts
from tallyweir.operators.logs import filter_nearby_hours, with_log_hour
from tallyweir.operators.spans import merge_spans
from tallyweir.schemas import RECORD_ID_SCHEMA
from tallyweir.stores import Combine, Table, Transaction
from tallyweir.streaming.views import StreamView

HOST_STATUS = Table(
    "host_status",
    f"host string, {RECORD_ID_SCHEMA}, append_time timestamp_ntz, log_time timestamp_ntz, log_level string",
    hosts.latest_per_host,
)
ALARM_LINES = Table(
    "alarm_lines",
    f"{RECORD_ID_SCHEMA}, host string, log_time timestamp_ntz, log_level string, log_hour bigint",
    partition_by=["log_hour"],
)
WARNED_ERRORS = Table(
    "warned_errors",
    f"{RECORD_ID_SCHEMA}, host string, log_time timestamp_ntz, warn_count bigint, last_warn_time timestamp_ntz",
    Combine(warn_count="max", last_warn_time="max"),
)


def _span_table(name: str, gap: float) -> Table:
    """Define a table of per-host time spans that merges each new span with those within ``gap`` seconds."""
    schema = "host string, first_time timestamp_ntz, last_time timestamp_ntz, event_count bigint"
    return Table(name, schema, lambda spans_df: merge_spans(spans_df, ["host"], gap))


class HostStatus(StreamView):
    """Latest valid log line per host. Older lines never overwrite newer ones, so replays are idempotent."""

    name = "host_status"
    columns = ("record_key", "payload", "append_time")
    takes_redeliveries = True

    def fold(self, records_df: DataFrame, transaction: Transaction) -> None:
        transaction.add(HOST_STATUS, hosts.parse_host_lines(records_df))

    def report(self, snapshot: Transaction) -> DataFrame:
        return snapshot.read(HOST_STATUS)


@dataclass(frozen=True)
class HostErrorSessions(StreamView):
    """ERROR lines sessionized per host, with at most ``gap`` seconds between consecutive lines."""

    gap: float = 300

    name = "host_error_sessions"
    columns = ("record_key", "payload")

    def fold(self, records_df: DataFrame, transaction: Transaction) -> None:
        transaction.add(
            _span_table(self.name, self.gap),
            hosts.build_error_spans(records_df, self.gap),
        )

    def report(self, snapshot: Transaction) -> DataFrame:
        sessions_df = snapshot.read(_span_table(self.name, self.gap))
        return sessions_df.toDF("host", "session_start", "session_end", "log_count")


@dataclass(frozen=True)
class SilentHosts(StreamView):
    """Inactivity periods in which a host sent no records for more than ``gap`` seconds."""

    gap: float = 6 * HOUR

    name = "silent_hosts"
    columns = ("record_key", "append_time")
    takes_redeliveries = True

    def fold(self, records_df: DataFrame, transaction: Transaction) -> None:
        transaction.add(
            _span_table("host_activity", self.gap),
            hosts.build_activity_spans(records_df, self.gap),
        )

    def report(self, snapshot: Transaction) -> DataFrame:
        return hosts.find_inactivity_gaps(
            snapshot.read(_span_table("host_activity", self.gap)), self.gap
        )


@dataclass(frozen=True)
class WarningsBeforeErrors(StreamView):
    """Each ERROR line with its host's warning count over the prior ``lookback`` seconds, updated for late data."""

    lookback: int = 300

    name = "warnings_before_errors"
    columns = ("record_key", "payload")

    def fold(self, records_df: DataFrame, transaction: Transaction) -> None:
        new_lines_df = transaction.add(
            ALARM_LINES, with_log_hour(hosts.alarm_lines(records_df))
        )
        history_df = filter_nearby_hours(
            transaction.read(ALARM_LINES), new_lines_df, 2 * self.lookback
        )
        transaction.add(
            WARNED_ERRORS,
            hosts.count_warnings_before_errors(history_df, new_lines_df, self.lookback),
        )

    def report(self, snapshot: Transaction) -> DataFrame:
        return snapshot.read(WARNED_ERRORS)
