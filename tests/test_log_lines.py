"""Tests for log line parsing. All lines, including the corrupted ones, are synthetic."""

from datetime import datetime

import pytest

from tallyweir.operators import logs
from tests.support import as_dict, record, records, collect_sorted_rows

LOG_TIME = datetime(2024, 1, 1, 10, 15, 30)
VALID_LINES = {
    "2024-01-01 10:15:30 ERROR x": (LOG_TIME, "ERROR", " x"),
    "2024-01-01 10:15:30\tERROR\tx": (LOG_TIME, "ERROR", "\tx"),
    "2024-01-01 10:15:30\nERROR": (LOG_TIME, "ERROR", ""),
    "2024-01-01 10:15:30\x0bERROR": (LOG_TIME, "ERROR", ""),
    "2024-01-01 10:15:30 ERROR: x": (LOG_TIME, "ERROR", ": x"),
    "2024-01-01 10:15:30 ERROR_DB x": (LOG_TIME, "ERROR", "_DB x"),
    "2024-01-01 10:15:30 ERRORÉ": (LOG_TIME, "ERROR", "É"),
    b"2024-01-01 10:15:30 ERROR\xe2\x82 \xff": (LOG_TIME, "ERROR", "\ufffd \ufffd"),
    "2024-01-01 10:15:30 ERRORS x": (LOG_TIME, "ERRORS", " x"),
    "2024-01-01 10:15:30 Error x": (LOG_TIME, "E", "rror x"),
    "2024-01-01 10:15:30 INFO "
    + "x" * 200_000: (LOG_TIME, "INFO", " " + "x" * 200_000),
    "2023-02-30 10:15:30 ERROR": (datetime(2023, 2, 28, 10, 15, 30), "ERROR", ""),
    "2024-02-31 10:15:30 ERROR": (datetime(2024, 2, 29, 10, 15, 30), "ERROR", ""),
    "2024-12-31 24:00:00 ERROR": (datetime(2025, 1, 1), "ERROR", ""),
    "2023-02-31 24:00:00 ERROR": (datetime(2023, 3, 1), "ERROR", ""),
    "2024-03-10 02:30:45 ERROR": (datetime(2024, 3, 10, 2, 30, 45), "ERROR", ""),
    "1969-12-31 23:59:59 ERROR": (datetime(1969, 12, 31, 23, 59, 59), "ERROR", ""),
    "0001-01-01 00:00:01 ERROR": (datetime(1, 1, 1, 0, 0, 1), "ERROR", ""),
}
MALFORMED_LINES = {
    None: "null_payload",
    "": "empty_payload",
    "2024-01-01T10:15:30 ERROR x": "bad_time",
    "2024-01-32 10:15:30 ERROR x": "bad_time",
    "2024-13-01 10:15:30 ERROR x": "bad_time",
    "2024-01-01 24:00:01 ERROR x": "bad_time",
    "2024-01-01 10:15:60 ERROR x": "bad_time",
    "0000-01-01 10:15:30 ERROR x": "bad_time",
    "٢٠٢٤-01-01 10:15:30 ERROR x": "bad_time",
    "\ufeff2024-01-01 10:15:30 ERROR x": "bad_time",
    "xxxxxxxxxxxxxxxxxxx ERROR x": "bad_time",
    "2024-01-01 10:15:30": "no_level",
    "2024-01-01 10:15:30 error x": "no_level",
    "2024-01-01 10:15:30  ERROR x": "no_level",
    "2024-01-01 10:15:30\u00a0ERROR x": "no_level",
    "2024-01-01 10:15:30.123 ERROR x": "no_level",
    "2024-01-01 10:15:30 ERROR x\n": "line_break",
    "2024-01-01 10:15:30 ERROR x\r": "line_break",
    "2024-01-01 10:15:30 ERROR x\u0085": "line_break",
    "2024-01-01 10:15:30 ERROR x\u2029y": "line_break",
    b"2024-01-01 10:15:30 ERROR \xe2\n": "line_break",
    "2024-01-01 10:15:30 ERROR " + "x" * 200_000 + "\n at y": "line_break",
}
LOG_LINES = [*VALID_LINES, *MALFORMED_LINES]


@pytest.fixture(params=["UTC", "America/New_York", "Asia/Kathmandu"])
def lines(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", request.param)
    return records(
        session, [record(offset, line) for offset, line in enumerate(LOG_LINES)]
    )


def test_parses_time_level_and_message_from_valid_lines(lines):
    parsed = collect_sorted_rows(
        logs.parse_log_lines(lines).select(
            "record_offset", "log_time", "log_level", "message"
        )
    )
    assert {
        LOG_LINES[offset]: tuple(fields) for offset, *fields in parsed
    } == VALID_LINES


def test_malformed_records_are_rejected_with_reason(lines):
    reasons = as_dict(logs.find_malformed_records(lines), "record_offset", "reason")
    assert {
        LOG_LINES[offset]: reason for offset, reason in reasons.items()
    } == MALFORMED_LINES


def test_errors_are_deduplicated_and_counted_by_event_time_minute(lines):
    assert as_dict(
        logs.errors_per_minute(lines.union(lines)), "log_time", "log_count"
    ) == {
        datetime(2024, 1, 1, 10, 15): 8,
        datetime(2023, 2, 28, 10, 15): 1,
        datetime(2024, 2, 29, 10, 15): 1,
        datetime(2025, 1, 1): 1,
        datetime(2023, 3, 1): 1,
        datetime(2024, 3, 10, 2, 30): 1,
        datetime(1969, 12, 31, 23, 59): 1,
        datetime(1, 1, 1): 1,
    }


def test_filter_level_rejects_lowercase_level(spark):
    with pytest.raises(ValueError, match="capitals"):
        logs.filter_level(records(spark, []), "error")
