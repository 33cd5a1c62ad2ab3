"""Arithmetic on timezone-naive timestamps.

``date_trunc``, ``timestampdiff`` and ``unix_micros`` convert a ``timestamp_ntz`` through the session time zone,
which shifts timestamps that fall in a DST gap. Subtraction and interval addition don't, so this module
uses only those. Durations are given in seconds.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = 0.000001
SECOND = 1
MINUTE = 60
HOUR = 3600
DAY = 86400

# A midnight before every valid timestamp, so integer division always rounds down.
ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _interval(seconds: float) -> str:
    return f"INTERVAL '{seconds:.6f}' SECOND"


def _periods(start: str, end: str, seconds: float) -> str:
    return f"(({end}) - ({start})) div {_interval(seconds)}"


def duration(seconds: float) -> Column:
    """Return an interval literal of the given length."""
    return F.expr(_interval(seconds))


def period_index(timestamp: str, seconds: float) -> Column:
    """Return the sequential index of the fixed-length period containing ``timestamp``."""
    return F.expr(_periods(ORIGIN, timestamp, seconds))


def period_start(index: str, seconds: float) -> Column:
    """Return the start timestamp of the period at ``index``."""
    return F.expr(f"{ORIGIN} + {_interval(seconds)} * ({index})")


def floor_time(timestamp: str, seconds: float) -> Column:
    """Truncate ``timestamp`` to the start of its period. Periods that evenly divide a day align to midnight."""
    return period_start(_periods(ORIGIN, timestamp, seconds), seconds)


def micros_between(start: str, end: str) -> Column:
    """Return the whole microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.expr(_periods(start, end, MICROSECOND))


def to_seconds(micros: str) -> Column:
    """Convert microseconds to fractional seconds."""
    return F.expr(f"({micros}) / 1000000")


def utc_time(timestamp: str) -> Column:
    """Convert a timezone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return F.expr(f"{EPOCH} + {_interval(MICROSECOND)} * unix_micros({timestamp})")
