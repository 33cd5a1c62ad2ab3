"""Column expressions for validating and parsing log lines.

A valid line consists of exactly a ``yyyy-MM-dd HH:mm:ss`` timestamp, one ASCII whitespace character, a level (uppercase
letters, matched greedily) and a message without line breaks. ``line`` is the raw payload, as binary or string.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamps may use days up to 31 in any month, and 24:00:00. Year 0000 is rejected.
DATE_PATTERN = r"(?!0000)\d{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
TIME_PATTERN = r"(?:(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d|24:00:00)"
TIMESTAMP_PATTERN = rf"\A{DATE_PATTERN} {TIME_PATTERN}"
HEADER_PATTERN = rf"{TIMESTAMP_PATTERN}\s[A-Z]"
# A dot matches anything but LF, CR, U+0085, U+2028 and U+2029.
LINE_PATTERN = rf"{HEADER_PATTERN}.*\z"
REQUEST_PATTERN = r"(?<![^ \t])req=[^ \t]*"

TIMESTAMP_LENGTH = 19
LEVEL_START = TIMESTAMP_LENGTH + 2


def _matches(line: str, pattern: str) -> Column:
    return F.expr(f"string({line}) RLIKE r'{pattern}'")


def _header_field(line: str, start: int, length: int) -> str:
    """Build SQL to extract a header field. Headers are ASCII, so byte slicing is safe and avoids counting characters."""
    return f"string(substring(binary({line}), {start}, {length}))"


def has_timestamp(line: str) -> Column:
    """Check whether the line starts with a valid timestamp."""
    return _matches(line, TIMESTAMP_PATTERN)


def has_header(line: str) -> Column:
    """Check whether the line starts with a timestamp and a level, ignoring the rest."""
    return _matches(line, HEADER_PATTERN)


def is_valid(line: str) -> Column:
    """Check whether the entire payload is one valid log line. Return null for a null payload."""
    return _matches(line, LINE_PATTERN)


def has_level(line: str, level: str) -> Column:
    """Check whether the level field is exactly ``level``. Much cheaper than parsing the line."""
    if not (level.isascii() and level.isalpha() and level.isupper()):
        raise ValueError(f"a level consists of the capitals A to Z, unlike {level!r}")
    level_field = _header_field(line, LEVEL_START, len(level))
    next_char = _header_field(line, LEVEL_START + len(level), 1)
    return F.expr(
        f"{level_field} = '{level}' AND NOT ({next_char} >= 'A' AND {next_char} <= 'Z')"
    )


def extract_timestamp(line: str) -> Column:
    """Extract the raw timestamp string."""
    return F.expr(_header_field(line, 1, TIMESTAMP_LENGTH))


def parse_timestamp(timestamp: str) -> Column:
    """Parse a valid log timestamp string as a ``timestamp_ntz``.

    A day past the end of the month is clamped to its last day, then 24:00:00 rolls over to the next midnight.
    A plain cast rejects those two cases, so only they need the slower fallback.
    """
    month_end = f"last_day(try_cast(substring({timestamp}, 1, 7) AS date))"
    day = f"coalesce(try_cast(substring({timestamp}, 1, 10) AS date), {month_end})"
    time_of_day = f"try_cast(substring({timestamp}, 12) AS interval hour to second)"
    return F.expr(
        f"coalesce(try_cast({timestamp} AS timestamp_ntz), cast({day} AS timestamp_ntz) + {time_of_day})"
    )


def extract_level(line: str) -> Column:
    """Extract the level from a line with a header: ``ERROR:`` and ``ERROR_DB`` yield ERROR, and ``Error`` yields E."""
    return F.expr(f"regexp_extract(string({line}), '[A-Z]+', 0)")


def extract_message(line: str, level_col: str) -> Column:
    """Extract everything after the level, given in column ``level_col``, as valid UTF-8."""
    return F.expr(
        f"make_valid_utf8(string(substring(binary({line}), {LEVEL_START} + length({level_col}))))"
    )


def extract_request_token(message: str) -> Column:
    """Extract the message's first token starting with ``req=``, or null if there is none."""
    return F.expr(f"regexp_substr({message}, r'{REQUEST_PATTERN}')")
