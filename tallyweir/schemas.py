"""Schemas and key columns shared across the library.

A *partition* is a ``(topic, partition_id)`` pair, and an *offset* identifies a record within it. A *position* is
the next offset to read. A *range* includes ``from_offset`` and excludes ``until_offset``. Rows with the same
partition and offset are duplicate deliveries of one *record* and are identical in all other columns.
"""

PARTITION_KEYS = ["topic", "partition_id"]
RECORD_ID_COLUMNS = [*PARTITION_KEYS, "record_offset"]

# Sentinel lower and upper bounds, with headroom to avoid overflow in offset arithmetic.
# Real offsets must lie between them.
MIN_OFFSET = -(2**62)
MAX_OFFSET = 2**62

RECORD_ID_SCHEMA = "topic string, partition_id bigint, record_offset bigint"
RECORDS_SCHEMA = (
    f"{RECORD_ID_SCHEMA}, record_key binary, payload binary, append_time timestamp_ntz"
)
LISTING_SCHEMA = (
    "topic string, partition_id bigint, earliest_offset bigint, latest_offset bigint"
)
POSITIONS_SCHEMA = "topic string, partition_id bigint, next_offset bigint"
RANGES_SCHEMA = (
    "topic string, partition_id bigint, from_offset bigint, until_offset bigint"
)
MINUTE_TOTALS_SCHEMA = "log_time timestamp_ntz, log_count bigint"
COMMITS_SCHEMA = "group_id string, topic string, partition_id bigint, committed_offset bigint, commit_time timestamp_ntz"
JOURNAL_SCHEMA = f"job_name string, batch_time timestamp_ntz, {RANGES_SCHEMA}"
DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
