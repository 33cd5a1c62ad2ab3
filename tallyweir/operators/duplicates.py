"""Duplicate detection: redeliveries of the same record, and producer retries of the same content at a new offset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.clock import duration
from tallyweir.functions.text import byte_length
from tallyweir.operators.logs import (
    parse_error_lines,
    errors_per_minute,
    truncate_to_minute,
)
from tallyweir.operators.records import select_distinct_records
from tallyweir.operators.sizing import join_large_lookup
from tallyweir.operators.windows import with_preceding
from tallyweir.schemas import PARTITION_KEYS, RECORD_ID_COLUMNS
from tallyweir.workspace import materialize

CONTENT_KEYS = [*PARTITION_KEYS, "content_id"]


def count_redeliveries(deliveries: DataFrame, first_deliveries: DataFrame) -> DataFrame:
    """Count redeliveries per record as ``extra``: its rows in ``deliveries``, minus one if in ``first_deliveries``."""
    deltas = deliveries.select(*RECORD_ID_COLUMNS, F.lit(1).alias("extra")).unionByName(
        first_deliveries.select(*RECORD_ID_COLUMNS, F.lit(-1).alias("extra"))
    )
    return (
        deltas.groupBy(*RECORD_ID_COLUMNS)
        .agg(F.sum("extra").alias("extra"))
        .filter(F.col("extra") > 0)
    )


def summarize_redeliveries(records: DataFrame, redeliveries: DataFrame) -> DataFrame:
    """Compute delivery and record counts per partition from deduplicated records and :func:`count_redeliveries`."""
    record_counts = records.groupBy(*PARTITION_KEYS).agg(
        F.count("*").alias("record_count")
    )
    redelivery_stats = redeliveries.groupBy(*PARTITION_KEYS).agg(
        F.sum("extra").alias("extra_rows"),
        F.count("*").alias("redelivered_records"),
        F.max("extra").alias("most_extra"),
    )
    return (
        record_counts.join(redelivery_stats, PARTITION_KEYS, "left")
        .fillna(0)
        .select(
            *PARTITION_KEYS,
            (F.col("record_count") + F.col("extra_rows")).alias("row_count"),
            "record_count",
            "redelivered_records",
            (F.col("most_extra") + 1).alias("most_deliveries"),
        )
    )


def _find_duplicate_candidates(records: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Find records whose 64-bit content hash occurs at multiple offsets, replacing their content with ``content_id``.

    A 64-bit hash collision only adds an extra candidate. ``content_id`` is the SHA-256 digest of the key and payload.
    """
    key_length = F.expr("binary(concat(coalesce(length(record_key), -1), ':'))")
    content = F.concat(key_length, F.coalesce("record_key", F.lit(b"")), "payload")
    hashed = records.filter(byte_length("payload") > 0).select(
        *RECORD_ID_COLUMNS,
        "append_time",
        *keep,
        F.xxhash64(*PARTITION_KEYS, "record_key", "payload").alias("content_hash"),
        F.unhex(F.sha2(content, 256)).alias("content_id"),
    )
    dup_hashes = (
        hashed.groupBy("content_hash")
        .agg((F.min("record_offset") < F.max("record_offset")).alias("recurs"))
        .filter("recurs")
        .select("content_hash")
    )
    candidates = join_large_lookup(
        hashed,
        materialize(dup_hashes, "recurring-content"),
        ["content_hash"],
        ["record_offset"],
    )
    return materialize(
        select_distinct_records(candidates, "append_time", "content_id", *keep),
        "retry-candidates",
    )


def find_producer_retries(
    records: DataFrame, max_gap_seconds: float = 60, keep: Sequence[str] = ()
) -> DataFrame:
    """Find records that repeat the key and payload of their predecessor within ``max_gap_seconds``.

    The predecessor is the record with the same content at the nearest lower offset in the partition.
    ``original_offset`` is the offset that started the retry chain, and ``keep`` lists additional columns to
    return. Only record ids and digests are shuffled, never payloads.
    """
    offset = F.col("record_offset")
    with_previous = with_preceding(
        _find_duplicate_candidates(records, keep),
        CONTENT_KEYS,
        offset,
        previous=(F.max, F.struct("record_offset", "append_time")),
    )
    is_retry = F.abs(F.col("append_time") - F.col("previous.append_time")) <= duration(
        max_gap_seconds
    )
    flagged = with_previous.select(
        *CONTENT_KEYS,
        offset,
        *keep,
        F.when(is_retry, F.col("previous.record_offset")).alias("previous_offset"),
    )
    is_original = F.col("previous_offset").isNull()
    with_original = with_preceding(
        flagged,
        CONTENT_KEYS,
        offset,
        original_offset=(F.max, F.when(is_original, offset)),
    )
    return with_original.filter(~is_original).select(
        *RECORD_ID_COLUMNS, "previous_offset", "original_offset", *keep
    )


def retry_overcount(records: DataFrame) -> DataFrame:
    """Return the minutes whose ERROR count is inflated by producer retries, along with the corrected count."""
    retries = find_producer_retries(
        truncate_to_minute(parse_error_lines(records)), keep=["log_time"]
    )
    return (
        errors_per_minute(records)
        .join(
            retries.groupBy("log_time").agg(F.count("*").alias("retry_count")),
            "log_time",
        )
        .withColumn("true_count", F.col("log_count") - F.col("retry_count"))
    )
