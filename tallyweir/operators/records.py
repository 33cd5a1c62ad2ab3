"""Decode, deduplicate and count records that may have been delivered more than once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.bitmaps import offset_bit, offset_block
from tallyweir.functions.text import utf8_text
from tallyweir.operators.windows import RunningAggregate
from tallyweir.schemas import PARTITION_KEYS, RECORD_ID_COLUMNS


def filter_topics(df: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    """Filter to the given topics, or return all rows if ``topics`` is None."""
    return df if topics is None else df.filter(F.col("topic").isin(list(topics)))


def select_distinct_records(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the record ID columns and ``columns``, deduplicated to one row per record.

    Redelivered records are exact duplicates, so a hash aggregation can drop them before the shuffle.
    Only the selected columns are shuffled.
    """
    return records.select(*RECORD_ID_COLUMNS, *columns).distinct()


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, returning one unmodified row per record."""
    return select_distinct_records(records, "record_key", "payload", "append_time")


def decode_payloads(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate records and decode the payload as UTF-8 into ``payload_text``."""
    return select_distinct_records(
        records, utf8_text("payload").alias("payload_text"), *columns
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Deduplicate records and decode both key and payload as UTF-8."""
    decoded = decode_payloads(
        records, utf8_text("record_key").alias("key_text"), "append_time"
    )
    return decoded.select(*RECORD_ID_COLUMNS, "key_text", "payload_text", "append_time")


def offset_bitmaps(
    records: DataFrame,
    group_cols: Sequence[str] = (),
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Build offset bitmaps by partition and ``group_cols``, as rows of ``block``, ``bits`` and ``aggregates``."""
    keys = dict.fromkeys([*PARTITION_KEYS, *group_cols])
    return records.groupBy(*keys, offset_block("record_offset").alias("block")).agg(
        F.bit_or(offset_bit("record_offset")).alias("bits"), *aggregates
    )


def count_records(
    records: DataFrame,
    group_cols: Sequence[str],
    count_col: str,
    **min_max_aggs: RunningAggregate
) -> DataFrame:
    """Compute the exact distinct record count per group as ``count_col``, plus any requested min/max aggregates.

    Setting a bit is idempotent, so duplicate deliveries are counted once, and up to 64 records are
    shuffled as a single row.
    """
    block_aggs = [
        agg_func(value).alias(name) for name, (agg_func, value) in min_max_aggs.items()
    ]
    group_aggs = [
        agg_func(name).alias(name) for name, (agg_func, _) in min_max_aggs.items()
    ]
    return (
        offset_bitmaps(records, group_cols, block_aggs)
        .groupBy(*group_cols)
        .agg(F.sum(F.bit_count("bits")).alias(count_col), *group_aggs)
    )


def latest_append_time(records: DataFrame) -> Column:
    """Return the latest ``append_time`` across all records as a scalar subquery."""
    return records.agg(F.max("append_time")).scalar()
