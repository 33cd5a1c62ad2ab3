"""Offset table operations: resolve start offsets, validate ranges and advance positions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.operators.records import count_records
from tallyweir.operators.sizing import join_lookup
from tallyweir.schemas import PARTITION_KEYS

# SQL predicate matching the :func:`validate_ranges` rows that cause their batch to fail.
FAILURE_CONDITION = "outcome IN ('conflict', 'missing')"


def _filter_by_position(
    records: DataFrame, positions: DataFrame, condition: str
) -> DataFrame:
    joined = join_lookup(
        records,
        positions.selectExpr(*PARTITION_KEYS, "next_offset"),
        PARTITION_KEYS,
        "left",
    )
    return joined.filter(condition).drop("next_offset")


def resume_from_offsets(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Keep records at or after their partition's position, dropping partitions that have no position."""
    return _filter_by_position(records, positions, "record_offset >= next_offset")


def filter_unread_records(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Keep records at or after their partition's position, and all records of partitions that have no position."""
    return _filter_by_position(
        records, positions, "next_offset IS NULL OR record_offset >= next_offset"
    )


def filter_consumed_records(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Keep records whose offset is below their partition's position."""
    return _filter_by_position(records, positions, "record_offset < next_offset")


def get_offset_ranges(
    records: DataFrame, group_cols: Sequence[str] = (), *, counted: bool = False
) -> DataFrame:
    """Return the offset range of the records, grouped by partition and ``group_cols``.

    If ``counted`` is true, the same pass adds ``records``, the distinct record count of each range.
    """
    if counted:
        offset = F.col("record_offset")
        return count_records(
            records,
            [*group_cols, *PARTITION_KEYS],
            "records",
            from_offset=(F.min, offset),
            until_offset=(F.max, offset + 1),
        )
    return records.groupBy(*group_cols, *PARTITION_KEYS).agg(
        F.expr("min(record_offset) AS from_offset"),
        F.expr("max(record_offset) + 1 AS until_offset"),
    )


def get_next_ranges(
    positions: DataFrame,
    batch: DataFrame,
    allow_gaps: bool = True,
    counted: bool = False,
) -> DataFrame:
    """Return the offset ranges that advance a consumer's ``positions`` past a ``batch`` of unread records.

    Each range starts at the current position, so ranges stay contiguous across offset gaps. If ``allow_gaps`` is
    false, it starts at its first record and fails validation if earlier records are missing. Idle partitions get
    an empty range. ``counted`` adds a ``records`` count per range, which is null for idle partitions.
    """
    start_expr = (
        "coalesce(next_offset, from_offset)"
        if allow_gaps
        else "coalesce(from_offset, next_offset)"
    )
    count_cols = ["records"] if counted else []
    return positions.join(
        get_offset_ranges(batch, counted=counted), PARTITION_KEYS, "full"
    ).selectExpr(
        *PARTITION_KEYS,
        f"{start_expr} AS from_offset",
        "coalesce(until_offset, next_offset) AS until_offset",
        *count_cols,
    )


def ranges_to_positions(ranges: DataFrame) -> DataFrame:
    """Return a consumer's positions after it has consumed ``ranges``."""
    return ranges.selectExpr(*PARTITION_KEYS, "until_offset AS next_offset")


def reconcile_offsets(broker_offsets: DataFrame, positions: DataFrame) -> DataFrame:
    """Resolve ``start_offset`` for each listed or saved partition: its saved position, defaulting to 0.

    Partitions are joined by id, so non-contiguous ids never reset or drop a position.
    """
    return broker_offsets.join(positions, PARTITION_KEYS, "full").selectExpr(
        *broker_offsets.columns,
        "coalesce(next_offset, 0) AS start_offset",
        """CASE WHEN next_offset IS NULL THEN 'new'
                WHEN latest_offset IS NULL THEN 'unlisted'
                ELSE 'saved' END AS origin""",
    )


def check_start_offsets(start_offsets: DataFrame) -> DataFrame:
    """Validate reconciled start offsets against the broker's retained range, and compute data loss and backlog."""
    lost_expr = "greatest(earliest_offset - start_offset, 0)"
    backlog_expr = (
        "greatest(latest_offset - greatest(start_offset, earliest_offset), 0)"
    )
    return start_offsets.selectExpr(
        "*",
        """CASE WHEN origin = 'unlisted' THEN 'unlisted'
                WHEN origin = 'new' THEN 'unsaved'
                WHEN start_offset < earliest_offset THEN 'expired'
                WHEN start_offset > latest_offset THEN 'ahead'
                ELSE 'ok' END AS verdict""",
        f"CASE WHEN origin <> 'unlisted' THEN {lost_expr} END AS lost_offsets",
        f"CASE WHEN origin <> 'unlisted' THEN {backlog_expr} END AS backlog_offsets",
    )


def seed_offsets(positions: DataFrame, ranges: DataFrame) -> DataFrame:
    """Initialize each missing position to the ``from_offset`` of its partition's range."""
    return positions.join(ranges, PARTITION_KEYS, "full").selectExpr(
        *PARTITION_KEYS,
        "coalesce(next_offset, from_offset) AS next_offset",
        "next_offset IS NULL AS seeded",
    )


def validate_ranges(
    positions: DataFrame, ranges: DataFrame, seed: bool = False
) -> DataFrame:
    """Compare-and-set each partition's position, advancing it only if it equals the range's ``from_offset``.

    ``saved_offset`` is the old position and ``next_offset`` the new one. ``outcome`` is ``advanced``,
    ``conflict``, ``missing`` (a range without a position) or ``untouched`` (a position without a range).
    If ``seed`` is true, a missing position defaults to the range's ``from_offset``.
    """
    position_expr = "coalesce(saved_offset, from_offset)" if seed else "saved_offset"
    saved_positions = positions.withColumnRenamed("next_offset", "saved_offset")
    return saved_positions.join(ranges, PARTITION_KEYS, "full").selectExpr(
        *PARTITION_KEYS,
        "saved_offset",
        f"CASE WHEN {position_expr} = from_offset THEN until_offset ELSE {position_expr} END AS next_offset",
        f"""CASE WHEN from_offset IS NULL THEN 'untouched'
                 WHEN {position_expr} IS NULL THEN 'missing'
                 WHEN {position_expr} = from_offset THEN 'advanced'
                 ELSE 'conflict' END AS outcome""",
    )


def _with_topic_status(outcomes: DataFrame) -> DataFrame:
    topic_status = outcomes.groupBy("topic").agg(
        F.expr(f"bool_or({FAILURE_CONDITION}) AS batch_fails"),
        F.expr("bool_or(outcome <> 'untouched') AS has_batch"),
    )
    return outcomes.join(topic_status, "topic")


def advance_offsets(positions: DataFrame, ranges: DataFrame) -> DataFrame:
    """Dry-run a commit, returning each partition's outcome and whether its topic's batch would fail."""
    outcomes = _with_topic_status(validate_ranges(positions, ranges))
    return outcomes.select(*PARTITION_KEYS, "next_offset", "outcome", "batch_fails")


def commit_topic_batches(positions: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the offset table after seeding and advancing positions, atomically per topic."""
    updated_positions = _with_topic_status(
        validate_ranges(positions, ranges, seed=True)
    ).selectExpr(
        *PARTITION_KEYS,
        "CASE WHEN batch_fails THEN saved_offset ELSE next_offset END AS next_offset",
        "CASE WHEN batch_fails THEN 'rolled_back' WHEN has_batch THEN 'committed' ELSE 'no_batch' END AS outcome",
    )
    return updated_positions.filter("next_offset IS NOT NULL")


def raise_offsets(positions: DataFrame, others: DataFrame) -> DataFrame:
    """Upsert new or higher positions from ``others``, so that offsets never decrease."""
    other_positions = others.withColumnRenamed("next_offset", "other_offset")
    return positions.join(other_positions, PARTITION_KEYS, "full").selectExpr(
        *PARTITION_KEYS,
        "greatest(next_offset, other_offset) AS next_offset",
        """CASE WHEN next_offset IS NULL THEN 'inserted'
                WHEN other_offset > next_offset THEN 'raised'
                ELSE 'kept' END AS merge_action""",
    )
