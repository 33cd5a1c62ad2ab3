"""Audits of the journal in which jobs record the offset range that each batch attempt read from each partition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.clock import MICROSECOND, period_index
from tallyweir.operators.logs import parse_error_lines, truncate_to_minute
from tallyweir.operators.ranges import join_records_to_ranges, with_records_below
from tallyweir.operators.windows import MICROSECOND_BUCKET_BITS, with_preceding
from tallyweir.schemas import MAX_OFFSET, PARTITION_KEYS, RECORD_ID_COLUMNS
from tallyweir.workspace import materialize

JOB_PARTITION_KEYS = ["job_name", *PARTITION_KEYS]
ENTRY_KEYS = ["job_name", "batch_time", *PARTITION_KEYS, "from_offset", "until_offset"]


def deduplicate_entries(journal: DataFrame) -> DataFrame:
    """Return the distinct journal entries."""
    return journal.select(*ENTRY_KEYS).distinct()


def find_discontinuities(journal: DataFrame) -> DataFrame:
    """Find entries that break offset continuity, classified as ``reversed``, ``gap``, ``replay`` or ``overlap``."""
    with_previous = with_preceding(
        deduplicate_entries(journal),
        JOB_PARTITION_KEYS,
        period_index("batch_time", MICROSECOND),
        bucket_bits=MICROSECOND_BUCKET_BITS,
        previous=(F.max, F.struct("batch_time", "from_offset", "until_offset")),
    )
    start = F.col("from_offset")
    end = F.col("until_offset")
    previous_end = F.col("previous.until_offset")
    problem = (
        F.when(end < start, "reversed")
        .when(start > previous_end, "gap")
        .when(
            (start < previous_end)
            & (start == F.col("previous.from_offset"))
            & (end == previous_end),
            "replay",
        )
        .when(start < previous_end, "overlap")
    )
    classified = with_previous.select(
        *ENTRY_KEYS, previous_end.alias("previous_until"), problem.alias("problem")
    )
    return classified.filter(F.col("problem").isNotNull())


def get_coverage_boundaries(journal: DataFrame) -> DataFrame:
    """Return the offsets at which a job's entries start or end, with the number of entries covering each side.

    ``depth_below`` entries cover the offsets from ``previous_edge`` up to ``edge``, and ``depth_above``
    entries cover those starting at ``edge``. Empty and reversed ranges add a boundary but cover no offsets.
    """
    endpoints = F.array(
        F.struct(F.col("from_offset").alias("edge"), F.lit(1).alias("change")),
        F.struct(
            F.greatest("from_offset", "until_offset").alias("edge"),
            F.lit(-1).alias("change"),
        ),
    )
    deltas = (
        deduplicate_entries(journal)
        .select(*JOB_PARTITION_KEYS, F.inline(endpoints))
        .groupBy(*JOB_PARTITION_KEYS, "edge")
        .agg(F.sum("change").alias("change"))
    )
    coverage = with_preceding(
        deltas,
        JOB_PARTITION_KEYS,
        F.col("edge"),
        previous_edge=(F.max, F.col("edge")),
        depth_below=(F.sum, F.col("change")),
    ).fillna(0, ["depth_below"])
    return coverage.withColumn(
        "depth_above", F.col("depth_below") + F.col("change")
    ).drop("change")


def find_safe_restart_offsets(journal: DataFrame) -> DataFrame:
    """Find the first uncovered offset per job and partition, and how many offsets a restart there would reprocess."""
    covered_length = F.when(
        F.col("depth_below") > 0, F.col("edge") - F.col("previous_edge")
    ).otherwise(0)
    return (
        get_coverage_boundaries(journal)
        .groupBy(*JOB_PARTITION_KEYS)
        .agg(
            F.min("edge").alias("first_offset"),
            F.min(F.when(F.col("depth_above") == 0, F.col("edge"))).alias(
                "safe_offset"
            ),
            F.sum(covered_length).alias("held_offsets"),
        )
        .withColumn(
            "redo_offsets",
            F.col("held_offsets") - (F.col("safe_offset") - F.col("first_offset")),
        )
    )


def _count_records_where(matches_below: Column, matches_above: Column) -> Column:
    """Count the records in matching offset ranges as the cumulative count at each end minus that at each start."""
    return F.sum(
        F.col("records_below") * (matches_below.cast("int") - matches_above.cast("int"))
    )


def audit_deliveries(records: DataFrame, journal: DataFrame) -> DataFrame:
    """Count the records read exactly once, read repeatedly, skipped and still pending, per job and partition."""
    limits = (
        journal.groupBy(*JOB_PARTITION_KEYS)
        .agg(F.max("until_offset").alias("reached"), F.lit(MAX_OFFSET).alias("end"))
        .unpivot(JOB_PARTITION_KEYS, ["reached", "end"], "limit", "edge")
    )
    boundaries = get_coverage_boundaries(journal).unionByName(
        limits, allowMissingColumns=True
    )
    depth_below = F.col("depth_below")
    depth_above = F.col("depth_above")
    counts = (
        with_records_below(boundaries, "edge", records)
        .groupBy(*JOB_PARTITION_KEYS)
        .agg(
            _count_records_where(depth_below == 1, depth_above == 1).alias(
                "once_records"
            ),
            _count_records_where(depth_below > 1, depth_above > 1).alias(
                "repeated_records"
            ),
            F.max(F.when(F.col("limit") == "reached", F.col("records_below"))).alias(
                "reached_records"
            ),
            F.max("records_below").alias("all_records"),
        )
    )
    skipped = (
        F.col("reached_records") - F.col("once_records") - F.col("repeated_records")
    )
    return counts.select(
        *JOB_PARTITION_KEYS,
        "once_records",
        "repeated_records",
        skipped.alias("skipped_records"),
        (F.col("all_records") - F.col("reached_records")).alias("waiting_records"),
    )


def _parse_error_minutes(records: DataFrame) -> DataFrame:
    """Materialize each ERROR line's minute so that the range join, which scans its input twice, doesn't reparse it."""
    return materialize(
        truncate_to_minute(parse_error_lines(records)).select(
            *RECORD_ID_COLUMNS, "log_time"
        ),
        "error-minutes",
    )


def count_batch_errors(records: DataFrame, journal: DataFrame) -> DataFrame:
    """Recompute the per-minute ERROR counts of every batch in the journal from its offset ranges."""
    return (
        join_records_to_ranges(
            _parse_error_minutes(records), deduplicate_entries(journal)
        )
        .groupBy("job_name", "batch_time", "log_time")
        .agg(F.count("*").alias("log_count"))
    )


def compute_replay_overcount(records: DataFrame, journal: DataFrame) -> DataFrame:
    """Find the minutes in which a job overcounts errors if it adds every attempt's counts with no idempotency check."""
    covered_ranges = (
        get_coverage_boundaries(journal)
        .filter(F.col("depth_below") > 0)
        .withColumnsRenamed({"previous_edge": "from_offset", "edge": "until_offset"})
    )
    return (
        join_records_to_ranges(_parse_error_minutes(records), covered_ranges)
        .groupBy("job_name", "log_time")
        .agg(
            F.count("*").alias("true_count"), F.sum("depth_below").alias("added_count")
        )
        .filter(F.col("added_count") > F.col("true_count"))
    )
