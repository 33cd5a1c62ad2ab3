"""Rebuild an offset table by replaying a journal's batches in order, accepting or rejecting each one atomically.

Whether a batch is accepted depends on which earlier batches were, so the batches of each job and topic must be
evaluated sequentially. Two optimizations make the sequential work scale with the number of offset conflicts.

A conflict in one partition is enough to reject a batch. Batches are therefore replayed for a few *probe* partitions
only, and the results are validated against all partitions in parallel. Any job and topic that still has conflicts is
retried with geometrically more probe partitions. Once no conflicts remain, every rejection is backed by an offset
mismatch and every accepted batch has been validated.

All batches in a contiguous run have the same outcome, so only the first batch of each run is evaluated.
"""

import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.clock import MICROSECOND, period_index
from tallyweir.operators.journal import JOB_PARTITION_KEYS, deduplicate_entries
from tallyweir.operators.sizing import join_lookup
from tallyweir.operators.windows import (
    MICROSECOND_BUCKET_BITS,
    top_per_group,
    with_preceding,
)
from tallyweir.workspace import materialize

JOB_TOPIC_KEYS = ["job_name", "topic"]
BATCH_KEYS = [*JOB_TOPIC_KEYS, "batch"]
PROBE_GROWTH_FACTOR = 8


def _with_previous(rows: DataFrame, keys: list[str], value: Column) -> DataFrame:
    """Add ``previous``: the last ``value`` (a struct whose first field is ``batch``) in the key's earlier batches."""
    return with_preceding(
        rows,
        keys,
        F.col("batch"),
        bucket_bits=MICROSECOND_BUCKET_BITS,
        previous=(F.max, value),
    )


def _find_offset_conflicts(accepted_entries: DataFrame) -> DataFrame:
    """Return the partition with the largest mismatch for each accepted batch that fails the offset check."""
    offset_mismatch = F.abs(F.col("from_offset") - F.col("previous.until_offset"))
    return (
        _with_previous(
            accepted_entries, JOB_PARTITION_KEYS, F.struct("batch", "until_offset")
        )
        .filter(offset_mismatch > 0)
        .groupBy(*BATCH_KEYS)
        .agg(F.max_by("partition_id", offset_mismatch).alias("partition_id"))
    )


def _select_next_probe_partitions(
    entries: DataFrame, probes: DataFrame, count: int
) -> DataFrame:
    """Per job and topic, select the ``count`` unprobed partitions seen earliest at or after the first conflict."""
    first_batches = (
        entries.filter("batch >= contradicted")
        .groupBy(*JOB_PARTITION_KEYS)
        .agg(F.min("batch").alias("batch"))
    )
    candidates = first_batches.join(probes, JOB_PARTITION_KEYS, "left_anti")
    return top_per_group(
        candidates, JOB_TOPIC_KEYS, ["batch", "partition_id"], count, "turn"
    ).select(*JOB_PARTITION_KEYS)


def _find_run_starts(linked_entries: DataFrame) -> DataFrame:
    """Find the batches whose outcome may differ from that of the previous batch.

    A batch that is contiguous with the previous one and has exactly the same partitions is accepted if that one was.
    If that one was rejected, so is this one, unless it has moved to an offset at which a partition may be stalled.
    """
    is_contiguous = F.col("from_offset").eqNullSafe(F.col("previous.until_offset"))
    batches = linked_entries.groupBy(*BATCH_KEYS).agg(
        F.bool_and(is_contiguous).alias("continues"),
        F.min("previous.batch").alias("oldest"),
        F.count("*").alias("size"),
    )
    discontinuities = (
        _with_previous(batches, JOB_TOPIC_KEYS, F.struct("batch", "size"))
        .filter("NOT (continues AND oldest = previous.batch AND size = previous.size)")
        .select(*BATCH_KEYS)
    )
    discontinuities = materialize(discontinuities, "journal-breaks")
    stalled_offsets = linked_entries.join(
        discontinuities, BATCH_KEYS, "left_semi"
    ).selectExpr(*JOB_PARTITION_KEYS, "previous.until_offset AS from_offset")
    moved_entries = linked_entries.filter("from_offset <> previous.from_offset")
    return discontinuities.union(
        moved_entries.join(
            stalled_offsets, [*JOB_PARTITION_KEYS, "from_offset"], "left_semi"
        ).select(*BATCH_KEYS)
    )


def _walk(run_starts: DataFrame) -> DataFrame:
    """Compute ``is_rejected`` for each run in time order, from its first batch's entries and their previous offsets."""

    def evaluate_runs(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # A partition's position is the end offset of its previous entry, unless a rejected batch has stalled it.
        current_key, stalled_offsets = None, {}
        for record_batch in record_batches:
            rejected_flags = []
            for run in record_batch.to_pylist():
                if current_key != (run["job_name"], run["topic"]):
                    current_key, stalled_offsets = (run["job_name"], run["topic"]), {}
                positions = {
                    partition: stalled_offsets.pop(partition, previous_end)
                    for partition, _, previous_end in run["entries"]
                }
                offsets_match = all(
                    positions[partition] in (None, start)
                    for partition, start, _ in run["entries"]
                )
                if not offsets_match:
                    stalled_offsets.update(positions)
                rejected_flags.append(not offsets_match)
            yield record_batch.drop_columns("entries").append_column(
                "is_rejected", pa.array(rejected_flags, pa.bool_())
            )

    return (
        run_starts.groupBy(*BATCH_KEYS)
        .agg(
            F.collect_list(
                F.array("partition_id", "from_offset", "previous.until_offset")
            ).alias("entries")
        )
        .repartition(*JOB_TOPIC_KEYS)
        .sortWithinPartitions(*BATCH_KEYS)
        .mapInArrow(
            evaluate_runs,
            "job_name string, topic string, batch bigint, is_rejected boolean",
        )
    )


def _find_rejected_batches(probe_entries: DataFrame) -> DataFrame:
    """Find the batches that are rejected when only ``probe_entries`` are replayed."""
    linked_entries = _with_previous(
        probe_entries,
        JOB_PARTITION_KEYS,
        F.struct("batch", "from_offset", "until_offset"),
    )
    linked_entries = materialize(linked_entries, "testimony")
    run_outcomes = materialize(
        _walk(
            linked_entries.join(
                _find_run_starts(linked_entries), BATCH_KEYS, "left_semi"
            )
        ),
        "run-fates",
    )
    batches = (
        linked_entries.select(*BATCH_KEYS)
        .distinct()
        .join(run_outcomes, BATCH_KEYS, "left")
    )
    known_outcome = F.when(
        F.col("is_rejected").isNotNull(), F.struct("batch", "is_rejected")
    )
    return (
        _with_previous(batches, JOB_TOPIC_KEYS, known_outcome)
        .filter("coalesce(is_rejected, previous.is_rejected)")
        .select(*BATCH_KEYS)
    )


def _find_all_rejected_batches(entries: DataFrame) -> DataFrame:
    """Find all rejected batches by replaying each job and topic with more probe partitions until it has no conflicts."""
    accepted_entries = entries
    probes = entries.select(*JOB_PARTITION_KEYS).limit(0)
    rejected = entries.select(*BATCH_KEYS).limit(0)
    for attempt in itertools.count():
        conflicts = materialize(
            _find_offset_conflicts(accepted_entries), "contradictions"
        )
        if conflicts.isEmpty():
            return rejected
        first_conflicts = conflicts.groupBy(*JOB_TOPIC_KEYS).agg(
            F.min("batch").alias("contradicted")
        )
        unresolved_entries = join_lookup(
            entries, first_conflicts, JOB_TOPIC_KEYS, spread_by="batch"
        )
        probes = probes.union(conflicts.select(*JOB_PARTITION_KEYS))
        if attempt:
            new_probes = _select_next_probe_partitions(
                unresolved_entries, probes, PROBE_GROWTH_FACTOR**attempt
            )
            probes = materialize(probes.union(new_probes), "witnesses")
        probe_rejections = _find_rejected_batches(
            unresolved_entries.join(probes, JOB_PARTITION_KEYS, "left_semi")
        )
        rejected = materialize(
            rejected.join(first_conflicts, JOB_TOPIC_KEYS, "left_anti").unionByName(
                probe_rejections
            ),
            "rejected-batches",
        )
        accepted_entries = unresolved_entries.join(rejected, BATCH_KEYS, "left_anti")


def rebuild_offsets(journal: DataFrame) -> DataFrame:
    """Return the final offset and the accepted and rejected batch counts for each job and partition."""
    entries = deduplicate_entries(journal).withColumn(
        "batch", period_index("batch_time", MICROSECOND)
    )
    entries = materialize(entries, "journal-entries")
    is_accepted = F.col("is_rejected").isNull()
    accepted_time = F.when(is_accepted, F.col("batch_time"))
    return (
        entries.join(
            _find_all_rejected_batches(entries).withColumn("is_rejected", F.lit(True)),
            BATCH_KEYS,
            "left",
        )
        .groupBy(*JOB_PARTITION_KEYS)
        .agg(
            F.max_by("until_offset", accepted_time).alias("next_offset"),
            F.max(accepted_time).alias("last_batch_time"),
            F.count_if(is_accepted).alias("accepted_batches"),
            F.count_if(~is_accepted).alias("rejected_batches"),
        )
    )
