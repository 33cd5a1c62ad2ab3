"""The journal of batch offset ranges: delivery guarantee audits and failure recovery."""

from pyspark.sql import DataFrame, SparkSession

from tallyweir.operators import journal
from tallyweir.operators.journal_replay import rebuild_offsets
from tallyweir.sources.tables import read_table
from tallyweir.workspace import work_folder, write_and_read


def _read_records_and_journal(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "log_records"), read_table(
        spark, data_dir, "batch_ranges"
    )


def range_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges that are not contiguous with the job's previous range in the same partition."""
    return journal.find_discontinuities(read_table(spark, data_dir, "batch_ranges"))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that each job processed once, reprocessed, skipped or has not yet reached."""
    return journal.audit_deliveries(*_read_records_and_journal(spark, data_dir))


def recompute_batch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the per-minute ERROR counts of every batch in the journal from its offset ranges."""
    return journal.count_batch_errors(*_read_records_and_journal(spark, data_dir))


def replay_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes whose ERROR totals are inflated when batches are replayed without an offset check."""
    return journal.compute_replay_overcount(*_read_records_and_journal(spark, data_dir))


def safe_restart_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offsets each job must restart from to recover all skipped records."""
    return journal.find_safe_restart_offsets(
        read_table(spark, data_dir, "batch_ranges")
    )


def rebuild_offsets_from_journal(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild and write a lost offset table by replaying each job's batches in order, applying each atomically."""
    rebuilt_offsets = rebuild_offsets(read_table(spark, data_dir, "batch_ranges"))
    return write_and_read(
        rebuilt_offsets, output or work_folder(spark, "rebuilt-offsets")
    )
