"""One-off maintenance operations on a job's stored totals and offsets. Each runs in a single transaction."""

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.operators import offsets, totals
from tallyweir.operators.groups import get_group_positions
from tallyweir.operators.logs import errors_per_minute
from tallyweir.reporting import report_errors
from tallyweir.stores.base import ERROR_TOTALS, OFFSETS
from tallyweir.stores.folder import FolderStore, Transaction
from tallyweir.workspace import materialize


def merge_error_counts(store: FolderStore, records: DataFrame) -> DataFrame:
    """Merge the records' ERROR counts into the totals and return the table with each minute's merge outcome."""

    def upsert_counts(transaction: Transaction) -> DataFrame:
        existing_totals = transaction.read(ERROR_TOTALS)
        merged_totals = totals.merge_counts(
            existing_totals, errors_per_minute(records), ["log_time"]
        )
        return totals.describe_merge(
            existing_totals, transaction.replace(ERROR_TOTALS, merged_totals)
        )

    return store.update(upsert_counts)


def backfill_day(
    store: FolderStore, records: DataFrame, day: datetime.date
) -> DataFrame:
    """Recompute the totals for ``day`` and return the full table.

    Only records below the stored offsets are counted and the offsets are unchanged, so the streaming job still
    adds the rest exactly once. Stop the job first: each concurrent commit forces the backfill to retry.
    """

    def recompute_day(transaction: Transaction) -> DataFrame:
        counts = errors_per_minute(
            offsets.filter_consumed_records(records, transaction.read(OFFSETS))
        )
        return transaction.replace(
            ERROR_TOTALS,
            totals.replace_day(transaction.read(ERROR_TOTALS), counts, day),
        )

    return store.update(recompute_day)


def _rewrite_offsets(
    store: FolderStore,
    transform: Callable[[DataFrame, DataFrame], DataFrame],
    updates: DataFrame,
) -> DataFrame:
    def apply_updates(transaction: Transaction) -> DataFrame:
        updated_offsets = materialize(
            transform(transaction.read(OFFSETS), updates), "offset-changes"
        )
        transaction.replace(OFFSETS, updated_offsets)
        return updated_offsets

    return store.update(apply_updates)


def seed_positions(store: FolderStore, ranges: DataFrame) -> DataFrame:
    """Initialize missing partition offsets to the start of their ranges and return the offset table."""
    return _rewrite_offsets(store, offsets.seed_offsets, ranges)


def commit_pending_batches(store: FolderStore, ranges: DataFrame) -> DataFrame:
    """Commit each topic's ranges atomically, report the topics that failed, and return the offset table."""
    updated_offsets = _rewrite_offsets(store, offsets.commit_topic_batches, ranges)
    failed_topics = (
        updated_offsets.filter(F.col("outcome") == "rolled_back")
        .select("topic")
        .distinct()
    )
    report_errors(
        failed_topics,
        "the batch of {topic} doesn't start at the stored positions and was rolled back",
    )
    return updated_offsets


def migrate_group(store: FolderStore, commits: DataFrame, group: str) -> DataFrame:
    """Migrate a consumer group's committed offsets into the offset table and return the table."""
    positions = get_group_positions(commits.filter(F.col("group_id") == group))
    return _rewrite_offsets(store, offsets.raise_offsets, positions)
