"""Deduplication of records across micro-batches.

Spark's streaming ``dropDuplicates`` would keep a state row per record indefinitely and shuffle all duplicates
of a record to one task. Tracking offsets needs far less state, which is committed with the job's results: one
offset per partition for an ordered stream, and one bit per record otherwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir import schemas
from tallyweir.concurrency import run_concurrently
from tallyweir.functions.bitmaps import offset_bit, offset_block
from tallyweir.operators.offsets import (
    get_offset_ranges,
    ranges_to_positions,
    filter_unread_records,
)
from tallyweir.operators.records import offset_bitmaps
from tallyweir.operators.sizing import fits_broadcast, join_lookup
from tallyweir.schemas import PARTITION_KEYS
from tallyweir.stores import Combine, Table, Transaction
from tallyweir.streaming.runner import Sink

BITMAPS_SCHEMA = "topic string, partition_id bigint, block bigint, bits bigint"


def _drop_seen_offsets(batch: DataFrame, bitmaps: DataFrame) -> DataFrame:
    join_conditions = [
        *(F.expr(f"batch.{key} = seen.{key}") for key in PARTITION_KEYS),
        offset_block("record_offset") == F.col("block"),
        offset_bit("record_offset").bitwiseAND(F.col("bits")) != 0,
    ]
    return batch.alias("batch").join(
        bitmaps.alias("seen"), join_conditions, "left_anti"
    )


def _prune_seen_bitmaps(
    seen_bitmaps: DataFrame, batch: DataFrame, transaction: Transaction, job: str
) -> DataFrame:
    """Filter a large bitmap history to the blocks that overlap the batch's offset ranges.

    The ranges and the pruned bitmaps are materialized to give Spark size statistics. If records arrive roughly
    in order, Spark can then broadcast both and avoid shuffling the history or the batch.
    """
    batch_ranges = transaction.replace(
        Table(f"{job}_reach", schemas.RANGES_SCHEMA), get_offset_ranges(batch)
    )
    is_in_range = F.col("block").between(
        offset_block("from_offset"), offset_block("until_offset")
    )
    pruned_bitmaps = join_lookup(
        seen_bitmaps, batch_ranges, PARTITION_KEYS, spread_by="block"
    ).filter(is_in_range)
    return transaction.replace(Table(f"{job}_nearby", BITMAPS_SCHEMA), pruned_bitmaps)


def process_new_records(
    batch: DataFrame, transaction: Transaction, job: str, sink: Sink, *, ordered: bool
) -> None:
    """Pass the records in ``batch`` that ``job`` hasn't processed to ``sink``, and update the deduplication state.

    Duplicates within the batch are kept, since downstream operators already count them only once.
    """
    if ordered:
        state_table = Table(
            f"{job}_positions", schemas.POSITIONS_SCHEMA, Combine(next_offset="max")
        )
        new_records, state_updates = filter_unread_records(
            batch, transaction.read(state_table)
        ), ranges_to_positions(get_offset_ranges(batch))
    else:
        # Bitmaps for the same block don't need to be ORed together. The identity merge only enables compaction.
        state_table = Table(f"{job}_seen", BITMAPS_SCHEMA, lambda bitmaps: bitmaps)
        seen_bitmaps = transaction.read(state_table)
        if transaction.has(state_table) and not fits_broadcast(seen_bitmaps):
            seen_bitmaps = _prune_seen_bitmaps(seen_bitmaps, batch, transaction, job)
        new_records, state_updates = _drop_seen_offsets(
            batch, seen_bitmaps
        ), offset_bitmaps(batch)
    run_concurrently(
        batch.sparkSession,
        lambda: sink(new_records),
        lambda: transaction.add(state_table, state_updates),
    )
