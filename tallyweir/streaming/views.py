"""Materialized views maintained incrementally by checkpointed streaming jobs, regardless of record order."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyweir import schemas
from tallyweir.filesystem import FileSystem
from tallyweir.sources import RecordSource, Topics
from tallyweir.sources.base import validate_start_mode
from tallyweir.stores import FolderStore, Table, Transaction, scratch_store
from tallyweir.streaming.deliveries import process_new_records
from tallyweir.streaming.runner import run_per_batch

# Local property that Spark sets on the query's thread. The ID is stable for the lifetime of the checkpoint.
QUERY_ID_PROPERTY = "sql.streaming.queryId"


def checkpoint_folder(store: FolderStore, job: str) -> str:
    """Return the Spark checkpoint location for a job that writes to ``store``."""
    return f"{store.path}/checkpoints/{job}"


class StreamView(ABC):
    """A streaming job that merges each micro-batch into store tables and builds a report from them.

    The store also holds the job's checkpoint. If one exists, the job resumes from it and replays any interrupted
    batch. The report is unaffected by replays, batch boundaries and redelivered records.
    """

    # Identifies the job's checkpoint and deduplication state within a store.
    name: ClassVar[str]
    # Columns that ``fold`` needs in addition to the record ID columns; all others are pruned.
    columns: ClassVar[Sequence[str]]
    # If true, ``fold`` also receives records already delivered in earlier batches.
    takes_redeliveries: ClassVar[bool] = False

    @abstractmethod
    def fold(self, records: DataFrame, transaction: Transaction) -> None:
        """Incrementally update the view's tables with ``records``."""

    @abstractmethod
    def report(self, tables: Transaction) -> DataFrame:
        """Compute the view's result from a snapshot of its store."""

    def absorb(self, batch: DataFrame, transaction: Transaction, ordered: bool) -> None:
        """Apply a batch to the view, deduplicating against earlier batches unless ``takes_redeliveries`` is set."""
        if self.takes_redeliveries:
            self.fold(batch, transaction)
        else:
            update_view = partial(self.fold, transaction=transaction)
            process_new_records(
                batch, transaction, self.name, update_view, ordered=ordered
            )

    def run(
        self, source: RecordSource, topics: Topics = None, start: str = "earliest"
    ) -> DataFrame:
        """Process the records currently available in ``source`` into a new store and return the result."""
        store = scratch_store(source.spark, self.name)
        return self.start(source, topics, store, start=start, drain=True).result()

    def start(
        self,
        source: RecordSource,
        topics: Topics,
        store: FolderStore,
        *,
        start: str = "earliest",
        interval: float = 5,
        drain: bool = False,
    ) -> "RunningView":
        """Start consuming all partitions of ``topics``. ``start`` (earliest or latest) only affects the first run."""
        validate_start_mode(start)
        start_table = Table(f"{self.name}_start", schemas.POSITIONS_SCHEMA)
        has_checkpoint = FileSystem(store.spark, store.path).exists(
            checkpoint_folder(store, self.name)
        )
        if (
            start == "latest"
            and not has_checkpoint
            and not store.snapshot().has(start_table)
        ):
            store.replace(
                start_table,
                source.listing(topics).withColumnRenamed(
                    "latest_offset", "next_offset"
                ),
            )
        snapshot = store.snapshot()
        stream = (
            source.resume(topics, snapshot.read(start_table))
            if snapshot.has(start_table)
            else source.subscribe(topics)
        )
        return self.follow(source, stream, store, interval=interval, drain=drain)

    def follow(
        self,
        source: RecordSource,
        stream: DataFrame,
        store: FolderStore,
        *,
        interval: float,
        drain: bool,
    ) -> "RunningView":
        """Start updating the view from a ``stream`` already opened from ``source``."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                QUERY_ID_PROPERTY
            )

            def apply_batch(transaction: Transaction) -> None:
                # Stay idempotent: Spark replays a batch if the job stopped between the store's commit and its own.
                batch_id_key = f"{self.name}/{query_id}"
                if transaction.marks.get(batch_id_key) != batch_id:
                    transaction.marks[batch_id_key] = batch_id
                    self.absorb(batch, transaction, source.ordered)

            store.update(apply_batch)

        query = run_per_batch(
            stream.select(*schemas.RECORD_ID_COLUMNS, *self.columns),
            process_batch,
            interval=interval,
            drain=drain,
            checkpoint=checkpoint_folder(store, self.name),
            cache=source.cache_batches,
        )
        return RunningView(self, store, query)


@dataclass(frozen=True)
class RunningView:
    """Handle to a started view, its store and its streaming query."""

    view: StreamView
    store: FolderStore
    query: StreamingQuery

    def report(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self.view.report(self.store.snapshot())

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return the result."""
        self.query.awaitTermination()
        return self.report()
