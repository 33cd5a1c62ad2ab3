"""Parquet tables in a shared directory, with atomic multi-table commits.

Executors write each change to a new ``<table>/segment=<id>`` directory, and a single manifest then publishes all
segments of a transaction atomically. Upserts are merge-on-read: they write only the incoming rows, and readers
apply the table's merge function across segments. Writers compact small segments once enough have accumulated.
Tables without a merge function are append-only and are never compacted.
"""

import posixpath
import threading
import time
import uuid
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.concurrency import run_concurrently
from tallyweir.filesystem import FileSystem
from tallyweir.functions.clock import DAY
from tallyweir.operators.offsets import FAILURE_CONDITION, validate_ranges
from tallyweir.stores.base import OFFSETS, PositionConflict, Table
from tallyweir.stores.commit_log import CommitLog
from tallyweir.workspace import work_folder

# Number of same-tier segments compacted into one segment of the next tier, so a row is rewritten only once per tier.
FAN_IN = 16
MAX_UPDATE_ATTEMPTS = 10

Result = TypeVar("Result")


class Transaction:
    """A snapshot of the tables at one manifest version, plus uncommitted changes.

    Different tables may be modified from different threads.
    """

    def __init__(self, spark: SparkSession, path: str, manifest: dict):
        self._spark = spark
        self._path = path
        # Table name -> segment ID -> compaction tier.
        self._tables: dict[str, dict[str, int]] = manifest.get("tables", {})
        # Small metadata values committed atomically with the tables.
        self.marks: dict[str, int] = manifest.get("marks", {})
        self.written: list[str] = []

    def has(self, table: Table) -> bool:
        """Return whether ``table`` has ever been written."""
        return table.name in self._tables

    def read(self, table: Table) -> DataFrame:
        """Return the current rows of ``table``. Later changes don't affect the result."""
        segments = list(self._tables.get(table.name, {}))
        rows = self._scan(table, segments)
        return table.merged(rows) if len(segments) > 1 else rows

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite ``table`` with ``rows`` and return the written rows."""
        self._tables[table.name] = {}
        return self.add(table, rows)

    def add(self, table: Table, rows: DataFrame, *, merged: bool = False) -> DataFrame:
        """Upsert ``rows``, or append them if the table has no merge function, and return the written rows.

        Set ``merged`` if ``rows`` already has one row per key. This skips a redundant merge that would make
        each task hold two more copies of its keys.
        """
        segments = self._tables.setdefault(table.name, {})
        new_segment = self._write(
            table, table.conform(rows) if merged else table.merged(rows)
        )
        segments[new_segment] = tier = 0
        while (
            table.merge
            and len(
                tier_segments := [name for name in segments if segments[name] == tier]
            )
            >= FAN_IN
        ):
            tier += 1
            segments[
                self._write(table, table.merged(self._scan(table, tier_segments)))
            ] = tier
            for name in tier_segments:
                del segments[name]
        return self._scan(table, [new_segment])

    def add_all(
        self, rows_by_table: Mapping[Table, DataFrame], *, merged: bool = False
    ) -> None:
        """Upsert or append to multiple tables concurrently."""
        run_concurrently(
            self._spark,
            *(
                partial(self.add, table, rows, merged=merged)
                for table, rows in rows_by_table.items()
            ),
        )

    def manifest(self) -> dict:
        return {"tables": self._tables, "marks": self.marks}

    def folders(self) -> set[str]:
        """Return the segment directories referenced by the tables."""
        return {
            self._folder(name, segment)
            for name, segments in self._tables.items()
            for segment in segments
        }

    def _folder(self, name: str, segment: str) -> str:
        return f"{self._path}/{name}/segment={segment}"

    def _write(self, table: Table, rows: DataFrame) -> str:
        segment = str(uuid.uuid4())
        segment_dir = self._folder(table.name, segment)
        self.written.append(segment_dir)
        # Without the rebalance hint, every task would write a file to every partition directory.
        output_rows = (
            rows.hint("rebalance", *table.partition_by) if table.partition_by else rows
        )
        output_rows.write.partitionBy(*table.partition_by).parquet(segment_dir)
        return segment

    def _scan(self, table: Table, segments: list[str]) -> DataFrame:
        if not segments:
            null_row = self._spark.sql(
                f"VALUES ({', '.join('NULL' for _ in table.fields)})"
            ).toDF(*table.fields.names)
            return table.conform(null_row).limit(0)
        reader = self._spark.read.schema(table.schema).option(
            "basePath", f"{self._path}/{table.name}"
        )
        return table.conform(
            reader.parquet(*(self._folder(table.name, segment) for segment in segments))
        )


@contextmanager
def _raise_on_conflict(validated: DataFrame) -> Iterator[DataFrame]:
    """Yield the new offsets. If a range conflicts, writing them fails the block with ``PositionConflict``.

    The check runs as part of the write, so the validation is only re-evaluated to report a failure.
    """
    error = F.raise_error("a range doesn't start at its stored position")
    try:
        yield validated.withColumn(
            "next_offset",
            F.when(F.expr(FAILURE_CONDITION), error).otherwise(F.col("next_offset")),
        )
    except Exception:
        if conflict := validated.filter(FAILURE_CONDITION).first():
            raise PositionConflict(
                f"the batch doesn't start at the stored position of {conflict.topic}/{conflict.partition_id}, "
                f"which is {conflict.saved_offset}"
            ) from None
        raise


class FolderStore:
    """Stores tables under ``path``, which must be accessible from all nodes and support atomic renames.

    Segments written and later replaced by this instance are deleted after ``retention`` seconds, which
    gives in-flight reads time to finish. Segments from other runs are never deleted.
    """

    def __init__(self, spark: SparkSession, path: str, retention: float = DAY):
        self.spark = spark
        self.path = path.rstrip("/")
        self._retention = retention
        self._files = FileSystem(spark, path)
        self._log = CommitLog(self._files, f"{self.path}/_commits")
        self._own_live: set[str] = set()
        self._own_replaced: deque[tuple[float, str]] = deque()
        self._publishing = threading.Lock()

    def snapshot(self) -> Transaction:
        """Return a consistent snapshot of all tables for reading."""
        return Transaction(self.spark, self.path, self._log.latest()[1])

    def prepare(self, table: Table) -> None:
        """Do nothing: this store supports any table, and unwritten tables read as empty."""

    def read(self, table: Table) -> DataFrame:
        """Return the committed rows of ``table``. Later commits don't affect the result."""
        return self.snapshot().read(table)

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite ``table`` with ``rows`` in a single transaction."""
        return self.update(lambda transaction: transaction.replace(table, rows))

    def add(self, table: Table, rows: DataFrame) -> DataFrame:
        """Upsert or append ``rows`` in a single transaction."""
        return self.update(lambda transaction: transaction.add(table, rows))

    def update(self, apply_changes: Callable[[Transaction], Result]) -> Result:
        """Run ``apply_changes`` in a transaction and commit its writes, or roll back if it raises.

        Uses optimistic concurrency: if another writer commits first, ``apply_changes`` is retried on a new snapshot.
        """
        for _ in range(MAX_UPDATE_ATTEMPTS):
            version, manifest = self._log.latest()
            transaction = Transaction(self.spark, self.path, manifest)
            try:
                result = apply_changes(transaction)
            except Exception:
                self._discard(transaction)
                raise
            with self._publishing:
                if self._log.publish(version + 1, transaction.manifest()):
                    self._expire_own_segments(transaction)
                    return result
            self._discard(transaction)
        raise RuntimeError(
            f"other writers changed {self.path} during each of {MAX_UPDATE_ATTEMPTS} attempts"
        )

    def commit_batch(
        self, ranges: DataFrame, results: Mapping[Table, DataFrame], seed: bool = False
    ) -> None:
        """Atomically add ``results`` to their tables and advance the offsets to the end of ``ranges``."""

        def advance_offsets(transaction: Transaction) -> None:
            with _raise_on_conflict(
                validate_ranges(transaction.read(OFFSETS), ranges, seed)
            ) as positions:
                transaction.replace(OFFSETS, positions)

        def write_batch(transaction: Transaction) -> None:
            run_concurrently(
                self.spark,
                lambda: advance_offsets(transaction),
                lambda: transaction.add_all(results),
            )

        self.update(write_batch)

    def unused_folders(self) -> list[str]:
        """List unreferenced segment directories. They are safe to delete while no job is using the store."""
        segment_dirs = self._files.matching(f"{self.path}/*/segment=*")
        live_segments = {posixpath.basename(path) for path in self.snapshot().folders()}
        return sorted(
            path
            for path in segment_dirs
            if posixpath.basename(path) not in live_segments
        )

    def _discard(self, transaction: Transaction) -> None:
        for path in transaction.written:
            self._files.remove(path)

    def _expire_own_segments(self, transaction: Transaction) -> None:
        now = time.monotonic()
        owned_dirs = self._own_live.union(transaction.written)
        self._own_live = owned_dirs & transaction.folders()
        self._own_replaced.extend((now, path) for path in owned_dirs - self._own_live)
        while self._own_replaced and self._own_replaced[0][0] < now - self._retention:
            self._files.remove(self._own_replaced.popleft()[1])


def scratch_store(
    spark: SparkSession, label: str, tables: Mapping[Table, DataFrame] | None = None
) -> FolderStore:
    """Create a store in the cluster's shared directory, initialized with copies of ``tables``."""
    store = FolderStore(spark, work_folder(spark, label))
    if tables:
        store.update(lambda transaction: transaction.add_all(tables))
    return store
