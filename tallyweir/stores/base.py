"""Table definitions and the store interface required by exactly-once jobs."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyweir import schemas
from tallyweir.operators.records import filter_topics


class PositionConflict(RuntimeError):
    """Raised when a batch doesn't start at the stored offsets. No part of the batch is committed."""


class Combine:
    """A merge function that aggregates by key, e.g. ``Combine(log_count="sum")``. Unlisted columns form the key."""

    def __init__(self, **reducers: str):
        self.reducers = reducers

    def __call__(self, rows: DataFrame) -> DataFrame:
        group_keys = [name for name in rows.columns if name not in self.reducers]
        agg_exprs = [
            F.expr(f"{reducer}(`{name}`) AS `{name}`")
            for name, reducer in self.reducers.items()
        ]
        return rows.groupBy(*group_keys).agg(*agg_exprs)


@dataclass(frozen=True, eq=False)
class Table:
    """Definition of a stored table.

    ``merge`` reduces rows with the same key to a single row, and must give the same result regardless of how
    the rows are batched. Adding rows is an upsert if ``merge`` is set, and an append otherwise.
    """

    name: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    partition_by: Sequence[str] = ()

    @cached_property
    def fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select, order and cast the columns of ``rows`` to match the table schema."""
        return rows.selectExpr(
            *(
                f"`{field.name}`::{field.dataType.simpleString()}"
                for field in self.fields
            )
        )

    def merged(self, rows: DataFrame) -> DataFrame:
        """Conform ``rows`` to the table schema and apply the merge function, if any."""
        rows = self.conform(rows)
        return self.conform(self.merge(rows)) if self.merge else rows


OFFSETS = Table("offsets", schemas.POSITIONS_SCHEMA)
# Tracks the offset rows inserted by a self-seeding job, and is committed in the same transaction.
# A separate table avoids adding a column to existing offset tables.
SEEDED = Table(
    "offsets_seeded",
    "topic string, partition_id bigint, seeded bigint",
    Combine(seeded="sum"),
)
ERROR_TOTALS = Table(
    "error_totals", schemas.MINUTE_TOTALS_SCHEMA, Combine(log_count="sum")
)


class Store(Protocol):
    """Interface for storing result tables alongside an offset table."""

    def prepare(self, table: Table) -> None:
        """Ensure ``table`` is readable and writable, or raise ``ValueError`` if the store doesn't support it."""

    def read(self, table: Table) -> DataFrame:
        """Return the committed rows of ``table``."""

    def commit_batch(
        self, ranges: DataFrame, results: Mapping[Table, DataFrame], seed: bool = False
    ) -> None:
        """Atomically add ``results`` to their tables and advance the offsets to the end of ``ranges``.

        Raises :class:`PositionConflict` unless every range starts at its partition's stored offset. With
        ``seed``, a partition with no stored offset is first initialized to the start of its range.
        """


def load_offsets(store: Store, topics: Sequence[str] | None = None) -> DataFrame:
    """Return the stored offsets for ``topics``, or for all topics if ``None``."""
    return filter_topics(store.read(OFFSETS), topics)
