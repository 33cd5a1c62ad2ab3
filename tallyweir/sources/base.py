"""The record source interface used by streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Topic names, or None for all topics in the source.
Topics = Sequence[str] | None

START_MODES = ("earliest", "latest")
DEFAULT_WINDOWS = 2


class RecordSource(ABC):
    """A source of partitioned, replayable topics. Every stream conforms to ``schemas.RECORDS_SCHEMA``."""

    spark: SparkSession

    # Whether new records in each partition always have higher offsets than those in earlier batches.
    ordered: bool

    # Whether re-reading a batch is more expensive than caching it in Spark.
    cache_batches: bool

    # Whether this source continues a replay whose earlier parts may have advanced past the broker's listed offsets.
    continues_replay = False

    @abstractmethod
    def listing(self, topics: Topics) -> DataFrame:
        """Return the partitions with their ``earliest_offset`` and ``latest_offset``."""

    @abstractmethod
    def subscribe(self, topics: Topics, start: str = "earliest") -> DataFrame:
        """Stream every partition from its ``earliest`` or current ``latest`` offset."""

    @abstractmethod
    def assign(self, positions: DataFrame) -> DataFrame:
        """Stream only the partitions in ``positions``, each from its ``next_offset`` (earliest if null)."""

    @abstractmethod
    def resume(self, topics: Topics, positions: DataFrame) -> DataFrame:
        """Stream every partition from its offset in ``positions``, falling back to the earliest offset."""

    def holdings(self, topics: Topics) -> DataFrame:
        """Return the readable offset ranges in :meth:`listing` format. An archive's may exceed the broker's."""
        return self.listing(topics)

    def in_order(
        self, topics: Topics, positions: DataFrame, num_windows: int = DEFAULT_WINDOWS
    ) -> list["RecordSource"]:
        """Return offset-ordered sources that, drained sequentially, read ``topics`` from ``positions`` onward."""
        return [self]

    def require_order(self) -> None:
        """Raise ``ValueError`` if records may arrive out of offset order, which makes offset tracking unsafe."""
        if not self.ordered:
            raise ValueError(
                "this job keeps one position per partition and needs records in offset order; "
                "read an unordered archive through FileSource.offset_windows()"
            )


def validate_start_mode(start: str) -> None:
    """Reject an invalid start mode, which would otherwise silently read the wrong records."""
    if start not in START_MODES:
        raise ValueError(f"start must be one of {START_MODES}, not {start!r}")
