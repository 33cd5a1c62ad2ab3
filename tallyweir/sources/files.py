"""Streaming source for Parquet record files, from a static archive or a directory that receives new files."""

import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyweir import schemas
from tallyweir.filesystem import FileSystem
from tallyweir.operators.offsets import (
    get_offset_ranges,
    resume_from_offsets,
    filter_unread_records,
)
from tallyweir.operators.records import filter_topics
from tallyweir.operators.slices import with_slice
from tallyweir.sources.base import (
    DEFAULT_WINDOWS,
    RecordSource,
    Topics,
    validate_start_mode,
)
from tallyweir.workspace import materialize, temporary_folder

DEFAULT_BATCH_BYTES = 256 * 2**30
# With the default maxFileAge, Spark skips files more than a week older than the newest file.
ANY_FILE_AGE = "36500d"


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    batch_bytes: int | None = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Read a Parquet file or directory as a stream. Each micro-batch contains one or more whole files."""
    if FileSystem(spark, path).is_file(path):
        # Spark's file source only accepts directories and globs, so express a single file as a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_FILE_AGE)
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(path)


@dataclass(frozen=True, eq=False)
class FileSource(RecordSource):
    """Reads record files from one or more paths, oldest first, in micro-batches of about ``batch_bytes``.

    Set ``ordered`` if the files were written in offset order. ``broker_listing`` is the partition listing of
    the originating broker; if omitted, the listing is derived from the files.
    """

    spark: SparkSession
    path: str | Sequence[str]
    broker_listing: DataFrame | None = None
    ordered: bool = False
    batch_bytes: int | None = DEFAULT_BATCH_BYTES

    cache_batches = False

    def listing(self, topics: Topics) -> DataFrame:
        return (
            self.holdings(topics)
            if self.broker_listing is None
            else filter_topics(self.broker_listing, topics)
        )

    def holdings(self, topics: Topics) -> DataFrame:
        ranges = get_offset_ranges(filter_topics(self._stored(), topics))
        listing = ranges.withColumnsRenamed(
            {"from_offset": "earliest_offset", "until_offset": "latest_offset"}
        )
        return materialize(listing, "listing")

    def subscribe(self, topics: Topics, start: str = "earliest") -> DataFrame:
        validate_start_mode(start)
        if start == "latest":
            return self.resume(
                topics,
                self.listing(topics).withColumnRenamed("latest_offset", "next_offset"),
            )
        return filter_topics(self._stream(), topics)

    def assign(self, positions: DataFrame) -> DataFrame:
        return resume_from_offsets(self._stream(), positions.fillna(0, ["next_offset"]))

    def resume(self, topics: Topics, positions: DataFrame) -> DataFrame:
        return filter_unread_records(self.subscribe(topics), positions)

    def in_order(
        self, topics: Topics, positions: DataFrame, parts: int = DEFAULT_WINDOWS
    ) -> list[RecordSource]:
        return [self] if self.ordered else self.offset_windows(parts, topics, positions)

    def offset_windows(
        self,
        min_slices: int = DEFAULT_WINDOWS,
        topics: Topics = None,
        positions: DataFrame | None = None,
    ) -> list["ArchiveWindow"]:
        """Split a static, possibly unsorted archive into ordered sources to be read sequentially.

        Records of ``topics`` from ``positions`` onward are written to the shared directory in a single pass, in
        slices of up to about ``batch_bytes``. Given enough records, there are at least ``min_slices`` slices. Each is
        one micro-batch that scans only its own files and resumes every partition where the previous slice ended.
        """
        records = filter_topics(self._stored(), topics)
        unread_records = (
            records if positions is None else filter_unread_records(records, positions)
        )
        output_dir = temporary_folder(self.spark, "slices")
        sliced_records = with_slice(unread_records, self.batch_bytes, min_slices)
        sliced_records.hint("rebalance", "slice").write.partitionBy("slice").parquet(
            output_dir
        )
        slice_paths = FileSystem(self.spark, output_dir).matching(
            f"{output_dir}/slice=*"
        )
        sorted_paths = sorted(
            slice_paths, key=lambda path: int(path.rpartition("=")[2])
        ) or [output_dir]
        get_listing = functools.cache(lambda: self.holdings(topics))
        return [
            ArchiveWindow(
                self.spark,
                path,
                self.broker_listing,
                archive_holdings=get_listing,
                continues_replay=i > 0,
            )
            for i, path in enumerate(sorted_paths)
        ]

    def _paths(self) -> Sequence[str]:
        return [self.path] if isinstance(self.path, str) else self.path

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(schemas.RECORDS_SCHEMA).parquet(*self._paths())

    def _stream(self) -> DataFrame:
        streams = [
            stream_files(self.spark, path, schemas.RECORDS_SCHEMA, self.batch_bytes)
            for path in self._paths()
        ]
        return functools.reduce(DataFrame.unionByName, streams)


@dataclass(frozen=True, eq=False, kw_only=True)
class ArchiveWindow(FileSource):
    """An archive slice read as a single micro-batch. Its partition listing covers the entire archive."""

    archive_holdings: Callable[[], DataFrame]
    continues_replay: bool = False
    ordered: bool = True
    batch_bytes: int | None = None

    def holdings(self, topics: Topics) -> DataFrame:
        return filter_topics(self.archive_holdings(), topics)
