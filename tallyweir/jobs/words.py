"""Streaming word count jobs over text topics, covering each delivery guarantee."""

import datetime
from contextlib import AbstractContextManager
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyweir.filesystem import FileSystem
from tallyweir.functions.clock import floor_time
from tallyweir.functions.text import byte_length
from tallyweir.operators import sketches, words
from tallyweir.operators.records import count_records
from tallyweir.operators.sizing import sized_shuffles
from tallyweir.operators.slices import RECORD_BYTES
from tallyweir.reporting import to_console
from tallyweir.sources import RecordSource, Topics
from tallyweir.stores import (
    Combine,
    FolderStore,
    Store,
    Table,
    Transaction,
    scratch_store,
)
from tallyweir.streaming.at_least_once import run_at_least_once
from tallyweir.streaming.exactly_once import run_exactly_once
from tallyweir.streaming.runner import Sink
from tallyweir.streaming.views import RunningView, StreamView

# Word counts need roughly 20x the size of the input text in task memory.
TEXT_BYTES_PER_TASK = 16 * 2**20

SUM_WORD_COUNTS = Combine(word_count="sum")
WORD_COUNT_SCHEMA = "word string, word_count bigint"
# State schema of Spark's frequent-items aggregates.
SKETCH_TYPE = "struct<sketch: binary, maxItemsTracked: int, itemDataType: string, itemDataTypeDDL: string>"

BATCH_WORDS = Table(
    "batch_words", f"batch_time timestamp_ntz, {WORD_COUNT_SCHEMA}", SUM_WORD_COUNTS
)
EXPORTED_WORDS = Table(
    "exported_words",
    f"batch_time timestamp_ntz, {WORD_COUNT_SCHEMA}, batch_date date",
    SUM_WORD_COUNTS,
    partition_by=["batch_date"],
)
EXPORTED_BATCHES = Table(
    "exported_batches",
    "batch_time timestamp_ntz, record_count bigint",
    Combine(record_count="sum"),
)
GROUP_WORDS = Table("group_words", WORD_COUNT_SCHEMA, SUM_WORD_COUNTS)
WORD_TOTALS = Table(
    "word_totals", f"topic string, {WORD_COUNT_SCHEMA}", SUM_WORD_COUNTS
)
HOURLY_WORDS = Table(
    "hourly_words",
    f"topic string, hour_start timestamp_ntz, {WORD_COUNT_SCHEMA}",
    SUM_WORD_COUNTS,
)
WORD_SUMMARY = Table(
    "word_summary", f"topic string, total_words bigint, sketch {SKETCH_TYPE}"
)


def _scale_partitions_for_text(batch: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that scales shuffle partitions with the micro-batch's text size to bound task size."""
    # Spark's size estimate is unusable here: broker batches have none, and files report only their compressed size.
    text_bytes = batch.agg(F.sum(byte_length("payload") + RECORD_BYTES)).first()[0] or 0
    return sized_shuffles(batch.sparkSession, text_bytes, TEXT_BYTES_PER_TASK)


class WordCountView(StreamView):
    """Base class for exact word count views. Scales shuffle partitions with each batch's text size."""

    def absorb(self, batch: DataFrame, transaction: Transaction, ordered: bool) -> None:
        with _scale_partitions_for_text(batch):
            super().absorb(batch, transaction, ordered)


@dataclass(frozen=True)
class BatchWordCounts(WordCountView):
    """Word counts per ``interval``-second tumbling window of append time. Each window is counted independently."""

    interval: float
    sink: Sink = to_console

    name = "batch_word_counts"
    columns = ("payload", "append_time")

    def fold(self, records: DataFrame, transaction: Transaction) -> None:
        self.sink(
            transaction.add(
                BATCH_WORDS,
                words.count_words_per_batch(records, self.interval),
                merged=True,
            )
        )

    def report(self, tables: Transaction) -> DataFrame:
        return tables.read(BATCH_WORDS)


@dataclass(frozen=True)
class WordExport(WordCountView):
    """Exports full word counts per ``interval``-second batch of append time, along with an index of those batches."""

    interval: float = 2

    name = "word_export"
    columns = ("payload", "append_time")

    def fold(self, records: DataFrame, transaction: Transaction) -> None:
        counts = words.count_words_per_batch(records, self.interval).withColumn(
            "batch_date", F.to_date("batch_time")
        )
        with_batch_time = records.withColumn(
            "batch_time", floor_time("append_time", self.interval)
        )
        batch_sizes = count_records(with_batch_time, ["batch_time"], "record_count")
        transaction.add_all(
            {EXPORTED_WORDS: counts, EXPORTED_BATCHES: batch_sizes}, merged=True
        )

    def report(self, tables: Transaction) -> DataFrame:
        agg_exprs = F.count("*").alias("distinct_words"), F.sum("word_count").alias(
            "total_words"
        )
        batch_stats = tables.read(EXPORTED_WORDS).groupBy("batch_time").agg(*agg_exprs)
        return (
            tables.read(EXPORTED_BATCHES)
            .join(batch_stats, "batch_time", "left")
            .fillna(0)
        )


@dataclass(frozen=True)
class SummedWordCounts(WordCountView):
    """Cumulative word counts across all batches."""

    sink: Sink = to_console

    name = "summed_word_counts"
    columns = ("payload",)

    def fold(self, records: DataFrame, transaction: Transaction) -> None:
        self.sink(transaction.add(GROUP_WORDS, words.word_counts(records), merged=True))

    def report(self, tables: Transaction) -> DataFrame:
        return tables.read(GROUP_WORDS)


@dataclass(frozen=True)
class TopWords(WordCountView):
    """The ``limit`` most frequent words per topic and hour. Late records still update their hourly window."""

    limit: int = 10

    name = "top_words"
    columns = ("payload", "append_time")

    def fold(self, records: DataFrame, transaction: Transaction) -> None:
        transaction.add(
            HOURLY_WORDS, words.count_words_per_hour(records, ["topic"]), merged=True
        )

    def report(self, tables: Transaction) -> DataFrame:
        return words.top_words(
            tables.read(HOURLY_WORDS), ["topic", "hour_start"], self.limit
        )


@dataclass(frozen=True)
class FrequentWords(StreamView):
    """Heavy hitters (words whose frequency reaches ``1 / one_in``), tracked in one fixed-size sketch per topic."""

    one_in: int = 1000

    name = "frequent_words"
    columns = ("payload",)

    def fold(self, records: DataFrame, transaction: Transaction) -> None:
        combined = transaction.read(WORD_SUMMARY).unionByName(
            sketches.build_frequency_sketches(records, self.one_in)
        )
        transaction.replace(
            WORD_SUMMARY, sketches.merge_frequency_sketches(combined, self.one_in)
        )

    def report(self, tables: Transaction) -> DataFrame:
        return sketches.estimate_frequent_words(tables.read(WORD_SUMMARY), self.one_in)


def start_word_count(
    source: RecordSource,
    topics: Topics,
    *,
    output: str | None = None,
    interval: float = 2,
    sink: Sink = to_console,
    drain: bool = False,
) -> RunningView:
    """Print each batch's word counts. Offsets are not kept between runs, so every run starts at the earliest offset.

    Full counts are written to ``BATCH_WORDS`` in the returned view's store. The store is created at ``output``, which
    must not exist yet, or under the cluster's shared directory by default.
    """
    if output and FileSystem(source.spark, output).exists(output):
        raise FileExistsError(
            f"every run counts anew and needs a new folder, but {output} exists"
        )
    store = (
        FolderStore(source.spark, output)
        if output
        else scratch_store(source.spark, "word-count")
    )
    return BatchWordCounts(interval, sink).start(
        source, topics, store, interval=interval, drain=drain
    )


def start_word_export(
    source: RecordSource,
    topics: Topics,
    output: str,
    *,
    interval: float = 2,
    drain: bool = False,
) -> RunningView:
    """Export each batch's full word counts to the ``output`` directory, resuming from any existing state there."""
    store = FolderStore(source.spark, output)
    return WordExport(interval).start(
        source, topics, store, interval=interval, drain=drain
    )


def exported_batch(export: FolderStore, batch_time: datetime.datetime) -> DataFrame:
    """Return the exported counts for the batch starting at ``batch_time``. Only that date's partition is scanned."""
    batch_filter = f"batch_date = DATE '{batch_time.date()}' AND batch_time = TIMESTAMP_NTZ '{batch_time}'"
    return export.read(EXPORTED_WORDS).filter(batch_filter).select("word", "word_count")


def start_checkpointed_word_count(
    source: RecordSource,
    topics: Topics,
    checkpoint: str,
    *,
    interval: float = 5,
    sink: Sink = to_console,
    drain: bool = False,
) -> RunningView:
    """Print each batch's word counts, resuming from ``checkpoint``. The first run starts at the latest offsets.

    An interrupted batch is printed again, but is counted only once in the full counts stored under ``checkpoint``.
    """
    store = FolderStore(source.spark, checkpoint)
    view = BatchWordCounts(interval, sink)
    return view.start(
        source, topics, store, start="latest", interval=interval, drain=drain
    )


def group_totals_store(store: FolderStore, group: str) -> FolderStore:
    """Return the store for a consumer group's cumulative word counts, nested under the offset store ``store``."""
    return FolderStore(
        store.spark, f"{store.path}/groups/words-{quote(group, safe='')}"
    )


def start_group_word_count(
    source: RecordSource,
    topics: Topics,
    store: FolderStore,
    group: str,
    *,
    totals: FolderStore | None = None,
    interval: float = 2,
    sink: Sink = to_console,
    drain: bool = False,
) -> StreamingQuery:
    """Print each batch's word counts, then commit the consumer group's offsets to ``store`` (at-least-once).

    Full counts accumulate in the ``GROUP_WORDS`` table of ``totals``, which defaults to :func:`group_totals_store`.
    That store tracks the records it has processed, so replays are idempotent even if batch boundaries change.
    """
    totals_store = totals or group_totals_store(store, group)

    def process_batch(batch: DataFrame) -> None:
        totals_store.update(
            lambda transaction: SummedWordCounts(sink).absorb(
                batch, transaction, ordered=True
            )
        )

    return run_at_least_once(
        source, topics, store, group, process_batch, interval=interval, drain=drain
    )


def start_word_totals(
    source: RecordSource,
    topics: Topics,
    store: Store,
    *,
    interval: float = 5,
    drain: bool = False,
) -> StreamingQuery:
    """Maintain exactly-once word totals per topic in ``WORD_TOTALS``. Database stores cannot use words as keys."""
    store.prepare(WORD_TOTALS)
    return run_exactly_once(
        source,
        topics,
        store,
        lambda records, _ranges: {WORD_TOTALS: words.word_counts(records, ["topic"])},
        around=_scale_partitions_for_text,
        interval=interval,
        drain=drain,
    )
