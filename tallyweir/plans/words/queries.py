"""Word counts: batch counts, streaming counts under each delivery guarantee, rankings and approximations."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyweir.jobs import words as jobs
from tallyweir.operators import sketches, words
from tallyweir.sources import RecordSource
from tallyweir.sources.tables import create_archive_source, read_table
from tallyweir.stores import OFFSETS, scratch_store
from tallyweir.streaming.at_least_once import load_group_offsets, record_commits
from tallyweir.streaming.drills import run_with_injected_failures
from tallyweir.streaming.runner import Sink
from tallyweir.workspace import work_folder, write_and_read


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every word in the text records."""
    return words.word_counts(read_table(spark, data_dir, "text_records"))


def document_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per source in a table of long documents, using the same tokenization as the streaming jobs."""
    documents = read_table(spark, data_dir, "documents")
    return words.count_tokens(words.tokens(documents, "text", ["source"]))


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the text topics from the earliest offsets and count the words in each 2-second batch."""
    return jobs.start_word_count(
        create_archive_source(spark, data_dir, "text_records"), None, drain=True
    ).result()


def export_batch_word_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the complete word counts of each 2-second batch to a directory and list the batches it contains."""
    source = create_archive_source(spark, data_dir, "text_records")
    output_dir = output or work_folder(spark, "word-export")
    return jobs.start_word_export(source, None, output_dir, drain=True).result()


def word_totals_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running word totals per topic from the saved offsets, processing each record exactly once."""
    store = scratch_store(
        spark, "word-totals", {OFFSETS: read_table(spark, data_dir, "saved_offsets")}
    )
    for window in create_archive_source(spark, data_dir, "text_records").offset_windows(
        positions=store.read(OFFSETS)
    ):
        jobs.start_word_totals(window, None, store, drain=True).awaitTermination()
    return store.read(jobs.WORD_TOTALS)


def top_words_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ten most frequent words per topic and hour."""
    return jobs.TopWords().run(create_archive_source(spark, data_dir, "text_records"))


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hour's top ten words by hour-over-hour growth."""
    return words.trending_words(read_table(spark, data_dir, "text_records"))


def approx_distinct_words(
    spark: SparkSession, data_dir: str, sketch_path: str | None = None
) -> DataFrame:
    """Persist compact sketches per topic and day and use them to estimate daily and overall vocabulary sizes."""
    daily_sketches = sketches.build_vocabulary_sketches(
        read_table(spark, data_dir, "text_records")
    )
    return sketches.estimate_vocabulary_sizes(
        write_and_read(daily_sketches, sketch_path or work_folder(spark, "vocabulary"))
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each topic's heavy hitters (0.1% word frequency threshold) using a fixed number of counters."""
    return jobs.FrequentWords().run(
        create_archive_source(spark, data_dir, "text_records")
    )
