"""Log lines: parsing, quarantine, archiving, and analysis of message content and ingestion delay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tallyweir.jobs.requests import RequestTraces
from tallyweir.models import levels, templates
from tallyweir.operators import logs, sketches
from tallyweir.operators.records import select_distinct_records, latest_append_time
from tallyweir.sources.tables import create_archive_source, read_table
from tallyweir.stores import scratch_store
from tallyweir.workspace import work_folder


def parse_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamp and log level from raw log records, dropping malformed lines."""
    return logs.parse_logs(read_table(spark, data_dir, "log_records"))


def error_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each topic's ERROR messages, alongside their counts at other log levels."""
    return logs.count_error_words(read_table(spark, data_dir, "log_records"))


def request_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream request traces across hosts and topics, with duration, failure status and first point of failure."""
    return RequestTraces().run(create_archive_source(spark, data_dir, "log_records"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the delay from event time to broker append time, per topic and day."""
    return sketches.estimate_delay_quantiles(read_table(spark, data_dir, "log_records"))


def log_level_classifier(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train a log level classifier on messages from all but the last day, save it, and predict on the last day."""
    records = read_table(spark, data_dir, "log_records")
    is_held_out = F.to_date("append_time") == F.to_date(latest_append_time(records))
    model = levels.train_level_classifier(
        levels.labelled_lines(records.filter(~is_held_out))
    )
    model.save(model_path or work_folder(spark, "level-model"))
    held_out = select_distinct_records(
        levels.labelled_lines(records.filter(is_held_out)), "log_level", "message"
    )
    return levels.predict_levels(held_out, model).drop("message")


def log_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine message templates, masking both names and numbers, and count errors per template and minute."""
    records = read_table(spark, data_dir, "log_records")
    return templates.count_errors_per_template(
        records, templates.learn_templates(records)
    )
