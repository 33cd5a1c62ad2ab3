"""CLI command handlers. The first line of each handler's docstring is its help text."""

import inspect
import json
from argparse import Namespace
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyweir import schemas
from tallyweir.jobs import errors, logs, mirror, words
from tallyweir.jobs.catalog import TABLES, VIEWS
from tallyweir.operators.offsets import check_start_offsets, reconcile_offsets
from tallyweir.plans.catalog import QUERIES
from tallyweir.reporting import to_console
from tallyweir.sources import FileSource, KafkaSource, RecordSource
from tallyweir.stores import (
    FolderStore,
    JdbcStore,
    Store,
    Table,
    load_offsets,
    maintenance,
)
from tallyweir.streaming.at_least_once import load_group_offsets


def _spark() -> SparkSession:
    return SparkSession.builder.appName("tallyweir").getOrCreate()


def _read_parquet(path: str, schema: str) -> DataFrame:
    return _spark().read.schema(schema).parquet(path)


def _source(options: Namespace) -> RecordSource:
    if options.kafka:
        return KafkaSource(_spark(), options.kafka, dict(options.kafka_option))
    listing_df = (
        _read_parquet(options.listing, schemas.LISTING_SCHEMA)
        if options.listing
        else None
    )
    return FileSource(
        _spark(), options.files, listing_df, options.ordered, options.batch_bytes
    )


def _create_jdbc_store(options: Namespace) -> JdbcStore:
    settings = (
        json.loads(Path(options.jdbc_settings).read_text())
        if options.jdbc_settings
        else {}
    )
    return JdbcStore(_spark(), options.jdbc, **settings)


def _folder(options: Namespace) -> FolderStore:
    return FolderStore(_spark(), options.store)


def _create_store(options: Namespace) -> Store:
    return _create_jdbc_store(options) if options.jdbc else _folder(options)


def _schedule_options(options: Namespace) -> dict:
    return {"interval": options.interval, "drain": options.drain}


def _write_or_print(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        to_console(df, options.rows)


def _run_offset_tracking_job(
    start: Callable[..., StreamingQuery],
    options: Namespace,
    store: Store,
    offsets_df: DataFrame | None = None,
    **job_kwargs,
) -> None:
    """Run a job that tracks offsets, taken from ``offsets_df`` or, by default, the store's offset table.

    When draining a complete but unordered archive, records past those offsets are read one window at a time.
    """
    source, topics = _source(options), options.topics
    start_offsets_df = load_offsets(store, topics) if offsets_df is None else offsets_df
    for source_window in (
        source.in_order(topics, start_offsets_df, options.windows)
        if options.drain
        else [source]
    ):
        start(
            source_window, topics, store, **job_kwargs, **_schedule_options(options)
        ).awaitTermination()


def _print_table_hint(table: Table, store: FolderStore) -> None:
    print(
        f"Only the first rows are printed. For all counts: tallyweir table {table.name} --store {store.path}"
    )


def list_all(_options: Namespace) -> None:
    """List the built-in queries and streaming views."""
    for heading, catalog in (("Queries", QUERIES), ("Views", VIEWS)):
        print(f"{heading}:")
        for name, item in catalog.items():
            print(f"  {name:30}{inspect.getdoc(item).splitlines()[0]}")


def query(options: Namespace) -> None:
    """Run a built-in query on a data directory."""
    _write_or_print(QUERIES[options.name](_spark(), options.data_dir), options)


def word_count(options: Namespace) -> None:
    """Print each batch's word counts, starting at the earliest offset, without saving offsets."""
    job = words.start_word_count(
        _source(options),
        options.topics,
        output=options.output,
        **_schedule_options(options),
    )
    _print_table_hint(words.BATCH_WORDS, job.store)
    job.query.awaitTermination()


def export_word_counts(options: Namespace) -> None:
    """Export each batch's full word counts to a store, resuming from its saved state."""
    job = words.start_word_export(
        _source(options), options.topics, options.store, **_schedule_options(options)
    )
    job.query.awaitTermination()


def exported_batch(options: Namespace) -> None:
    """Fetch the exported word counts of the batch that starts at a given time."""
    _write_or_print(words.exported_batch(_folder(options), options.time), options)


def checkpointed_word_count(options: Namespace) -> None:
    """Print each batch's word counts from the latest offsets, or from the checkpoint if there is one."""
    source, topics = _source(options), options.topics
    job = words.start_checkpointed_word_count(
        source, topics, options.checkpoint, **_schedule_options(options)
    )
    _print_table_hint(words.BATCH_WORDS, job.store)
    job.query.awaitTermination()


def group_word_count(options: Namespace) -> None:
    """Print each batch's word counts at least once, then commit the consumer group's offsets."""
    store, group = _folder(options), options.group
    totals_store = (
        FolderStore(_spark(), options.totals)
        if options.totals
        else words.group_totals_store(store, group)
    )
    _print_table_hint(words.GROUP_WORDS, totals_store)
    offsets_df = load_group_offsets(store, group, options.topics)
    _run_offset_tracking_job(
        words.start_group_word_count,
        options,
        store,
        offsets_df,
        group=group,
        totals=totals_store,
    )


def word_totals(options: Namespace) -> None:
    """Maintain running word totals per topic, exactly once."""
    _run_offset_tracking_job(words.start_word_totals, options, _folder(options))


def error_totals(options: Namespace) -> None:
    """Maintain ERROR totals per minute, exactly once."""
    job_kwargs = {
        "self_seeding": options.self_seeding,
        "allow_holes": not options.no_holes,
        "strict": options.strict,
    }
    _run_offset_tracking_job(
        errors.start_error_totals, options, _create_store(options), **job_kwargs
    )


def read_tallies(options: Namespace) -> None:
    """Track each partition's offset and read metrics, exactly once."""
    _run_offset_tracking_job(logs.start_read_tallies, options, _create_store(options))


def log_archive(options: Namespace) -> None:
    """Archive parsed log lines by date, exactly once."""
    _run_offset_tracking_job(logs.start_log_archive, options, _folder(options))


def mirror_topics(options: Namespace) -> None:
    """Replicate topics exactly once to a mirror that assigns new offsets from 0 in each partition."""
    _run_offset_tracking_job(mirror.start_mirror, options, _folder(options))


def translate_positions(options: Namespace) -> None:
    """Translate consumer groups' committed offsets to mirror offsets and store the result."""
    _write_or_print(
        mirror.translate_positions(
            _folder(options), _read_parquet(options.commits, schemas.COMMITS_SCHEMA)
        ),
        options,
    )


def view(options: Namespace) -> None:
    """Incrementally update a view in a store, resuming from the store's checkpoint."""
    job = VIEWS[options.name].start(
        _source(options),
        options.topics,
        _folder(options),
        start=options.start,
        **_schedule_options(options),
    )
    job.query.awaitTermination()


def report(options: Namespace) -> None:
    """Read a view's current result from its store."""
    _write_or_print(VIEWS[options.name].report(_folder(options).snapshot()), options)


def table(options: Namespace) -> None:
    """Read the committed rows of a stored table."""
    _write_or_print(_create_store(options).read(TABLES[options.name]), options)


def unused_folders(options: Namespace) -> None:
    """List orphaned directories from earlier runs, which can be deleted while no job is using the store."""
    for folder in _folder(options).unused_folders():
        print(folder)


def create_tables(options: Namespace) -> None:
    """Create empty tables in a database."""
    _create_jdbc_store(options).create_tables(*(TABLES[name] for name in options.names))


def start_offsets(options: Namespace) -> None:
    """Show each partition's starting offset and whether the broker still retains it."""
    listing_df = _source(options).listing(options.topics)
    saved_offsets_df = load_offsets(_create_store(options), options.topics)
    _write_or_print(
        check_start_offsets(reconcile_offsets(listing_df, saved_offsets_df)).orderBy(
            *schemas.PARTITION_KEYS
        ),
        options,
    )


def advance(options: Namespace) -> None:
    """Manually advance a partition's offset, inserting it if missing. Fails if the saved offset isn't from_offset."""
    offset_range = (
        options.topic,
        options.partition,
        options.from_offset,
        options.until_offset,
    )
    _create_store(options).commit_batch(
        _spark().createDataFrame([offset_range], schemas.RANGES_SCHEMA), {}, seed=True
    )


def backfill(options: Namespace) -> None:
    """Recompute one day of a store's ERROR totals from archived records."""
    maintenance.backfill_day(
        _folder(options),
        _read_parquet(options.records, schemas.RECORDS_SCHEMA),
        options.day,
    )


def migrate_group(options: Namespace) -> None:
    """Migrate a consumer group's committed offsets to a store's offset table."""
    commits_df = _read_parquet(options.commits, schemas.COMMITS_SCHEMA)
    _write_or_print(
        maintenance.migrate_group(_folder(options), commits_df, options.group), options
    )
