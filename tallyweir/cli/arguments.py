"""Argument parsing for the CLI subcommands."""

import datetime
from argparse import ArgumentParser, Namespace
from collections.abc import Callable

import tallyweir
from tallyweir.cli import commands
from tallyweir.jobs.catalog import TABLES, VIEWS
from tallyweir.plans.catalog import QUERIES
from tallyweir.reporting import CONSOLE_ROWS
from tallyweir.sources.base import DEFAULT_WINDOWS, START_MODES
from tallyweir.sources.files import DEFAULT_BATCH_BYTES

ArgumentAdder = Callable[[ArgumentParser], None]


def _source(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="read from these Kafka brokers"
    )
    source_group.add_argument(
        "--files", metavar="PATH", help="read from Parquet files of records"
    )
    parser.add_argument(
        "--topics",
        type=lambda text: text.split(","),
        help="comma-separated (default: all)",
    )
    parser.add_argument(
        "--kafka-option",
        metavar="NAME=VALUE",
        type=lambda text: text.split("=", 1),
        action="append",
        default=[],
        help="an option for Spark's Kafka connector; may be repeated",
    )
    parser.add_argument(
        "--listing",
        metavar="PATH",
        help="the broker's listing that goes with the files",
    )
    parser.add_argument(
        "--ordered", action="store_true", help="the files were written in offset order"
    )
    parser.add_argument(
        "--batch-bytes",
        type=int,
        default=DEFAULT_BATCH_BYTES,
        help="most bytes per batch",
    )


def _schedule_arguments(default_interval: float) -> ArgumentAdder:
    def add_arguments(parser: ArgumentParser) -> None:
        parser.add_argument(
            "--interval",
            type=float,
            default=default_interval,
            help="seconds per batch (%(default)s)",
        )
        parser.add_argument(
            "--drain", action="store_true", help="stop when no records are left"
        )

    return add_arguments


def _add_windows_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--windows",
        type=int,
        default=DEFAULT_WINDOWS,
        help="fewest batches to drain an unordered archive in",
    )


def _folder(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--store",
        metavar="PATH",
        required=True,
        help="the shared folder of the job's tables",
    )


def _add_jdbc_settings_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--jdbc-settings",
        metavar="FILE",
        help='JSON with connection "properties" and existing tables\' "names"',
    )


def _add_store_arguments(parser: ArgumentParser) -> None:
    store_group = parser.add_mutually_exclusive_group(required=True)
    store_group.add_argument(
        "--store", metavar="PATH", help="the shared folder of the job's tables"
    )
    store_group.add_argument(
        "--jdbc", metavar="URL", help="the database of the job's tables"
    )
    _add_jdbc_settings_argument(parser)


def _add_output_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        metavar="PATH",
        help="write the whole result to this new Parquet folder",
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=CONSOLE_ROWS,
        help="rows to print otherwise (%(default)s)",
    )


def build_parser() -> ArgumentParser:
    """Build the parser for all subcommands. The parsed namespace stores the handler in ``command``."""
    root_parser = ArgumentParser(prog="tallyweir", description=tallyweir.__doc__)
    subparsers = root_parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *argument_adders: ArgumentAdder
    ) -> ArgumentParser:
        parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        parser.set_defaults(command=handler)
        for add_arguments in argument_adders:
            add_arguments(parser)
        return parser

    add_command("list", commands.list_all)
    parser = add_command("query", commands.query, _add_output_arguments)
    parser.add_argument("name", choices=QUERIES, metavar="QUERY")
    parser.add_argument("data_dir")

    parser = add_command(
        "word-count", commands.word_count, _source, _schedule_arguments(2)
    )
    parser.add_argument(
        "--output", metavar="PATH", help="keep the full counts in this new store"
    )
    add_command(
        "export-word-counts",
        commands.export_word_counts,
        _source,
        _schedule_arguments(2),
        _folder,
    )
    parser = add_command(
        "exported-batch", commands.exported_batch, _folder, _add_output_arguments
    )
    parser.add_argument("time", type=datetime.datetime.fromisoformat)
    parser = add_command(
        "checkpointed-word-count",
        commands.checkpointed_word_count,
        _source,
        _schedule_arguments(5),
    )
    parser.add_argument("--checkpoint", metavar="PATH", required=True)
    parser = add_command(
        "group-word-count",
        commands.group_word_count,
        _source,
        _schedule_arguments(2),
        _add_windows_argument,
        _folder,
    )
    parser.add_argument("--group", required=True)
    parser.add_argument(
        "--totals",
        metavar="PATH",
        help="sum the full counts here, not in the group's own folder",
    )

    add_command(
        "word-totals",
        commands.word_totals,
        _source,
        _schedule_arguments(5),
        _add_windows_argument,
        _folder,
    )
    parser = add_command(
        "error-totals",
        commands.error_totals,
        _source,
        _schedule_arguments(5),
        _add_windows_argument,
        _add_store_arguments,
    )
    parser.add_argument(
        "--self-seeding",
        action="store_true",
        help="also read partitions without a position",
    )
    parser.add_argument(
        "--no-holes",
        action="store_true",
        help="fail if offsets are missing before a batch",
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="fail if the broker doesn't hold a saved position",
    )
    add_command(
        "read-tallies",
        commands.read_tallies,
        _source,
        _schedule_arguments(5),
        _add_windows_argument,
        _add_store_arguments,
    )
    add_command(
        "log-archive",
        commands.log_archive,
        _source,
        _schedule_arguments(5),
        _add_windows_argument,
        _folder,
    )
    add_command(
        "mirror",
        commands.mirror_topics,
        _source,
        _schedule_arguments(5),
        _add_windows_argument,
        _folder,
    )
    parser = add_command(
        "translate-positions",
        commands.translate_positions,
        _folder,
        _add_output_arguments,
    )
    parser.add_argument("--commits", metavar="PATH", required=True)

    parser = add_command(
        "view", commands.view, _source, _schedule_arguments(5), _folder
    )
    parser.add_argument("name", choices=VIEWS, metavar="VIEW")
    parser.add_argument(
        "--start",
        choices=START_MODES,
        default="earliest",
        help="where a first run starts",
    )
    add_command("report", commands.report, _folder, _add_output_arguments).add_argument(
        "name", choices=VIEWS, metavar="VIEW"
    )
    add_command(
        "table", commands.table, _add_store_arguments, _add_output_arguments
    ).add_argument("name", choices=TABLES)

    add_command("unused-folders", commands.unused_folders, _folder)
    parser = add_command(
        "create-tables", commands.create_tables, _add_jdbc_settings_argument
    )
    parser.add_argument("--jdbc", metavar="URL", required=True)
    parser.add_argument(
        "names", choices=["offsets", "error_totals", "read_tallies"], nargs="+"
    )
    add_command(
        "start-offsets",
        commands.start_offsets,
        _source,
        _add_store_arguments,
        _add_output_arguments,
    )
    parser = add_command("advance", commands.advance, _add_store_arguments)
    parser.add_argument("topic")
    for arg_name in ("partition", "from_offset", "until_offset"):
        parser.add_argument(arg_name, type=int)
    parser = add_command("backfill", commands.backfill, _folder)
    parser.add_argument("day", type=datetime.date.fromisoformat)
    parser.add_argument("--records", metavar="PATH", required=True)
    parser = add_command(
        "migrate-group", commands.migrate_group, _folder, _add_output_arguments
    )
    parser.add_argument("group")
    parser.add_argument("--commits", metavar="PATH", required=True)
    return root_parser
