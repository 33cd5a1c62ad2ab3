"""Tests for mirroring and offset translation: scan counts and edge-case rows."""

import re

from tallyweir import schemas
from tallyweir.jobs.mirror import MIRROR_END_OFFSETS, start_mirror, translate_positions
from tallyweir.plans.groups.queries import mirror_and_translate_offsets
from tallyweir.sources import FileSource
from tallyweir.stores import FolderStore
from tests.support import (
    NOON,
    capture_physical_plans,
    append_stream_file,
    make_df,
    in_order,
    record,
    collect_sorted_rows,
    write_tables,
)

# A redelivery within a batch, one across batches, and a partition that is idle in the second batch.
BATCHES = [
    [
        record(0, ""),
        record(70, ""),
        record(5, "", partition=1),
        record(5, "", partition=1),
    ],
    [record(70, ""), record(9000, "")],
]


def copy(spark, base_dir):
    """Mirror ``BATCHES`` and return the mirror store and the terminated streaming query."""
    for batch in BATCHES:
        append_stream_file(base_dir / "inbox", batch)
    source = FileSource(spark, str(base_dir / "inbox"), ordered=True, batch_bytes=1)
    mirror = FolderStore(spark, str(base_dir / "mirror"))
    query = start_mirror(source, None, mirror, drain=True)
    query.awaitTermination()
    return mirror, query


def test_batch_count_and_offset_ranges_are_computed_in_one_pass(spark, tmp_path):
    mirror, query = copy(spark, tmp_path)
    assert collect_sorted_rows(mirror.read(MIRROR_END_OFFSETS)) == [
        ("logs", 0, 3),
        ("logs", 1, 1),
    ]
    # Spark adds a batch's rows to numInputRows every time the batch is scanned.
    assert query.recentProgress[0].numInputRows == 2 * len(BATCHES[0])


def test_offset_translation_scans_mirror_once_without_joins(plain_session, tmp_path):
    mirror, _query = copy(plain_session, tmp_path)
    commits_df = make_df(
        plain_session, [("group", "logs", 0, 7, NOON)], schemas.COMMITS_SCHEMA
    )
    plans = capture_physical_plans(lambda: translate_positions(mirror, commits_df))
    assert len(re.findall(r"FileScan parquet \[[^]]*record_offset", plans)) == 1
    assert "Join" not in plans
    assert "SortAggregate" not in plans


def test_offset_translation_handles_nulls_duplicates_and_gaps(spark, tmp_path):
    large_offset = 10**12
    log_rows = [
        record(offset, None, key=None) for offset in (3, 3, 63, 64, large_offset, None)
    ] + [record(1, "", partition=None)]
    expected = [
        ("group", "logs", 0, -1, 0, 3),
        ("group", "logs", 0, 4, 1, 63),
        ("group", "logs", 0, 65, 3, large_offset),
        ("group", "logs", 0, large_offset + 1, 4, None),
        ("group", "logs", 7, 5, 0, None),
        ("group", "logs", None, 0, 0, None),
        (None, "logs", 0, 64, 2, 64),
    ]
    ignored = [
        ("group", "logs", 0, None),
        ("group", "other", 0, 1),
        ("group", None, 0, 1),
    ]
    commits = [(*row[:4], NOON) for row in expected * 2 + ignored]
    data_dir = write_tables(
        tmp_path, {"log_records": log_rows, "group_commits": commits}
    )
    assert collect_sorted_rows(
        mirror_and_translate_offsets(spark, data_dir)
    ) == in_order(expected)
