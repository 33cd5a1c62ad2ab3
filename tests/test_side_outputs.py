"""Tests for side outputs: tables that jobs write in addition to their returned result."""

from collections import Counter

import pytest
from tallyweir.jobs.mirror import MIRRORED_RECORDS
from tallyweir.plans.groups.queries import (
    mirror_and_translate_offsets,
    purge_consumed_records,
)
from tallyweir.sources.tables import read_table
from tallyweir.stores import FolderStore
from tests.support import in_order, collect_sorted_rows


@pytest.fixture
def by_identity(awkward_tables):
    return {row[:3]: row for row in awkward_tables["log_records"]}


def test_purge_writes_retained_records_unchanged_without_duplicates(
    spark, awkward_dir, by_identity, tmp_path
):
    summary_df = purge_consumed_records(spark, awkward_dir, str(tmp_path / "new"))
    retained_rows = collect_sorted_rows(spark.read.parquet(str(tmp_path / "new")))
    assert (
        0
        < len(retained_rows)
        == sum(row.kept_records for row in summary_df.collect())
        < len(by_identity)
    )
    assert retained_rows == in_order({by_identity[row[:3]] for row in retained_rows})


def test_mirror_preserves_all_records_and_assigns_sequential_offsets(
    spark, awkward_dir, by_identity, tmp_path
):
    mirror_and_translate_offsets(spark, awkward_dir, str(tmp_path))
    expected, partition_counts = [], Counter()
    for record_id in sorted(by_identity):
        expected.append((*by_identity[record_id], partition_counts[record_id[:2]]))
        partition_counts[record_id[:2]] += 1
    assert collect_sorted_rows(
        FolderStore(spark, str(tmp_path)).read(MIRRORED_RECORDS)
    ) == in_order(expected)
