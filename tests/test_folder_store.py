"""Tests for FolderStore transactions over Parquet tables."""

import pytest
from tallyweir.stores import (
    OFFSETS,
    Combine,
    FolderStore,
    PositionConflict,
    Table,
    folder,
)
from tests.support import (
    make_df,
    make_positions_df,
    make_ranges_df,
    collect_sorted_rows,
    watching_writes,
)

COUNTS = Table("counts", "word string, n bigint", Combine(n="sum"))
JOURNAL = Table("journal", "word string, n bigint", partition_by=["word"])


@pytest.fixture
def counts(spark):
    return lambda **word_counts: make_df(spark, word_counts.items(), COUNTS.schema)


def test_upserts_and_appends_persist_after_reopening_store(spark, tmp_path, counts):
    store = FolderStore(spark, str(tmp_path))
    assert collect_sorted_rows(store.read(COUNTS)) == []
    for table in (COUNTS, JOURNAL):
        store.add(table, counts(a=1, b=2))
        store.add(table, counts(a=4))
    reopened = FolderStore(spark, str(tmp_path))
    assert collect_sorted_rows(reopened.read(COUNTS)) == [("a", 5), ("b", 2)]
    assert collect_sorted_rows(reopened.read(JOURNAL)) == [("a", 1), ("a", 4), ("b", 2)]


def test_reads_use_snapshot_isolation(spark, tmp_path, counts):
    store = FolderStore(spark, str(tmp_path))
    store.add(COUNTS, counts(a=1))
    snapshot_df = store.read(COUNTS)

    def replace_counts(transaction):
        transaction.replace(COUNTS, counts(b=2))
        assert collect_sorted_rows(store.read(COUNTS)) == [("a", 1)]

    store.update(replace_counts)
    assert collect_sorted_rows(snapshot_df) == [("a", 1)]
    assert collect_sorted_rows(store.read(COUNTS)) == [("b", 2)]


def test_failed_transaction_rolls_back_and_deletes_its_files(spark, tmp_path, counts):
    store = FolderStore(spark, str(tmp_path))

    def add_then_fail(transaction):
        transaction.add(COUNTS, counts(a=1))
        raise OSError("made-up failure")

    with pytest.raises(OSError, match="made-up"):
        store.update(add_then_fail)
    assert collect_sorted_rows(store.read(COUNTS)) == []
    assert not list(tmp_path.rglob("*.parquet"))


def test_commit_validates_and_advances_offsets_in_one_spark_job(
    plain_session, tmp_path
):
    store = FolderStore(plain_session, str(tmp_path))
    sc = plain_session.sparkContext
    store.replace(OFFSETS, make_positions_df(plain_session, {0: 2, 1: 7}))
    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        store.commit_batch(make_ranges_df(plain_session, {0: (2, 5)}), {})
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert collect_sorted_rows(store.read(OFFSETS)) == [("logs", 0, 5), ("logs", 1, 7)]
    assert len(sc.statusTracker().getJobIdsForGroup(tmp_path.name)) == 1


@pytest.mark.parametrize("partition, saved", [(1, 7), (2, None), (None, None)])
def test_offset_conflict_reports_partition_and_commits_nothing(
    spark, tmp_path, counts, partition, saved
):
    store = FolderStore(spark, str(tmp_path))
    store.replace(OFFSETS, make_positions_df(spark, {0: 2, 1: 7}))
    with pytest.raises(
        PositionConflict, match=f"position of logs/{partition}, which is {saved}"
    ):
        store.commit_batch(
            make_ranges_df(spark, {0: (2, 5), partition: (4, 7)}), {COUNTS: counts(a=1)}
        )
    assert collect_sorted_rows(store.read(OFFSETS)) == [("logs", 0, 2), ("logs", 1, 7)]
    assert collect_sorted_rows(store.read(COUNTS)) == store.unused_folders() == []


def test_offset_write_failure_is_not_reported_as_conflict(spark, tmp_path):
    def fail_write(_df):
        raise OSError("made-up failure")

    with watching_writes(fail_write), pytest.raises(OSError, match="made-up"):
        FolderStore(spark, str(tmp_path)).commit_batch(
            make_ranges_df(spark, {0: (2, 5)}), {}, seed=True
        )


def test_transaction_retries_from_latest_snapshot_after_concurrent_commit(
    spark, tmp_path, counts
):
    store = FolderStore(spark, str(tmp_path))
    concurrent_store = FolderStore(spark, str(tmp_path))
    rows_per_attempt = []

    def add_with_concurrent_commit(transaction):
        rows_per_attempt.append(collect_sorted_rows(transaction.read(COUNTS)))
        transaction.add(COUNTS, counts(a=1))
        if len(rows_per_attempt) == 1:
            concurrent_store.add(COUNTS, counts(a=10))

    store.update(add_with_concurrent_commit)
    assert rows_per_attempt == [[], [("a", 10)]]
    assert collect_sorted_rows(concurrent_store.read(COUNTS)) == [("a", 11)]


def test_compaction_deletes_only_segments_from_current_run(
    spark, tmp_path, counts, monkeypatch
):
    monkeypatch.setattr(folder, "FAN_IN", 2)
    FolderStore(spark, str(tmp_path)).add(COUNTS, counts(a=1))
    (previous_run_segment,) = tmp_path.glob("counts/*")
    store = FolderStore(spark, str(tmp_path), retention=-1)
    for _ in range(3):
        store.add(COUNTS, counts(a=1))
    assert collect_sorted_rows(store.read(COUNTS)) == [("a", 4)]
    (active_segment,) = store.snapshot().folders()
    assert {str(path) for path in tmp_path.glob("counts/*")} == {
        str(previous_run_segment),
        active_segment,
    }
    assert store.unused_folders() == [f"file:{previous_run_segment}"]


def test_appends_never_rewrite_committed_rows(spark, tmp_path, counts):
    store = FolderStore(spark, str(tmp_path))
    single_row_df = counts(a=1)
    for _ in range(40):
        store.add(JOURNAL, single_row_df)
    assert (
        len(list(tmp_path.rglob("*.parquet"))) == len(store.snapshot().folders()) == 40
    )
    assert collect_sorted_rows(store.read(JOURNAL)) == [("a", 1)] * 40


def test_partitioned_write_creates_one_file_per_table_partition(spark, tmp_path):
    df = spark.range(100, numPartitions=8).selectExpr(
        "string(id % 2) AS word", "id AS n"
    )
    FolderStore(spark, str(tmp_path)).add(JOURNAL, df)
    assert len(list(tmp_path.rglob("*.parquet"))) == 2
