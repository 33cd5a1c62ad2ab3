"""Tests for offset table semantics and the one-off maintenance operations built on them."""

from datetime import date, datetime

import pytest

from tallyweir import schemas
from tallyweir.operators import offsets
from tallyweir.stores import ERROR_TOTALS, OFFSETS, maintenance, scratch_store
from tests.support import (
    NOON,
    as_dict,
    make_df,
    listing,
    make_positions_df,
    make_ranges_df,
    record,
    records,
    collect_sorted_rows,
)


@pytest.mark.parametrize(
    "saved, expected",
    [
        ({}, {0: 0, 1: 0, 2: 0, 3: 0}),
        ({0: 10, 1: 20}, {0: 10, 1: 20, 2: 0, 3: 0}),
        ({0: 10, 2: 30}, {0: 10, 1: 0, 2: 30, 3: 0}),
        ({0: 1, 1: 2, 2: 3, 3: 4, 4: 5}, {0: 1, 1: 2, 2: 3, 3: 4, 4: 5}),
    ],
)
def test_partitions_start_at_saved_offset_or_zero(spark, saved, expected):
    start_offsets_df = offsets.reconcile_offsets(
        listing(spark, dict.fromkeys(range(4), (3, 99))),
        make_positions_df(spark, saved),
    )
    assert as_dict(start_offsets_df, "partition_id", "start_offset") == expected


def test_offset_advances_only_when_it_matches_range_start(spark):
    result_df = offsets.advance_offsets(
        make_positions_df(spark, {0: 1, 1: 41, 3: 9}),
        make_ranges_df(spark, {0: (1, 41), 1: (1, 41), 2: (0, 5)}),
    )
    assert collect_sorted_rows(result_df.drop("topic")) == [
        (0, 41, "advanced", True),
        (1, 41, "conflict", True),
        (2, None, "missing", True),
        (3, 9, "untouched", True),
    ]


def test_seeding_preserves_existing_rows_and_is_idempotent(spark):
    store = scratch_store(spark, "test", {OFFSETS: make_positions_df(spark, {0: 7})})
    for expected_seeded in (True, False):
        result_df = maintenance.seed_positions(
            store, make_ranges_df(spark, {0: (1, 41), 1: (3, 5)})
        )
        assert as_dict(result_df, "partition_id", "seeded") == {
            0: False,
            1: expected_seeded,
        }
        assert as_dict(store.read(OFFSETS), "partition_id", "next_offset") == {
            0: 7,
            1: 3,
        }


def test_failed_topic_is_rolled_back_and_logged_while_others_commit(spark, caplog):
    store = scratch_store(
        spark, "test", {OFFSETS: make_positions_df(spark, {0: 1, 1: 5}, "bad")}
    )
    pending_df = make_ranges_df(spark, {0: (1, 2), 1: (4, 6), 2: (0, 3)}, "bad").union(
        make_ranges_df(spark, {0: (1, 41)}, "good")
    )
    maintenance.commit_pending_batches(store, pending_df)
    assert collect_sorted_rows(store.read(OFFSETS)) == [
        ("bad", 0, 1),
        ("bad", 1, 5),
        ("good", 0, 41),
    ]
    assert [
        (entry.levelname, "batch of bad " in entry.message) for entry in caplog.records
    ] == [("ERROR", True)]


def test_migration_never_rewinds_offsets_and_is_idempotent(spark):
    store = scratch_store(
        spark, "test", {OFFSETS: make_positions_df(spark, {0: 10, 1: 10})}
    )
    commit_rows = [
        ("g", 0, 4),
        ("g", 1, 12),
        ("g", 1, 11),
        ("g", 2, 3),
        ("g", 3, None),
        ("other", 0, 99),
    ]
    commits_df = make_df(
        spark,
        [
            (group, "logs", *partition_offset, NOON)
            for group, *partition_offset in commit_rows
        ],
        schemas.COMMITS_SCHEMA,
    )
    for expected_actions in (["kept", "raised", "inserted"], ["kept"] * 3):
        result_df = maintenance.migrate_group(store, commits_df, "g")
        assert as_dict(result_df, "partition_id", "merge_action") == dict(
            enumerate(expected_actions)
        )
        assert as_dict(store.read(OFFSETS), "partition_id", "next_offset") == {
            0: 10,
            1: 12,
            2: 3,
        }


def test_backfill_overwrites_one_day_from_consumed_records_and_is_idempotent(spark):
    other_day = datetime(2024, 1, 2)
    totals_df = make_df(
        spark,
        [(NOON, 9), (datetime(2024, 1, 1), 3), (other_day, 4)],
        schemas.MINUTE_TOTALS_SCHEMA,
    )
    store = scratch_store(
        spark,
        "test",
        {OFFSETS: make_positions_df(spark, {0: 2}), ERROR_TOTALS: totals_df},
    )
    lines = [
        f"{NOON} ERROR",
        f"{other_day} ERROR",
        f"{NOON} ERROR but not consumed yet",
    ]
    for _ in range(2):
        maintenance.backfill_day(
            store, records(spark, map(record, range(3), lines)), date(2024, 1, 1)
        )
        assert as_dict(store.read(ERROR_TOTALS), "log_time", "log_count") == {
            NOON: 1,
            other_day: 4,
        }
    assert collect_sorted_rows(store.read(OFFSETS)) == [("logs", 0, 2)]
