"""Tests for deduplicating records across micro-batches."""

import random

import pytest

from tallyweir import schemas
from tallyweir.stores import FolderStore
from tallyweir.streaming.deliveries import process_new_records
from tests.support import make_df, in_order, collect_sorted_rows


def collect_new_rows(
    store: FolderStore, rows: list[tuple], ordered: bool
) -> list[tuple]:
    batch_df = make_df(store.spark, rows, schemas.RECORD_ID_SCHEMA)
    captured_dfs = []
    store.update(
        lambda transaction: process_new_records(
            batch_df, transaction, "job", captured_dfs.append, ordered=ordered
        )
    )
    return collect_sorted_rows(*captured_dfs)


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_bitmap_deduplication_keeps_only_unseen_records_with_or_without_broadcast(
    spark, tmp_path, threshold
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    store = FolderStore(session, str(tmp_path))
    rng = random.Random(1)
    seen = set()
    for centres in ([-64, 4096, 10**15], [4096], [-64, 0, 4096, 10**15]):
        rows = [
            ("logs", rng.randrange(2), rng.choice(centres) + rng.randint(-70, 70))
            for _ in range(300)
        ]
        assert collect_new_rows(store, rows, ordered=False) == in_order(
            row for row in rows if row not in seen
        )
        seen.update(rows)


def test_ordered_deduplication_keeps_only_higher_offsets_and_never_rewinds(
    spark, tmp_path
):
    store = FolderStore(spark, str(tmp_path))
    for offsets, expected in (([3, 5], [3, 5]), ([3], []), ([5, 6], [6])):
        new_rows = collect_new_rows(
            store, [("logs", 0, offset) for offset in offsets], ordered=True
        )
        assert [offset for _, _, offset in new_rows] == expected
