"""Tests for rebuilding offsets from a journal, using sequential batch replay as the reference."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tallyweir import schemas
from tallyweir.operators import journal_replay
from tallyweir.operators.journal_replay import rebuild_offsets
from tallyweir.plans.journal.queries import rebuild_offsets_from_journal
from tests.support import NOON, make_df, in_order, collect_sorted_rows, sql_rows


def replay_sequentially(journal: list[tuple]) -> list[tuple]:
    batches = defaultdict(dict)
    for job, batch_time, topic, partition, start, end in journal:
        batches[batch_time, job, topic][job, topic, partition] = (start, end)
    offsets = {}
    last_commit_times = {}
    accepted = Counter()
    rejected = Counter()
    for (batch_time, _, _), entries in sorted(batches.items()):
        if all(offsets.get(key, start) == start for key, (start, _) in entries.items()):
            offsets.update({key: end for key, (_, end) in entries.items()})
            last_commit_times.update(dict.fromkeys(entries, batch_time))
            accepted.update(entries.keys())
        else:
            rejected.update(entries.keys())
    return in_order(
        (
            *key,
            offsets.get(key),
            last_commit_times.get(key),
            accepted[key],
            rejected[key],
        )
        for key in accepted | rejected
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_matches_sequential_replay_on_stored_journals(request, spark, data):
    data_dir = request.getfixturevalue(data)
    expected = replay_sequentially(sql_rows(data_dir, "SELECT * FROM batch_ranges"))
    assert (
        collect_sorted_rows(rebuild_offsets_from_journal(spark, data_dir)) == expected
    )


def test_matches_sequential_replay_with_interleaved_rejections_and_recoveries(spark):
    rng = random.Random(11)
    journal = [
        (
            f"job{job_id}",
            NOON + timedelta(hours=batch_id),
            "logs",
            partition,
            rng.randrange(2),
            rng.randrange(2),
        )
        for job_id in range(30)
        for batch_id in range(12)
        for partition in rng.sample(range(4), rng.randint(1, 3))
    ]
    assert collect_sorted_rows(
        rebuild_offsets(make_df(spark, journal, schemas.JOURNAL_SCHEMA))
    ) == replay_sequentially(journal)


@pytest.fixture
def walked(monkeypatch):
    """Record the number of batches in each ``_walk`` call. Only these batches are processed in Python."""
    batch_counts = []
    original_walk = journal_replay._walk

    def spy_walk(starts_df):
        batch_counts.append(
            starts_df.select(*journal_replay.BATCH_KEYS).distinct().count()
        )
        return original_walk(starts_df)

    monkeypatch.setattr(journal_replay, "_walk", spy_walk)
    return batch_counts


def make_journal_entry(batch_id: int, partition: int, start: int, end: int) -> tuple:
    return "job", NOON + timedelta(minutes=batch_id), "logs", partition, start, end


def test_rejection_cascading_through_200_batches_needs_few_replay_passes(spark, walked):
    chained_entries = [
        row
        for batch_id in range(1, 200)
        for row in (
            make_journal_entry(batch_id, batch_id, 1, 2),
            make_journal_entry(batch_id, batch_id + 1, 0, 1),
        )
    ]
    journal = [
        *(make_journal_entry(0, partition, 0, 0) for partition in range(201)),
        *chained_entries,
    ]
    assert collect_sorted_rows(
        rebuild_offsets(make_df(spark, journal, schemas.JOURNAL_SCHEMA))
    ) == replay_sequentially(journal)
    assert 1 < len(walked) <= 4


def test_contiguous_batches_skip_python_replay_even_when_rewind_catches_up_mid_run(
    spark, walked
):
    start_offsets = [*range(300), *range(200, 500)]
    journal = [
        make_journal_entry(batch_id, partition, start, start + 1)
        for batch_id, start in enumerate(start_offsets)
        for partition in range(3)
    ]
    assert collect_sorted_rows(
        rebuild_offsets(make_df(spark, journal, schemas.JOURNAL_SCHEMA))
    ) == replay_sequentially(journal)
    assert walked == [3]
