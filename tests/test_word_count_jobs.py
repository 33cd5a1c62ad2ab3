"""Tests for the stateless, checkpointed and consumer group word count jobs."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tallyweir import schemas
from tallyweir.jobs import words
from tallyweir.sources import FileSource
from tallyweir.sources.files import stream_files
from tallyweir.stores import FolderStore
from tallyweir.streaming.at_least_once import (
    GROUP_POSITIONS,
    follow_commits,
    record_commits,
)
from tallyweir.streaming.drills import run_with_injected_failures
from tests.support import (
    NOON,
    as_dict,
    append_stream_file,
    make_df,
    listing,
    record,
    collect_sorted_rows,
)

LATER = NOON + timedelta(seconds=10)
BATCHES = [[record(0, "a b a")], [record(1, "a", at=LATER)], [record(2, "c", at=LATER)]]
FIRST = {"a": 2, "b": 1}
SECOND = {"a": 1}
THIRD = {"c": 1}


class RecordingSink:
    """A sink that records each batch's counts and fails the job once, after ``stop_after`` outputs."""

    def __init__(self, stop_after: int | None = None):
        self.outputs = []
        self._stop_after = stop_after

    def __call__(self, counts):
        self.outputs.append(as_dict(counts, "word", "word_count"))
        if len(self.outputs) == self._stop_after:
            raise OSError("made-up crash")


@pytest.fixture
def source(spark, tmp_path):
    for batch in BATCHES:
        append_stream_file(
            tmp_path / "inbox", [*batch, record(0, "unsubscribed", topic="other")]
        )
    return FileSource(spark, str(tmp_path / "inbox"), ordered=True, batch_bytes=1)


def test_stateless_job_prints_per_batch_counts_and_restarts_from_scratch(
    source, capsys
):
    words.start_word_count(source, ["logs"], drain=True).result()
    assert f"|{NOON}|   a|         2|" in capsys.readouterr().out
    sink = RecordingSink()
    words.start_word_count(source, ["logs"], sink=sink, drain=True).result()
    assert sink.outputs == [FIRST, SECOND, THIRD]


def test_checkpointed_job_starts_at_latest_on_first_run_and_replays_failed_batch(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    sink = RecordingSink(stop_after=2)
    source = FileSource(spark, str(input_dir), batch_bytes=1)

    def run_job():
        checkpoint_dir = str(tmp_path / "checkpoint")
        return words.start_checkpointed_word_count(
            source, None, checkpoint_dir, sink=sink, drain=True
        ).result()

    append_stream_file(input_dir, BATCHES[0])
    assert collect_sorted_rows(run_job()) == []
    append_stream_file(input_dir, BATCHES[1])
    append_stream_file(input_dir, BATCHES[1] + BATCHES[2])
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_job()
    assert collect_sorted_rows(run_job()) == [(LATER, "a", 1), (LATER, "c", 1)]
    assert sink.outputs == [{}, SECOND, SECOND, THIRD]


def test_group_job_commits_offsets_after_output_without_affecting_other_groups(
    spark, source, tmp_path
):
    store = FolderStore(spark, str(tmp_path / "store"))
    sink = RecordingSink(stop_after=2)
    record_commits(
        store, make_df(spark, [("others", "logs", 0, 2, NOON)], schemas.COMMITS_SCHEMA)
    )

    def run_job():
        words.start_group_word_count(
            source, ["logs"], store, "ours", sink=sink, drain=True
        ).awaitTermination()

    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_job()
    assert as_dict(store.read(GROUP_POSITIONS), "group_id", "next_offset") == {
        "ours": 1,
        "others": 2,
    }
    run_job()
    assert sink.outputs == [FIRST, SECOND, {}, SECOND, THIRD]
    assert as_dict(store.read(GROUP_POSITIONS), "group_id", "next_offset") == {
        "ours": 3,
        "others": 2,
    }


def test_totals_deduplicate_records_redelivered_in_different_batches(
    spark, source, tmp_path, monkeypatch
):
    offset_store = FolderStore(spark, str(tmp_path / "store"))
    totals_store = FolderStore(spark, str(tmp_path / "totals"))

    def run_job(job_source):
        words.start_group_word_count(
            job_source, ["logs"], offset_store, "g", totals=totals_store, drain=True
        ).awaitTermination()

    def fail_commit(*_args):
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(offset_store, "add", fail_commit)
        run_job(source)
    assert as_dict(totals_store.read(words.GROUP_WORDS), "word", "word_count") == FIRST
    run_job(*replace(source, batch_bytes=None).offset_windows(1))
    assert as_dict(totals_store.read(words.GROUP_WORDS), "word", "word_count") == {
        "a": 3,
        "b": 1,
        "c": 1,
    }


def test_follow_commits_never_rewinds_offsets_across_restarts(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path / "store"))
    input_dir = tmp_path / "commits"
    last_commit_time = LATER + timedelta(hours=1)
    for offset, commit_time in ((9, LATER), (4, last_commit_time), (9, NOON)):
        append_stream_file(
            input_dir, [("g", "logs", 0, offset, commit_time)], schemas.COMMITS_SCHEMA
        )
        follow_commits(
            stream_files(spark, str(input_dir), schemas.COMMITS_SCHEMA),
            store,
            drain=True,
        ).awaitTermination()
    assert collect_sorted_rows(store.read(GROUP_POSITIONS)) == [
        ("g", "logs", 0, 9, NOON, last_commit_time)
    ]


def test_fault_injection_restarts_job_before_and_after_first_commit(
    spark, source, tmp_path
):
    full_source = FileSource(spark, source.path, listing(spark, {}), batch_bytes=1)
    sink = RecordingSink()

    def run_job(job_sink):
        checkpoint_dir = str(tmp_path / "checkpoint")
        return words.start_checkpointed_word_count(
            full_source, ["logs"], checkpoint_dir, sink=job_sink, drain=True
        ).result()

    result_df = run_with_injected_failures(run_job, sink)
    assert sink.outputs == [FIRST, FIRST, SECOND, SECOND, THIRD]
    assert collect_sorted_rows(result_df.drop("batch_time")) == [
        ("a", 1),
        ("a", 2),
        ("b", 1),
        ("c", 1),
    ]


def test_fault_injection_propagates_unrelated_failures():
    failures = [StreamingQueryException("made-up failure")]

    def run_job(_sink):
        if failures:
            raise failures.pop()

    with pytest.raises(StreamingQueryException, match="made-up failure"):
        run_with_injected_failures(run_job, RecordingSink())
