"""Tests that streaming views match their reference SQL regardless of record delivery or job restarts."""

import pytest

from tallyweir.jobs import topics
from tallyweir.sources import FileSource
from tallyweir.stores import FolderStore
from tallyweir.streaming import views
from tests.support import (
    NOON,
    append_stream_file,
    in_order,
    listing,
    record,
    collect_sorted_rows,
)

LOGS, TEXTS = ["log_records"], ["text_records"]


class FaultInjectingStore(FolderStore):
    """A store that fails the second batch, either just before the store commit or between it and Spark's commit."""

    def __init__(self, spark, path, commits: bool):
        super().__init__(spark, path)
        self._commits = commits
        self._batches = 0

    def update(self, update_fn):
        self._batches += 1
        if self._batches == 1:
            return super().update(update_fn)
        if self._commits:
            super().update(update_fn)
        else:
            update_fn(self.snapshot())
        raise OSError("made-up crash")


def test_clean_copy_deduplicates_records_without_modifying_them(
    spark, awkward_dir, awkward_tables, tmp_path
):
    source = FileSource(spark, f"{awkward_dir}/log_records.parquet", batch_bytes=1)
    store = FolderStore(spark, str(tmp_path))
    topics.CleanCopy().start(source, None, store, drain=True).result()
    assert collect_sorted_rows(store.read(topics.CLEAN_RECORDS)) == in_order(
        set(awkward_tables["log_records"])
    )


def test_records_are_counted_exactly_once_after_checkpoint_loss(
    spark, tmp_path, monkeypatch
):
    source = FileSource(spark, str(tmp_path / "inbox"))
    store = FolderStore(spark, str(tmp_path / "store"))
    append_stream_file(tmp_path / "inbox", [record(5, "")])
    topics.BatchRanges().start(source, None, store, drain=True).result()
    append_stream_file(tmp_path / "inbox", [record(3, "")])
    monkeypatch.setattr(
        views,
        "checkpoint_folder",
        lambda _store, _job: str(tmp_path / "new-checkpoint"),
    )
    result_df = topics.BatchRanges().start(source, None, store, drain=True).result()
    assert collect_sorted_rows(result_df) == [(NOON, "logs", 0, 3, 6, 2)]


def test_start_from_latest_skips_existing_offsets_and_reads_new_partitions_in_full(
    spark, tmp_path
):
    append_stream_file(
        tmp_path, [record(4, "old"), record(5, "new"), record(0, "added", partition=1)]
    )
    source = FileSource(spark, str(tmp_path), listing(spark, {0: (0, 5)}))
    decoded_df = topics.DecodedRecords().run(source, ["logs"], start="latest")
    assert collect_sorted_rows(decoded_df.select("payload_text")) == [
        ("added",),
        ("new",),
    ]
    with pytest.raises(ValueError, match="start must be"):
        topics.DecodedRecords().run(source, start="newest")


def test_restart_resumes_from_checkpoint_regardless_of_start_option(spark, tmp_path):
    source = FileSource(spark, str(tmp_path / "inbox"))
    store = FolderStore(spark, str(tmp_path / "store"))
    for offset, start in enumerate(["earliest", "latest"]):
        append_stream_file(tmp_path / "inbox", [record(offset, "")])
        result_df = (
            topics.BatchRanges()
            .start(source, None, store, start=start, drain=True)
            .result()
        )
    assert collect_sorted_rows(result_df) == [(NOON, "logs", 0, 0, 2, 2)]
