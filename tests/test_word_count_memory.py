"""Tests that per-task memory in word count jobs stays bounded as the input grows."""

import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyweir.jobs import words
from tallyweir.operators import sizing
from tallyweir.sources import FileSource
from tallyweir.stores import FolderStore
from tallyweir.stores.folder import FAN_IN
from tests.support import (
    NOON,
    capture_physical_plans,
    append_stream_file,
    make_df,
    record,
    collect_sorted_rows,
)

VIEWS = {
    "export": (words.WordExport(), words.EXPORTED_WORDS),
    "batches": (words.BatchWordCounts(2), words.BATCH_WORDS),
    "summed": (words.SummedWordCounts(), words.GROUP_WORDS),
    "hourly": (words.TopWords(), words.HOURLY_WORDS),
}
LONG_WORD_COUNT = 4000


@pytest.fixture(scope="module")
def long_text(tmp_path_factory) -> str:
    """Write 64 MB of synthetic text with no repeated words and return its directory."""
    input_dir = tmp_path_factory.mktemp("inbox")
    append_stream_file(
        input_dir,
        [record(offset, f"{offset:04}" * 4000) for offset in range(LONG_WORD_COUNT)],
    )
    return str(input_dir)


@pytest.mark.parametrize("name", VIEWS)
def test_views_increase_shuffle_partitions_for_large_input(
    plain_session, long_text, tmp_path, name
):
    plain_session.conf.set("spark.sql.shuffle.partitions", "1")
    (view, table), store = VIEWS[name], FolderStore(plain_session, str(tmp_path))
    view.start(FileSource(plain_session, long_text), None, store, drain=True).result()
    rows_per_file = [
        pq.read_metadata(path).num_rows
        for path in (tmp_path / table.name).rglob("*.parquet")
    ]
    assert max(rows_per_file) < LONG_WORD_COUNT / 3
    assert (
        sum(rows_per_file)
        == store.read(table).agg(F.sum("word_count")).first()[0]
        == LONG_WORD_COUNT
    )
    assert plain_session.conf.get("spark.sql.shuffle.partitions") == "1"


def test_word_totals_increase_shuffle_partitions_for_large_input(
    plain_session, long_text, tmp_path
):
    plain_session.conf.set("spark.sql.shuffle.partitions", "1")
    source = FileSource(plain_session, long_text, ordered=True)
    store = FolderStore(plain_session, str(tmp_path))
    words.start_word_totals(source, None, store, drain=True).awaitTermination()
    rows_per_file = [
        pq.read_metadata(path).num_rows
        for path in (tmp_path / words.WORD_TOTALS.name).rglob("*.parquet")
    ]
    assert max(rows_per_file) < LONG_WORD_COUNT / 3
    assert (
        sum(rows_per_file)
        == store.read(words.WORD_TOTALS).agg(F.sum("word_count")).first()[0]
        == LONG_WORD_COUNT
    )


def test_export_distributes_many_empty_records_across_tasks(
    plain_session, tmp_path, monkeypatch
):
    monkeypatch.setattr(words, "TEXT_BYTES_PER_TASK", 4096)
    plain_session.conf.set("spark.sql.shuffle.partitions", "1")
    times = [NOON + timedelta(seconds=2 * i) for i in range(1000)]
    append_stream_file(
        tmp_path / "inbox",
        [record(offset, "", at=time) for offset, time in enumerate(times)],
    )
    source = FileSource(plain_session, str(tmp_path / "inbox"))
    summary_df = words.start_word_export(
        source, None, str(tmp_path), drain=True
    ).result()
    rows_per_file = [
        pq.read_metadata(path).num_rows
        for path in (tmp_path / words.EXPORTED_WORDS.name).rglob("*.parquet")
    ]
    assert max(rows_per_file) < len(times) / 3
    assert set(collect_sorted_rows(summary_df)) == {(time, 1, 1, 1) for time in times}


@pytest.mark.parametrize("name", VIEWS)
def test_words_are_aggregated_once_before_and_once_after_shuffle(spark, tmp_path, name):
    append_stream_file(tmp_path, [record(0, "a b a")])
    plans = capture_physical_plans(
        lambda: VIEWS[name][0].run(FileSource(spark, str(tmp_path)))
    )
    plan_nodes = re.findall(
        r"(HashAggregate|Exchange)(?:\(keys=\[| hashpartitioning\()[^])]*\bword#", plans
    )
    assert plan_nodes == ["HashAggregate", "Exchange", "HashAggregate"]


def test_premerged_counts_are_summed_during_segment_compaction(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path))
    counts_df = make_df(spark, [("a", 2), ("", 1)], words.WORD_COUNT_SCHEMA)
    for _ in range(FAN_IN):
        store.update(
            lambda transaction: transaction.add(
                words.GROUP_WORDS, counts_df, merged=True
            )
        )
    assert len(store.snapshot().folders()) == 1
    assert collect_sorted_rows(store.read(words.GROUP_WORDS)) == [
        ("", FAN_IN),
        ("a", 2 * FAN_IN),
    ]


@pytest.mark.parametrize(
    "outside, inside", [(["2", "64m"], ["5", "2048"]), (["9", "1k"], ["9", "1024"])]
)
def test_sized_shuffles_never_reduces_parallelism_and_restores_config(
    plain_session, outside, inside
):
    conf_keys = [sizing.SHUFFLE_PARTITIONS_CONF, sizing.ADVISORY_PARTITION_SIZE_CONF]
    for key, value in zip(conf_keys, outside, strict=True):
        plain_session.conf.set(key, value)
    with pytest.raises(OSError, match="made-up crash"), sizing.sized_shuffles(
        plain_session, 8193, 2048
    ):
        assert list(map(plain_session.conf.get, conf_keys)) == inside
        raise OSError("made-up crash")
    assert list(map(plain_session.conf.get, conf_keys)) == outside
