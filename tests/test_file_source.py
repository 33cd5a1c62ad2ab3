"""Tests for the file-based streaming source."""

import random
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tallyweir.sources import FileSource
from tallyweir.streaming.runner import run_per_batch
from tests.support import (
    append_stream_file,
    listing,
    make_positions_df,
    record,
    collect_sorted_rows,
    watching_writes,
)


@pytest.fixture
def source(spark, tmp_path):
    append_stream_file(
        tmp_path, [record(9, ""), record(1, ""), record(4, "", partition=1)]
    )
    append_stream_file(
        tmp_path,
        [record(2, ""), record(8, ""), record(9, ""), record(5, "", topic="other")],
    )
    return FileSource(spark, str(tmp_path), batch_bytes=1)


def collect_batch_offsets(stream_df, **options) -> list[list[int]]:
    """Drain the stream and return the offsets in each micro-batch."""
    batch_offsets = []

    def capture_offsets(batch_df, _batch_id):
        assert batch_df.is_cached == options.get("cache", False)
        batch_offsets.append(
            [
                offset
                for (offset,) in collect_sorted_rows(batch_df.select("record_offset"))
            ]
        )

    run_per_batch(
        stream_df, capture_offsets, interval=1, drain=True, **options
    ).awaitTermination()
    return batch_offsets


def test_subscribe_reads_selected_topics_one_file_per_batch(source):
    assert collect_batch_offsets(source.subscribe(["logs"]), cache=True) == [
        [1, 4, 9],
        [2, 8, 9],
    ]


def test_subscribe_from_latest_starts_at_broker_end_offsets(spark, source):
    source_with_listing = FileSource(spark, source.path, listing(spark, {0: (0, 9)}))
    assert collect_batch_offsets(source_with_listing.subscribe(["logs"], "latest")) == [
        [4, 9, 9]
    ]


def test_partitions_without_saved_offsets_are_skipped_by_assign_and_fully_read_by_resume(
    spark, source
):
    assert collect_batch_offsets(source.assign(make_positions_df(spark, {0: 8}))) == [
        [9],
        [8, 9],
    ]
    assert collect_batch_offsets(
        source.resume(["logs"], make_positions_df(spark, {0: 8}))
    ) == [[4, 9], [8, 9]]


def test_offset_windows_cover_all_rows_in_offset_order_with_one_batch_each(source):
    window_offsets = [
        collect_batch_offsets(window.subscribe(None))
        for window in replace(source, batch_bytes=None).offset_windows(3)
    ]
    assert window_offsets == [[[1, 2, 4, 5]], [[8, 9, 9]]]


@pytest.fixture
def shuffled_archive(spark, tmp_path):
    """A source of 4,000 randomly ordered 132-byte records in two partitions with widely separated offsets."""
    rng = random.Random(5)
    rows = [
        record(10**12 * partition + offset, rng.randbytes(96), partition)
        for partition in (0, 1)
        for offset in range(2000)
    ]
    append_stream_file(tmp_path, rng.sample(rows, len(rows)))
    return FileSource(spark, str(tmp_path))


def test_offset_windows_respect_byte_limit_and_contain_only_unread_records(
    spark, shuffled_archive
):
    limited_source = replace(shuffled_archive, batch_bytes=1000 * 132)
    windows = limited_source.offset_windows(
        1, positions=make_positions_df(spark, {0: 1000})
    )
    assert [
        spark.read.parquet(window.path).count() for window in windows
    ] == pytest.approx([1000] * 3, abs=2)


def test_bytes_read_do_not_grow_with_window_count(shuffled_archive):
    def measure_bytes_read(num_windows: int) -> int:
        input_files = []
        with watching_writes(lambda df: input_files.extend(df.inputFiles())):
            windows = shuffled_archive.offset_windows(num_windows)
        assert len(windows) == num_windows
        input_files += [
            uri
            for window in windows
            for uri in window.spark.read.parquet(window.path).inputFiles()
        ]
        return sum(Path(urlparse(uri).path).stat().st_size for uri in input_files)

    assert measure_bytes_read(16) < 1.1 * measure_bytes_read(1)


def test_listing_falls_back_to_files_without_broker_offsets(source):
    assert collect_sorted_rows(source.listing(["logs"])) == [
        ("logs", 0, 1, 10),
        ("logs", 1, 4, 5),
    ]
