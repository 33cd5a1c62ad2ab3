"""Tests that intermediate tables are scoped to the ``with`` block, micro-batch or command that wrote them."""

from pathlib import Path

import pytest
from tallyweir.concurrency import run_concurrently
from tallyweir.jobs.hosts import WarningsBeforeErrors
from tallyweir.sources import FileSource
from tallyweir.stores import FolderStore
from tallyweir.workspace import (
    materialize,
    temporary_tables,
    work_folder,
    write_and_read,
)
from tests.support import append_stream_file, record, collect_sorted_rows


@pytest.fixture
def new_labels(spark):
    """Return a function that lists the labels of folders created in the shared folder since the test started."""
    shared_dir = Path(work_folder(spark, "unused").removeprefix("file:")).parent
    existing_paths = set(shared_dir.glob("*"))
    return lambda: sorted(
        path.name.rpartition("-")[0]
        for path in set(shared_dir.glob("*")) - existing_paths
    )


def test_temporary_tables_cleans_up_only_its_own_scope(spark, new_labels):
    earlier_df = materialize(spark.range(3), "earlier")
    with temporary_tables():
        outer_df = materialize(earlier_df, "outer")
        with temporary_tables():
            run_concurrently(spark, lambda: materialize(outer_df, "threaded"))
            assert new_labels() == ["earlier", "outer", "threaded"]
        result_df = write_and_read(outer_df, work_folder(spark, "result"))
        assert new_labels() == ["earlier", "outer", "result"]
    assert new_labels() == ["earlier", "result"]
    assert (
        collect_sorted_rows(result_df)
        == collect_sorted_rows(earlier_df)
        == [(0,), (1,), (2,)]
    )


def test_temporary_tables_skips_cleanup_on_failure(spark, new_labels):
    with pytest.raises(KeyboardInterrupt), temporary_tables():
        materialize(spark.range(3), "in-use")
        raise KeyboardInterrupt
    assert new_labels() == ["in-use"]


def test_micro_batches_clean_up_intermediate_tables(spark, tmp_path, new_labels):
    for offset, level in enumerate(["ERROR", "WARN"]):
        append_stream_file(
            tmp_path / "inbox",
            [record(offset, f"2024-01-01 12:00:0{5 - offset} {level}")],
        )
    source = FileSource(spark, str(tmp_path / "inbox"), batch_bytes=1)
    job = WarningsBeforeErrors().start(
        source, None, FolderStore(spark, str(tmp_path / "store")), drain=True
    )
    assert collect_sorted_rows(job.result().select("warn_count")) == [(1,)]
    assert new_labels() == []
