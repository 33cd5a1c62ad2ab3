"""Tests for scalability properties that small results don't reveal: scan pruning, skew handling and shared storage."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from tallyweir.jobs.hosts import WarningsBeforeErrors
from tallyweir.operators.hosts import count_warnings_before_errors
from tallyweir.operators.pages import in_offset_order
from tallyweir.operators.ranges import join_records_to_ranges
from tallyweir.operators.records import offset_bitmaps
from tallyweir.operators.sizing import join_lookup, join_large_lookup
from tallyweir.operators.windows import with_preceding, with_trailing
from tallyweir.plans.catalog import QUERIES
from tallyweir.schemas import PARTITION_KEYS
from tallyweir.sources import FileSource
from tallyweir.stores import FolderStore
from tallyweir.workspace import materialize, shared_folder
from tests.support import (
    capture_physical_plans,
    append_stream_file,
    largest_task_share,
    physical_plan,
    make_positions_df,
    make_ranges_df,
    record,
)


def errors_of_one_host_and_second(rows):
    errors_df = rows.selectExpr(
        "*",
        "'host' host",
        "TIMESTAMP_NTZ '2024-01-01 12:00:00' log_time",
        "'ERROR' log_level",
    )
    return count_warnings_before_errors(errors_df, errors_df, 300)


ROW_COUNT = 400_000
OPERATORS = {
    "offset order": in_offset_order,
    "bitmaps": offset_bitmaps,
    "preceding": lambda rows: with_preceding(
        rows, PARTITION_KEYS, F.col("record_offset"), n=(F.sum, F.lit(1))
    ),
    "trailing": lambda rows: with_trailing(
        rows, PARTITION_KEYS, F.col("record_offset"), (-3, 0), n=F.count("*")
    ),
    "lookup": lambda rows: join_lookup(
        rows, make_positions_df(rows.sparkSession, {0: 1}), PARTITION_KEYS
    ),
    "lookup of copies": lambda rows: join_lookup(
        rows.repartition(64).withColumn("record_offset", F.lit(7)),
        make_positions_df(rows.sparkSession, {0: 1}),
        PARTITION_KEYS,
    ),
    "large lookup": lambda rows: join_large_lookup(
        rows,
        make_positions_df(rows.sparkSession, {0: 1}),
        PARTITION_KEYS,
        ["record_offset"],
    ),
    "crash loop": errors_of_one_host_and_second,
    "ranges": lambda rows: join_records_to_ranges(
        rows, make_ranges_df(rows.sparkSession, {0: (0, 10**12)})
    ),
}


@pytest.mark.parametrize("operator", OPERATORS)
def test_skewed_partition_is_distributed_across_tasks(plain_session, operator):
    skewed_df = plain_session.range(ROW_COUNT, numPartitions=2).selectExpr(
        "'logs' topic", "0L partition_id", "id record_offset"
    )
    assert largest_task_share(OPERATORS[operator](skewed_df)) < 1 / 4


@pytest.mark.parametrize("query", ["sender_retry_duplicates", "retry_overcount"])
def test_shuffle_keys_exclude_payload(plain_session, awkward_dir, query):
    exchanges = re.findall(
        r"Exchange hashpartitioning.*",
        capture_physical_plans(lambda: QUERIES[query](plain_session, awkward_dir)),
    )
    assert any("content_id" in exchange for exchange in exchanges)
    assert not any("payload" in exchange for exchange in exchanges)


def test_lag_history_scans_records_once(plain_session, awkward_dir):
    plans = capture_physical_plans(
        lambda: QUERIES["consumer_lag_history"](plain_session, awkward_dir)
    )
    assert len(re.findall(r"FileScan parquet \[[^]]*record_offset", plans)) == 1


@pytest.mark.parametrize(
    "query, unread",
    [
        ("errors_per_minute", "record_key"),
        ("word_counts", "append_time"),
        ("offset_holes", "payload"),
    ],
)
def test_scans_prune_unused_columns(spark, awkward_dir, query, unread):
    assert unread not in physical_plan(QUERIES[query](spark, awkward_dir))


@pytest.mark.parametrize(
    "query", ["offset_holes", "catch_up_plan", "dense_error_series", "top_error_hosts"]
)
def test_branching_plans_scan_records_once(spark, awkward_dir, query):
    result_df = QUERIES[query](spark, awkward_dir)
    result_df.toArrow()
    final_plan, _, _initial_plan = physical_plan(result_df).partition(
        "== Initial Plan =="
    )
    assert (
        final_plan.count("FileScan parquet [topic")
        - final_plan.count("next_offset:bigint>")
        == 1
    )


def test_rank_limit_is_applied_before_shuffle(spark, awkward_dir):
    assert "row_number(), 10, Partial" in physical_plan(
        QUERIES["trending_words"](spark, awkward_dir)
    )


@pytest.mark.parametrize(
    "view, history, column, total",
    [
        (WarningsBeforeErrors(), "alarm_lines", "warn_count", 1),
    ],
)
def test_late_data_scans_only_adjacent_hour_partitions(
    spark, tmp_path, view, history, column, total
):
    source = FileSource(spark, str(tmp_path / "inbox"))
    store = FolderStore(spark, str(tmp_path / "store"))
    times = ["08:30:00", "10:01:00", "11:30:00", "23:00:00"]
    append_stream_file(
        tmp_path / "inbox",
        [
            record(offset, f"2024-01-01 {time} ERROR")
            for offset, time in enumerate(times)
        ],
    )
    view.start(source, None, store, drain=True).result()
    first_file, _adjacent_file, *later_files = sorted(
        tmp_path.glob(f"store/{history}/*/log_hour=*/*.parquet")
    )
    assert len(later_files) == 2
    for path in (first_file, *later_files):
        path.write_text("Made up for the test: reading this file would fail.")
    append_stream_file(
        tmp_path / "inbox",
        [record(4, "2024-01-01 09:59:00 WARN"), record(5, "2024-01-01 09:58:00 ERROR")],
    )
    assert (
        view.start(source, None, store, drain=True)
        .result()
        .agg(F.sum(column))
        .first()[0]
        == total
    )


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    assert files
    assert all(shared_folder(spark).removeprefix("file:") in path for path in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
