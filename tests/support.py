"""Helpers for building small test inputs and comparing results."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tallyweir import schemas
from tallyweir.plans.expected import expected_sql, with_shared_ctes
from tallyweir.sources.tables import SCHEMAS, table_path

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
NOON = datetime(2024, 1, 1, 12)


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    fields = [
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    row_dicts = [
        dict(zip((name for name, _ in fields), row, strict=True)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, pa.schema(fields))


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def record(
    offset: int,
    payload: str | bytes | None,
    partition: int = 0,
    topic: str = "logs",
    key: bytes | None = b"host",
    at: datetime = NOON,
) -> tuple:
    return (
        topic,
        partition,
        offset,
        key,
        payload.encode() if isinstance(payload, str) else payload,
        at,
    )


def records(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, schemas.RECORDS_SCHEMA)


def make_positions_df(
    spark: SparkSession, offsets: Mapping[int, int], topic: str = "logs"
) -> DataFrame:
    return make_df(
        spark, [(topic, *item) for item in offsets.items()], schemas.POSITIONS_SCHEMA
    )


def make_ranges_df(
    spark: SparkSession,
    offset_ranges: Mapping[int, tuple[int, int]],
    topic: str = "logs",
) -> DataFrame:
    return make_df(
        spark,
        [(topic, partition, *bounds) for partition, bounds in offset_ranges.items()],
        schemas.RANGES_SCHEMA,
    )


def listing(
    spark: SparkSession,
    offset_ranges: Mapping[int, tuple[int, int]],
    topic: str = "logs",
) -> DataFrame:
    return make_df(
        spark,
        [(topic, partition, *bounds) for partition, bounds in offset_ranges.items()],
        schemas.LISTING_SCHEMA,
    )


def append_stream_file(
    directory: Path, rows: Iterable[Sequence], schema: str = schemas.RECORDS_SCHEMA
) -> None:
    """Add a Parquet file with an mtime 30 days after the previous file's, so a stream reads them in order."""
    directory.mkdir(parents=True, exist_ok=True)
    file_index = len(list(directory.iterdir()))
    temp_path = directory / f"_part-{file_index}"
    pq.write_table(make_arrow_table(rows, schema), temp_path)
    mtime = 1_700_000_000 + file_index * 30 * 86400
    os.utime(temp_path, (mtime, mtime))
    temp_path.rename(directory / f"part-{file_index}.parquet")


def write_tables(
    data_dir: Path, tables: Mapping[str, Sequence[tuple]], files: int = 1
) -> str:
    """Write all source tables under ``data_dir``. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        for file_index in range(files):
            append_stream_file(
                Path(table_path(str(data_dir), name)),
                tables.get(name, [])[file_index::files],
                schema,
            )
    return str(data_dir)


def run_concurrently(
    request: pytest.FixtureRequest, func: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``func`` with the parameters of each selected test in the module and yield the futures by test name.

    Small queries are dominated by Spark scheduling latency, so running them concurrently is much faster.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        test.name: pool.submit(func, **test.callspec.params)
        for test in tests
        if request.fixturename in test.fixturenames
    }
    pool.shutdown(cancel_futures=True)


def in_order(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by their non-float values, so floating-point error does not affect the order."""
    return sorted(
        map(tuple, rows),
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return in_order(zip(*(column.to_pylist() for column in table.columns), strict=True))


def as_dict(df: DataFrame, key: str, value: str) -> dict:
    pairs = collect_sorted_rows(df.select(key, value))
    assert len(dict(pairs)) == len(pairs), f"{key} is not unique"
    return dict(pairs)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def watching_writes(on_write: Callable[[DataFrame], object]) -> Iterator[None]:
    """Call ``on_write`` with every DataFrame written as Parquet, since writes trigger most of a job's work."""
    original_parquet = DataFrameWriter.parquet

    def patched_parquet(writer: DataFrameWriter, *args, **kwargs) -> None:
        on_write(writer._df)
        original_parquet(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", patched_parquet):
        yield


def capture_physical_plans(query: Callable[[], DataFrame]) -> str:
    """Return the physical plans of every DataFrame that ``query`` writes as Parquet or returns."""
    plans = []
    with watching_writes(lambda df: plans.append(physical_plan(df))):
        plans.append(physical_plan(query()))
    return "\n".join(plans)


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest Spark partition, as a measure of skew."""
    # Hash all columns so that column pruning cannot remove the step being measured.
    partition_stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max(F.hash(*df.columns))
    )
    row_counts = [stats.rows for stats in partition_stats_df.collect()]
    return max(row_counts) / sum(row_counts)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def sql_rows(data_dir: str, statement: str) -> list[tuple]:
    """Return the sorted rows of a DuckDB query, which may use the shared ``lines`` and ``words`` CTEs."""
    return collect_sorted_rows(run_sql(data_dir, with_shared_ctes(statement)))


def assert_matches_expected_sql(
    actual: pa.Table, query_name: str, data_dir: str
) -> None:
    """Assert that the schema and rows of ``actual`` match the reference SQL for ``query_name``."""
    expected = run_sql(data_dir, expected_sql(query_name))
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )
