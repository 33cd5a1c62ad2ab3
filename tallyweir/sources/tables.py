"""Readers for tables in a data directory, each stored as a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tallyweir import schemas
from tallyweir.sources.files import FileSource, stream_files

SCHEMAS = {
    "log_records": schemas.RECORDS_SCHEMA,
    "text_records": schemas.RECORDS_SCHEMA,
    "topic_partitions": schemas.LISTING_SCHEMA,
    "saved_offsets": schemas.POSITIONS_SCHEMA,
    "pending_ranges": schemas.RANGES_SCHEMA,
    "stored_totals": schemas.MINUTE_TOTALS_SCHEMA,
    "group_commits": schemas.COMMITS_SCHEMA,
    "batch_ranges": schemas.JOURNAL_SCHEMA,
    "documents": schemas.DOCUMENTS_SCHEMA,
}
RECORD_TABLES = ("log_records", "text_records")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_all_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of both the log and text topics."""
    return spark.read.schema(schemas.RECORDS_SCHEMA).parquet(
        *(table_path(data_dir, name) for name in RECORD_TABLES)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream with its declared schema."""
    return stream_files(spark, table_path(data_dir, name), SCHEMAS[name])


def create_archive_source(
    spark: SparkSession, data_dir: str, *names: str, listing: DataFrame | None = None
) -> FileSource:
    """Create a single streaming source over the named record tables."""
    return FileSource(spark, [table_path(data_dir, name) for name in names], listing)
