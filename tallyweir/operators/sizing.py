"""Size-based join strategies and shuffle tuning. Sizes come from Spark's plan statistics, so no job is triggered."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NUM_SALTS = 32
# Salts are hash-partitioned across tasks, so each task needs several for the load to be balanced.
SALTS_PER_TASK = 16

SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the actual size for files but a large overestimate for joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_CONF))


@contextmanager
def sized_shuffles(
    spark: SparkSession, total_bytes: int, bytes_per_task: int
) -> Iterator[None]:
    """Temporarily configure one shuffle partition per ``bytes_per_task`` of ``total_bytes``.

    AQE still coalesces small partitions, but only up to ``bytes_per_task``. Finer-grained session settings are kept.
    This affects every query that ``spark`` runs meanwhile, so use a dedicated session, such as a micro-batch's.
    """
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_CONF)
    original_size = spark.conf.get(ADVISORY_PARTITION_SIZE_CONF)
    original_size_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            original_size
        )
    )
    spark.conf.set(
        SHUFFLE_PARTITIONS_CONF,
        max(int(original_partitions), -(-total_bytes // bytes_per_task)),
    )
    spark.conf.set(
        ADVISORY_PARTITION_SIZE_CONF, min(original_size_bytes, bytes_per_task)
    )
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS_CONF, original_partitions)
        spark.conf.set(ADVISORY_PARTITION_SIZE_CONF, original_size)


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    how: str = "inner",
    spread_by: str = "record_offset",
) -> DataFrame:
    """Join a static or streaming ``df`` to a ``lookup`` table with one row per key; ``how`` is inner or left.

    A lookup table within the broadcast threshold is broadcast to avoid shuffling ``df``. A larger one is
    replicated once per salt. The salt is derived from ``spread_by`` and the Spark partition ID, so even identical
    rows are distributed across the replicas, and a recomputed task assigns the same salts. If the lookup table
    grows with ``df``, use ``join_large_lookup``.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), join_keys, how)
    salt = F.pmod(
        F.hash(spread_by).cast("bigint") + F.spark_partition_id(), F.lit(NUM_SALTS)
    ).cast("int")
    salted_df = df.withColumn("_salt", salt)
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    )
    return salted_df.join(salted_lookup, [*join_keys, "_salt"], how).drop("_salt")


def join_large_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    spread_by: list[str],
    how: str = "inner",
) -> DataFrame:
    """Join a skewed ``df`` to a ``lookup`` table that has one row per key and may be as large as ``df``.

    A lookup table within the broadcast threshold is broadcast. Otherwise ``df`` is salted by ``spread_by``, and each
    lookup row is replicated only for the salts that occur with its key: once for a rare key, many times for a hot key.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), join_keys, how)
    salt_col = unique_column_name("_salt", df, lookup)
    salted_df = df.withColumn(
        salt_col,
        F.pmod(
            F.xxhash64(*spread_by), F.lit(SALTS_PER_TASK * get_shuffle_partitions(df))
        ),
    )
    salted_lookup = (
        salted_df.select(*join_keys, salt_col).distinct().join(lookup, join_keys)
    )
    return salted_df.join(salted_lookup, [*join_keys, salt_col], how).drop(salt_col)
