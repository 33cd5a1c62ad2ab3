"""DataFrame helpers shared by several operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.operators.components import connected_components
from tallyweir.operators.sizing import join_large_lookup
from tallyweir.workspace import materialize

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_utf8(text: str | Column) -> Column:
    """Replace null with an empty string and each invalid UTF-8 sequence with U+FFFD, so Python can decode the text."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def ascii_lower(text: str | Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def hashed_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample up to ``size`` rows deterministically by hashing ``key``. Inputs within that size are returned in full."""
    hash_bucket = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(max(1, df.count())))
    return df.filter(hash_bucket < 2 * size + 64).orderBy(hash_bucket, key).limit(size)


def materialize_and_release(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared directory and have Spark clean up its shuffle files eagerly."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(SHUFFLE_CLEANUP, previous_value)


def with_component_id(df: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``key`` in each row's connected component, given edges ``(left, right)``."""
    labels = connected_components(edges)
    component_ids = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    node_components = join_large_lookup(
        labels, component_ids, ["component"], spread_by=["node"]
    )
    joined = df.join(
        node_components.select(F.col("node").alias(key), "component_id"), key, "left"
    )
    return joined.withColumn("component_id", F.coalesce("component_id", key))
