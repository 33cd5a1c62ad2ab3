"""Merge, audit and backfill a table of running totals."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_counts(totals: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``delta`` into ``totals``, inserting new keys and incrementing the counts of existing keys."""
    sum_exprs = [F.sum(name).alias(name) for name in totals.columns if name not in keys]
    return totals.unionByName(delta).groupBy(*keys).agg(*sum_exprs)


def describe_merge(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each per-minute total in ``after`` with its merge action: ``inserted``, ``updated`` or ``kept``."""
    action = (
        F.when(F.col("old_count").isNull(), "inserted")
        .when(F.col("old_count") != F.col("log_count"), "updated")
        .otherwise("kept")
    )
    joined = after.join(
        before.withColumnRenamed("log_count", "old_count"), "log_time", "left"
    )
    return joined.select("log_time", "log_count", action.alias("merge_action"))


def audit_totals(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Label stored per-minute totals as ``match``, ``over`` (too high) or ``under`` against recomputed totals."""
    status = (
        F.when(F.col("stored_count") == F.col("recount"), "match")
        .when(F.col("stored_count") > F.col("recount"), "over")
        .otherwise("under")
    )
    return (
        stored.withColumnRenamed("log_count", "stored_count")
        .join(recomputed.withColumnRenamed("log_count", "recount"), "log_time", "full")
        .fillna(0, ["stored_count", "recount"])
        .withColumn("verdict", status)
    )


def replace_day(
    stored: DataFrame, recomputed: DataFrame, day: datetime.date
) -> DataFrame:
    """Return the stored per-minute totals with the rows for ``day`` replaced by the recomputed rows."""
    is_target_day = F.to_date("log_time") == F.lit(day.isoformat()).cast("date")
    return stored.filter(~is_target_day).unionByName(recomputed.filter(is_target_day))
