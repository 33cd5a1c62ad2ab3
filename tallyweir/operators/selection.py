"""Exact order statistics for groups that are too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.operators.sizing import join_lookup
from tallyweir.workspace import materialize

BIN_BITS = 24


def _find_rank_bin(
    histogram: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Return the histogram bin containing each group's ``rank``, with the rank made relative to that bin."""
    preceding_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy(order_col)
    ) - F.col("count")
    return histogram.withColumn("rank", F.col("rank") - preceding_count).filter(
        F.col("rank").between(1, F.col("count"))
    )


def _with_bin(df: DataFrame, value_col: str) -> DataFrame:
    return df.withColumn("bin", F.shiftright(value_col, BIN_BITS))


def build_coarse_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the ``count``, sum (``total``) and maximum (``highest``) of an integer column per group and ``bin``."""
    aggregates = (
        F.count("*").alias("count"),
        F.expr(f"sum(double({value_col})) AS total"),
        F.max(value_col).alias("highest"),
    )
    return _with_bin(df, value_col).groupBy(*group_cols, "bin").agg(*aggregates)


def exact_percentile(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentile: int,
    histogram: DataFrame | None = None,
) -> DataFrame:
    """Compute an integer column's exact percentile per group, using the nearest rank ``ceil(size * percentile / 100)``.

    The first pass finds the bin containing the rank, using :func:`build_coarse_histogram` or a precomputed
    ``histogram``. The second pass counts only the values in that bin. Only histograms are shuffled and sorted.
    """
    coarse_histogram = (
        build_coarse_histogram(df, group_cols, value_col)
        if histogram is None
        else histogram
    )
    group_size = F.sum("count").over(Window.partitionBy(*group_cols))
    ranked = coarse_histogram.withColumn(
        "rank", F.call_function("div", group_size * percentile + 99, F.lit(100))
    )
    target_bins = materialize(
        _find_rank_bin(ranked, group_cols, "bin").select(*group_cols, "bin", "rank"),
        "percentile-bins",
    )
    fine_histogram = (
        join_lookup(
            _with_bin(df, value_col),
            target_bins,
            [*group_cols, "bin"],
            spread_by=value_col,
        )
        .groupBy(*group_cols, "rank", value_col)
        .count()
    )
    return _find_rank_bin(fine_histogram, group_cols, value_col).select(
        *group_cols, value_col
    )
