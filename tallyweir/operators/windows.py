"""Skew-resistant window operations that avoid sorting all rows for a key in a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# An aggregate function that can merge its own partial results (sum, min or max), paired with its input column.
RunningAggregate = tuple[Callable[[Column | str], Column], Column]

# Bucket sizes, as powers of two: 4,096 offsets, and about 72 minutes in microseconds.
OFFSET_BUCKET_BITS = 12
MICROSECOND_BUCKET_BITS = 32

TRAILING_BUCKET_FRAMES = 16


def _next_value(col_name: str) -> Column:
    return F.expr(f"lead(`{col_name}`) IGNORE NULLS")


def with_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order_col: Column,
    *,
    bucket_bits: int = OFFSET_BUCKET_BITS,
    fill_back: str | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over rows with the same key and a strictly lower ``order_col`` (null if none).

    ``order_col`` must be an integer column. Its values are split into buckets that are sorted independently.
    Each bucket starts with a synthetic carry row holding the aggregates of all preceding buckets, so only one
    row per bucket is sorted across an entire key.

    In the same pass, nulls in the ``fill_back`` column are backward-filled with the key's next non-null value.
    A row with a non-null value must be the only row for its key and ``order_col`` value.
    """
    bucketed = df.withColumns(
        {"_order": order_col, "_bucket": F.shiftright(order_col, bucket_bits)}
        | {name: value for name, (_, value) in aggregates.items()}
    )
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in aggregates.items()}

    key_window = Window.partitionBy(*keys).orderBy("_bucket")
    preceding_buckets = key_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_exprs = {
        name: column.over(preceding_buckets) for name, column in agg_exprs.items()
    }

    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy("_order")
    preceding_rows = bucket_window.rangeBetween(Window.unboundedPreceding, -1)
    result_exprs = {
        name: column.over(preceding_rows) for name, column in agg_exprs.items()
    }

    if fill_back:
        # The carry row also holds the first non-null value from the following buckets.
        agg_exprs["_later"] = F.min_by(
            fill_back, F.when(F.col(fill_back).isNotNull(), F.col("_order"))
        )
        carry_exprs["_later"] = _next_value("_later").over(key_window)
        carry_value = F.max("_later").over(preceding_rows)
        result_exprs[fill_back] = F.coalesce(
            fill_back, _next_value(fill_back).over(bucket_window), carry_value
        )

    carry_rows = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(*(column.alias(name) for name, column in agg_exprs.items()))
        .withColumns(carry_exprs)
        .withColumns(
            {"_order": F.shiftleft("_bucket", bucket_bits) - 1, "_carry": F.lit(True)}
        )
    )
    return (
        bucketed.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(result_exprs)
        .filter(F.col("_carry").isNull())
        .drop("_order", "_bucket", "_carry", "_later")
    )


def with_trailing(
    df: DataFrame,
    keys: Sequence[str],
    order_col: Column,
    frame: tuple[int, int],
    **aggregates: Column,
) -> DataFrame:
    """Add rolling aggregates per key over the range ``frame``, relative to each row's ``order_col``.

    ``frame`` is a trailing range: ``(-60, -1)`` covers the preceding 60 units. The series is split into buckets,
    and rows near the end of a bucket are replicated into the next so each bucket can be computed independently.
    """
    lookback = -frame[0]
    bucket_width = F.lit(lookback * TRAILING_BUCKET_FRAMES)
    source_bucket = F.call_function("div", F.col("_tick"), bucket_width)
    last_bucket = F.call_function("div", F.col("_tick") + lookback, bucket_width)
    window = Window.partitionBy(*keys, "_bucket").orderBy("_tick").rangeBetween(*frame)
    return (
        df.withColumn("_tick", order_col)
        .withColumn("_bucket", F.explode(F.sequence(source_bucket, last_bucket)))
        .withColumns({name: column.over(window) for name, column in aggregates.items()})
        .filter(F.col("_bucket") == source_bucket)
        .drop("_tick", "_bucket")
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark applies the limit on both sides of the shuffle, so a task sends at most ``limit`` rows per group.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= limit)
