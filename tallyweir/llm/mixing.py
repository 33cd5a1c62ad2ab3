"""Resample sources to target mixture weights, using only DataFrame functions.

Word counts are summed per source and a word budget is allocated by weight. A source's sampling rate is its target
divided by its size. Each document is emitted ``floor(rate)`` times, plus once more with probability equal to the
fractional part. Sampling uses a hash of the document id, so it is deterministic across reruns and task retries.
The documents themselves are never grouped by source.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.operators.sizing import join_large_lookup, unique_column_name
from tallyweir.workspace import materialize

Weights = Mapping[str | None, float] | Sequence[float]

WORD_PATTERN = r"\S+"
DRAW_RESOLUTION = 2**52


def word_count(text: str | Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def _with_rank(sources: DataFrame) -> DataFrame:
    """Add each source's zero-based ``rank`` in code point order, nulls last.

    The single-partition window processes only one row per range partition.
    """
    order = F.col("source").asc_nulls_last()
    ranges = materialize(
        sources.repartitionByRange(order).withColumn("range", F.spark_partition_id()),
        "source-ranges",
    )
    preceding_rows = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    range_offsets = (
        ranges.groupBy("range").count().select("range", preceding_rows.alias("before"))
    )
    rank = (
        F.col("before")
        + F.row_number().over(Window.partitionBy("range").orderBy(order))
        - 1
    )
    return ranges.join(range_offsets, "range").select(
        *sources.columns, rank.alias("rank")
    )


def _with_weight(sources: DataFrame, weights: Weights) -> DataFrame:
    """Add each source's ``weight``."""
    if isinstance(weights, Mapping):
        weight_exprs = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    weight_array = F.lit([float(weight) for weight in weights])
    weighted = _with_rank(sources).withColumn(
        "weight", weight_array[(F.col("rank") % len(weights)).cast("int")]
    )
    return materialize(weighted.drop("rank"), "source-weights")


def _words_per_weight(sources: DataFrame, share: float, cap: Column) -> float:
    """Compute the words per unit of weight that exhaust the budget, redistributing the excess from capped sources."""
    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale > cap
        remaining_budget = F.sum("source_size") * share - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return scale
        scale = next_scale


def source_rates(
    docs: DataFrame, weights: Weights, share: float, max_repeats: int
) -> DataFrame:
    """Return one row per ``source`` with its ``source_size`` and ``target`` in words, ``weight`` and ``rate``.

    ``weights`` is either a mapping by source, where missing sources default to 0, or a sequence assigned round-robin
    to the sources in code point order, nulls last. The budget is ``share`` times the total word count. Each target is
    capped at ``max_repeats`` times the source size, and the excess is redistributed by weight to any uncapped sources.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(*values, share, max_repeats) < 0:
        raise ValueError(
            "a mix needs at least one weight, and none of its figures may be negative"
        )
    sizes = materialize(
        docs.groupBy("source").agg(F.sum(word_count("text")).alias("source_size")),
        "source-sizes",
    )
    sources = _with_weight(sizes, weights)
    cap = F.col("source_size") * float(max_repeats)
    target = F.least(F.col("weight") * _words_per_weight(sources, share, cap), cap)
    return sources.withColumns(
        {
            "target": target,
            "rate": F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0)),
        }
    )


def _with_sampled_copies(
    docs: DataFrame, rates: DataFrame, seed: int, mix_col: str
) -> DataFrame:
    """Add a struct column ``mix_col`` with each document's source statistics and sampled number of ``copies``."""
    join_key = unique_column_name("_source", docs)
    # Null struct fields compare as equal, so wrapping the source in a struct makes the join null-safe.
    lookup = rates.select(
        F.struct("source").alias(join_key),
        F.struct("source_size", "target", "rate").alias(mix_col),
    )
    joined = join_large_lookup(
        docs.withColumn(join_key, F.struct("source")),
        lookup,
        [join_key],
        spread_by=["doc_id"],
    ).drop(join_key)
    rate = F.col(mix_col)["rate"]
    draw = (
        F.pmod(
            F.xxhash64(F.lit(seed), F.coalesce("doc_id", F.xxhash64("text"))),
            F.lit(DRAW_RESOLUTION),
        )
        / DRAW_RESOLUTION
    )
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("bigint")
    return joined.withColumn(mix_col, F.col(mix_col).withField("copies", copies))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` to rows of ``doc_id, text, source``.

    See ``source_rates`` for the arguments. Null is treated as a regular source. Null or blank text has size 0, and a
    source with no words gets no copies. Rows with a null id are sampled by a hash of their text. Duplicate rows are
    all counted and get the same number of copies. Empty input returns an empty result. Existing columns with the
    output names are replaced; all others are preserved.
    """
    mix_col = unique_column_name("_mix", docs)
    sampled = _with_sampled_copies(
        docs, source_rates(docs, weights, share, max_repeats), seed, mix_col
    )
    mix_fields = {
        name: F.col(mix_col)[name]
        for name in ("source_size", "target", "rate", "copies")
    }
    return sampled.withColumns({"size": word_count("text"), **mix_fields}).drop(mix_col)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the resampled dataset, with each row emitted unchanged ``copies`` times as computed by ``plan_mix``."""
    mix_col = unique_column_name("_mix", docs)
    sampled = _with_sampled_copies(
        docs, source_rates(docs, weights, share, max_repeats), seed, mix_col
    )
    return sampled.withColumn(
        mix_col,
        F.explode(F.array_repeat(F.lit(0), F.col(mix_col)["copies"].cast("int"))),
    ).drop(mix_col)
