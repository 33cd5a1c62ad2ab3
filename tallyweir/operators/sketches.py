"""Approximate aggregations using mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.clock import micros_between, to_seconds
from tallyweir.operators.logs import parse_log_lines
from tallyweir.operators.records import select_distinct_records
from tallyweir.operators.words import drop_empty_words, tokenize_records

# 2**14 HyperLogLog registers: 16 kB per sketch, for a standard error of 0.8%.
VOCABULARY_SKETCH_BITS = 14
# Frequent-items sketch error is at most about 2.7 * total words / counters. This keeps it to half the allowed error.
COUNTERS_PER_FREQUENT_WORD = 11
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
DELAY_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
ALL_DATES = "all"


def build_vocabulary_sketches(records: DataFrame) -> DataFrame:
    """Count non-empty words and build a HyperLogLog sketch of them per topic and append date."""
    with_append_date = records.withColumn("append_date", F.to_date("append_time"))
    return (
        drop_empty_words(tokenize_records(with_append_date, ["topic", "append_date"]))
        .groupBy("topic", "append_date")
        .agg(
            F.count("*").alias("total_words"),
            F.hll_sketch_agg("word", VOCABULARY_SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_vocabulary_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate each topic's distinct word count, per date and across all dates."""
    period_labels = F.array(F.col("append_date").cast("string"), F.lit(ALL_DATES))
    return (
        sketches.withColumn("period_label", F.explode(period_labels))
        .groupBy("topic", "period_label")
        .agg(
            F.sum("total_words").alias("total_words"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_words"),
        )
    )


def build_frequency_sketches(records: DataFrame, inverse_support: int) -> DataFrame:
    """Count non-empty words and build a frequent-items sketch of them per topic.

    Each task shuffles one sketch per topic rather than its vocabulary. Regardless of how sketches are split and merged,
    an estimate never undercounts, and overcounts by less than ``total_words / (2 * inverse_support)``
    (Anderson et al., "A high-performance algorithm for identifying frequent items in data streams", IMC 2017).
    """
    sketch = F.expr(
        f"approx_top_k_accumulate(word, {COUNTERS_PER_FREQUENT_WORD * inverse_support}) AS sketch"
    )
    return (
        drop_empty_words(tokenize_records(records, ["topic"]))
        .groupBy("topic")
        .agg(F.count("*").alias("total_words"), sketch)
    )


def merge_frequency_sketches(sketches: DataFrame, inverse_support: int) -> DataFrame:
    """Merge frequent-items sketches and their word totals into one row per topic."""
    merged_sketch = F.expr(
        f"approx_top_k_combine(sketch, {COUNTERS_PER_FREQUENT_WORD * inverse_support}) AS sketch"
    )
    return sketches.groupBy("topic").agg(
        F.sum("total_words").alias("total_words"), merged_sketch
    )


def estimate_frequent_words(sketches: DataFrame, inverse_support: int) -> DataFrame:
    """Return all words with a per-topic relative frequency of at least ``1 / inverse_support``, and none below half that."""
    top_words_expr = f"inline(approx_top_k_estimate(sketch, {2 * inverse_support})) AS (word, estimated_count)"
    return (
        sketches.selectExpr("topic", "total_words", top_words_expr)
        .filter(F.col("estimated_count") * inverse_support >= F.col("total_words"))
        .select("topic", "word", "total_words", "estimated_count")
    )


def estimate_delay_quantiles(records: DataFrame) -> DataFrame:
    """Estimate quantiles of ingestion delay (seconds from ``log_time`` to ``append_time``) per topic and append date."""
    delays = select_distinct_records(
        parse_log_lines(records),
        F.to_date("append_time").alias("append_date"),
        micros_between("log_time", "append_time").alias("delay"),
    )
    summary = delays.groupBy("topic", "append_date").agg(
        F.count("*").alias("line_count"),
        F.percentile_approx(
            to_seconds("delay"), list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantile_cols = [
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(DELAY_QUANTILES)
    ]
    return summary.select("topic", "append_date", "line_count", *quantile_cols)
