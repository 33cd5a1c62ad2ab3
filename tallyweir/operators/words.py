"""Word counts. Text is tokenized on single spaces, and tokens are compared without normalization."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.functions.clock import HOUR, duration, floor_time
from tallyweir.functions.text import space_separated
from tallyweir.operators.records import decode_payloads
from tallyweir.operators.windows import top_per_group
from tallyweir.schemas import RECORD_ID_COLUMNS


def tokens(df: DataFrame, text_col: str, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Explode ``text_col`` into one ``word`` row per token, including empty tokens."""
    return df.select(*keep_cols, F.explode(space_separated(text_col)).alias("word"))


def tokenize_records(records: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Deduplicate records and split their payloads with :func:`tokens`."""
    decoded = decode_payloads(
        records, *(name for name in keep_cols if name not in RECORD_ID_COLUMNS)
    )
    return tokens(decoded, "payload_text", keep_cols)


def drop_empty_words(words: DataFrame) -> DataFrame:
    """Drop the empty tokens produced by leading or consecutive spaces."""
    return words.filter(F.col("word") != "")


def count_tokens(words: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct token row as ``word_count``."""
    return words.groupBy(*words.columns).agg(F.count("*").alias("word_count"))


def word_counts(records: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each word in the payloads, grouped by ``group_cols``."""
    return count_tokens(tokenize_records(records, group_cols))


def count_words_per_batch(records: DataFrame, interval: float) -> DataFrame:
    """Count words per ``batch_time``, the start of each ``interval``-second tumbling window on ``append_time``."""
    return word_counts(
        records.withColumn("batch_time", floor_time("append_time", interval)),
        ["batch_time"],
    )


def count_words_per_hour(
    records: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count non-empty words by ``append_time`` truncated to the hour."""
    hourly = records.withColumn("hour_start", floor_time("append_time", HOUR))
    return drop_empty_words(word_counts(hourly, [*group_cols, "hour_start"]))


def top_words(
    counts: DataFrame, group_cols: Sequence[str], limit: int = 10
) -> DataFrame:
    """Return the ``limit`` most frequent words per group, breaking ties by word in ascending order."""
    ranked = top_per_group(
        counts, group_cols, [F.desc("word_count"), "word"], limit, "word_rank"
    )
    return ranked.select(*group_cols, "word", "word_rank", "word_count")


def trending_words(
    records: DataFrame, limit: int = 10, min_count: int = 3
) -> DataFrame:
    """Return each hour's top words by growth, ``word_count / (previous_count + 1)``, where it exceeds 1."""
    window = Window.partitionBy("word").orderBy("hour_start")
    has_previous_hour = F.lag("hour_start").over(window) == F.col(
        "hour_start"
    ) - duration(HOUR)
    trending = (
        count_words_per_hour(records)
        .withColumn(
            "previous_count",
            F.when(has_previous_hour, F.lag("word_count").over(window)).otherwise(0),
        )
        .withColumn("growth", F.col("word_count") / (F.col("previous_count") + 1))
        .filter((F.col("word_count") >= min_count) & (F.col("growth") > 1))
    )
    ranked = top_per_group(
        trending, ["hour_start"], [F.desc("growth"), "word"], limit, "word_rank"
    )
    return ranked.select(
        "hour_start", "word", "word_rank", "word_count", "previous_count", "growth"
    )
