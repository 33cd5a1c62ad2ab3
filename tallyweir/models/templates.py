"""Log template mining.

Numbers are always treated as variables. Other variables, such as service and tenant names, are inferred: a word
position is variable if many messages differ only at that position. Masking one variable makes more messages
comparable, so the process repeats until convergence. Messages are grouped by a hash of each position's context,
which takes linear time and avoids pairwise comparison.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.loglines import REQUEST_PATTERN
from tallyweir.functions.text import WILDCARD, mask_numbers
from tallyweir.operators.logs import (
    parse_error_lines,
    parse_log_lines,
    truncate_to_minute,
)
from tallyweir.operators.records import count_records
from tallyweir.workspace import materialize

# Text added by the logger: the suffix of a level such as "ERROR_DB", and the request id.
LEVEL_SUFFIX_AND_REQUEST_PATTERN = rf"\A[^ \t]+|{REQUEST_PATTERN}"


def normalize_message(message_col: str) -> Column:
    """Strip the level suffix and request id from a message, and mask its numbers."""
    return mask_numbers(
        f"regexp_replace({message_col}, r'{LEVEL_SUFFIX_AND_REQUEST_PATTERN}', '')"
    )


def _with_hash_id(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(f"{column}_id", F.xxhash64(column))


def _explode_word_positions(df: DataFrame, column: str) -> DataFrame:
    """Return one row per ``word``, with its position (``place``), the text's ``length`` and a ``context`` hash."""
    words = F.split(column, " ")
    word_hashes = F.transform(words, lambda word, pos: F.xxhash64(word, pos))
    text_hash = F.aggregate(
        word_hashes,
        F.lit(0).cast("bigint"),
        lambda acc, word_hash: acc.bitwiseXOR(word_hash),
    )
    other_words_hash = F.col("whole").bitwiseXOR(F.xxhash64("word", "place"))
    return (
        _with_hash_id(df, column)
        .withColumns({"whole": text_hash, "words": words, "length": F.size(words)})
        .select(
            f"{column}_id",
            "whole",
            "length",
            F.posexplode("words").alias("place", "word"),
        )
        .withColumn("context", F.xxhash64(other_words_hash, "place"))
    )


def _find_variable_positions(templates: DataFrame, min_variants: int) -> DataFrame:
    """Return the positions (``places``) of newly detected variables for each template that has any.

    A position is also variable if an otherwise identical template has a wildcard there.
    """
    word_positions = _explode_word_positions(templates, "template")
    is_wildcard = F.col("word") == WILDCARD
    variable_contexts = (
        word_positions.groupBy("context")
        .agg(F.count("*").alias("variants"), F.bool_or(is_wildcard).alias("is_known"))
        .filter(
            F.col("variants") >= F.when(F.col("is_known"), 2).otherwise(min_variants)
        )
    )
    return (
        word_positions.filter(~is_wildcard)
        .join(variable_contexts, "context", "left_semi")
        .groupBy("template_id")
        .agg(F.collect_list("place").alias("places"))
    )


def learn_templates(records: DataFrame, min_variants: int = 4) -> DataFrame:
    """Mine templates from valid log lines of any level, returning one row per ``template``."""
    patterns = parse_log_lines(records).select(
        normalize_message("message").alias("template")
    )
    templates = materialize(patterns.distinct(), "patterns")
    masked = F.transform(
        F.split("template", " "),
        lambda word, pos: F.when(F.array_contains("places", pos), WILDCARD).otherwise(
            word
        ),
    )
    while not (
        positions := materialize(
            _find_variable_positions(templates, min_variants), "variable-places"
        )
    ).isEmpty():
        joined = _with_hash_id(templates, "template").join(
            positions, "template_id", "left"
        )
        templates = materialize(
            joined.select(F.array_join(masked, " ").alias("template")).distinct(),
            "templates",
        )
    return templates


def match_templates(patterns: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the matching template with the most variables for each distinct ``pattern`` that has a match.

    A template is only compared with patterns that have its rarest literal word at the same position.
    """
    join_keys = ["length", "place", "word"]
    literals = _explode_word_positions(templates, "template").filter(
        F.col("word") != WILDCARD
    )
    anchors = (
        literals.join(literals.groupBy(*join_keys).count(), join_keys)
        .groupBy("template_id")
        .agg(F.min(F.struct("count", *join_keys)).alias("rarest"))
        .select("template_id", "rarest.*")
    )
    words = F.split("template", " ")
    word_matches = F.zip_with(
        words,
        F.split("pattern", " "),
        lambda left, right: (left == WILDCARD) | (left == right),
    )
    num_literals = F.size(F.array_remove(words, WILDCARD))
    return (
        _explode_word_positions(patterns, "pattern")
        .join(anchors, join_keys)
        .join(_with_hash_id(templates, "template"), "template_id")
        .join(_with_hash_id(patterns, "pattern"), "pattern_id")
        .filter(~F.array_contains(word_matches, False))
        .groupBy("pattern")
        .agg(F.min_by("template", F.struct(num_literals, "template")).alias("template"))
    )


def count_errors_per_template(records: DataFrame, templates: DataFrame) -> DataFrame:
    """Count ERROR lines per template and minute. Unmatched messages use their own pattern as the template."""
    lines = truncate_to_minute(parse_error_lines(records)).withColumn(
        "pattern", normalize_message("message")
    )
    counts = materialize(
        count_records(lines, ["pattern", "log_time"], "log_count"), "pattern-minutes"
    )
    return (
        counts.join(
            match_templates(counts.select("pattern").distinct(), templates),
            "pattern",
            "left",
        )
        .groupBy(F.coalesce("template", "pattern").alias("template"), "log_time")
        .agg(F.sum("log_count").alias("log_count"))
    )
