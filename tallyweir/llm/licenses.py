"""Licence detection with a positional index of rare words, using only DataFrame functions.

The first pass computes the document frequency of each template word. Each key phrase is then indexed by its two
highest-IDF words and their positions in the phrase. When a file contains an indexed word, each posting yields a
candidate phrase and start position. Candidates produced by both words are verified word by word, and a template
matches once all its mandatory phrases are verified. The index is no larger than the templates and is embedded in
the query plan, so the second pass needs no shuffle.
"""

import math
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.llm.frames import ascii_lower
from tallyweir.llm.license_templates import TEMPLATES, Template
from tallyweir.operators.sizing import unique_column_name

# List separators individually: Java matches such a character class with a bitmap, but checks ranges sequentially.
SEPARATORS = "".join(
    rf"\x{code:02X}"
    for code in range(128)
    if chr(code) not in string.ascii_lowercase + string.digits
)
WORD_PATTERN = f"[^{SEPARATORS}]+"
LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

Phrase = tuple[str, ...]


def _tokenize_text() -> Column:
    return F.regexp_extract_all(
        ascii_lower(F.coalesce("text", F.lit(""))), F.lit(WORD_PATTERN), 0
    )


def _tokenize_phrase(text: str) -> Phrase:
    words = tuple(re.findall(WORD_PATTERN, text.translate(LOWER_CASE)))
    if not words:
        raise ValueError(f"the phrase {text!r} has no words")
    return words


def compute_idf(docs: DataFrame, vocabulary: Iterable[str]) -> dict[str, float]:
    """Compute the smoothed IDF of each vocabulary word over all files. Collects one row per word to the driver."""
    words = sorted(set(vocabulary))
    # The empty string is never a word, so it serves as a sentinel for the total document count.
    doc_terms = F.array_append(F.array_intersect(_tokenize_text(), F.lit(words)), "")
    counts = (
        docs.select(F.explode(doc_terms).alias("word"))
        .groupBy("word")
        .count()
        .toArrow()
        .to_pydict()
    )
    doc_freq = dict(zip(counts["word"], counts["count"], strict=True))
    return {
        word: 1 + math.log((1 + doc_freq.get("", 0)) / (1 + doc_freq.get(word, 0)))
        for word in words
    }


def _build_postings(
    phrases: list[Phrase], idf: dict[str, float], idf_rank: int
) -> dict[str, list[int]]:
    """Index each phrase by its rarest word (``idf_rank`` 0) or its second rarest (``idf_rank`` 1).

    A candidate is encoded as ``start * len(phrases) + phrase_id``. A posting is the candidate for its word at
    position 0, so adding ``pos * len(phrases)`` shifts it to the word's position in the file.
    """
    index: dict[str, list[int]] = {}
    for phrase_id, phrase in enumerate(phrases):
        by_idf = sorted((-idf[word], pos) for pos, word in enumerate(phrase))
        _, pos = by_idf[min(idf_rank, len(phrase) - 1)]
        index.setdefault(phrase[pos], []).append(phrase_id - pos * len(phrases))
    return index


def _find_phrase_occurrences(
    words: Column, phrases: list[Phrase], idf: dict[str, float]
) -> Column:
    """Return ``(start, phrase)`` for every phrase occurrence in ``words``, ordered by position."""
    n_phrases = len(phrases)
    phrase_words = F.array(*(F.lit(list(phrase)) for phrase in phrases))
    indexes = [_build_postings(phrases, idf, idf_rank) for idf_rank in (0, 1)]
    indexed_words = sorted({word for index in indexes for word in index})

    def find_candidates(hits: Column, index: dict[str, list[int]]) -> Column:
        lookup = F.create_map(
            *(F.lit(item) for entry in index.items() for item in entry)
        )
        candidates = F.transform(
            hits,
            lambda hit: F.transform(
                lookup[words[hit]],
                lambda posting: posting + hit.cast("bigint") * n_phrases,
            ),
        )
        return F.flatten(F.array_compact(candidates))

    def intersect_candidates(hits: Column) -> Column:
        return F.array_intersect(*(find_candidates(hits, index) for index in indexes))

    def verify(candidate: Column) -> Column:
        start = F.floor(candidate / n_phrases).cast("int")
        expected = phrase_words[F.pmod(candidate, F.lit(n_phrases)).cast("int")]
        actual = F.transform(expected, lambda _, pos: F.get(words, start + pos))
        occurrence = F.struct(
            start.cast("bigint").alias("start"),
            F.array_join(expected, " ").alias("phrase"),
        )
        return F.when(actual == expected, occurrence)

    hits = F.array_compact(
        F.transform(words, lambda word, pos: F.when(word.isin(indexed_words), pos))
    )
    # Wrap the hits in a single-element array so they are evaluated once for both indexes.
    return F.array_compact(
        F.transform(
            F.sort_array(F.transform(F.array(hits), intersect_candidates)[0]), verify
        )
    )


def _match_template(
    template: Template, found_phrases: Column, idf: dict[str, float]
) -> Column:
    """Return the template's ``(label, score)`` if ``found_phrases`` contains all its mandatory phrases, else null."""
    phrases = [
        _tokenize_phrase(text) for text in (*template.mandatory, *template.supporting)
    ]
    match_flags = [
        F.array_contains(found_phrases, " ".join(phrase)) for phrase in phrases
    ]
    weights = [sum(idf[word] for word in phrase) for phrase in phrases]
    matched_weight = sum(
        flag.cast("double") * weight
        for flag, weight in zip(match_flags, weights, strict=True)
    )
    score = F.least(matched_weight / sum(weights), F.lit(1.0))
    is_match = F.least(F.lit(True), *match_flags[: len(template.mandatory)])
    return F.when(
        is_match, F.struct(F.lit(template.label).alias("label"), score.alias("score"))
    )


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Scan the full ``text`` of each row for licences and add ``n_words``, ``places``, ``labels`` and ``score``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with only A to Z lowercased. ``places`` holds
    ``(start, phrase)`` for every key phrase occurrence, with zero-based word positions. ``labels`` holds the sorted,
    distinct labels of all matching templates. ``score`` is the highest IDF-weighted fraction of phrases found for any
    matching template, or 0 if none matches. When indexing a phrase, IDF ties resolve to the earlier word.

    Null text is treated as empty. All rows are preserved, including duplicates and rows with nulls. Existing columns
    with the output names are replaced.
    """
    if not templates or not all(template.mandatory for template in templates):
        raise ValueError(
            "a scan needs templates, each with at least one mandatory phrase"
        )
    phrases = sorted(
        {
            _tokenize_phrase(text)
            for template in templates
            for text in (*template.mandatory, *template.supporting)
        }
    )
    idf = compute_idf(docs, (word for phrase in phrases for word in phrase))
    words_col, found_col, matches_col = (
        unique_column_name(name, docs) for name in ("_words", "_found", "_matches")
    )
    matches = F.array_compact(
        F.array(
            *(
                _match_template(template, F.col(found_col), idf)
                for template in templates
            )
        )
    )
    return (
        docs.withColumn(words_col, _tokenize_text())
        .withColumns(
            {
                "n_words": F.size(words_col).cast("bigint"),
                "places": _find_phrase_occurrences(F.col(words_col), phrases, idf),
            }
        )
        .withColumn(found_col, F.array_distinct("places.phrase"))
        .withColumn(matches_col, matches)
        .withColumn(
            "labels", F.sort_array(F.array_distinct(F.col(matches_col)["label"]))
        )
        .withColumn(
            "score", F.coalesce(F.array_max(F.col(matches_col)["score"]), F.lit(0.0))
        )
        .drop(words_col, found_col, matches_col)
    )
