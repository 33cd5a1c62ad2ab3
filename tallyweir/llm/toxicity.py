"""Toxicity scoring based on fuzzy lexicon matches and their context.

Every word is looked up through ``FuzzyLexicon``. A match is weighted higher if it targets someone, and much lower
if it is quoted or follows a reported-speech cue. A small logistic regression model converts a document's weighted
matches and length into a probability. Scoring requires no shuffle.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.llm.abuse_lexicon import INSULTS, Lexicon, learn_lexicon, count_word_uses
from tallyweir.llm.arrays import offsets
from tallyweir.llm.frames import hashed_sample, sanitize_utf8
from tallyweir.llm.fuzzy_lexicon import FuzzyLexicon
from tallyweir.workspace import materialize

# A token is either a word, which may contain masking characters, or a quotation mark. An opening quote includes the
# preceding character, which distinguishes it from a closing quote.
WORD_PATTERN = r"[\p{L}\p{N}](?:[\p{L}\p{N}\p{M}*@$]*[\p{L}\p{N}\p{M}])?"
OPENING_QUOTE_PATTERN = r"""[\s(\[]["'“‘„«]"""
CLOSING_QUOTE_PATTERN = r"""["'”’“»]"""
TOKEN_PATTERN = rf"{WORD_PATTERN}|{OPENING_QUOTE_PATTERN}|{CLOSING_QUOTE_PATTERN}(?![\p{{L}}\p{{N}}])"

# Context cues: words that direct a nearby insult at the reader, and words that report or discuss one that follows.
SECOND_PERSON_WORDS = ("thou", "u", "ur", "you", "your", "youre", "yourself")
REPORTED_SPEECH_WORDS = (
    "called",
    "calling",
    "insult",
    "insults",
    "quote",
    "quoted",
    "said",
    "says",
    "slur",
    "term",
    "word",
    "wrote",
)
CUE_REACH, QUOTE_REACH = 5, 40
AIMED, REPORTED, QUOTED = 1.5, 0.4, 0.1

# Prior coefficients for ``_features``, and the strength of the L2 regularization towards them.
PRIOR_COEFFICIENTS = (2.5, 1.0, 1.5, -0.3)
PRIOR_STRENGTH = 1.0
CALIBRATION_SHARE = 4


class ToxicityModel(NamedTuple):
    """A lexicon and the logistic regression coefficients that convert its matches into a probability."""

    lexicon: Lexicon
    coefficients: Sequence[float]


def _tokenize(text_col: str) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(" "), F.lower(sanitize_utf8(text_col))), F.lit(TOKEN_PATTERN), 0
    )


def _context_factors(
    tokens: pa.DictionaryArray, hits: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return context weights for the tokens at ``hits``, with windows bounded by positions ``first`` and ``last``."""
    words = tokens.dictionary
    indices = tokens.indices.to_numpy()

    def get_cue_distances(is_cue: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances from each hit to the nearest preceding and following cue tokens."""
        cue_positions = np.concatenate(
            [[-1], np.flatnonzero(is_cue.to_numpy(False)[indices]), [len(indices)]]
        )
        next_idx = np.searchsorted(cue_positions, hits)
        before = cue_positions[next_idx - 1]
        after = cue_positions[next_idx]
        return np.where(before >= first, hits - before, np.inf), np.where(
            after <= last, after - hits, np.inf
        )

    prev_open, next_open = get_cue_distances(
        pc.match_substring_regex(words, f"^{OPENING_QUOTE_PATTERN}$")
    )
    prev_close, next_close = get_cue_distances(
        pc.match_substring_regex(words, f"^{CLOSING_QUOTE_PATTERN}$")
    )
    is_quoted = (
        (prev_open < prev_close)
        & (next_close < next_open)
        & (prev_open + next_close <= QUOTE_REACH)
    )
    is_reported = (
        get_cue_distances(pc.is_in(words, pa.array(REPORTED_SPEECH_WORDS)))[0]
        <= CUE_REACH
    )
    is_targeted = (
        np.minimum(*get_cue_distances(pc.is_in(words, pa.array(SECOND_PERSON_WORDS))))
        <= CUE_REACH
    )
    return np.where(is_quoted, QUOTED, np.where(is_targeted, AIMED, 1.0)) * np.where(
        is_reported, REPORTED, 1.0
    )


def _lexicon_match_stats(tokens: Column, lexicon: Lexicon) -> Column:
    """Return a struct of match count (``matches``), context-adjusted ``weight`` and high-confidence ``certain`` sum."""

    @F.arrow_udf("matches bigint, weight double, certain double")
    def compute_match_stats(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = FuzzyLexicon(lexicon.entries)
        for texts in batches:
            dict_array = texts.flatten().dictionary_encode()
            bounds = offsets(pc.list_value_length(texts).to_numpy())
            words = dict_array.dictionary.to_numpy(False)
            indices = dict_array.indices.to_numpy()
            word_matches = zip(words, map(automaton.matches, words), strict=True)
            strengths = np.array(
                [
                    lexicon.strength(word, found) if found else 0.0
                    for word, found in word_matches
                ]
            )
            hits = np.flatnonzero((strengths > 0)[indices])
            text_idx, strength = (
                np.searchsorted(bounds, hits, "right") - 1,
                strengths[indices[hits]],
            )
            factor = _context_factors(
                dict_array, hits, bounds[text_idx], bounds[text_idx + 1] - 1
            )
            sums = [
                np.bincount(text_idx, strength**power * factor, len(texts)).astype(
                    float
                )
                for power in (1, 3)
            ]
            counts = np.bincount(text_idx, minlength=len(texts))
            yield pa.StructArray.from_arrays(
                [counts, *sums], ["matches", "weight", "certain"]
            )

    return compute_match_stats(tokens)


def _features(stats: Column, text_bytes: Column) -> list[Column]:
    return [
        F.lit(1.0),
        F.log(stats["weight"] + 0.05),
        F.log(stats["certain"] + 0.05),
        F.log1p(text_bytes / 6),
    ]


def _fit_coefficients(features: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit a logistic regression with bounded Newton steps, regularized towards ``PRIOR_COEFFICIENTS``."""
    coefficients = np.array(PRIOR_COEFFICIENTS)
    for _ in range(100):
        probs = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (probs - labels) + PRIOR_STRENGTH * (
            coefficients - PRIOR_COEFFICIENTS
        )
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + PRIOR_STRENGTH * np.eye(len(PRIOR_COEFFICIENTS))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, 4 * np.abs(step).max())
    return coefficients.tolist()


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    terms: Sequence[str] = INSULTS,
    max_rows: int = 50_000,
) -> ToxicityModel:
    """Fit a model on the full text of at most ``max_rows`` documents with a ``toxic`` label of 0 or 1 in ``labels``.

    The lexicon contains ``terms`` plus terms learned from the sample. To avoid data leakage, the coefficients are
    fitted on a held-out quarter of the sample using a lexicon learned from the rest. Null labels and ids are
    ignored. Duplicate ids count once, as toxic if any of their labels is toxic. Without labels, the lexicon
    contains only ``terms``.
    """
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    sampled = hashed_sample(
        labels_by_doc.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic")),
        "doc_id",
        max_rows,
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    deduped = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    text_bytes = F.octet_length(sanitize_utf8("text")).alias("text_bytes")
    sample = materialize(
        deduped.select(
            "doc_id", "toxic", text_bytes, _tokenize("text").alias("tokens")
        ),
        "toxicity-sample",
    )

    def build_lexicon(df: DataFrame) -> Lexicon:
        return learn_lexicon(materialize(count_word_uses(df), "word-uses"), terms)

    is_calibration = F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION_SHARE)) == 0
    stats = _lexicon_match_stats(
        F.col("tokens"), build_lexicon(sample.filter(~is_calibration))
    )
    features = F.array(*_features(stats, F.col("text_bytes"))).alias("features")
    examples = (
        sample.filter(is_calibration)
        .select(features, F.col("toxic").cast("double"))
        .toArrow()
    )
    feature_matrix = (
        pc.list_flatten(examples["features"])
        .to_numpy()
        .reshape(-1, len(PRIOR_COEFFICIENTS))
    )
    return ToxicityModel(
        build_lexicon(sample),
        _fit_coefficients(feature_matrix, examples["toxic"].to_numpy()),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that a row's full ``text`` is toxic, and ``matches``, its lexicon match count.

    The score depends only on the text. Null text is treated as empty and has no matches. All rows are preserved,
    including duplicates and rows with nulls. Existing ``score`` and ``matches`` columns are overwritten.
    """
    stats = _lexicon_match_stats(_tokenize("text"), model.lexicon)
    features = _features(stats, F.octet_length(sanitize_utf8("text")))
    logit = sum(
        feature * coefficient
        for feature, coefficient in zip(features, model.coefficients, strict=True)
    )
    return docs.withColumns(
        {"score": 1 / (1 + F.exp(-logit)), "matches": stats["matches"]}
    )
