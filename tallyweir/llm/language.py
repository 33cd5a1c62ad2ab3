"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-gram-based text categorization", 1994).

A profile ranks the most frequent character n-grams of a language or a document. The distance between a document and
a language is the sum of their n-gram rank differences (the out-of-place measure). Every letter yields a unigram, a
bigram with the preceding character, and a trigram with both neighbours. Non-letters are treated as spaces.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.llm.arrays import bounded_slices, offsets, places, unique_counts
from tallyweir.llm.frames import sanitize_utf8

UNDETERMINED = "und"
SPACE_CODE_POINT = ord(" ")

# Each key packs an owner id (document or language) above the n-gram's code points. Any letter fits in 18 bits.
LETTER_BITS = 18
GRAM_BITS = 3 * LETTER_BITS
GRAM_MASK = 2**GRAM_BITS - 1
MAX_OWNERS = 2 ** (63 - GRAM_BITS)
WINDOW_CHARS = 2**18


class LanguageProfiles(NamedTuple):
    """``ranks[l, g]`` is the rank of ``grams[g]`` in the profile of ``languages[l]``, or -1 if it is absent."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int


def _window_keys(window: str, owner_bits: np.ndarray) -> np.ndarray:
    """Return the packed n-gram keys of each letter in ``window``. The first and last characters are context only."""
    code_points = np.frombuffer(window.encode("utf-32-le"), np.uint32)
    letters = [
        code
        for code in np.flatnonzero(np.bincount(code_points)).tolist()
        if chr(code).isalpha()
    ]
    char_map = np.full(int(code_points.max()) + 1, SPACE_CODE_POINT)
    char_map[letters] = letters
    chars = char_map[code_points]
    is_letter = chars[1:-1] != SPACE_CODE_POINT
    unigrams = (owner_bits | chars[1:-1])[is_letter]
    bigrams = unigrams | chars[:-2][is_letter] << LETTER_BITS
    return np.concatenate(
        [unigrams, bigrams, bigrams | chars[2:][is_letter] << 2 * LETTER_BITS]
    )


def _count_grams(
    texts: pa.Array, owner_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return arrays of owner ids, n-grams and counts. Texts are processed in windows to limit memory use."""
    lowered = pc.utf8_lower(texts).to_pylist()
    joined = " ".join(["", *lowered, " "])
    bounds = offsets(np.array([len(text) + 1 for text in lowered]))
    window_counts = []
    for start in range(0, bounds[-1], WINDOW_CHARS):
        stop = min(start + WINDOW_CHARS, bounds[-1])
        owner_bits = np.repeat(
            owner_ids.astype(np.int64) << GRAM_BITS, np.diff(bounds.clip(start, stop))
        )
        window_counts.append(
            unique_counts(_window_keys(joined[start : stop + 2], owner_bits))
        )
    keys, counts = map(np.concatenate, zip(*window_counts, strict=True))
    if len(window_counts) > 1:
        keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse, counts).astype(np.int64)
    return keys >> GRAM_BITS, keys & GRAM_MASK, counts


def _slices(texts: pa.Array) -> Iterator[slice]:
    return bounded_slices(texts, WINDOW_CHARS - MAX_OWNERS, MAX_OWNERS)


def _language_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts per language for Spark to aggregate."""
    for batch in batches:
        sorted_batch = batch.sort_by("lang")
        for chunk in _slices(sorted_batch["text"]):
            languages = sorted_batch["lang"][chunk].dictionary_encode()
            lang_idx, grams, counts = _count_grams(
                sorted_batch["text"][chunk], languages.indices.to_numpy()
            )
            yield pa.record_batch(
                {
                    "lang": languages.dictionary.take(lang_idx),
                    "gram": grams,
                    "uses": counts,
                }
            )


def learn_profiles(
    docs: DataFrame, size: int = 1000, max_languages: int = 256
) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams per ``lang``, using the full ``text`` of each row.

    Rows with a null language or no letters are ignored, and duplicate rows are all counted. Ties rank shorter n-grams
    first. Profiles are held in memory, so more than ``max_languages`` languages raises ``ValueError``.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        "lang", sanitize_utf8("text").alias("text")
    )
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("uses"), "gram")
    top_grams = (
        labelled.mapInArrow(_language_counts, "lang string, gram bigint, uses bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("uses").alias("uses"))
        .select("lang", "gram", F.row_number().over(frequency_window).alias("place"))
        .filter(F.col("place") <= size)
        .limit(max_languages * size + 1)
        .toArrow()
    )
    languages, lang_idx = np.unique(top_grams["lang"].to_numpy(), return_inverse=True)
    if len(languages) > max_languages:
        raise ValueError(
            f"the documents have more than max_languages={max_languages} languages"
        )
    grams, gram_idx = np.unique(top_grams["gram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(languages), len(grams) + 1), -1, np.int32)
    ranks[lang_idx, gram_idx] = top_grams["place"].to_numpy() - 1
    # The last column is a sentinel for out-of-vocabulary n-grams and sorts after every real n-gram.
    return LanguageProfiles(
        languages.tolist(), np.append(grams, GRAM_MASK), ranks, size
    )


def _similarities(
    texts: pa.Array, profiles: LanguageProfiles, top_k: int
) -> np.ndarray:
    """Return ``1 - distance / max_distance`` for each language and text, or NaN for texts with no letters."""
    text_idx, grams, counts = _count_grams(texts, np.arange(len(texts)))
    order = np.argsort((text_idx << GRAM_BITS) - counts, kind="stable")
    rank = places(np.bincount(text_idx, minlength=len(texts)))
    text_idx = text_idx[rank < top_k]
    grams = grams[order[rank < top_k]]
    rank = rank[rank < top_k]
    gram_idx = np.searchsorted(profiles.grams, grams)
    gram_idx[profiles.grams[gram_idx] != grams] = -1
    max_distances = np.bincount(text_idx, minlength=len(texts)) * float(profiles.size)
    max_distances[max_distances == 0] = np.nan
    distances = np.empty((len(profiles.languages), len(texts)))
    for lang_idx, lang_ranks in enumerate(profiles.ranks):
        profile_rank = lang_ranks[gram_idx]
        out_of_place = np.where(
            profile_rank < 0, profiles.size, np.abs(profile_rank - rank)
        )
        distances[lang_idx] = np.bincount(text_idx, out_of_place, len(texts))
    return 1 - distances / max_distances


def predict_language(
    text: str | Column, profiles: LanguageProfiles, top_k: int = 300
) -> Column:
    """Return a ``(lang_pred, score)`` struct for the language nearest to the text's ``top_k`` most frequent n-grams.

    N-grams are counted over the full text. The score is 1 if their ranks match the language profile exactly, and 0 if
    the profile contains none of them. Ties resolve to the language that sorts first. The result is ``und`` with
    score 0 if the text is null or has no letters, or if ``profiles`` is empty.
    """

    @F.arrow_udf("lang_pred string, score double")
    def nearest_language(texts: pa.Array) -> pa.Array:
        chunk_scores = [
            _similarities(texts[chunk], profiles, min(top_k, profiles.size))
            for chunk in _slices(texts)
        ]
        scores = np.vstack(
            [
                np.full(len(texts), -1.0),
                np.nan_to_num(np.hstack(chunk_scores), nan=-1.0),
            ]
        )
        predictions = pa.array([UNDETERMINED, *profiles.languages]).take(
            scores.argmax(axis=0)
        )
        return pa.StructArray.from_arrays(
            [predictions, scores.max(axis=0).clip(0, 1)], ["lang_pred", "score"]
        )

    return nearest_language(sanitize_utf8(text))


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns by applying ``predict_language`` to ``text``.

    All rows are preserved, including duplicates and rows with nulls. Existing columns with these names are replaced.
    """
    prediction = predict_language("text", profiles)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose ``text`` scores above ``min_score`` for any language in ``profiles``.

    This drops texts that are null, have no letters, or use a script or orthography that matches no profile.
    """
    return docs.filter(predict_language("text", profiles)["score"] > min_score)
