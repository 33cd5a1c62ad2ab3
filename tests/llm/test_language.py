"""Test language identification against a reference implementation and on held-out documents."""

import zlib
from collections import Counter

import pytest

from tallyweir.llm.language import (
    identify_languages,
    filter_by_language_score,
    learn_profiles,
)
from tallyweir.llm.queries import document_languages
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    read_sample_rows,
    with_conflicting_columns,
)

# Synthetic training sentences.
TRAINING_TEXTS = {
    "de": "Der schnelle Fuchs springt über den faulen Hund und läuft durch die Straße nach Hause.",
    "en": "The quick fox jumps over the lazy dog and then runs through the street to the house.",
    "ru": "Быстрая лиса прыгает через ленивую собаку и бежит по улице к дому.",
}


def rank_ngrams(text: str) -> list[str]:
    normalized = "".join(
        char if char.isalpha() else " " for char in f" {text.lower()} "
    )
    trigrams = (
        normalized[i - 1 : i + 2] for i, char in enumerate(normalized) if char != " "
    )
    counts = Counter(
        ngram
        for before, char, after in trigrams
        for ngram in (char, before + char, after + before + char)
    )
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))


def reference_similarity(text: str, training_text: str) -> float:
    profile = rank_ngrams(training_text)
    ngrams = rank_ngrams(text)[:300]
    distance = sum(
        abs(profile.index(ngram) - rank) if ngram in profile else 1000
        for rank, ngram in enumerate(ngrams)
    )
    return 1 - distance / (1000 * len(ngrams))


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [(None, text, lang) for lang, text in TRAINING_TEXTS.items()]
    invalid_rows = [(1, "zzz qqq", None), (2, None, "xx"), (3, "123", "yy")]
    return learn_profiles(
        with_conflicting_columns(
            make_documents_df(spark, rows * 2 + invalid_rows), "gram", "uses"
        )
    )


def test_scores_match_reference_out_of_place_similarity_on_full_text(spark, profiles):
    long_text = "the dog " * 20_000 + "die Straße läuft über den Hund " * 30_000
    texts = [
        "The lazy house",
        "ÜBER die Straße!",
        "собака и лиса",
        "a",
        "x²y 𠀀",
        "汉字",
        long_text,
    ]
    actual = collect_by_id(
        identify_languages(make_documents_df(spark, enumerate(texts)), profiles)
    )
    for doc_id, text in enumerate(texts):
        scores = {
            lang: reference_similarity(text, training_text)
            for lang, training_text in TRAINING_TEXTS.items()
        }
        assert actual[doc_id][-2:] == (
            max(scores, key=scores.get),
            pytest.approx(max(scores.values())),
        )
    assert [actual[doc_id].lang_pred for doc_id in (0, 1, 2, 6)] == [
        "en",
        "de",
        "ru",
        "de",
    ]


def test_texts_without_letters_are_undetermined_and_filtered_out_along_with_unknown_scripts(
    spark, profiles
):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?!"),
        (4, "汉字"),
        (None, "the dog"),
        (None, "the dog"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "score", "lang_pred"
    )
    actual = (
        identify_languages(docs_df, profiles).select("lang_pred", "score").collect()
    )
    assert actual[:4] == [("und", 0.0)] * 3 + [("de", 0.0)]
    assert (
        filter_by_language_score(docs_df, profiles).collect() == docs_df.collect()[4:]
    )


def test_language_is_undetermined_without_training_data(spark, profiles):
    empty_profiles = learn_profiles(make_documents_df(spark, []))
    assert identify_languages(
        make_documents_df(spark, [(1, "text")]), empty_profiles
    ).first()[-2:] == ("und", 0.0)
    assert identify_languages(make_documents_df(spark, []), profiles).collect() == []


def test_exceeding_max_languages_raises(spark):
    with pytest.raises(ValueError, match="max_languages"):
        learn_profiles(
            make_documents_df(spark, [(1, "a", "x"), (2, "b", "y")]), max_languages=1
        )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    actual = collect_by_id(document_languages(spark, sample_dir))
    docs = read_sample_rows(sample_dir, "documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0]
    assert {doc["doc_id"] for doc in held_out} == {
        doc_id for doc_id, row in actual.items() if row.held_out
    }
    assert sum(
        actual[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out
    ) >= 0.98 * len(held_out)
