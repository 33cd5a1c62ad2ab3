"""Tests for toxicity scoring: fuzzy matching, context rules and held-out accuracy. The insults are synthetic."""

import functools
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweir.llm.fuzzy_lexicon import Entry, FuzzyLexicon
from tallyweir.llm.queries import toxicity_scores
from tallyweir.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    random_words,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df

LABELS_SCHEMA = "doc_id bigint, toxic bigint"


@functools.cache
def edit_distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left + right)
    substitution_cost = edit_distance(left[1:], right[1:]) + (left[0] != right[0])
    return min(
        substitution_cost,
        edit_distance(left[1:], right) + 1,
        edit_distance(left, right[1:]) + 1,
    )


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.builds(
            Entry,
            st.text("abc", min_size=1, max_size=6),
            st.integers(0, 2),
            st.just(False),
        ),
        max_size=8,
    ),
    st.lists(st.text("abcd", max_size=7), max_size=20),
)
def test_automaton_matches_reference_edit_distance(entries, words):
    automaton = FuzzyLexicon(entries)
    for word in words:
        distances = [
            (index, edit_distance(word, entry.text))
            for index, entry in enumerate(entries)
        ]
        assert sorted(automaton.matches(word)) == [
            (i, edits) for i, edits in distances if edits <= entries[i].edits
        ]


def test_stem_matches_words_by_prefix():
    automaton = FuzzyLexicon([Entry("grum", is_stem=True)])
    assert [
        automaton.matches(word) for word in ("grum", "grumple", "gru", "agrum")
    ] == [[(0, 0)], [(0, 0)], [], []]


@pytest.fixture(scope="module")
def unlabelled_model(spark):
    return fit_toxicity(make_documents_df(spark, []), make_df(spark, [], LABELS_SCHEMA))


def test_flags_misspelled_abuse_but_not_quotations(spark, unlabelled_model):
    abusive = [
        "You idiot!",
        "you are an id1ot",
        "st*pid MORRON",
        "u imbecyl",
        'A "friend"? Stupid idiot! A "pal"?',
    ]
    harmless = [
        'She wrote "you are an idiot" on the board.',
        "The word «moron» was once a medical term.",
        "They called him stupid.",
        "Your batch of pitch is an idiom.",
        "Have a nice day.",
    ]
    scores = collect_by_id(
        score_toxicity(
            make_documents_df(spark, enumerate(abusive + harmless)), unlabelled_model
        )
    )
    assert [
        row.text for _, row in sorted(scores.items()) if row.score >= 0.7
    ] == abusive


def test_scores_full_text_without_leaking_context_across_rows(spark, unlabelled_model):
    long_text = "fine words " * 200_000 + "you stupid idiot"
    rows = [
        (0, None),
        (1, ""),
        (2, 'an open "quote'),
        (3, 'idiot" here'),
        (3, "idiot, here"),
        (None, long_text),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows).coalesce(1), "score", "tokens"
    )
    scored = (
        score_toxicity(docs_df, unlabelled_model)
        .select("matches", "score", "tokens")
        .collect()
    )
    assert [row.matches for row in scored] == [0, 0, 0, 1, 1, 2]
    assert (
        0
        < scored[0].score
        == scored[1].score
        < 0.1
        < scored[3].score
        == scored[4].score
        < 1
    )
    assert {row.tokens for row in scored} == {"extra"}
    assert (
        score_toxicity(make_documents_df(spark, []), unlabelled_model).collect() == []
    )


def test_learns_terms_from_labels_without_overfitting_to_duplicates(spark):
    rng = random.Random(4)
    texts = [" ".join(random_words(rng, 30, 300)) for _ in range(400)]
    texts[:40] = [text.replace(" ", " zorblag ", 1) for text in texts[:40]]
    texts[40:70] = ["zorblag went past the quiet harbour today"] * 30
    labels = [
        *((doc_id, int(doc_id < 70)) for doc_id in range(400)),
        (0, 0),
        (399, None),
        (None, 1),
        (999, 1),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(texts), (0, texts[0]), (None, None)]),
        "toxic",
    )
    model = fit_toxicity(docs_df, make_df(spark, labels, LABELS_SCHEMA))
    eval_texts = [
        "w1 zorblag w2",
        "w1 zorbl4g w2 zorblagg",
        "went past the quiet harbour today",
    ]
    scores = collect_by_id(
        score_toxicity(make_documents_df(spark, enumerate(eval_texts)), model)
    )
    assert [scores[doc_id].score >= 0.7 for doc_id in range(3)] == [True, True, False]


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, sample_dir):
    scores = collect_by_id(toxicity_scores(spark, sample_dir))
    assert len(scores) == len(read_sample_rows(sample_dir, "documents"))
    held_out = [
        row
        for row in read_sample_rows(sample_dir, "labels")
        if scores[row["doc_id"]].held_out
    ]
    toxic_preds, clean_preds = (
        [scores[row["doc_id"]].predicted for row in held_out if row["toxic"] == label]
        for label in (1, 0)
    )
    assert sum(toxic_preds) >= 0.8 * len(toxic_preds) > 0
    assert sum(clean_preds) <= 0.03 * len(clean_preds)
