"""Test the Jaccard similarity join against brute-force pairwise comparison of synthetic texts."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweir.llm import jaccard_join
from tallyweir.llm.jaccard_join import (
    drop_near_duplicates,
    duplicate_groups,
    similar_pairs,
)
from tallyweir.llm.set_trie import similar_sets
from tallyweir.llm.shingles import ordered_sets, shingle_sets
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    random_words,
    reference_connected_components,
    with_conflicting_columns,
)


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def brute_force_similar_pairs(texts: list[str | None]) -> set[tuple[int, int]]:
    pairs = itertools.combinations(enumerate(map(shingles, texts)), 2)
    return {
        (i, j)
        for (i, left), (j, right) in pairs
        if left and 100 * len(left & right) >= 80 * len(left | right)
    }


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Return near-threshold clusters, a chain of overlapping texts, a shared passage, duplicates and edge cases."""
    rng, docs = random.Random(1), []
    for word_count, cluster_size in [
        (150, 90),
        (60, 25),
        (400, 6),
        (12, 6),
        (30_000, 2),
    ]:
        base = random_words(rng, word_count)
        for _ in range(cluster_size):
            mutation_rate = rng.uniform(0, 0.035)
            docs.append(
                [
                    f"x{rng.randrange(3)}" if rng.random() < mutation_rate else word
                    for word in base
                ]
            )
    chain = random_words(rng, 200)
    passage = random_words(rng, 60)
    boundary_words = random_words(rng, 15)
    docs += [chain[start : start + 100] for start in range(0, 100, 8)]
    docs += [passage + random_words(rng, rng.randrange(1, 40)) for _ in range(30)]
    docs += [
        boundary_words[:12],
        boundary_words[:14],
        boundary_words[3:],
        *[docs[0]] * 40,
    ]
    edge_cases = [
        None,
        None,
        "",
        "",
        " \t\n",
        "Hello  World",
        "hello\nworld\x0b",
        "hello world a",
        "É",
        "é",
        "a b",
        "a b",
    ]
    return rng.sample(
        [*map(" ".join, docs), *edge_cases, "z " * 50, "z " * 5],
        len(docs) + len(edge_cases) + 2,
    )


@pytest.mark.parametrize(
    "part_tokens, threshold", [(jaccard_join.PART_TOKENS, "10m"), (3000, "-1")]
)
def test_groups_match_brute_force_regardless_of_sharding(
    spark, texts, monkeypatch, part_tokens, threshold
):
    monkeypatch.setattr(jaccard_join, "PART_TOKENS", part_tokens)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    components = reference_connected_components(
        range(len(texts)), brute_force_similar_pairs(texts)
    )
    actual = collect_by_id(
        duplicate_groups(
            with_conflicting_columns(
                make_documents_df(session, enumerate(texts)),
                "size",
                "block",
                "component_id",
            )
        )
    )
    assert actual == {
        doc_id: (doc_id, len(shingles(text)), components[doc_id])
        for doc_id, text in enumerate(texts)
    }


def test_similar_pairs_and_exact_duplicates_match_brute_force(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "PART_TOKENS", 8000)
    pairs, duplicates = (
        sorted(map(tuple, df.collect()))
        for df in similar_pairs(make_documents_df(spark, enumerate(texts)))
    )
    canonical_ids = {
        doc_id: texts.index(text) for doc_id, text in enumerate(texts) if shingles(text)
    }
    assert duplicates == [
        (doc_id, canonical_id)
        for doc_id, canonical_id in canonical_ids.items()
        if doc_id != canonical_id
    ]
    assert pairs == sorted(
        pair
        for pair in brute_force_similar_pairs(texts)
        if all(canonical_ids[doc_id] == doc_id for doc_id in pair)
    )


def test_dedup_keeps_one_row_per_group_and_preserves_columns_and_null_ids(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (2, "c d"),
        (3, "c  d"),
        (4, None),
        (5, None),
        (None, "a b"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "row", "component_id"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.doc_id or 0 for row in deduped_df.collect()) == [0, 1, 4, 5]


def test_hot_id_deduplicates_identical_rows_and_spreads_distinct_rows_across_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "PART_TOKENS", 6000)
    base = " ".join(random_words(random.Random(3), 60))
    docs_df = make_documents_df(
        spark,
        [(1, base), *[(2, base)] * 500, *((3, f"{base} x{i}") for i in range(300))],
    )
    sets_df, duplicates_df = ordered_sets(docs_df, 5, 80)
    assert duplicates_df.collect() == [(2, 1)]
    tiles_df = jaccard_join._self_join_tiles(
        jaccard_join._build_shards(sets_df.filter("commonness > 0"), 80)
    )
    tile_sizes = [
        tile["count"]
        for tile in tiles_df.join(sets_df, "set_id")
        .groupBy(*jaccard_join.TILE_KEYS)
        .count()
        .collect()
    ]
    assert max(tile_sizes) < 50 < 300 < sum(tile_sizes)


def test_empty_input_returns_no_groups(spark):
    assert duplicate_groups(make_documents_df(spark, [])).collect() == []


@settings(deadline=None, derandomize=True)
@given(st.lists(st.text("aAb É\n\x1c", max_size=30), max_size=6))
def test_hashing_preserves_shingle_overlap(docs):
    doc_indices, hashes = shingle_sets(pa.array(docs, pa.string()), 5)
    for i, j in itertools.product(range(len(docs)), repeat=2):
        assert np.isin(hashes[doc_indices == i], hashes[doc_indices == j]).sum() == len(
            shingles(docs[i]) & shingles(docs[j])
        )


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)), min_size=1
    ),
    st.integers(1, 100),
)
def test_trie_pruning_keeps_all_similar_pairs(sets, threshold_pct):
    lengths = np.array([len(s) for s, _ in sets])
    sizes = np.array([len(s) + n_unique for s, n_unique in sets])
    tokens = np.concatenate([sorted(s) for s, _ in sets])
    set_ids = np.arange(len(sets))
    actual = {
        (i, j)
        for i, probes in similar_sets(
            lengths, tokens, sizes, set_ids, set_ids, threshold_pct
        )
        for j in probes
    }
    overlaps = {(i, j): len(sets[i][0] & sets[j][0]) for i in set_ids for j in set_ids}
    assert actual == {
        (i, j)
        for (i, j), n in overlaps.items()
        if 100 * n >= threshold_pct * (sizes[i] + sizes[j] - n)
    }
