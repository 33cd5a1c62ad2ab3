"""Test near-duplicate embedding detection against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from tallyweir.llm import embedding_dedup
from tallyweir.llm.embedding_dedup import group_duplicate_vectors
from tallyweir.llm.proximity_graph import build_graph, range_search, robust_prune
from tallyweir.llm.vector_cells import split_into_cells
from tests.llm.support import (
    collect_by_id,
    make_embeddings_df,
    reference_connected_components,
    make_invalid_vectors,
    with_conflicting_columns,
)


def l2_normalize(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def corpus() -> tuple[list[tuple], np.ndarray]:
    """Return rows (singletons, near-threshold pairs, a dense cluster, exact duplicates) and their adjacency matrix."""
    rng = np.random.default_rng(3)
    base = rng.normal(size=(400, 32))
    perturbed = base[:200] + rng.normal(size=(200, 32)) * rng.uniform(
        0.1, 0.5, (200, 1)
    )
    cluster = base[0] + 0.1 * rng.normal(size=(300, 32))
    points = np.vstack([base, perturbed, cluster, base[[1] * 60]]).astype(np.float32)
    labels = np.arange(len(points)) % 2
    normalized = l2_normalize(points.astype(np.float64))
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(points), dtype=bool)
    )
    return (
        list(zip(range(len(points)), points.tolist(), labels.tolist(), strict=True)),
        adjacency,
    )


def collect_links_and_components(df) -> tuple[np.ndarray, dict[int, int]]:
    rows = [row for _, row in sorted(collect_by_id(df).items())]
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)
    return np.array([row.n_links for row in rows]), {
        row.vec_id: row.component_id for row in rows
    }


def test_link_counts_and_components_match_brute_force(spark, corpus):
    rows, adjacency = corpus
    link_counts, components = collect_links_and_components(
        group_duplicate_vectors(make_embeddings_df(spark, rows))
    )
    assert link_counts.tolist() == adjacency.sum(axis=1).tolist()
    assert components == reference_connected_components(
        range(len(rows)), np.argwhere(adjacency).tolist()
    )


def test_small_cells_keep_high_recall_and_failed_audit_widens_search(
    spark, corpus, monkeypatch, caplog
):
    monkeypatch.setattr(
        embedding_dedup, "EFFORTS", ((1, 0.0), *embedding_dedup.EFFORTS)
    )
    monkeypatch.setattr(embedding_dedup, "GUESTS_PER_TILE", 100)
    rows, adjacency = corpus
    link_counts, _ = collect_links_and_components(
        group_duplicate_vectors(make_embeddings_df(spark, rows), cell_size=120)
    )
    expected = adjacency.sum(axis=1)
    assert [record.message.split(" found")[0] for record in caplog.records] == [
        "a beam of 1"
    ]
    assert (link_counts <= expected).all()
    assert (link_counts[expected > 0] / expected[expected > 0]).mean() >= 0.97


def test_edge_case_rows_have_no_links_and_duplicate_rows_count_once(spark):
    rows = [
        (1, [1, 0], 0),
        (1, [1, 0], 0),
        (2, [3, 0], 0),
        (3, [1, 0], 0),
        (3, None, 0),
        (None, [1, 0], 0),
    ]
    singletons = [
        ([1, 0], 1),
        ([1, 0], None),
        ([1, 0], None),
        ([1, 0, 0], 0),
        ([1, 0.01], 0),
    ]
    singletons += [(vector, 0) for vector in make_invalid_vectors(2) * 2]
    vectors_df = make_embeddings_df(
        spark, [*rows, *((10 + i, *row) for i, row in enumerate(singletons))]
    )
    link_counts, components = collect_links_and_components(
        group_duplicate_vectors(
            with_conflicting_columns(vectors_df, "cell", "copies", "kept"),
            threshold=1.0,
        )
    )
    assert link_counts.tolist() == [2, 2, 2] + [0] * len(singletons)
    assert list(components.values()) == [1, 1, 1, *range(10, 10 + len(singletons))]


def test_empty_input_returns_no_groups(spark):
    assert group_duplicate_vectors(make_embeddings_df(spark, [])).collect() == []


def test_splitting_collinear_vectors_covers_each_pair_once(spark):
    vectors_df = spark.range(300).selectExpr(
        "id AS vec_id", "'all' AS cell", "array(id + 1d, 2d * id + 2) AS embedding"
    )
    cells_df = (
        split_into_cells(vectors_df, 100, reach=0.5)
        .groupBy("cell")
        .pivot("is_home", [True, False])
        .count()
        .fillna(0)
    )
    sizes = [(n_primary, n_replicas) for _, n_primary, n_replicas in cells_df.collect()]
    assert max(n_primary for n_primary, _ in sizes) <= 100
    assert (
        sum(
            n_primary * (n_primary - 1) // 2 + n_primary * n_replicas
            for n_primary, n_replicas in sizes
        )
        == 300 * 299 // 2
    )


def test_pruning_keeps_the_nearest_neighbour_in_each_direction():
    positions = np.array([0.0, 1.0, 2.0, 3.0, -1.5])
    sources, targets = robust_prune(
        (positions[:, None] - positions) ** 2, np.tile(np.arange(5), (5, 1)), degree=4
    )
    assert targets[sources == 0].tolist() == [1, 4]


def test_range_search_from_medoids_finds_isolated_near_duplicates_in_full_cell():
    rng = np.random.default_rng(5)
    points = l2_normalize(rng.normal(size=(2048, 64)))
    queries = l2_normalize(points[:256] + 0.03 * rng.normal(size=(256, 64)))
    (beam_width, _), *_ = embedding_dedup.EFFORTS
    assert (
        range_search(build_graph(points), queries, 0.93, beam_width).diagonal().mean()
        >= 0.97
    )
