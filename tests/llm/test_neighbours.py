"""Test nearest neighbour search against a brute-force ranking by distance."""

from collections import defaultdict

import numpy as np
import pytest

from tallyweir.llm import neighbours
from tallyweir.llm.neighbours import (
    build_index,
    nearest_neighbours,
    recall_by_probes,
    search,
)
from tallyweir.llm.partition_router import (
    MAX_IMBALANCE,
    balanced_partition,
    neighbour_graph,
)
from tallyweir.llm.queries import embedding_neighbours
from tests.llm.support import (
    make_embeddings_df,
    read_sample_rows,
    make_invalid_vectors,
    with_conflicting_columns,
)


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_id: int
) -> list[tuple[float, int]]:
    distances = np.sqrt(
        ((np.array(list(vectors.values())) - vectors[query_id]) ** 2).sum(axis=1)
    )
    return sorted(
        (distance, vec_id)
        for distance, vec_id in zip(distances, vectors, strict=True)
        if vec_id != query_id
    )


def collect_neighbours(df) -> dict[int, list[tuple[float, int]]]:
    neighbours_by_query = defaultdict(list)
    for row in sorted(df.collect()):
        neighbours_by_query[row.query_id].append((row.score, row.vec_id))
        assert row.rank == len(neighbours_by_query[row.query_id])
    return neighbours_by_query


@pytest.fixture(scope="module")
def clustered() -> np.ndarray:
    rng = np.random.default_rng(2)
    return (
        np.repeat(rng.normal(size=(30, 16)), 40, axis=0) * 5
        + rng.normal(size=(1200, 16))
    ).astype(np.float32)


def test_sample_has_exact_scores_and_at_least_90_percent_recall(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_rows(sample_dir, "embeddings")
    }
    actual = collect_neighbours(embedding_neighbours(spark, sample_dir))
    hits = 0
    assert list(actual) == sorted(vec_id for vec_id in vectors if vec_id % 100 == 0)
    for query_id, nearest in actual.items():
        expected = brute_force_neighbours(vectors, query_id)
        assert len(nearest) == 10
        assert nearest == [candidate for candidate in expected if candidate in nearest]
        hits += len(set(nearest) & set(expected[:10]))
    assert hits >= 9 * len(actual)


def test_clustered_vectors_need_few_probes(spark, clustered):
    vectors_df = make_embeddings_df(spark, enumerate(clustered.tolist()))
    index = build_index(vectors_df, partitions=16, sample_rows=600)
    assert index.sizes.sum() == len(clustered)
    assert recall_by_probes(index, vectors_df, 10)[2] >= 0.95


def test_oversized_partitions_are_split_and_all_rows_remain_searchable(
    spark, clustered
):
    points = dict(enumerate([*clustered.tolist(), *[clustered[0].tolist()] * 100]))
    vectors_df = make_embeddings_df(spark, points.items())
    index = build_index(vectors_df, partitions=6, sample_rows=200, partition_rows=40)
    assert (index.sizes.sum(), len(index.sizes) >= 24) == (len(points), True)
    assert recall_by_probes(index, vectors_df, 10)[3] >= 0.95
    actual = collect_neighbours(
        search(index, vectors_df.filter("vec_id < 200"), 10, probes=len(index.sizes))
    )
    assert actual == {
        query_id: brute_force_neighbours(points, query_id)[:10]
        for query_id in range(200)
    }


def test_partitions_are_balanced_with_low_edge_cut(clustered):
    graph = neighbour_graph(clustered)
    partition_ids = balanced_partition(clustered, graph, 10)
    assert np.bincount(partition_ids).max() <= np.ceil(
        MAX_IMBALANCE * len(clustered) / 10
    )
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.15


def test_heavily_duplicated_vectors_are_tiled_and_ties_break_by_lowest_id(
    spark, clustered, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 16)
    points = {
        vec_id: clustered[0 if vec_id % 3 == 0 else vec_id].tolist()
        for vec_id in range(300)
    }
    vectors_df = make_embeddings_df(spark, points.items())
    actual = collect_neighbours(
        nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 4 = 0"), min_recall=1.0
        )
    )
    assert actual == {
        query_id: brute_force_neighbours(points, query_id)[:10]
        for query_id in range(0, 300, 4)
    }


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [4, 4]),
        (3, [1, 1]),
        (None, [1, 0]),
        (4, [1, 0, 0]),
    ]
    vectors_df = with_conflicting_columns(
        make_embeddings_df(spark, [*rows, *enumerate(make_invalid_vectors(2), 10)]),
        "partition",
        "score",
    )
    actual = collect_neighbours(nearest_neighbours(vectors_df, vectors_df))
    assert (list(actual), actual[1]) == ([1, 2, 3], [(1.0, 3), (5.0, 2)])


@pytest.mark.parametrize("rows, asked", [([], [(1, [1.0])]), ([(1, [1.0])], [])])
def test_empty_input_returns_no_neighbours(spark, rows, asked):
    assert (
        nearest_neighbours(
            make_embeddings_df(spark, rows), make_embeddings_df(spark, asked)
        ).collect()
        == []
    )
