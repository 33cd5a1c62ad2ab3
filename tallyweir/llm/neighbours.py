"""Approximate nearest neighbours through learned partitions.

Routers, fitted on bounded samples, put every vector into one partition; the more rows there are, the more partitions.
A query goes to its most probable partitions, where candidates are ranked by their exact Euclidean distance. Partitions
and their queries are cut into tiles of bounded size, so a hot partition is spread over tasks. How many partitions a
query must probe depends on the data, so it is found by measuring the recall of some queries against brute force.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweir.llm.arrays import offsets, places
from tallyweir.llm.frames import hashed_sample
from tallyweir.llm.partition_router import Router, RouterTree, fit_router
from tallyweir.llm.vectors import as_matrix, is_valid_vector, squared_distances
from tallyweir.workspace import materialize

TILE_ROWS = 8192
QUERY_BATCH_SIZE = 128
MAX_GATHER_ELEMENTS = 2**21
TILE_KEYS = ["partition", "row_block", "query_block"]
CANDIDATE_DDL = "query_id bigint, vec_id bigint, score double, partition int"
CANDIDATE_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "partition": pa.int32(),
    }
)


class PartitionIndex(NamedTuple):
    """Every usable vector with its ``partition``, the router that put it there, and the partitions' sizes."""

    rows: DataFrame
    router: RouterTree
    sizes: np.ndarray


def _filter_valid_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """The rows that have an id and a usable vector of the given length."""
    rows = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_valid_vector("embedding")
        & (F.size("embedding") == dimensions)
    )
    return rows.select(F.col("vec_id").cast("bigint"), "embedding")


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    """One vector per id: the smallest, should the id repeat."""
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _partition_sizes(rows: DataFrame, partitions: int) -> np.ndarray:
    counted = rows.groupBy("partition").count().toArrow()
    return np.bincount(
        counted["partition"].to_numpy(), counted["count"].to_numpy(), partitions
    ).astype(np.int64)


def _lookup_by_partition(values: np.ndarray) -> Column:
    """The one of ``values`` that belongs to a row's ``partition``."""
    return F.lit(values.astype(np.int64))[F.col("partition")]


def _index_with_router(rows: DataFrame, router: RouterTree) -> PartitionIndex:
    @F.arrow_udf("int")
    def home_partition(embeddings: pa.Array) -> pa.Array:
        return pa.array(router.home(as_matrix(embeddings)), pa.int32())

    placed = materialize(
        rows.withColumn("partition", home_partition("embedding")), "partitioned-vectors"
    )
    return PartitionIndex(placed, router, _partition_sizes(placed, router.bounds[-1]))


def _fit_subpartition_routers(
    index: PartitionIndex, parts: np.ndarray, sample_rows: int
) -> dict[int, Router]:
    """A router for each partition that is to have several ``parts``, fitted in a task on a sample of its rows."""

    def fit(sample: pa.Table) -> pa.Table:
        chosen = sample.sort_by([("draw", "ascending"), ("vec_id", "ascending")])[
            :sample_rows
        ]
        weights, bias = fit_router(
            as_matrix(chosen["embedding"]), parts[chosen["partition"][0].as_py()]
        )
        return pa.table(
            {
                "partition": chosen["partition"][:1],
                "weights": [weights.ravel()],
                "bias": [bias],
            }
        )

    drawn = index.rows.withColumn(
        "draw",
        F.pmod(F.xxhash64("vec_id", "partition"), _lookup_by_partition(index.sizes)),
    )
    samples = drawn.filter(
        (_lookup_by_partition(parts) > 1) & (F.col("draw") < sample_rows)
    ).groupBy("partition")
    fitted = samples.applyInArrow(
        fit, "partition int, weights array<double>, bias array<double>"
    ).toArrow()
    return {
        int(partition): Router(weights.reshape(-1, len(bias)), bias)
        for partition, weights, bias in zip(
            *(column.to_numpy() for column in fitted.columns), strict=True
        )
    }


def build_index(
    vectors: DataFrame,
    partitions: int = 128,
    sample_rows: int = 8192,
    partition_rows: int = 4096,
) -> PartitionIndex:
    """Index all rows of ``vec_id, embedding``, with routers that are each fitted on at most ``sample_rows`` of them.

    One router makes up to ``partitions`` regions. Each is divided into as many parts as hold ``partition_rows``,
    but again into ``partitions`` at most. So the routers, which every task gets, weigh no more than
    ``partitions * (partitions + 1)`` vectors; beyond that the partitions grow, and are searched in more tiles.

    A row takes no part if its id is null, or its vector is null, empty or zero, has a null or non-finite component
    or differs from the commonest length. An id that repeats counts once. Other columns are ignored.
    """
    lengths = (
        vectors.filter(is_valid_vector("embedding"))
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    commonest = lengths.orderBy(F.desc("count"), "length").first()
    dimensions = commonest["length"] if commonest else 1
    rows = _filter_valid_vectors(vectors, dimensions)
    sample = hashed_sample(rows, "vec_id", sample_rows).toArrow()["embedding"]
    top = fit_router(
        as_matrix(sample) if len(sample) else np.zeros((1, dimensions)), partitions
    )
    regions = _index_with_router(_deduplicate_by_id(rows), RouterTree.over(top, {}))
    dividers = _fit_subpartition_routers(
        regions,
        np.minimum(-(-regions.sizes // partition_rows), partitions),
        sample_rows,
    )
    return (
        _index_with_router(regions.rows, RouterTree.over(top, dividers))
        if dividers
        else regions
    )


def _nearest_in_tile(queries: pa.Table, rows: pa.Table, count: int) -> pa.Table:
    """Each query's ``count`` nearest other rows. Matrix products shortlist them, and exact distances decide."""
    found = [CANDIDATE_SCHEMA.empty_table()]
    if not len(rows):
        return found[0]
    points = as_matrix(rows["embedding"])
    ids = rows["vec_id"].to_numpy()
    partitions = rows["partition"].to_numpy()
    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        some = queries.slice(start, QUERY_BATCH_SIZE)
        asked, asked_ids = as_matrix(some["embedding"]), some["vec_id"].to_numpy()
        is_other = asked_ids[:, None] != ids
        rough = np.where(is_other, squared_distances(asked, points), np.inf)
        last = min(count, len(ids)) - 1
        rounding = 1e-12 * (
            (asked**2).sum(axis=1, keepdims=True) + (points**2).sum(axis=1).max()
        )
        query, row = np.nonzero(
            is_other
            & (rough <= np.partition(rough, last, axis=1)[:, [last]] + rounding)
        )
        pieces = np.array_split(
            np.arange(len(row)), 1 + len(row) * points.shape[1] // MAX_GATHER_ELEMENTS
        )
        exact = np.concatenate(
            [
                np.sqrt(((asked[query[at]] - points[row[at]]) ** 2).sum(axis=1))
                for at in pieces
            ]
        )
        best = np.lexsort((ids[row], exact, query))[places(np.bincount(query)) < count]
        columns = [
            asked_ids[query[best]],
            ids[row[best]],
            exact[best],
            partitions[row[best]],
        ]
        found.append(pa.table(columns, schema=CANDIDATE_SCHEMA))
    return pa.concat_tables(found)


def _top_k_candidates(candidates: DataFrame, count: int) -> DataFrame:
    nearest_first = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return candidates.withColumn("rank", F.row_number().over(nearest_first)).filter(
        F.col("rank") <= count
    )


def recall_by_probes(
    index: PartitionIndex, queries: DataFrame, count: int, audit_rows: int = 256
) -> np.ndarray:
    """The recall with 1, 2, ... probes, from the true neighbours among all rows of at most ``audit_rows`` queries."""
    usable = _deduplicate_by_id(_filter_valid_vectors(queries, index.router.dimensions))
    audited = hashed_sample(usable, "vec_id", audit_rows).toArrow().sort_by("vec_id")

    def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _nearest_in_tile(
                audited, pa.Table.from_batches([batch]), count
            ).to_batches()

    truth = _top_k_candidates(
        index.rows.mapInArrow(brute_force, CANDIDATE_DDL), count
    ).toArrow()
    if not len(truth):
        return np.ones(len(index.sizes))
    turn = np.argsort(index.router.ranking(as_matrix(audited["embedding"])))
    needed = turn[
        np.searchsorted(audited["vec_id"], truth["query_id"]),
        truth["partition"].to_numpy(),
    ]
    return np.bincount(needed, minlength=len(index.sizes)).cumsum() / len(truth)


def _assign_tiles(
    rows: DataFrame,
    own: str,
    own_blocks: np.ndarray,
    other: str,
    other_blocks: np.ndarray,
) -> DataFrame:
    """Put each row into one of its partition's blocks on its ``own`` side, and repeat it for each on the ``other``."""
    ours = _lookup_by_partition(own_blocks)
    theirs = _lookup_by_partition(other_blocks)
    return (
        rows.filter(theirs > 0)
        .withColumn(own, F.pmod(F.hash("vec_id"), ours))
        .withColumn(other, F.explode(F.sequence(F.lit(0), theirs - 1)))
    )


def search(
    index: PartitionIndex, queries: DataFrame, count: int, probes: int
) -> DataFrame:
    """Rows of ``query_id, rank, vec_id, score``: each query's nearest among its ``probes`` likeliest partitions.

    A query probes further while those hold too few rows for a full answer.
    """
    router, sizes = index.router, index.sizes

    def with_likely_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), QUERY_BATCH_SIZE):
                some = batch.slice(start, QUERY_BATCH_SIZE)
                order = router.ranking(as_matrix(some["embedding"]))
                is_probed = (np.arange(len(sizes)) < probes) | (
                    sizes[order].cumsum(axis=1) - sizes[order] <= count
                )
                probed = pa.ListArray.from_arrays(
                    offsets(is_probed.sum(axis=1)), order[is_probed].astype(np.int32)
                )
                yield some.append_column("partition", probed)

    usable = _deduplicate_by_id(_filter_valid_vectors(queries, router.dimensions))
    asked = usable.mapInArrow(
        with_likely_partitions,
        usable.selectExpr("*", "NULL::array<int> AS partition").schema,
    )
    routed = materialize(asked, "routed-queries").withColumn(
        "partition", F.explode("partition")
    )
    query_blocks = np.ceil(_partition_sizes(routed, len(sizes)) / TILE_ROWS)
    # No classifier can part copies, so their partition is cut down to about the size of the others.
    row_blocks = np.ceil(sizes / min(TILE_ROWS, 2 * sizes.mean() + count))
    query_tiles = _assign_tiles(
        routed, "query_block", query_blocks, "row_block", row_blocks
    ).groupBy(*TILE_KEYS)
    row_tiles = _assign_tiles(
        index.rows, "row_block", row_blocks, "query_block", query_blocks
    ).groupBy(*TILE_KEYS)
    candidates = query_tiles.cogroup(row_tiles).applyInArrow(
        lambda some, rows: _nearest_in_tile(some, rows, count), CANDIDATE_DDL
    )
    return _top_k_candidates(candidates, count).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 10,
    min_recall: float = 0.95,
    **index_settings: int
) -> DataFrame:
    """Index ``vectors`` and find the ``count`` nearest of each of ``queries``; both have ``vec_id, embedding``.

    ``rank`` counts from 1 by ``score``, the Euclidean distance in double precision, with ties to the smaller id. A
    query never finds its own id, and gets all candidates if there are fewer. Rows that ``build_index`` leaves out
    are no queries either, and an empty table gives no rows. The fewest ``probes`` are used whose ``audited_recall``
    reaches ``min_recall``; both are columns of the result. ``index_settings`` go to ``build_index``.
    """
    if count < 1 or not 0 <= min_recall <= 1:
        raise ValueError(
            "a search needs a count of at least 1 and a recall from 0 to 1"
        )
    index = build_index(vectors, **index_settings)
    recalls = recall_by_probes(index, queries, count)
    probes = 1 + int(np.searchsorted(recalls, min_recall))
    found = search(index, queries, count, probes)
    return found.withColumns(
        {"probes": F.lit(probes), "audited_recall": F.lit(float(recalls[probes - 1]))}
    )
