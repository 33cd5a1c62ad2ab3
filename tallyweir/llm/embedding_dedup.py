"""Near-duplicate embedding detection using a flat proximity graph with robust pruning.

Exact duplicates are collapsed to one representative, and each label's representatives are partitioned into cells of
bounded size. A task builds a graph over a cell's home vectors and queries it with those vectors and with replicas from
neighboring cells. Candidates are verified in double precision. Links are counted and reduced to star edges within the
task, so the pairs of a large group are never materialized as rows. Recall is measured against brute force on a sample,
and the search is retried with wider settings while recall is too low.
"""

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.llm.arrays import local_connected_components
from tallyweir.llm.frames import hashed_sample, with_component_id
from tallyweir.llm.proximity_graph import build_graph, range_search
from tallyweir.llm.vector_cells import split_into_cells
from tallyweir.llm.vectors import as_directions, is_valid_vector
from tallyweir.operators.sizing import join_large_lookup
from tallyweir.workspace import materialize

LOG = logging.getLogger(__name__)

GUESTS_PER_TILE = 8192
QUERY_BATCH_SIZE = 128
# The graph search uses single precision, so it returns candidates down to this far below the threshold.
ROUNDING_TOLERANCE = 1e-4
# (beam width, replication radius as a multiple of the maximum link distance) for each attempt.
EFFORTS = ((24, 2.0), (96, 4.0), (2**20, 2.0**20))


def _group_exact_duplicates(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each ``vec_id`` with its ``representative`` and number of ``copies``, and the representative vectors."""
    cell = F.concat_ws(":", F.size("embedding"), F.hex(F.col("label").cast("string")))
    digest = F.struct(
        *(
            F.xxhash64(F.lit(half), cell, "embedding").alias(half)
            for half in ("high", "low")
        )
    )
    is_valid = is_valid_vector("embedding") & F.col("label").isNotNull()
    rows = vectors.filter(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("bigint"),
        cell.alias("cell"),
        "embedding",
        F.when(is_valid, digest).alias("digest"),
    )
    digests = materialize(
        rows.groupBy("vec_id").agg(F.min("digest").alias("digest")), "vector-digests"
    )
    groups = digests.filter(F.col("digest").isNotNull()).groupBy("digest")
    groups = materialize(
        groups.agg(
            F.min("vec_id").alias("representative"), F.count("*").alias("copies")
        ),
        "classes",
    )
    members = join_large_lookup(
        digests, groups, ["digest"], spread_by=["vec_id"], how="left"
    ).drop("digest")
    selected = rows.join(
        groups.withColumnRenamed("representative", "vec_id"), ["vec_id", "digest"]
    )
    return members, materialize(
        selected.dropDuplicates(["vec_id", "digest"]).drop("digest"), "representatives"
    )


def _link_tile(tile: pa.Table, threshold: float, beam_width: int) -> pa.Table:
    """Return the link count (including exact duplicates) and component ``root`` of each linked vector in a tile."""
    tile = tile.sort_by([("is_home", "descending"), ("vec_id", "ascending")])
    ids = tile["vec_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    points = as_directions(tile["embedding"])
    num_home = pc.sum(tile["is_home"]).as_py()
    graph = build_graph(points[:num_home])
    # Every tile contains all of the cell's home vectors, but only the first tile links them to each other.
    first_query = 0 if tile["tile"][0].as_py() == 0 else num_home
    batches = [
        slice(start, start + QUERY_BATCH_SIZE)
        for start in range(first_query, len(ids), QUERY_BATCH_SIZE)
    ]
    is_linked = np.zeros((len(ids), num_home), bool)
    for batch in batches:
        is_candidate = range_search(
            graph, points[batch], threshold - ROUNDING_TOLERANCE, beam_width
        )
        candidates = np.flatnonzero(is_candidate.any(axis=0))
        is_linked[batch, candidates] = is_candidate[:, candidates] & (
            points[batch] @ points[candidates].T >= threshold
        )
    is_linked[:num_home] |= is_linked[:num_home].T
    np.fill_diagonal(is_linked[:num_home], False)

    all_nodes = np.arange(len(ids))
    links = np.zeros(len(ids), np.int64)
    roots = all_nodes
    for batch in batches:
        query, node = np.nonzero(is_linked[batch])
        query += batch.start
        np.add.at(links, query, copies[node])
        # Links between home vectors appear in both directions, but a replica's links appear only from its own side.
        np.add.at(links, node[query >= num_home], copies[query[query >= num_home]])
        roots = local_connected_components(
            len(ids), np.append(all_nodes, query), np.append(roots, node)
        )
    return pa.table({"vec_id": ids, "links": links, "root": ids[roots]}).filter(
        links > 0
    )


def _search_cells(cells: DataFrame, threshold: float, beam_width: int) -> DataFrame:
    """Find links within each cell, hash-partitioning replicas into tiles and copying home vectors to every tile."""
    num_tiles = F.greatest(
        F.ceil(F.count_if(~F.col("is_home")) / GUESTS_PER_TILE), F.lit(1)
    )
    sizes = cells.groupBy("cell").agg(
        num_tiles.alias("tiles"), F.count_if("is_home").alias("homes")
    )
    own_tile = F.array(F.pmod(F.xxhash64("vec_id"), F.col("tiles")))
    all_tiles = F.sequence(F.lit(0), F.col("tiles") - 1)
    return (
        join_large_lookup(
            cells,
            materialize(sizes.filter("homes > 0"), "cell-sizes"),
            ["cell"],
            spread_by=["vec_id"],
        )
        .withColumn(
            "tile", F.explode(F.when(F.col("is_home"), all_tiles).otherwise(own_tile))
        )
        .groupBy("cell", "tile")
        .applyInArrow(
            lambda tile: _link_tile(tile, threshold, beam_width),
            "vec_id bigint, links bigint, root bigint",
        )
    )


def _sample_exact_link_counts(
    representatives: DataFrame, threshold: float, audit_rows: int
) -> DataFrame:
    """Count links by brute force for a bounded sample of representatives, omitting those with no links."""
    sample = hashed_sample(representatives, "vec_id", audit_rows).toArrow()

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample_ids = sample["vec_id"].to_numpy()
        sample_cells = sample["cell"].to_numpy()
        totals = np.zeros(len(sample), np.int64)
        for batch in batches:
            for cell in set(batch["cell"].unique().to_pylist()).intersection(
                sample_cells
            ):
                rows = batch.filter(pc.equal(batch["cell"], cell))
                query_indices = np.flatnonzero(sample_cells == cell)
                points = as_directions(rows["embedding"])
                ids = rows["vec_id"].to_numpy()
                for chunk in np.array_split(
                    query_indices, -(-len(query_indices) // QUERY_BATCH_SIZE)
                ):
                    is_similar = (
                        as_directions(sample["embedding"].take(chunk)) @ points.T
                        >= threshold
                    )
                    totals[chunk] += (
                        is_similar & (sample_ids[chunk, None] != ids)
                    ) @ rows["copies"].to_numpy()
        yield pa.record_batch({"vec_id": sample_ids, "links": totals}).filter(
            totals > 0
        )

    partial_counts = representatives.mapInArrow(
        count_links, "vec_id bigint, links bigint"
    )
    return materialize(
        partial_counts.groupBy("vec_id").agg(F.sum("links").alias("true_links")),
        "true-links",
    )


def _recall(ground_truth: DataFrame, links: DataFrame) -> float:
    """Return link recall on the audit sample: the lower of the micro average and the per-vector macro average."""
    found = F.coalesce("links", F.lit(0))
    recall = F.least(
        F.sum(found) / F.sum("true_links"),
        F.avg(found / F.col("true_links")),
        F.lit(1.0),
    )
    return ground_truth.join(links, "vec_id", "left").agg(recall).first()[0]


def group_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    min_recall: float = 0.95,
    cell_size: int = 2048,
    audit_rows: int = 1024,
) -> DataFrame:
    """Group ``vec_id, embedding, label`` rows with equal labels and a cosine similarity of at least ``threshold``.

    Returns one row per ``vec_id`` with ``n_links`` (the number of other vectors directly linked to it),
    ``component_id`` (the smallest id in its connected component), ``kept`` (whether it is that id) and
    ``audited_recall`` (measured for ``audit_rows`` sampled vectors against all rows). The threshold is inclusive, and
    no link falls below it. Exact duplicates are always linked.

    A row has no links if its label is null, or its vector is null, empty or zero or contains a null or non-finite
    element. Vectors of different dimensions are never linked. Rows with a null id are dropped, and repeated ids are
    deduplicated by choosing one of their valid rows by hash. Other columns are ignored. Empty input returns no rows.
    """
    if not -1 <= threshold <= 1 or cell_size < 2:
        raise ValueError(
            "the threshold must be a cosine, and a cell must hold at least two vectors"
        )
    members, representatives = _group_exact_duplicates(vectors)
    ground_truth = _sample_exact_link_counts(representatives, threshold, audit_rows)
    for beam_width, radius_factor in EFFORTS:
        cells = split_into_cells(
            representatives,
            cell_size,
            reach=radius_factor * math.sqrt(2 - 2 * threshold),
        )
        star_edges = materialize(
            _search_cells(cells, threshold, beam_width), "vector-stars"
        )
        links = star_edges.groupBy("vec_id").agg(F.sum("links").alias("links"))
        if (recall := _recall(ground_truth, links)) >= min_recall:
            break
        LOG.warning(
            "a beam of %d found only %.1f%% of the audited links",
            beam_width,
            100 * recall,
        )
    linked = with_component_id(
        links, "vec_id", star_edges.selectExpr("vec_id AS left", "root AS right")
    )
    groups = materialize(
        linked.withColumnRenamed("vec_id", "representative"), "vector-groups"
    )
    component = F.coalesce("component_id", "representative", "vec_id")
    return join_large_lookup(
        members, groups, ["representative"], spread_by=["vec_id"], how="left"
    ).select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
            "n_links"
        ),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
        F.lit(recall).alias("audited_recall"),
    )
