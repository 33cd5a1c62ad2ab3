"""Partitioning of vectors into task-sized cells that keep near neighbours co-located.

Oversized cells are split recursively by clustering. Each vector has one *home* (primary) cell and is replicated to
cells whose boundary is close enough. When two vectors get different home cells, only the one in the lower-numbered
cell is replicated, so a pair is compared in at most one cell. A tight cluster lies within replication distance of
all its boundaries, so none of its pairs are missed.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.llm.vectors import (
    as_directions,
    as_matrix,
    cluster_centres,
    squared_distances,
)
from tallyweir.operators.sizing import join_large_lookup
from tallyweir.workspace import materialize

MAX_CHILDREN = 256
SAMPLE_ROWS = 8192
BLOCK_ROWS = 4096
# Distances within this tolerance are ties, which are broken by a hash of the vector id.
TIE_TOLERANCE = 1e-9


def _fit_split(sample: pa.Table, cell_size: int) -> pa.Table:
    """Compute the centroids of a cell's children and the effective dimensionality of its vectors."""
    points = as_directions(sample.sort_by("vec_id")["embedding"])
    num_clusters = min(
        MAX_CHILDREN, -(-3 * sample["homes"][0].as_py() // (2 * cell_size))
    )
    centroids = cluster_centres(points, num_clusters)
    scatter_matrix = (points - points.mean(axis=0)).T @ (points - points.mean(axis=0))
    effective_dims = max(
        1.0,
        np.trace(scatter_matrix) ** 2
        / max((scatter_matrix**2).sum(), np.finfo(float).tiny),
    )
    split_columns = {"centres": [centroids.tolist()], "dimensions": [effective_dims]}
    return pa.table(
        {"cell": sample["cell"][:1], "blocks": sample["blocks"][:1], **split_columns}
    )


def _route(rows: pa.Table, split: pa.Table, reach: float) -> pa.Table:
    """Assign one block of a cell's rows to their home child cells, and replicate them to nearby child cells."""
    rows = rows.drop_columns(["homes", "blocks", "block"])
    if not len(rows):
        return rows
    centroids = as_matrix(split["centres"][0].values)
    child_ids = np.arange(len(centroids))
    distances = squared_distances(as_directions(rows["embedding"]), centroids)
    tie_breakers = (
        np.random.default_rng(0).random(len(centroids))
        * (rows["draw"].to_numpy()[:, None] + 1)
        % 1
    )
    nearest = (distances + TIE_TOLERANCE * tie_breakers).argmin(axis=1)[:, None]
    # Excess squared distance over the nearest centroid = 2 * distance to the boundary * distance between centroids.
    centroid_distances = np.sqrt(squared_distances(centroids, centroids).clip(min=0))[
        nearest[:, 0]
    ]
    max_excess = (
        2 * centroid_distances * reach / np.sqrt(split["dimensions"][0].as_py())
        + 2 * TIE_TOLERANCE
    )
    is_near = distances - np.take_along_axis(distances, nearest, axis=1) <= max_excess
    is_home = rows["is_home"].to_numpy()
    row, child = np.nonzero(is_near & ((child_ids >= nearest) | ~is_home[:, None]))
    routed = rows.drop_columns(["cell", "is_home", "draw"]).take(row)
    cells = pc.binary_join_element_wise(
        rows["cell"].take(row), pa.array(child).cast(pa.string()), "/"
    )
    return routed.append_column("cell", cells).append_column(
        "is_home", [is_home[row] & (child == nearest[row, 0])]
    )


def _split_once(oversized: DataFrame, cell_size: int, reach: float) -> DataFrame:
    """Split oversized cells by one level. Each row must include its cell's ``homes`` and ``blocks`` counts."""
    hashed = oversized.withColumn(
        "draw", F.pmod(F.xxhash64("vec_id", "cell"), F.col("homes"))
    )
    splits = (
        hashed.filter(F.col("is_home") & (F.col("draw") < SAMPLE_ROWS))
        .groupBy("cell")
        .applyInArrow(
            lambda sample: _fit_split(sample, cell_size),
            "cell string, blocks bigint, centres array<array<double>>, dimensions double",
        )
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    blocks = hashed.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    ).groupBy("cell", "block")
    return blocks.cogroup(splits.groupBy("cell", "block")).applyInArrow(
        lambda rows, split: _route(rows, split, reach),
        oversized.drop("homes", "blocks").schema,
    )


def split_into_cells(vectors: DataFrame, cell_size: int, reach: float) -> DataFrame:
    """Split each ``cell`` of rows with ``vec_id`` and ``embedding`` until it has at most ``cell_size`` home vectors.

    Adds ``is_home``, which is false for replicas. Vectors within ``reach / sqrt(dimensions)`` of a boundary are
    replicated, since a step of length ``reach`` in a direction typical of the cell can cross it from that distance.
    Each split is fitted on a sample of up to about ``SAMPLE_ROWS`` of the cell's vectors and applied to all of them.
    """
    rows = vectors.withColumn("is_home", F.lit(True))
    finished_levels = []
    while True:
        num_blocks = F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")
        cell_sizes = rows.groupBy("cell").agg(
            F.count_if("is_home").alias("homes"), num_blocks
        )
        oversized = materialize(
            cell_sizes.filter(F.col("homes") > cell_size), "crowded-cells"
        )
        if not oversized.count():
            break
        with_sizes = join_large_lookup(
            rows, oversized, ["cell"], spread_by=["vec_id"], how="left"
        )
        finished_levels.append(
            with_sizes.filter("homes IS NULL").drop("homes", "blocks")
        )
        rows = materialize(
            _split_once(with_sizes.filter("homes IS NOT NULL"), cell_size, reach),
            "cells",
        )
    for level in finished_levels:
        rows = rows.unionByName(level)
    return rows
