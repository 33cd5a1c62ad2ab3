"""Connected components by iterative graph contraction.

Each node is mapped to the node with the lowest hash among itself and its neighbours, and edge endpoints are
relabelled to match. Each new hash ordering eliminates a constant fraction of the nodes regardless of topology, so even
a long chain takes O(log n) passes over a shrinking edge set (Bögeholz, Brand and Todor, "In-database
connected component analysis", ICDE 2020). Neighbours are aggregated rather than collected, and the joins are salted,
so high-degree nodes don't cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.operators.sizing import join_large_lookup
from tallyweir.workspace import materialize

# Two passes with the same ordering contract a star of any size; reordering on every pass would only halve it each time.
PASSES_PER_ORDER = 2


def _moves(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to a ``target``: the node with the lowest hash among itself and its neighbours."""
    endpoints = [
        F.struct(F.xxhash64(col, F.lit(seed)).alias("order"), F.col(col).alias("id"))
        for col in edges.columns
    ]
    return (
        edges.select(
            F.explode(F.array(*edges.columns)).alias("node"),
            F.least(*endpoints).alias("first"),
        )
        .groupBy("node")
        .agg(F.min_by("first.id", "first.order").alias("target"))
    )


def _remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their targets. Nodes missing from ``mapping`` are unchanged."""
    lookup = mapping.select(
        F.col("node").alias(column), F.col("target").alias("_target")
    )
    joined = join_large_lookup(df, lookup, [column], spread_by=df.columns, how="left")
    return joined.withColumn(column, F.coalesce("_target", column)).drop("_target")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    ordered = edges.select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    )
    return ordered.filter(F.col("left") != F.col("right")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(left, right)`` with its ``component``, identified by a member node.

    Nodes that have only self-loops are omitted.
    """
    edges = materialize(_simplify_edges(edges), "edges")
    mappings = []
    while not mappings or edges.count():
        mapping = _moves(edges, seed=len(mappings) // PASSES_PER_ORDER)
        mappings.append(materialize(_remap_nodes(mapping, "target", mapping), "moves"))
        edges = materialize(
            _simplify_edges(
                _remap_nodes(
                    _remap_nodes(edges, "left", mappings[-1]), "right", mappings[-1]
                )
            ),
            "edges",
        )
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = materialize(_remap_nodes(mapping, "target", labels), "labels")
    return labels.select("node", F.col("target").alias("component"))
