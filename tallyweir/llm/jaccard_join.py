"""Exact Jaccard similarity self-join over word shingles, using prefix filtering and prefix trees.

Sufficiently similar sets must share one of their rarest tokens (Xiao, Wang, Lin and Yu, "Efficient similarity joins
for near duplicate detection", 2008). Each such token routes its sets to the shard of one *anchor*, the set with the
highest ``commonness`` that contains it. Near duplicates share anchors, so even a large set is replicated to few shards.
Each shard is split into tiles of bounded weight, and each tile is joined in a single task using a prefix tree.

Text is split on ASCII whitespace and ASCII letters are lowercased. Shingles are compared by their 57-bit hashes.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.llm.arrays import local_connected_components
from tallyweir.llm.frames import with_component_id
from tallyweir.llm.set_trie import similar_sets
from tallyweir.llm.shingles import ordered_sets
from tallyweir.operators.sizing import join_large_lookup
from tallyweir.workspace import materialize

# Token budget for one side of a tile. Each set adds a fixed overhead, which also bounds the number of sets.
PART_TOKENS = 2**17
SET_OVERHEAD_TOKENS = 256
TILE_KEYS = ["anchor", "part", "probe_part"]
EDGE_SCHEMA = (
    "anchor bigint, set_id bigint, other_set bigint, left bigint, right bigint"
)


def _shard_members(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Assign sets to shards as ``anchor, set_id, weight`` rows, such that any two similar sets share an anchor."""
    num_shared, size = F.size("tokens"), F.col("size")
    prefix = F.slice(
        "tokens", 1, (num_shared - F.ceil(size * threshold_pct / 100) + 1).cast("int")
    )
    postings = sets.select("*", F.posexplode(prefix).alias("place", "token")).select(
        "token",
        "set_id",
        "size",
        "commonness",
        (num_shared + SET_OVERHEAD_TOKENS).alias("weight"),
        (num_shared - F.col("place")).cast("bigint").alias("remaining"),
    )
    # The smaller set of a pair must overlap on a larger fraction of its tokens, so a shorter prefix is enough.
    can_be_smaller = (100 + threshold_pct) * F.col(
        "remaining"
    ) >= 2 * threshold_pct * size
    token_stats = postings.groupBy("token").agg(
        F.max_by(
            "set_id", F.when(can_be_smaller, F.struct("commonness", "set_id"))
        ).alias("anchor"),
        F.min(F.when(can_be_smaller, size)).alias("smallest"),
        F.count("*").alias("sets"),
    )
    prefix_tokens = materialize(
        token_stats.filter("sets > 1 AND anchor IS NOT NULL").drop("sets"),
        "prefix-tokens",
    )
    return (
        join_large_lookup(
            postings.drop("commonness"), prefix_tokens, ["token"], spread_by=["set_id"]
        )
        .filter(
            (100 + threshold_pct) * F.col("remaining")
            >= threshold_pct * (size + F.col("smallest"))
        )
        .select("anchor", "set_id", "weight")
        .distinct()
    )


def _count_parts(members: DataFrame, name: str) -> DataFrame:
    """Return the number of bounded-weight partitions needed for each anchor's members, as column ``name``."""
    num_parts = F.least(F.ceil(F.sum("weight") / PART_TOKENS), F.count("*"))
    return members.groupBy("anchor").agg(num_parts.alias(name))


def _assigned_part(num_parts_col: str) -> Column:
    return F.pmod(F.xxhash64("set_id"), F.col(num_parts_col))


def _all_parts(num_parts_col: str) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), F.col(num_parts_col) - 1)


def _build_shards(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the shard members, each with its shard's partition count in ``parts``."""
    members = materialize(_shard_members(sets, threshold_pct), "shard-members")
    return materialize(
        join_large_lookup(
            members, _count_parts(members, "parts"), ["anchor"], spread_by=["set_id"]
        ),
        "shards",
    )


def _self_join_tiles(shards: DataFrame) -> DataFrame:
    """Build the tiles that join each shard partition with itself and with the shard's anchor."""
    parts = F.when(F.col("set_id") == F.col("anchor"), _all_parts("parts")).otherwise(
        F.array(_assigned_part("parts"))
    )
    partitioned = shards.withColumn("part", F.explode(parts))
    return partitioned.selectExpr(
        "anchor",
        "part",
        "0L AS probe_part",
        "set_id",
        "true AS stored",
        "true AS probing",
    )


def _probe_tiles(shards: DataFrame, probes: DataFrame) -> DataFrame:
    """Build the tiles that join ``probes``, a subset of ``shards``, with every partition of their shards."""
    probe_parts = _count_parts(probes, "probe_parts")
    build_side = join_large_lookup(
        shards, probe_parts, ["anchor"], spread_by=["set_id"]
    )
    build_side = build_side.withColumn("part", _assigned_part("parts")).withColumn(
        "probe_part", F.explode(_all_parts("probe_parts"))
    )
    probe_side = join_large_lookup(
        probes, probe_parts, ["anchor"], spread_by=["set_id"]
    )
    probe_side = probe_side.withColumn(
        "part", F.explode(_all_parts("parts"))
    ).withColumn("probe_part", _assigned_part("probe_parts"))
    return build_side.selectExpr(
        *TILE_KEYS, "set_id", "true AS stored", "false AS probing"
    ).union(
        probe_side.selectExpr(
            *TILE_KEYS, "set_id", "false AS stored", "true AS probing"
        )
    )


def _tile_links(tile: pa.Table, threshold_pct: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of all similar pairs between a tile's build side and probe side."""
    tokens = tile["tokens"].combine_chunks()
    ragged_tokens = pc.list_value_length(tokens).to_numpy(), tokens.flatten().to_numpy()
    sides = (np.flatnonzero(tile[side].to_numpy()) for side in ("stored", "probing"))
    left = [np.empty(0, np.int64)]
    right = [np.empty(0, np.int64)]
    for build_row, probe_rows in similar_sets(
        *ragged_tokens, tile["size"].to_numpy(), *sides, threshold_pct
    ):
        left.append(np.full(len(probe_rows), build_row))
        right.append(probe_rows)
    return np.concatenate(left), np.concatenate(right)


def _join_tiles(
    tiles: DataFrame, sets: DataFrame, threshold_pct: int, as_stars: bool
) -> DataFrame:
    """Return each tile's edges from ``set_id`` to ``other_set``, with their document ids as ``left`` and ``right``.

    With ``as_stars``, each connected component is reduced to a star graph, rooted at the anchor if it contains it.
    """

    def join_tile(tile: pa.Table) -> pa.Table:
        ids = tile["set_id"].to_numpy()
        anchor = tile["anchor"][0].as_py()
        tile = tile.take(np.lexsort((ids, ids != anchor)))
        left, right = _tile_links(tile, threshold_pct)
        if as_stars:
            left, right = np.arange(len(tile)), local_connected_components(
                len(tile), left, right
            )
        endpoints = [
            tile[name].take(indices)
            for name in ("set_id", "doc_id")
            for indices in (left, right)
        ]
        edges = pa.table(
            [tile["anchor"].take(left), *endpoints],
            ["anchor", "set_id", "other_set", "left", "right"],
        )
        return edges.filter(left != right)

    tiles_with_tokens = tiles.join(
        sets.select("set_id", "doc_id", "size", "tokens"), "set_id"
    )
    return tiles_with_tokens.groupBy(*TILE_KEYS).applyInArrow(join_tile, EDGE_SCHEMA)


def _linkable_sets(
    docs: DataFrame, shingle_size: int, threshold_pct: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all shingle sets, the candidate sets that may have a match, and the exact duplicates."""
    if shingle_size < 1 or not 0 < threshold_pct <= 100:
        raise ValueError(
            "shingles need at least one word, and the similarity must be from 1 to 100 percent"
        )
    sets, duplicates = ordered_sets(docs, shingle_size, threshold_pct)
    return sets, sets.filter(F.col("commonness") > 0), duplicates


def similar_pairs(
    docs: DataFrame, shingle_size: int = 5, threshold_pct: int = 80
) -> tuple[DataFrame, DataFrame]:
    """Return the full join as ``(pairs, duplicates)``. See ``duplicate_groups`` for matching rules and edge cases.

    ``duplicates`` maps a ``doc_id`` to the ``original`` with identical text. ``pairs`` lists each similar pair of the
    remaining documents once, with ``left < right``, so it grows quadratically with the size of a near-duplicate group.
    """
    _, sets, duplicates = _linkable_sets(docs, shingle_size, threshold_pct)
    shards = _build_shards(sets, threshold_pct)
    edges = _join_tiles(
        _probe_tiles(shards, shards), sets, threshold_pct, as_stars=False
    )
    return (
        edges.filter(F.col("left") < F.col("right")).select("left", "right").distinct(),
        duplicates,
    )


def duplicate_groups(
    docs: DataFrame, shingle_size: int = 5, threshold_pct: int = 80
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its component.

    A document's shingles are the distinct ``shingle_size``-word n-grams of its full ``text``; a shorter text forms a
    single shingle. Two documents match if their Jaccard similarity is at least ``threshold_pct`` percent. Null or
    blank text has no shingles and never matches. Rows with a null id are dropped. Rows sharing an id are treated as one
    document, which matches through any of its texts and reports the largest shingle count. Other columns are ignored.

    The groups are exact, but redundant comparisons are skipped: shard members already connected to the anchor within
    their own partition do not probe other partitions. A very large near-duplicate group therefore takes linear time.
    """
    all_sets, sets, duplicates = _linkable_sets(docs, shingle_size, threshold_pct)
    shards = _build_shards(sets, threshold_pct)
    local_edges = materialize(
        _join_tiles(_self_join_tiles(shards), sets, threshold_pct, as_stars=True),
        "near-edges",
    )
    anchored = local_edges.filter("other_set = anchor").select("anchor", "set_id")
    unanchored = shards.filter("parts > 1 AND set_id != anchor").join(
        anchored, ["anchor", "set_id"], "left_anti"
    )
    cross_edges = _join_tiles(
        _probe_tiles(shards, materialize(unanchored, "unsettled")),
        sets,
        threshold_pct,
        as_stars=True,
    )
    edges = (
        local_edges.union(cross_edges)
        .select("left", "right")
        .union(duplicates.select("doc_id", "original"))
    )
    return with_component_id(
        all_sets.groupBy("doc_id").agg(F.max("size").alias("n_shingles")),
        "doc_id",
        edges,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, threshold_pct: int = 80
) -> DataFrame:
    """Keep one row, with all its columns, for the smallest ``doc_id`` in each group from ``duplicate_groups``.

    Among rows sharing an id, the one whose text sorts first is kept. Rows with a null id are ungrouped and always kept.
    """
    groups = duplicate_groups(docs, shingle_size, threshold_pct)
    duplicate_ids = materialize(
        groups.filter("doc_id != component_id").select("doc_id"), "near-duplicates"
    )
    has_id = F.col("doc_id").isNotNull()
    # Deduplicate by id first, so a hot key cannot skew the join and the join needs no additional shuffle.
    unique_docs = (
        docs.filter(has_id)
        .groupBy("doc_id")
        .agg(F.min_by(F.struct("*"), F.struct("text")).alias("row"))
    )
    return docs.filter(~has_id).unionByName(
        unique_docs.join(duplicate_ids, "doc_id", "left_anti").select("row.*")
    )
