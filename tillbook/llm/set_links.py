"""Verify candidate groups by exact Jaccard similarity, without materializing all pairs.

1. Compare every member with its group's leader. Matches are connected through the leader and need
   no pairwise comparison, so a highly similar group of any size costs one comparison per member.
2. Prune outliers that have too many unique shingles to be similar to any other member.
3. Compare the remaining outliers with all members, tile by tile. Only their differences from the
   leader are shuffled, which is enough to compute exact intersection sizes. Each tile returns a
   spanning forest rather than every matching pair.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import component_roots, from_lists, offsets_to_row_indices
from tillbook.llm.grouping import deal_into_tiles
from tillbook.operators.joins import lookup
from tillbook.session import materialize

# For block sizing, this many differing shingles count as one additional member.
_SHINGLES_PER_PLACE = 1024
_COLUMNS_PER_BATCH = 2048


def confirm_links(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    """Return edges with the same connected components as the similar pairs of each group.

    Args:
        members: distinct rows of ``leader`` and ``node``.
        shingle_sets: the ``shingles`` of every ``node`` and leader in ``members``.
        threshold: minimum Jaccard similarity for an edge.
        block_size: approximate maximum number of members per block. A task compares two blocks.
    """
    leaders = shingle_sets.selectExpr("node AS leader", "shingles AS centre")
    member_sets = lookup(members.where("node != leader"), shingle_sets, "node", "inner")
    diffs = lookup(member_sets, leaders, "leader", "inner").selectExpr(
        "leader",
        "node",
        "bigint(size(shingles)) AS size",
        "array_except(shingles, centre) AS added",
        "array_except(centre, shingles) AS removed",
    )
    matches_leader = _meets_jaccard_threshold(
        F.expr("size - size(added)"), F.expr("size + size(removed)"), threshold
    )
    diffs = materialize(diffs.withColumn("linked", matches_leader))

    def link_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        return _spanning_links(tile, key[1].as_py(), key[2].as_py(), threshold)

    tiles = _build_tiles(_prune_unmatchable_members(diffs, threshold), block_size)
    outlier_edges = tiles.groupBy("leader", "low", "high").applyInArrow(
        link_tile, "a long, b long"
    )
    return diffs.where("linked").select("leader", "node").union(outlier_edges)


def _meets_jaccard_threshold(
    intersection: Column | np.ndarray, union: Column | np.ndarray, threshold: Fraction
):
    return intersection * threshold.denominator >= union * threshold.numerator


def _prune_unmatchable_members(diffs: DataFrame, threshold: Fraction) -> DataFrame:
    """Drop members whose unique shingles alone rule out a match with any other member."""
    unique_counts = (
        diffs.select("leader", "node", F.explode("added").alias("shingle"))
        .groupBy("leader", "shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
        .where("holders = 1")
        .groupBy("leader", "node")
        .agg(F.count("*").alias("private"))
    )
    unresolved_groups = (
        diffs.groupBy("leader")
        .agg(
            F.min("size").alias("smallest"),
            F.expr("count(*) > 1 AND NOT every(linked) AS open"),
        )
        .where("open")
    )
    candidates = lookup(diffs, unresolved_groups, "leader", "inner").join(
        unique_counts, ["leader", "node"], "left"
    )
    n_unique = F.zeroifnull("private")
    max_intersection = F.col("size") - n_unique
    can_match = _meets_jaccard_threshold(
        max_intersection, F.greatest("smallest", max_intersection) + n_unique, threshold
    )
    return materialize(
        candidates.where(can_match).selectExpr(
            "leader", "node", "size", "linked", "concat(added, removed) AS changes"
        )
    )


def _build_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Assign members to blocks, outliers first, and build the block pairs that involve outliers."""
    block_fraction = f"(1 + size(changes) / {_SHINGLES_PER_PLACE}) / {block_size}"
    block_counts = members.groupBy("leader").agg(
        F.expr(f"ceil(sum(IF(linked, 0, {block_fraction}))) AS outer_blocks"),
        F.expr(f"ceil(sum(IF(linked, {block_fraction}, 0))) AS inner_blocks"),
    )
    block_expr = (
        "IF(linked, outer_blocks + pmod(xxhash64(node), inner_blocks),"
        " pmod(xxhash64(node), outer_blocks))"
    )
    joined = lookup(members, block_counts.where("outer_blocks > 0"), "leader", "inner")
    n_paired_blocks = F.expr("outer_blocks + IF(linked, 0, inner_blocks)")
    tiles = deal_into_tiles(
        joined.withColumn("block", F.expr(block_expr)), n_paired_blocks
    )
    return tiles.select("leader", "low", "high", "block", "node", "size", "changes")


def _spanning_links(
    tile: pa.Table, low: int, high: int, threshold: Fraction
) -> pa.Table:
    block, nodes, sizes = (tile[name].to_numpy() for name in ("block", "node", "size"))
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    changes, offsets = from_lists(tile["changes"])

    # The symmetric difference of two sets equals that of their differences from the leader.
    counts = np.diff(offsets)
    sym_diff = (
        counts[left, None]
        + counts[right]
        - 2 * _intersection_sizes(changes, offsets, left, right)
    )
    intersection = (sizes[left, None] + sizes[right] - sym_diff) // 2
    a, b = np.nonzero(
        _meets_jaccard_threshold(intersection, intersection + sym_diff, threshold)
    )

    roots = component_roots(len(nodes), left[a], right[b])
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"a": nodes[non_roots], "b": nodes[roots[non_roots]]})


def _intersection_sizes(
    values: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the pairwise intersection sizes between the ``left`` and ``right`` sets."""
    order = np.argsort(values)
    _, counts = np.unique(values[order], return_counts=True)
    rows = offsets_to_row_indices(offsets)[order][np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    columns = np.repeat(np.arange(len(counts)), counts)

    intersections = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(counts), _COLUMNS_PER_BATCH):
        width = min(_COLUMNS_PER_BATCH, len(counts) - start)
        batch = slice(*np.searchsorted(columns, [start, start + width]))
        incidence = np.zeros((len(offsets) - 1, width), np.float32)
        incidence[rows[batch], columns[batch] - start] = 1
        intersections += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersections
