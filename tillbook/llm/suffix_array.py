"""A distributed enhanced suffix array, and maximal repeat detection on its LCP interval tree.

Sorted suffixes that share a prefix are contiguous. These longest common prefix (LCP) intervals form
a tree that can be traversed bottom-up in one pass with a stack. An interval is a maximal repeat if
its suffixes are not all preceded by the same byte (Abouelhoda, Kurtz and Ohlebusch, "Replacing
suffix trees with enhanced suffix arrays", 2004). Each task scans one block of ranks and emits a few
summary leaves for intervals that touch the block boundary, so an interval can span any number of
blocks.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import from_binary, lengths_to_offsets, concat_ranges
from tillbook.llm.texts import iter_text_slices
from tillbook.operators.groups import union_all
from tillbook.operators.ordered import OrderedRows
from tillbook.session import materialize

# Sentinel for the preceding byte when there is none, or when it differs between suffixes.
LEFT_DIVERSE = -1

_FIELDS = [
    "first",
    "last",
    "length",
    "left",
    "doc_id",
    "text_hash",
    "start",
    "origin",
    "is_group",
]
_NULLS_FIRST = -(2**63)


class Interval(NamedTuple):
    """The suffixes with ranks from ``first`` to ``last``, inclusive.

    Attributes:
        length: their LCP length in bytes or, for a leaf, its LCP length with the previous leaf.
        left: the byte that precedes all of them, or ``LEFT_DIVERSE``.
        earliest: the document, start and rank of the first occurrence in the corpus.
    """

    first: int
    last: int
    length: int
    left: int
    earliest: tuple[int, ...]

    def with_child(self, child: "Interval") -> "Interval":
        """Return this interval extended to include ``child``, which directly follows it."""
        left = self.left if self.left == child.left else LEFT_DIVERSE
        earliest = min(self.earliest, child.earliest)
        return Interval(self.first, child.last, self.length, left, earliest)


def build_suffix_array(suffixes: DataFrame) -> tuple[DataFrame, int]:
    """Return the enhanced suffix array of (document, start, left, suffix) rows and its row count.

    Each row gets a 1-based ``rank``, and ``suffix`` is replaced by ``common``, the LCP length with
    the previous row.
    """
    ordered = OrderedRows.by(
        suffixes, ["suffix", "document", "start"], store=_materialize_with_lcp
    )
    ranked = ordered.numbered("rank").rows
    previous = ranked.where("suffix IS NOT NULL").selectExpr(
        "rank + 1 AS rank", "suffix AS before"
    )
    boundaries = ranked.where("common IS NULL").join(previous, "rank", "left")
    boundaries = boundaries.withColumn(
        "common", F.arrow_udf(common_prefixes, "int")("before", "suffix")
    )
    interior = ranked.where("common IS NOT NULL").drop("suffix")
    return (
        interior.unionByName(materialize(boundaries.select(*interior.columns))),
        ordered.count,
    )


def common_prefixes(ours: pa.Array, theirs: pa.Array) -> pa.Array:
    """Return the LCP length in bytes of each pair of values. Nulls are treated as empty."""
    lengths = [np.empty(0, np.int64)]
    for chunk in iter_text_slices(ours):
        (a, a_offsets), (b, b_offsets) = from_binary(ours[chunk]), from_binary(
            theirs[chunk]
        )
        limits = np.minimum(np.diff(a_offsets), np.diff(b_offsets))
        starts = lengths_to_offsets(limits)[:-1]
        is_mismatch = (
            a[concat_ranges(a_offsets[:-1], limits)]
            != b[concat_ranges(b_offsets[:-1], limits)]
        )
        stops = np.append(np.flatnonzero(is_mismatch), len(is_mismatch))
        lengths.append(
            np.minimum(stops[np.searchsorted(stops, starts)] - starts, limits)
        )
    return pa.array(np.concatenate(lengths), pa.int32())


def find_maximal_repeats(
    suffixes: DataFrame,
    num_suffixes: int,
    min_length: int,
    block_size: int,
    fan_in: int,
) -> DataFrame:
    """Find left-diverse intervals of at least ``min_length`` bytes in ``build_suffix_array`` output.

    Returns:
        ``first`` and ``last`` (the rank range of all occurrences), ``length``, and ``origin``
        (the rank of the earliest occurrence).
    """
    leaves = suffixes.selectExpr(
        "rank AS first",
        "rank AS last",
        f"IF(common < {min_length}, 0, common) AS length",
        "left",
        f"coalesce(document.doc_id, {_NULLS_FIRST}L) AS doc_id",
        "document.text_hash",
        "start",
        "rank AS origin",
    )
    repeat_dfs = []
    while True:
        scanned = materialize(_scan_blocks(leaves, block_size, num_suffixes))
        repeat_dfs.append(
            scanned.where("is_group = 1").select("first", "last", "length", "origin")
        )
        if block_size >= num_suffixes:
            return union_all(*repeat_dfs)
        leaves = scanned.where("is_group = 0")
        block_size = block_size * fan_in


def scan_intervals(leaves: list[Interval]) -> tuple[list[Interval], list[Interval]]:
    """Find the maximal repeats fully contained in a block of consecutive ``leaves``.

    Returns:
        The repeats, and one leaf for each interval that may cross either block boundary. Scanning
        these together with the leaves of adjacent blocks finds all remaining repeats.
    """
    head = child = leaves[0]
    repeats, boundary_leaves, stack = [], [head], []

    def emit_boundary_leaf(interval: Interval, lcp: int) -> None:
        if interval.last > boundary_leaves[-1].last:
            boundary_leaves.append(
                interval._replace(first=boundary_leaves[-1].last + 1, length=lcp)
            )

    for leaf in leaves[1:]:
        while stack and stack[-1].length > leaf.length:
            child = stack.pop().with_child(child)
            if child.first == head.first:
                if child.length <= head.length:
                    emit_boundary_leaf(child, child.length)
                    continue
                boundary_leaves[0] = child._replace(length=head.length)
            if child.left == LEFT_DIVERSE:
                repeats.append(child)
        if stack and stack[-1].length == leaf.length:
            stack[-1] = stack[-1].with_child(child)
        else:
            stack.append(
                Interval(
                    child.first, child.last, leaf.length, child.left, child.earliest
                )
            )
        child = leaf

    for parent, interval in zip(stack[:1] + stack, [*stack, child]):
        emit_boundary_leaf(interval, parent.length)
    return repeats, boundary_leaves


def _scan_blocks(leaves: DataFrame, block_size: int, num_suffixes: int) -> DataFrame:
    def scan_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("first")
        columns = [block[name].to_numpy().tolist() for name in _FIELDS[:-1]]
        intervals = list(map(Interval, *columns[:4], zip(*columns[4:])))
        if intervals[-1].last == num_suffixes:
            intervals.append(intervals[-1]._replace(length=0))
        repeats, boundary_leaves = scan_intervals(intervals)
        records = [(*row[:4], *row.earliest, 1) for row in repeats]
        records += [(*row[:4], *row.earliest, 0) for row in boundary_leaves]
        return pa.table(list(np.array(records, np.int64).T), names=_FIELDS)

    blocks = leaves.withColumn(
        "block", F.expr(f"(first - 1) div {block_size}")
    ).groupBy("block")
    return blocks.applyInArrow(
        scan_block, ", ".join(f"{name} long" for name in _FIELDS)
    )


def _materialize_with_lcp(ordered: DataFrame) -> DataFrame:
    """Compute the LCP lengths of adjacent rows within each batch and materialize the result.

    Only the first and last row of a batch keep ``suffix``, for comparison across batch boundaries.
    """

    def add_lcp(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            suffixes = batch["suffix"]
            lcp_arrays = [
                pa.nulls(1, pa.int32()),
                common_prefixes(suffixes[:-1], suffixes[1:]),
            ]
            is_boundary = np.isin(np.arange(len(batch)), [0, len(batch) - 1])
            with_lcp = batch.drop_columns("suffix").append_column(
                "common", pa.concat_arrays(lcp_arrays)
            )
            yield with_lcp.append_column(
                "suffix", pc.if_else(is_boundary, suffixes, None)
            )

    added_columns = ["int(NULL) AS common", "binary(NULL) AS suffix"]
    return materialize(
        ordered.mapInArrow(
            add_lcp, ordered.drop("suffix").selectExpr("*", *added_columns).schema
        )
    )
