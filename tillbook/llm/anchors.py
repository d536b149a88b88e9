"""Find candidate spans and start positions of long repeats without shuffling one row per byte.

A window is ``length`` consecutive bytes. Its anchor (minimizer) is the substring with the lowest
hash among its ``num_kmers`` substrings of ``length - num_kmers + 1`` bytes (Roberts et al.,
"Reducing storage requirements for biological sequence comparison", 2004). Adjacent windows usually
share an anchor and identical windows always do, so a unique anchor prunes a whole span of windows.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import GOLDEN_GAMMA, from_binary, mix64, to_lists
from tillbook.llm.bloom import BloomFilter
from tillbook.llm.spans import ALL_SPANS, coverage_mask
from tillbook.llm.texts import map_slices
from tillbook.llm.words import Words
from tillbook.operators.joins import lookup
from tillbook.session import materialize

# Number of windows hashed per block, chosen so that the arrays fit in the CPU cache.
_STEP = 15_000
_POSITION_MASK = np.uint64((1 << 24) - 1)


def find_repeated_windows(
    texts_df: DataFrame, length: int, num_kmers: int
) -> DataFrame:
    """Return candidate ``windows`` spans per ``key`` of (key, bytes) rows, covering all repeats."""
    counts_by_hash = _count_anchors(
        texts_df, length, num_kmers, with_contexts=False
    ).groupBy("hash")
    repeated_df = counts_by_hash.agg(F.expr("sum(uses) AS uses")).where("uses > 1")
    return _find_windows_for_anchors(repeated_df, texts_df, length, num_kmers)


def filter_left_diverse_windows(
    texts_df: DataFrame, length: int, num_kmers: int
) -> DataFrame:
    """Filter the ``windows`` of (key, bytes, windows) rows to possible starts of maximal repeats.

    A window is kept if its anchor has differing left contexts, or is repeated and occurs at the
    start of a text. All occurrences of a window are therefore kept or dropped together. When
    ``num_kmers`` is 1, each window is its own anchor.
    """
    contexts_differ = "bool_or(context IS NULL) OR min(context) < max(context)"
    counts_by_hash = _count_anchors(
        texts_df, length, num_kmers, with_contexts=True
    ).groupBy("hash")
    diverse_df = counts_by_hash.agg(
        F.expr(f"sum(uses) > 1 AND ({contexts_differ}) AS is_diverse")
    ).where("is_diverse")
    return _find_windows_for_anchors(diverse_df, texts_df, length, num_kmers)


def _count_anchors(
    texts_df: DataFrame, length: int, num_kmers: int, with_contexts: bool
) -> DataFrame:
    """Count the occurrences (``uses``) of each anchor ``hash`` within each slice of texts.

    The optional ``context`` column is a hash of the bytes preceding the anchor. It is null if they
    differ between occurrences or are truncated by the start of a text.
    """

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = from_binary(batch["bytes"])
        *_, positions, hashes = find_minimizers(
            data, _get_window_starts(batch, offsets, length), length, num_kmers
        )
        if not with_contexts:
            return pa.record_batch(
                list(np.unique_counts(hashes.view(np.int64))), ["hash", "uses"]
            )
        sizes = np.minimum(
            positions - offsets[np.searchsorted(offsets, positions, "right") - 1],
            num_kmers,
        )
        contexts = (
            Words(data, positions - sizes, sizes, offsets).hashes().view(np.int64)
        )
        codes, unique_hashes = pd.factorize(hashes.view(np.int64))
        ref_contexts = np.empty_like(unique_hashes)
        ref_contexts[codes] = contexts
        is_diverse = (
            np.bincount(codes, (contexts != ref_contexts[codes]) | (sizes < num_kmers))
            > 0
        )
        columns = [
            unique_hashes,
            np.bincount(codes),
            pa.array(ref_contexts, mask=is_diverse),
        ]
        return pa.record_batch(columns, ["hash", "uses", "context"])

    schema = "hash long, uses long" + ", context long" * with_contexts
    return texts_df.drop("key").mapInArrow(map_slices(count_batch, "bytes"), schema)


def _find_windows_for_anchors(
    anchors_df: DataFrame, texts_df: DataFrame, length: int, num_kmers: int
) -> DataFrame:
    """Return, per ``key``, the spans of windows whose anchor is in ``anchors_df``.

    Rehashing the texts is cheaper than storing and shuffling every anchor position.
    """
    anchors_df = materialize(anchors_df.select("hash"))
    bloom_filter = BloomFilter.of(anchors_df)

    def find_candidate_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Emit one row per (text, anchor) to keep the output small for repetitive texts."""
        data, offsets = from_binary(batch["bytes"])
        starts, ends, _, hashes = find_minimizers(
            data, _get_window_starts(batch, offsets, length), length, num_kmers
        )
        candidates = np.flatnonzero(bloom_filter.might_hold(hashes))
        candidates = candidates[np.argsort(hashes[candidates], kind="stable")]
        starts = starts[candidates]
        ends = ends[candidates]
        hashes = hashes[candidates]
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        starts = starts - offsets[row_indices]
        ends = ends - offsets[row_indices]

        is_group_start, is_span_start = np.ones((2, len(row_indices) + 1), bool)
        is_group_start[1:-1] = (hashes[1:] != hashes[:-1]) | (
            row_indices[1:] != row_indices[:-1]
        )
        is_span_start[1:-1] = is_group_start[1:-1] | (starts[1:] != ends[:-1])
        spans = starts[is_span_start[:-1]] << 32 | ends[is_span_start[1:]]
        return pa.record_batch(
            {
                "key": batch["key"].take(row_indices[is_group_start[:-1]]),
                "hash": hashes[is_group_start[:-1]].view(np.int64),
                "spans": to_lists(spans, np.flatnonzero(is_group_start[is_span_start])),
            }
        )

    schema = f"key {dict(texts_df.dtypes)['key']}, hash long, spans array<long>"
    matched_df = lookup(
        texts_df.mapInArrow(map_slices(find_candidate_spans, "bytes"), schema),
        anchors_df,
        "hash",
        "left_semi",
    )
    return matched_df.groupBy("key").agg(F.expr(f"{ALL_SPANS} AS windows"))


def find_minimizers(
    data: np.ndarray, start_mask: np.ndarray, length: int, num_kmers: int
) -> tuple[np.ndarray, ...]:
    """Group the windows selected by ``start_mask`` into spans that share an anchor.

    Returns:
        Arrays of span starts, span ends (exclusive), anchor positions and anchor hashes.
    """
    results = [(*[np.empty(0, np.int64)] * 3, np.empty(0, np.uint64))]
    for offset in range(0, len(data) - length + 1, _STEP):
        hashes = _substring_hashes(
            data[offset : offset + _STEP + length - 1], length - num_kmers + 1
        )
        # Pack the position into the low bits so that ties resolve to the leftmost substring.
        sort_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        positions = (_sliding_minimum(sort_keys, num_kmers) & _POSITION_MASK).view(
            np.int64
        )
        positions[~start_mask[offset : offset + len(positions)]] = -1
        bounds = np.concatenate(
            [[0], np.flatnonzero(positions[1:] != positions[:-1]) + 1, [len(positions)]]
        )
        valid_spans = np.flatnonzero(positions[bounds[:-1]] >= 0)
        anchors = positions[bounds[valid_spans]]
        results.append(
            (
                bounds[valid_spans] + offset,
                bounds[valid_spans + 1] + offset,
                anchors + offset,
                hashes[anchors],
            )
        )
    return tuple(map(np.concatenate, zip(*results)))


def _substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every ``size``-byte substring by combining hashes of two shorter ones that cover it."""
    covered = 8 if size >= 8 else 1
    hashes = np.ndarray(
        len(data) - covered + 1, f"<u{covered}", data, strides=(1,)
    ).astype(np.uint64)
    while covered < size:
        step = min(covered, size - covered)
        prefix_hashes = hashes[:-step] * GOLDEN_GAMMA
        prefix_hashes ^= prefix_hashes >> 29
        hashes = np.add(prefix_hashes, hashes[step:], out=prefix_hashes)
        covered = covered + step
    return mix64(hashes)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _get_window_starts(
    batch: pa.RecordBatch, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of start positions for ``windows``, or for all full windows if it is absent."""
    if "windows" in batch.column_names:
        return coverage_mask(batch["windows"], offsets)
    sizes = np.diff(offsets)
    tail_sizes = np.minimum(sizes, length - 1)
    return np.repeat(
        np.tile([True, False], len(sizes)),
        np.stack([sizes - tail_sizes, tail_sizes], 1).ravel(),
    )
