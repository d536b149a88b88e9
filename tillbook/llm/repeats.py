"""Exact substring deduplication: keep only the first occurrence of each long repeated passage.

Sorting all suffixes would shuffle many times the corpus size, and few of them are relevant. Hashed
anchors first narrow the search to candidate spans that can contain a repeat, then to the positions
where one can start. Only those suffixes are sorted, by their actual bytes, and the LCP interval
tree over them yields the maximal repeats with all their occurrences.

Texts are processed as UTF-8 bytes, null texts are treated as empty, and repeats never cross
document boundaries. Documents are ordered by ``doc_id`` (nulls first), then by text hash. Rows that
match on both count as one document, and each receives its result. Other columns are ignored,
regardless of their names.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.anchors import filter_left_diverse_windows, find_repeated_windows
from tillbook.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)
from tillbook.llm.spans import ALL_SPANS, coverage_mask, merge_spans
from tillbook.llm.suffix_array import (
    LEFT_DIVERSE,
    find_maximal_repeats,
    build_suffix_array,
)
from tillbook.llm.texts import document_key, limit_arrow_batch_size, map_slices
from tillbook.operators.joins import lookup
from tillbook.session import materialize, session_defaults

_DOCUMENT_FIELD = "document struct<doc_id: long, text_hash: long>"
# Maximum suffix starts per segment when a candidate span exceeds max_nesting and is split.
_CROWDED_PART = 8
# Every step is materialized, so its shuffle files can be deleted without waiting for GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Repeat detection and partitioning settings. Only ``min_length`` affects what is removed.

    Attributes:
        min_length: minimum length of a repeat, in bytes.
        max_nesting: maximum number of suffixes in an unsplit candidate span. Suffixes overlap, so
            their total size grows quadratically with their count. A span over the limit is split
            every few suffixes and wherever it repeats itself. A repeat that crosses a split is
            reported as overlapping parts.
        block_size: number of suffixes scanned per task.
        fan_in: number of blocks whose open intervals are scanned together in the next step.
    """

    min_length: int = 100
    max_nesting: int = 32
    block_size: int = 1 << 16
    fan_in: int = 256

    def __post_init__(self) -> None:
        if min(self.min_length, self.max_nesting, self.block_size, self.fan_in - 1) < 1:
            raise ValueError("sizes must be at least 1, and fan_in at least 2")

    @property
    def reaches(self) -> list[int]:
        """The anchor reach for each pass, from sparse anchors down to one anchor per window."""
        return sorted(
            {self.min_length * 3 // 5 or 1, self.min_length // 10 or 1, 1}, reverse=True
        )


DEFAULT_SEARCH = RepeatSearchConfig()


@dataclass(frozen=True)
class Repeats:
    """The maximal repeats of a corpus. Groups nest, so occurrences are stored as rank ranges.

    Attributes:
        suffixes: one row per suffix array ``rank``, with its ``document`` and ``starts`` offsets.
        groups: one row per repeat, with its ``length``, the rank range of its occurrences
            (``first`` to ``last``) and the rank of the earliest occurrence (``origin``).
    """

    suffixes: DataFrame
    groups: DataFrame
    search: RepeatSearchConfig

    def occurrences(self) -> DataFrame:
        """Return one row per occurrence of each group, identified by ``first`` and ``length``."""
        ranks = self._group_blocks().repartition("block", "first", "length")
        ranks = ranks.withColumn("rank", F.expr("explode(sequence(low, high))"))
        return ranks.join(self.suffixes, "rank").selectExpr(
            "first",
            "length",
            "document.doc_id",
            "explode(starts) AS start",
            "rank = origin AS is_origin",
        )

    def later_copies(self) -> DataFrame:
        """Return the duplicate ``spans`` per ``document``, excluding each group's earliest."""

        def max_length_per_rank(groups: pa.Table) -> pa.Table:
            groups = groups.sort_by("length").select(
                ["low", "high", "origin", "length"]
            )
            lows, highs, origins, lengths = (
                column.to_numpy() for column in groups.columns
            )
            base = lows.min()
            longest = np.zeros(highs.max() + 1 - base, np.int32)
            intervals = np.stack(
                [lows - base, highs + 1 - base, origins - base, lengths], 1
            )
            for lo, hi, origin, length in intervals.tolist():
                longest[lo : min(max(origin, lo), hi)] = longest[
                    max(origin + 1, lo) : hi
                ] = length
            indices = np.flatnonzero(longest)
            return pa.table({"rank": indices + base, "length": longest[indices]})

        blocks = self._group_blocks().groupBy("block")
        duplicates = blocks.applyInArrow(max_length_per_rank, "rank long, length int")
        spans = F.expr(
            "transform(starts, start -> shiftleft(bigint(start), 32) + start + length)"
        )
        duplicate_spans = duplicates.join(self.suffixes, "rank").withColumn(
            "spans", spans
        )
        return duplicate_spans.groupBy("document").agg(F.expr(f"{ALL_SPANS} AS spans"))

    def _group_blocks(self) -> DataFrame:
        """Explode each group into one row per block it overlaps, with ranks ``low`` to ``high``."""
        size = self.search.block_size
        blocks = F.expr(f"explode(sequence(first div {size}, last div {size}))")
        return self.groups.withColumn("block", blocks).selectExpr(
            "*",
            f"greatest(first, block * {size}) AS low",
            f"least(last, (block + 1) * {size} - 1) AS high",
        )


def find_repeats(
    documents: DataFrame, config: RepeatSearchConfig = DEFAULT_SEARCH
) -> Repeats:
    """Find the maximal repeats in (doc_id, text) rows.

    A maximal repeat occurs at least twice and cannot be extended in all of its occurrences, which
    may overlap or share a document. Empty input, or input with only short texts, yields no groups.
    """
    limit_arrow_batch_size(documents.sparkSession)
    with session_defaults(documents.sparkSession, _SHUFFLE_CLEANUP_CONF):
        candidates = _find_candidate_spans(_prepare_texts(documents), config)
        for reach in config.reaches:
            windows = filter_left_diverse_windows(
                candidates.drop("document", "start"), config.min_length, reach
            )
            candidates = materialize(candidates.drop("windows").join(windows, "key"))
        suffixes, n_suffixes = build_suffix_array(_build_suffixes(candidates, config))
        groups = find_maximal_repeats(
            suffixes, n_suffixes, config.min_length, config.block_size, config.fan_in
        )
    positions = suffixes.selectExpr(
        "rank", "document", "array_prepend(again, start) AS starts"
    )
    return Repeats(positions, groups, config)


def remove_repeats(
    documents: DataFrame, config: RepeatSearchConfig = DEFAULT_SEARCH
) -> DataFrame:
    """Remove all but the earliest occurrence of each repeat found in the original texts.

    Returns:
        One row per input row, with ``doc_id``, ``n_bytes``, the merged and sorted ``removed`` spans
        and the ``kept`` bytes. Removal may split a character; ``make_valid_utf8`` repairs that.
    """
    duplicates = (
        find_repeats(documents, config)
        .later_copies()
        .withColumnRenamed("document", "key")
    )
    joined = lookup(_prepare_texts(documents), duplicates, "key").select(
        "key.doc_id", "bytes", "spans"
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: int, end: int>>, kept binary"
    return joined.mapInArrow(map_slices(_remove_spans, "bytes"), schema)


def _prepare_texts(documents: DataFrame) -> DataFrame:
    df = documents.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")
    return df.select(document_key(df).alias("key"), F.expr("binary(text) AS bytes"))


def _find_candidate_spans(texts: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Extract document spans that cover all repeated windows, and assign each a new ``key``."""
    overlap = config.min_length - 1
    names = ["document", "start", "bytes"]

    def extract_spans(texts: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = from_binary(texts["bytes"])
        rows, starts, ends = merge_spans(texts["windows"])
        sizes = ends - starts + overlap
        content = to_binary(
            data[concat_ranges(offsets[rows] + starts, sizes)],
            lengths_to_offsets(sizes),
        )
        return pa.record_batch([texts["key"].take(rows), starts, content], names)

    if not texts.groupBy("key").count().where("count > 1").isEmpty():
        texts = materialize(texts.dropDuplicates(["key"]))
    matched = texts.join(
        find_repeated_windows(texts, config.min_length, config.reaches[0]), "key"
    )
    candidates = matched.mapInArrow(
        map_slices(extract_spans, "bytes"),
        f"{_DOCUMENT_FIELD}, start int, bytes binary",
    )
    return materialize(candidates.withColumn("key", F.monotonically_increasing_id()))


def _build_suffixes(candidates: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Build a suffix from each of a candidate span's ``windows`` up to its end or next split.

    A suffix that occurs more than once in a span produces two rows. The second lists any remaining
    start offsets in ``again``.
    """
    fields = f"{_DOCUMENT_FIELD}, start int, again array<int>, left int, suffix binary"
    arrow_schema = to_arrow_schema(StructType.fromDDL(fields))

    def extract_suffixes(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = from_binary(batch["bytes"])
        content = data.tobytes()
        starts = np.flatnonzero(coverage_mask(batch["windows"], offsets))
        row_bounds = np.searchsorted(starts, offsets).tolist()
        starts = starts.tolist()
        shifts = (batch["start"].to_numpy() - offsets[:-1]).tolist()
        records = []
        for row, (low, high) in enumerate(pairwise(offsets.tolist())):
            positions = defaultdict(list)
            for segment_starts, end in _split_span(
                content, starts[row_bounds[row] : row_bounds[row + 1]], high, config
            ):
                for start in segment_starts:
                    left = content[start - 1] if start > low else LEFT_DIVERSE
                    positions[left, content[start:end]].append(start + shifts[row])
                low = end - config.min_length + 1
            records += [(row, pos[0], [], *suffix) for suffix, pos in positions.items()]
            records += [
                (row, pos[1], pos[2:], *suffix)
                for suffix, pos in positions.items()
                if len(pos) > 1
            ]
        rows, *columns = zip(*records)
        return pa.record_batch(
            [batch["document"].take(list(rows)), *columns], schema=arrow_schema
        )

    return candidates.mapInArrow(map_slices(extract_suffixes, "bytes", 1 << 18), fields)


def _split_span(
    content: bytes, starts: list[int], end: int, config: RepeatSearchConfig
) -> Iterator[tuple[list[int], int]]:
    """Split a candidate span into segments, yielding each one's suffix starts and end offset.

    Splits fall on windows whose occurrences are all in the suffix array, so no duplicate of a
    segment is missed.
    """
    segment_starts, seen = starts[:1], set()
    if len(starts) <= config.max_nesting:
        segment_starts, starts = starts, []
    for start in starts[1:]:
        window = content[start : start + config.min_length]
        if (
            len(segment_starts) == min(config.max_nesting, _CROWDED_PART)
            or window in seen
        ):
            yield segment_starts, start + config.min_length - 1
            segment_starts = []
        segment_starts.append(start)
        seen.add(window)
    yield segment_starts, end


def _remove_spans(texts: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = from_binary(texts["bytes"])
    rows, starts, ends = merge_spans(texts["spans"])
    span_offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    retained = data[~coverage_mask(texts["spans"], offsets)]
    return pa.record_batch(
        {
            "doc_id": texts["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": pa.ListArray.from_arrays(span_offsets, spans),
            "kept": to_binary(
                retained, offsets - lengths_to_offsets(ends - starts)[span_offsets]
            ),
        }
    )
