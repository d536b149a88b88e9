"""Group rare spelling variants under frequent words at edit distance 1.

Two distinct words are one insertion, deletion or substitution apart if and only if their common
prefix and suffix lengths sum to at least the longer length minus one. This check is vectorized over
two blocks of words using dense code point matrices. Words are only compared if they match outside
a short edit range. The range is bisected until few words share the remaining characters, so the
cost stays linear in the vocabulary size.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import lengths_to_offsets
from tillbook.operators.graphs import trace_to_roots
from tillbook.operators.groups import union_all
from tillbook.operators.joins import lookup
from tillbook.session import materialize

LATIN_LETTERS = "[A-Za-zÀ-ÿ]+"

_ROWS_PER_TASK = 4096
# Maximum number of code points compared in one step.
_TILE_CELLS = 1 << 22


def extract_words(documents: DataFrame, pattern: str = LATIN_LETTERS) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each match of ``pattern`` in ``text``, lowercasing A-Z.

    Null and empty texts yield no rows, duplicate rows yield duplicate words, and invalid UTF-8
    bytes end a word. Other columns are ignored, regardless of their names.
    """
    matches = F.regexp_extract_all("text", F.lit(pattern), 0)
    words = documents.select("doc_id", F.explode(matches).alias("word"))
    is_ascii = F.length("word") == F.octet_length("word")
    lowercased = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return words.withColumn(
        "word", F.when(is_ascii, F.lower("word")).otherwise(lowercased)
    )


def count_words(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Return the count ``n`` of each non-null ``word`` meeting ``min_length`` and ``min_count``."""
    grouped = words.where(F.length("word") >= min_length).groupBy("word")
    return grouped.agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def group_variants(
    vocabulary: DataFrame,
    ratio: float = 2,
    max_bucket: int = 1024,
    block_size: int = 128,
) -> DataFrame:
    """Find the preferred spelling of each word in a (word, n) table.

    A word's ``form`` is the most frequent word at edit distance 1, provided it occurs at least
    ``ratio`` times as often. Ties go to the smallest in code point order. Rows with nulls are
    dropped and counts of duplicate words are summed. Words may have any length, and empty input
    yields an empty result.

    Args:
        max_bucket: a bucket's edit range is bisected while it contains more words than this.
        block_size: number of words per side of a tile. Neither size affects the result.

    Returns:
        ``word``, ``form`` (or null), ``root`` (the end of the chain of forms), ``n``, ``n_near``
        (the number of words at edit distance 1) and ``form_n``.
    """
    if ratio <= 1:
        raise ValueError(
            "ratio must be above 1, or two words could be each other's form"
        )
    valid_words = vocabulary.select("word", "n").where("word IS NOT NULL AND n > 0")
    words = materialize(valid_words.groupBy("word").agg(F.sum("n").alias("n")))
    bucket_matches = _compare_within_buckets(
        _assign_buckets(words, max_bucket), block_size
    )
    neighbour_stats = bucket_matches.groupBy("word").agg(
        F.expr("sum(n_near) AS n_near"),
        F.expr("min_by(best, struct(-best_n, best)) AS best"),
        F.expr("max(best_n) AS best_n"),
    )
    forms = materialize(
        words.join(neighbour_stats, "word", "left").selectExpr(
            "word",
            f"IF(best_n >= {ratio} * n, best, NULL) AS form",
            "n",
            "coalesce(n_near, 0) AS n_near",
            f"IF(best_n >= {ratio} * n, best_n, NULL) AS form_n",
        )
    )
    roots = trace_to_roots(forms.select("word", "form").dropna()).withColumnRenamed(
        "node", "word"
    )
    return forms.join(roots, "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _assign_buckets(words: DataFrame, max_bucket: int) -> DataFrame:
    """Assign each word to one ``bucket`` per candidate edit range, ``low`` to ``high``.

    Positions refer to the longer word of a pair, which has ``size`` code points, so each word is
    bucketed under both its length and its length plus one. A bucket whose range is one position
    wide contains at most one word per letter.
    """
    sizes = F.expr("explode(array(length(word), length(word) + 1))")
    to_split = words.withColumn("size", sizes).selectExpr(
        "*", "0 AS low", "size AS high"
    )
    final_buckets = []
    while True:
        halves = "stack(2, low, int((low + high) div 2), int((low + high) div 2), high)"
        bucket_key = "size, low, high, left(word, low), right(word, size - high)"
        members = to_split.selectExpr("word", "n", "size", f"{halves} AS (low, high)")
        members = members.where("low < high").selectExpr(
            "*", f"xxhash64({bucket_key}) AS bucket"
        )
        counts = members.groupBy("bucket").agg(
            F.expr("count(*) AS members"),
            F.expr("bool_or(length(word) = size) AS has_longer"),
        )
        candidate_buckets = counts.where("members > 1 AND has_longer").drop(
            "has_longer"
        )
        members = materialize(lookup(members, candidate_buckets, "bucket", "inner"))
        needs_split = F.expr(f"members > {max_bucket} AND high - low > 1")
        final_buckets.append(members.where(~needs_split).drop("members"))
        if (to_split := members.where(needs_split)).isEmpty():
            return union_all(*final_buckets)


def _compare_within_buckets(members: DataFrame, block_size: int) -> DataFrame:
    """Count each word's neighbours per bucket and pick the best, without materializing pairs."""

    def aggregate_neighbours(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "ascending") for name in ("size", "low", "bucket")]
        )
        order = pc.sort_indices(
            table, [("n", "descending"), ("word", "ascending")]
        ).to_numpy()
        ranks = np.argsort(order)
        counts = np.zeros(len(table), np.int64)
        best_rank = np.full(len(table), len(table))
        for pair in find_near_pairs(table, block_size):
            for word_idx, neighbour_idx in (pair, pair[::-1]):
                np.add.at(counts, word_idx, 1)
                np.minimum.at(best_rank, word_idx, ranks[neighbour_idx])
        matched = np.flatnonzero(counts)
        best_rows = table.take(order[best_rank[matched]])
        columns = [
            table["word"].take(matched),
            counts[matched],
            best_rows["word"],
            best_rows["n"],
        ]
        return pa.table(columns, ["word", "n_near", "best", "best_n"])

    batches = members.withColumn(
        "batch", F.pmod("bucket", members.count() // _ROWS_PER_TASK + 1)
    )
    schema = "word string, n_near long, best string, best_n long"
    return batches.groupBy("batch").applyInArrow(aggregate_neighbours, schema)


def find_near_pairs(
    table: pa.Table, block_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of same-bucket word pairs at edit distance 1, one tile at a time.

    ``table`` must be sorted by bucket. A pair that shares several buckets is counted only in the
    one whose edit range contains the first mismatch.
    """
    words = table["word"].to_pylist()
    code_points = np.frombuffer(f"{''.join(words)}\0".encode("utf-32-le"), np.int32)
    lengths = np.array([len(word) for word in words])
    starts = lengths_to_offsets(lengths)
    size, low, high, bucket = (
        table[name].to_numpy() for name in ("size", "low", "high", "bucket")
    )
    group = np.cumsum(np.diff(np.stack([size, low, bucket]), prepend=-1).any(axis=0))

    def build_matrices(block: slice, width: int) -> np.ndarray:
        """Build forward and reversed code point matrices, one row per position, padded with -1."""
        pos = np.arange(width)[:, None]
        indices = np.stack(
            [starts[block] + pos, starts[block] + lengths[block] - 1 - pos]
        )
        return np.where(
            pos < lengths[block], code_points.take(indices, mode="clip"), -1
        )

    blocks = list(_iter_blocks(size, block_size))
    for i, left in enumerate(blocks):
        width = size[left.start]
        left_matrices = build_matrices(left, width)
        for right in blocks[i:]:
            if group[right.start] > group[left.stop - 1]:
                break
            prefix, suffix = _common_prefix_lengths(
                left_matrices, build_matrices(right, width)
            )
            a, b = np.nonzero(
                (prefix + suffix >= width - 1) & (group[left, None] == group[right])
            )
            edit_pos = prefix[a, b]
            a = a + left.start
            b = b + right.start
            has_longer = np.maximum(lengths[a], lengths[b]) == width
            mask = (a < b) & has_longer & (low[a] <= edit_pos) & (edit_pos < high[a])
            yield a[mask], b[mask]


def _iter_blocks(sizes: np.ndarray, block_size: int) -> Iterator[slice]:
    """Split sorted ``sizes`` into blocks of equal values, using fewer rows for very long words."""
    start = 0
    while start < len(sizes):
        max_rows = max(min(block_size, int((_TILE_CELLS / sizes[start]) ** 0.5)), 1)
        end = min(start + max_rows, int(np.searchsorted(sizes, sizes[start], "right")))
        yield slice(start, end)
        start = end


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise common prefix lengths for two stacks of (position, word) matrices."""
    equal = left[:, :, :, None] == right[:, :, None, :]
    width = equal.shape[1]
    for pos in range(1, width):
        equal[:, pos] &= equal[:, pos - 1]
    return equal.view(np.uint8).sum(axis=1, dtype=np.min_scalar_type(2 * width))
