"""Exact corpus word counts and the class hierarchy used to predict words.

The most frequent words get dedicated symbols and are predicted in two steps. Other words share a
symbol based on their prefix and suffix, and are distinguished by additional tree levels derived
from the word hash. Larger vocabularies get more levels. Words that still collide in a leaf split
its probability in proportion to their counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import row_sums, select, to_binary, to_lists
from tillbook.llm.texts import (
    limit_arrow_batch_size,
    iter_text_slices,
    with_text_columns,
)
from tillbook.llm.words import split_words
from tillbook.operators.joins import lookup
from tillbook.session import materialize

# Additive smoothing applied to every count, including the zero count of an unknown word.
SMOOTHING = 0.5

_END_TOKEN = 0
_ENCODED_SCHEMA = (
    "symbols binary, words binary, n_tokens long, n_known long, log_counts double,"
    " rare_words array<long>"
)


@dataclass(frozen=True)
class Vocabulary:
    """Token statistics for the training corpus.

    Attributes:
        counts: a table of every ``word`` (a 64-bit hash) and its ``count``.
        frequent: counts for a bounded number of top words, highest first, broadcast to tasks.
        mass: the smoothed count of each symbol, indexed by class and position within the class.
        leaf_mass: the smoothed count of each leaf under a shared symbol, with one axis per level.
        n_tokens: the total number of tokens.
        n_words: the number of distinct tokens.
    """

    counts: DataFrame
    frequent: pd.Series
    mass: np.ndarray
    leaf_mass: np.ndarray
    n_tokens: int
    n_words: int

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace each ``text`` with its ``symbols``, ``words`` and frequent-word statistics.

        The statistics are ``n_tokens``, ``n_known`` and ``log_counts`` (the sum of log smoothed
        counts). All other words are listed in ``rare_words`` and treated as unknown until the
        corrections from ``rare_sums`` are applied.
        """
        frequent_bc = df.sparkSession.sparkContext.broadcast(self.frequent)
        width = len(self.mass)

        def encode_batch(texts: pa.Array) -> list:
            words, shared_symbols, offsets = _tokenize(texts, width)
            rank = frequent_bc.value.index.get_indexer(words)
            is_known = rank >= 0
            symbols = np.where(
                is_known & (rank < _count_dedicated_symbols(width)),
                rank,
                shared_symbols,
            )
            smoothed_counts = np.full(len(words), SMOOTHING)
            smoothed_counts[is_known] += frequent_bc.value.to_numpy()[rank[is_known]]
            return [
                to_binary(symbols.astype("<u2"), offsets),
                to_binary(words.astype("<u4"), offsets),
                np.diff(offsets),
                row_sums(is_known, offsets),
                row_sums(np.log10(smoothed_counts), offsets),
                to_lists(*select(words, offsets, ~is_known)),
            ]

        return with_text_columns(df, encode_batch, _ENCODED_SCHEMA)

    def rare_sums(self, encoded: DataFrame) -> DataFrame:
        """Sum the known rare words' contributions to ``n_known`` and ``log_counts`` per ``row``."""
        rare_words = encoded.select("row", F.explode("rare_words").alias("word"))
        known_words = lookup(
            rare_words, self.counts.select("word", "count"), "word", "inner"
        )
        return known_words.groupBy("row").agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("rare_log_counts"),
        )


def count_vocabulary(
    documents: DataFrame, width: int, max_frequent: int, max_leaves: int
) -> Vocabulary:
    """Count the tokens in ``documents`` and build a class tree with branching factor ``width``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"]
            partials = [
                _aggregate_word_counts(*_tokenize(texts[chunk], width)[:2])
                for chunk in iter_text_slices(texts)
            ]
            words, shared_symbols, counts = _aggregate_word_counts(
                *map(np.concatenate, zip(*partials))
            )
            yield pa.record_batch(
                {"word": words, "spelling": shared_symbols, "count": counts}
            )

    limit_arrow_batch_size(documents.sparkSession)
    counts = materialize(
        documents.select("text")
        .mapInArrow(count_words, "word long, spelling int, count long")
        .groupBy("word")
        .agg(F.min("spelling").alias("spelling"), F.sum("count").alias("count"))
    )
    histogram = counts.groupBy("spelling", F.length(F.bin("count")).alias("bits")).agg(
        F.count("*").alias("words"), F.sum("count").alias("tokens")
    )
    symbols, bits, words, tokens = (
        column.to_numpy() for column in histogram.toArrow().columns
    )

    # Take whole power-of-two frequency buckets while they fit, to avoid sorting the vocabulary.
    cumulative_words = np.cumsum(np.bincount(bits - 1, words, 63)[::-1])[::-1]
    min_count = 1 << int(np.argmax(cumulative_words <= max_frequent))
    top_words = counts.where(F.col("count") >= min_count).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])

    dedicated_words = top_words[: _count_dedicated_symbols(width)]
    dedicated_mass = dedicated_words["count"].to_numpy() + SMOOTHING
    mass = np.zeros(width**2)
    mass[_count_dedicated_symbols(width) :] = SMOOTHING
    np.add.at(mass, symbols, tokens + SMOOTHING * words)
    np.subtract.at(mass, dedicated_words["spelling"].to_numpy(), dedicated_mass)
    mass[: len(dedicated_words)] = dedicated_mass
    frequent = pd.Series(top_words["count"].to_numpy(), top_words["word"].to_numpy())
    mass = mass.reshape(width, width)
    n_words = int(words.sum())
    leaf_mass = _leaf_mass(
        counts, dedicated_words, width, _tree_depth(n_words, width, max_leaves)
    )
    return Vocabulary(counts, frequent, mass, leaf_mass, int(tokens.sum()), n_words)


def _tree_depth(n_words: int, width: int, max_leaves: int) -> int:
    """Return the depth below the shared symbols for one leaf per word, capped by ``max_leaves``."""
    depth = 0
    n_leaves = width**2 - _count_dedicated_symbols(width)
    while n_leaves < n_words and n_leaves * width <= max_leaves:
        depth, n_leaves = depth + 1, n_leaves * width
    return depth


def _leaf_mass(
    counts: DataFrame, dedicated: pa.Table, width: int, depth: int
) -> np.ndarray:
    """Sum smoothed word counts per leaf, excluding the top words in ``dedicated``.

    Each symbol's smoothing mass for unknown words is spread evenly over its leaves.
    """
    if len(dedicated):
        min_count = dedicated["count"][-1].as_py()
        last_word = dedicated["word"][-1].as_py()
        counts = counts.where(
            f"count < {min_count} OR count = {min_count} AND word > {last_word}"
        )
    offset = _count_dedicated_symbols(width)
    n_leaves = width**depth
    leaf = F.expr(
        f"int((spelling - {offset}) * {n_leaves} + (word & {2**32 - 1}) % {n_leaves})"
    )
    smoothed_count = F.sum("count") + SMOOTHING * F.count("*")
    leaf_ids, sums = (
        counts.groupBy(leaf).agg(smoothed_count.cast("float")).toArrow().columns
    )
    mass = np.full((width**2 - offset) * n_leaves, SMOOTHING / n_leaves, np.float32)
    mass[leaf_ids.to_numpy()] += sums.to_numpy()
    return mass.reshape(-1, *[width] * depth)


def _count_dedicated_symbols(width: int) -> int:
    """Return the number of single-word symbols, which occupy two thirds of the classes."""
    return (width - width // 3) * width


def _tokenize(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word hashes, shared symbols and offsets, appending an end token to each text."""
    words = split_words(texts)
    symbols = (
        words.heads(2).hashes() % (width // 3) * width + words.tails(2).hashes() % width
    )
    ends = words.offsets[1:]
    return (
        np.insert(words.hashes().view(np.int64), ends, _END_TOKEN),
        np.insert(symbols.astype(np.int32), ends, 0) + _count_dedicated_symbols(width),
        words.offsets + np.arange(len(words.offsets)),
    )


def _aggregate_word_counts(
    words: np.ndarray, symbols: np.ndarray, counts: np.ndarray | None = None
) -> tuple:
    codes, unique_words = pd.factorize(words)
    word_symbols = np.empty(len(unique_words), symbols.dtype)
    word_symbols[codes] = symbols
    return unique_words, word_symbols, np.bincount(codes, counts).astype(np.int64)
