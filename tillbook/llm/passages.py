"""Passage splitting, with hashed bag-of-words and surface features for each passage."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import (
    from_binary,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from tillbook.llm.words import split_words

WORD_BUCKETS = 1 << 14

# Bytes outside these character classes are classified as ASCII symbols, non-ASCII or whitespace.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "'\"()-",
)
_SYMBOL, _NON_ASCII, _LINE_BREAK, _BLANK, _N_KINDS = range(
    len(_CHAR_CLASSES), len(_CHAR_CLASSES) + 5
)
N_STATISTICS = _N_KINDS + 6


def _byte_kind(byte: int) -> int:
    if byte >= 128:
        return _NON_ASCII
    if chr(byte) in string.whitespace:
        return _LINE_BREAK if chr(byte) == "\n" else _BLANK
    return next(
        (kind for kind, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
        _SYMBOL,
    )


_BYTE_KINDS = np.array([_byte_kind(byte) for byte in range(256)], np.uint8)


@dataclass(frozen=True)
class Bags:
    """Passage features for a batch of texts.

    Attributes:
        statistics: one row of surface features per passage.
        buckets: hash bucket of each word, concatenated across all passages.
        word_offsets: index of each passage's first word in ``buckets``.
        offsets: index of each text's first passage. A text without words has no passages.
    """

    statistics: np.ndarray
    buckets: np.ndarray
    word_offsets: np.ndarray
    offsets: np.ndarray

    def take(self, text_indices: np.ndarray) -> "Bags":
        """Return a batch containing only the texts at the given indices."""
        passage_counts = np.diff(self.offsets)[text_indices]
        passage_indices = concat_ranges(self.offsets[text_indices], passage_counts)
        word_counts = (
            self.word_offsets[passage_indices + 1] - self.word_offsets[passage_indices]
        )
        buckets = self.buckets[
            concat_ranges(self.word_offsets[passage_indices], word_counts)
        ]
        return Bags(
            self.statistics[passage_indices],
            buckets,
            lengths_to_offsets(word_counts),
            lengths_to_offsets(passage_counts),
        )


def split_passages(texts: pa.Array, max_words: int) -> Bags:
    """Split each full text into the fewest evenly sized passages of at most ``max_words`` words."""
    words = split_words(texts)
    passage_counts = -(-words.counts // max_words)
    offsets = lengths_to_offsets(passage_counts)
    text_indices = offsets_to_row_indices(offsets)
    positions = np.arange(len(text_indices)) - offsets[text_indices]
    first_words = (
        words.offsets[text_indices]
        + positions * words.counts[text_indices] // passage_counts[text_indices]
    )
    word_offsets = np.append(first_words, words.offsets[-1])
    word_counts = np.diff(word_offsets)

    last_words = word_offsets[1:] - 1
    byte_lengths = (
        words.starts[last_words] + words.lengths[last_words] - words.starts[first_words]
    )
    byte_kinds = _BYTE_KINDS[
        from_binary(texts)[0][concat_ranges(words.starts[first_words], byte_lengths)]
    ]
    bin_indices = (
        np.repeat(np.arange(len(text_indices)) * _N_KINDS, byte_lengths) + byte_kinds
    )
    kind_counts = np.bincount(
        bin_indices, minlength=len(text_indices) * _N_KINDS
    ).reshape(-1, _N_KINDS)

    hashes = words.hashes()
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[first_words] = 0
    statistics = np.column_stack(
        [
            kind_counts / byte_lengths[:, None],
            np.log(byte_lengths / word_counts),
            row_sums(words.lengths == 1, word_offsets) / word_counts,
            row_sums(words.lengths <= 3, word_offsets) / word_counts,
            row_sums(hashes == prev_hashes, word_offsets) / word_counts,
            _duplicate_fraction(hashes, word_offsets),
            _duplicate_fraction(mix64(prev_hashes) + hashes, word_offsets),
        ]
    )
    buckets = (hashes % WORD_BUCKETS).astype(np.int16)
    return Bags(statistics.astype(np.float32), buckets, word_offsets, offsets)


def _duplicate_fraction(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the fraction of each passage's hashes that duplicate an earlier one in the passage."""
    sorted_keys = np.sort(
        offsets_to_row_indices(offsets).astype(np.uint64) << 32 | hashes >> 32
    )
    is_duplicate = np.zeros(len(sorted_keys), bool)
    is_duplicate[1:] = sorted_keys[1:] == sorted_keys[:-1]
    return row_sums(is_duplicate, offsets) / np.diff(offsets)
