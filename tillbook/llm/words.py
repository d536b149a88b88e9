"""Tokenize and hash batches of text without creating a Python object per word."""

import hashlib
import unicodedata
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import GOLDEN_GAMMA, from_binary, mix64, concat_ranges

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD = 64
_ASCII_TERM = bytes(byte < 128 and chr(byte).isalnum() for byte in range(256))


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as spans of a shared byte buffer.

    Attributes:
        data: the concatenated UTF-8 bytes of the texts.
        starts: the byte offset of each word in ``data``.
        lengths: the length of each word in bytes.
        offsets: the index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def heads(self, size: int) -> "Words":
        """Return the first ``size`` bytes of each word."""
        return replace(self, lengths=np.minimum(self.lengths, size))

    def tails(self, size: int) -> "Words":
        """Return the last ``size`` bytes of each word."""
        lengths = np.minimum(self.lengths, size)
        return replace(
            self, starts=self.starts + self.lengths - lengths, lengths=lengths
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each whole word, processing eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def mix_block(
            state: np.ndarray, starts: np.ndarray, remaining: np.ndarray
        ) -> np.ndarray:
            return mix64(
                state ^ (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            )

        hashes = mix_block(
            self.lengths.astype(np.uint64) * GOLDEN_GAMMA, self.starts, self.lengths
        )
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD, 8):
            remaining = self.lengths[pending] - offset
            hashes[pending] = mix_block(
                hashes[pending], self.starts[pending] + offset, remaining
            )
            pending = pending[remaining > 8]
        for index in pending:
            word_bytes = self.data[self.starts[index] :][: self.lengths[index]]
            hashes[index] = int.from_bytes(
                hashlib.blake2b(word_bytes, digest_size=8).digest()
            )
        return hashes


def split_words(texts: pa.Array) -> Words:
    """Lowercase A-Z and split on ASCII whitespace. Null texts produce no words."""
    data, bounds = from_binary(pc.ascii_lower(texts))
    return _split_byte_runs(
        data, bounds, (data != 32) & ((data < 9) | (data > 13)), bounds
    )


def split_terms(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric terms in any script, dropping punctuation.

    Each wide character is a separate term, since Chinese and Japanese are written without spaces.
    """
    data, bounds = from_binary(_lower_case(texts))
    in_word = np.frombuffer(bytearray(data).translate(_ASCII_TERM), bool)

    starts = np.flatnonzero(data >= 0xC0)
    sizes = np.minimum(
        2 + (data[starts] >= 0xE0) + (data[starts] >= 0xF0), len(data) - starts
    )
    char_hashes = Words(data, starts, sizes, bounds).hashes()
    _, indices, inverse = np.unique(char_hashes, return_index=True, return_inverse=True)
    chars = [
        bytes(data[starts[i] :][: sizes[i]]).decode(errors="replace")[0]
        for i in indices
    ]
    is_alnum = np.array([unicodedata.category(c)[0] in "LMN" for c in chars], bool)[
        inverse
    ]
    is_wide = np.array([unicodedata.east_asian_width(c) == "W" for c in chars], bool)[
        inverse
    ]

    in_word[concat_ranges(starts[is_alnum], sizes[is_alnum])] = True
    splits = np.concatenate([bounds, starts[is_wide], (starts + sizes)[is_wide]])
    return _split_byte_runs(data, bounds, in_word, splits)


def _lower_case(texts: pa.Array) -> pa.Array:
    """Lowercase texts, replacing invalid UTF-8, which Spark allows but Arrow rejects."""
    try:
        return pc.utf8_lower(texts)
    except pa.ArrowInvalid:
        raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pc.utf8_lower(pa.array([text.decode(errors="replace") for text in raw]))


def _split_byte_runs(
    data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray, splits: np.ndarray
) -> Words:
    """Return the contiguous runs of ``in_word`` bytes, also breaking at the ``splits`` offsets."""
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[splits] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    ends = np.flatnonzero(in_word & ~is_continuation[1:])
    return Words(data, starts, ends - starts + 1, np.searchsorted(starts, bounds))
