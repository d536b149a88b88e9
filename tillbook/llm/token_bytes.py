"""Encode text with two tokenizers and align their token boundaries at the byte level."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillbook.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    row_sums,
    select,
    to_binary,
)

# Bit flags for which tokenizer ends a token at a given byte: the first, the second, or both.
ENDS_A, ENDS_B, ENDS_BOTH = 1, 2, 3

# Leading bytes of UTF-8 whitespace characters. Some other characters share these bytes.
_MAY_BE_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
# Used to check that a tokenizer gives a word the same ids regardless of context.
_PROBE_TEXT = " One two,  two\tOne\n\n it's 12 3 (of the) in a café\r\n 日本 ́a\x0b\x0cend. ".encode()
_WORDS_PER_CALL = 32

Encode = Callable[[list[str]], list[list[int]]]


@dataclass(frozen=True)
class ByteTokenizer:
    """A tokenizer for texts with a leading space, plus the byte sequence of each token id."""

    encode: Encode
    spellings: pa.Array

    @classmethod
    def load(cls, definition: bytes) -> "ByteTokenizer":
        """Load a byte-level ``tokenizers`` definition or a SentencePiece model."""
        encode, token_bytes = (
            _load_byte_level_tokenizer
            if definition[:1] == b"{"
            else _load_sentencepiece_tokenizer
        )(definition)
        return cls(encode, pa.array(token_bytes, pa.binary()))

    def sizes(self, ids: np.ndarray) -> np.ndarray:
        """Return the byte length of each token."""
        return pc.binary_length(self.spellings).to_numpy()[ids]

    def exact_ids(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the texts that round-trip losslessly, and their concatenated ids."""
        encoded = self.encode([text.decode(errors="replace") for text in texts])
        counts = np.fromiter(map(len, encoded), np.int64)
        ids = np.fromiter(chain.from_iterable(encoded), np.int64)
        data, offsets = from_binary(self.spellings.take(ids))
        decoded = to_binary(data, offsets[lengths_to_offsets(counts)])
        is_lossless = pc.equal(decoded, pa.array(texts, pa.binary())).to_numpy(
            zero_copy_only=False
        )
        return is_lossless, ids[np.repeat(is_lossless, counts)]

    def splits_at_words(self) -> bool:
        """Check that no token crosses a word boundary, so words can be encoded independently."""
        data, offsets = from_binary(self.spellings)
        if len(np.setdiff1d(word_starts(data), offsets)):
            return False
        probe = np.frombuffer(_PROBE_TEXT, np.uint8)
        words = [word.tobytes() for word in np.split(probe, word_starts(probe))]
        return np.array_equal(
            self.exact_ids(words)[1], self.exact_ids([_PROBE_TEXT])[1]
        )


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file. A bare filename is resolved against ``TOKENIZER_DIR``."""
    is_bare_filename = os.path.basename(path) == path
    return Path(
        os.environ["TOKENIZER_DIR"] if is_bare_filename else "", path
    ).read_bytes()


def word_starts(data: np.ndarray) -> np.ndarray:
    """Return the offsets of single spaces that precede a visible character, excluding offset 0."""
    spaces = np.flatnonzero(data[1:-1] == 0x20) + 1
    return spaces[(data[spaces - 1] != 0x20) & ~_MAY_BE_WHITESPACE[data[spaces + 1]]]


class PairEncoder:
    """Encodes texts with two tokenizers, caching the result for each word.

    When the cache exceeds ``max_bytes``, the newer half is evicted, since frequent words tend to
    be seen early.
    """

    def __init__(self, a: ByteTokenizer, b: ByteTokenizer, max_bytes: int = 64 << 20):
        self.a, self.b, self.max_bytes = a, b, max_bytes
        self.id_type = (
            "<u2" if max(len(a.spellings), len(b.spellings)) <= 1 << 16 else "<u4"
        )
        self.by_word = a.splits_at_words() and b.splits_at_words()
        self.known = self._encode_words([])

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Return ``a_ids``, ``b_ids`` and ``steps`` for each text, as binary arrays.

        ``steps`` has one flag per token boundary, indicating which tokenizers end a token there.
        All three are null if either tokenizer fails to round-trip the text.
        """
        data, text_offsets = from_binary(texts)
        splits = (
            np.sort(np.append(word_starts(data), text_offsets))
            if self.by_word
            else text_offsets
        )
        splits = splits[np.diff(splits, prepend=-1) > 0]
        words = to_binary(data, splits).dictionary_encode()
        word_offsets = np.searchsorted(splits, text_offsets)
        tokens = (
            self._look_up(words.dictionary).drop_columns("word").take(words.indices)
        )
        failed = pc.binary_length(tokens["steps"]).to_numpy() == 0
        is_lossless = row_sums(failed, word_offsets) == 0
        buffers = map(from_binary, tokens.columns)
        return [
            pc.if_else(is_lossless, to_binary(values, offsets[word_offsets]), None)
            for values, offsets in buffers
        ]

    def _look_up(self, unique_words: pa.Array) -> pa.RecordBatch:
        if self.known.nbytes > self.max_bytes:
            self.known = self.known[: len(self.known) // 2]
        word_indices = (
            pc.index_in(self.known["word"], unique_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.known) + np.arange(len(misses))
        new_word_batches = batched(np.asarray(unique_words.take(misses)).tolist(), 8192)
        self.known = pa.concat_batches(
            [self.known, *map(self._encode_words, new_word_batches)]
        )
        return self.known.take(cache_indices)

    def _encode_words(
        self, words: list[bytes], per_call: int = _WORDS_PER_CALL
    ) -> pa.RecordBatch:
        """Encode words, concatenating them to reduce per-call overhead.

        A word that does not round-trip gets no tokens.
        """
        per_call = per_call if self.by_word else 1
        columns = {"word": pa.array(words, pa.binary())}
        data, byte_offsets = from_binary(columns["word"])
        # Leading or trailing whitespace would otherwise merge with that of the adjacent text.
        is_chunk_boundary = ~np.isin(byte_offsets, word_starts(data), kind="table")
        is_chunk_boundary[::per_call] = True
        chunks = to_binary(data, byte_offsets[is_chunk_boundary]).to_pylist()
        (a_lossless, a_ids), (b_lossless, b_ids) = self.a.exact_ids(
            chunks
        ), self.b.exact_ids(chunks)
        word_lengths = np.diff(byte_offsets)
        if not (is_lossless := a_lossless & b_lossless).all():
            if per_call > 1:
                return self._encode_words(words, per_call=1)
            valid_words = [
                word for word, is_valid in zip(words, is_lossless) if is_valid
            ]
            a_ids = self.a.exact_ids(valid_words)[1]
            b_ids = self.b.exact_ids(valid_words)[1]
            word_lengths *= is_lossless

        byte_offsets = lengths_to_offsets(word_lengths)
        end_flags = np.zeros(byte_offsets[-1], np.uint8)
        encodings = (("a_ids", self.a, a_ids, ENDS_A), ("b_ids", self.b, b_ids, ENDS_B))
        for name, tokenizer, ids, flag in encodings:
            token_ends = np.cumsum(tokenizer.sizes(ids))
            end_flags[token_ends - 1] |= flag
            token_offsets = np.searchsorted(token_ends, byte_offsets, "right")
            columns[name] = to_binary(ids.astype(self.id_type), token_offsets)
        return pa.record_batch(
            columns | {"steps": to_binary(*select(end_flags, byte_offsets, end_flags))}
        )


def _load_byte_level_tokenizer(definition: bytes) -> tuple[Encode, list[bytes]]:
    """Return the encode function and token bytes of a byte-level tokenizer.

    Its vocabulary maps visible Latin-1 bytes to themselves and the rest to U+0100 onwards.
    """
    if (json.loads(definition).get("decoder") or {}).get("type") != "ByteLevel":
        raise ValueError("the tokens of this tokenizer do not stand for bytes")
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    unicode_to_byte = dict(enumerate(remapped_bytes, 0x100))

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    vocab = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    return encode, [
        token.translate(unicode_to_byte).encode("latin-1", "replace") for token in vocab
    ]


def _load_sentencepiece_tokenizer(definition: bytes) -> tuple[Encode, list[bytes]]:
    """Return the encode function and token bytes of a SentencePiece model.

    SentencePiece represents a space as U+2581 and a raw byte as <0xHH>. It may prepend a space.
    """
    model = SentencePieceProcessor(model_proto=definition)

    def id_to_bytes(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    prefix_length = int(id_to_bytes(model.encode("a")[0]).startswith(b" "))

    def encode(texts: list[str]) -> list[list[int]]:
        return (
            model.encode([text[prefix_length:] for text in texts], num_threads=1)
            if texts
            else []
        )

    return encode, [id_to_bytes(token_id) for token_id in range(model.vocab_size())]
