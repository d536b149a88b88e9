"""Tokenize documents and split them into pieces that fit in a training sequence."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillbook.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    to_binary,
)
from tillbook.llm.texts import limit_arrow_batch_size, release_memory, iter_text_slices

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_SLICE_BYTES = 4 << 20
# Used to check that a tokenizer gives a word the same ids regardless of context.
_PROBE_TEXT = " One two,  two\tOne\n\nit's 12 3 (of the) café\r\n日本 ́a\x0b\x0cend. "


class CachingEncoder:
    """Wraps a tokenizer with a per-word cache, without changing its output.

    Caching requires a tokenizer that splits on whitespace and discards it; any other tokenizer is
    run on the full texts. The cache is cleared when it exceeds ``max_bytes``.
    """

    def __init__(self, definition: str, max_bytes: int = 40 << 20):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = (
            self._run([_PROBE_TEXT])
            .flatten()
            .equals(self._run(_PROBE_TEXT.split()).flatten())
        )
        self.max_bytes = max_bytes
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        texts = texts.fill_null("").cast(pa.string())
        if not self.by_word:
            return from_lists(self._run(texts.to_pylist()))
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids, word_offsets = from_lists(
            self._look_up(words.dictionary).take(words.indices)
        )
        return ids, word_offsets[word_lists.offsets.to_numpy()]

    def _look_up(self, unique_words: pa.Array) -> pa.Array:
        if self.words.nbytes + self.ids.nbytes > self.max_bytes:
            self._forget()
        word_indices = pc.index_in(self.words, unique_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.words) + np.arange(len(misses))
        new_words = unique_words.take(misses)
        self.words = pa.concat_arrays([self.words, new_words])
        self.ids = pa.concat_arrays(
            [self.ids, self._run(np.asarray(new_words).tolist())]
        )
        return self.ids.take(cache_indices)

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.string()), self._run([])

    def _run(self, texts: list[str]) -> pa.Array:
        def encode_batch(batch: list[str]) -> pa.Array:
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            return pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
            )

        starts = range(0, len(texts) + 1, 256)
        return pa.concat_arrays(
            [encode_batch(texts[start : start + 256]) for start in starts]
        )


def tokenize_pieces(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
    eos_id: int = 0,
    id_bytes: int = 4,
    keep_cache: bool = True,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split into pieces of up to ``capacity`` ids.

    A null or empty text yields one piece containing only ``eos_id``. Invalid UTF-8 bytes are
    replaced. Every row is treated as a document, including duplicates and rows with a null
    ``doc_id``. Empty input produces empty output.

    Args:
        documents: rows with ``doc_id`` and ``text``.
        tokenizer_file: path to a ``tokenizers`` file, needed only on the driver. Defaults to
            ``DEFAULT_TOKENIZER`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
        id_bytes: bytes per token id, 4 or 2. The job fails if an id overflows.
        keep_cache: whether workers keep the tokenizer and its word cache between tasks. This is
            faster, but the memory stays allocated on idle workers.

    Returns:
        ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and
        ``ids`` (little-endian unsigned integers).
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    id_type = {2: pa.uint16(), 4: pa.uint32()}[id_bytes]
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": path.read_text("utf-8")}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # Workers reuse their copy of a broadcast value across tasks, so the cache persists too.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = CachingEncoder(broadcast.value["definition"])
        for batch in batches:
            for chunk in iter_text_slices(batch["text"], _SLICE_BYTES):
                ids, offsets = broadcast.value["encoder"].encode(batch["text"][chunk])
                ids_with_eos = (
                    pa.array(np.insert(ids, offsets[1:], eos_id))
                    .cast(id_type)
                    .to_numpy()
                )
                yield _split_into_pieces(
                    batch["doc_id"][chunk], ids_with_eos, np.diff(offsets) + 1, capacity
                )
        if not keep_cache:
            del broadcast.value["encoder"]
            release_memory()

    limit_arrow_batch_size(documents.sparkSession)
    input_df = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text"
    )
    return input_df.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
    doc_indices = offsets_to_row_indices(piece_offsets)
    piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * capacity, capacity
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "ids": to_binary(ids, lengths_to_offsets(piece_lengths)),
        }
    )
