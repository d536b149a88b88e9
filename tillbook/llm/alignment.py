"""Align two tokenizations of the same texts so labels or logits can be transferred between them.

Both tokenizers encode the text with a leading space and treat special tokens as plain text. A group
ends wherever both have a token boundary at the same byte. Two tokens are linked if their byte
ranges overlap, and the document frequency of a link measures how well one id maps to the other.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook.llm.arrays import (
    from_binary,
    unique_per_row,
    row_sums,
    to_binary,
    to_lists,
)
from tillbook.llm.fragments import (
    FRAGMENT_TYPE,
    Tokens,
    finalize_fragment,
    build_fragment,
    reduce_fragments,
)
from tillbook.llm.texts import limit_arrow_batch_size, iter_text_slices
from tillbook.llm.token_bytes import (
    ENDS_A,
    ENDS_B,
    ENDS_BOTH,
    ByteTokenizer,
    PairEncoder,
    read_tokenizer_file,
    word_starts,
)
from tillbook.operators.joins import lookup
from tillbook.session import materialize

_ENCODED_BYTES = 4 << 20
_STEPS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class Alignment:
    """The aligned tokens of a corpus.

    Attributes:
        rows: one row per document with ``doc_id``, a unique ``row`` id, ``a_ids`` and ``b_ids`` as
            packed ``id_type`` values, and ``steps``: one byte per link indicating whether it ends
            the A token (1), the B token (2) or both, and therefore the group (3).
        id_type: the NumPy dtype of the token ids.
        vocabulary_size: an exclusive upper bound on the ids of both tokenizers.
    """

    rows: DataFrame
    id_type: str
    vocabulary_size: int

    def link_counts(self) -> DataFrame:
        """Count ``documents`` per (``a_id``, ``b_id``) link and flag each A id's top links."""
        id_type = self.id_type

        def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in iter_text_slices(batch["steps"]):
                    unique_links, _ = unique_per_row(
                        *_links(id_type, *batch[row_slice].columns)
                    )
                    yield pa.RecordBatch.from_struct_array(
                        pc.value_counts(unique_links)
                    )

        counts_df = self.rows.select(*Tokens._fields).mapInArrow(
            count_links, "values long, counts long"
        )
        id_exprs = [
            "int(shiftright(values, 32)) AS a_id",
            f"int(values % {1 << 32}) AS b_id",
        ]
        totals_df = counts_df.groupBy("values").agg(F.sum("counts").alias("documents"))
        pairs_df = materialize(totals_df.selectExpr(*id_exprs, "documents"))
        max_counts_df = pairs_df.groupBy("a_id").agg(
            F.max("documents").alias("highest")
        )
        joined_df = lookup(pairs_df, max_counts_df, "a_id")
        return materialize(
            joined_df.selectExpr(*pairs_df.columns, "documents = highest AS is_best")
        )

    def group_text(self) -> Column:
        """Format each row's groups as ``a1,a2|b1;a3|b2,b3``."""
        render = partial(_render, self.id_type, self._labels())
        return self._column(render, "binary").cast("string")

    def group_digest(self) -> Column:
        """Return the SHA-256 of ``group_text``, or '' for a row with no tokens.

        Hashing inside the UDF avoids transferring the long text to the JVM.
        """
        render = partial(_render, self.id_type, self._labels())

        def compute_digests(*tokens: pa.Array) -> pa.Array:
            data, offsets = from_binary(render(*tokens))
            texts = (data[start:end] for start, end in pairwise(offsets.tolist()))
            return pa.array(
                [
                    hashlib.sha256(text).hexdigest() if len(text) else ""
                    for text in texts
                ]
            )

        return self._column(compute_digests, "string")

    def summary(
        self, counts_df: DataFrame, *extra_cols: Column, max_broadcast: int = 1 << 21
    ) -> DataFrame:
        """Return per-row sizes and link frequency statistics, followed by ``extra_cols``.

        Args:
            counts_df: the ``link_counts`` of this or another corpus. Missing links count as 0.
            max_broadcast: the maximum number of id pairs (17 bytes each) to broadcast. Larger
                tables are joined instead.

        Returns:
            ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links with the
            highest count for their A id, including ties) and ``count_sum``.
        """
        id_bytes = np.dtype(self.id_type).itemsize
        base_cols = [
            F.col("doc_id"),
            F.expr(f"length(a_ids) div {id_bytes} AS n_a"),
            F.expr(f"length(b_ids) div {id_bytes} AS n_b"),
            F.expr(
                f"(length(a_ids) + length(b_ids)) div {id_bytes} - length(steps) AS n_groups"
            ),
            F.expr("bigint(length(steps)) AS n_links"),
        ]
        counts_df = counts_df.selectExpr(
            "shiftleft(bigint(a_id), 32) + b_id AS pair", "is_best", "documents"
        )
        if counts_df.count() <= max_broadcast:
            scored_df = self.rows.select(
                *base_cols, self._looked_up(counts_df).alias("totals"), *extra_cols
            )
        else:
            base_df = self.rows.select("row", *base_cols, *extra_cols)
            scored_df = base_df.join(self._joined(counts_df), "row").drop("row")
        names = [name for name in scored_df.columns if name != "totals"]
        return scored_df.select(
            *names[: len(base_cols)], "totals.*", *names[len(base_cols) :]
        )

    def _looked_up(self, counts_df: DataFrame) -> Column:
        table = counts_df.toArrow().sort_by("pair")
        sentinel = {"pair": np.iinfo(np.int64).max, "is_best": False, "documents": 0}
        columns = [
            np.append(table[name].to_numpy(), default)
            for name, default in sentinel.items()
        ]
        counts_bc = counts_df.sparkSession.sparkContext.broadcast(columns)
        id_type = self.id_type

        def compute_totals(*tokens: pa.Array) -> pa.Array:
            (pairs, *metrics), (links, offsets) = counts_bc.value, _links(
                id_type, *tokens
            )
            encoded = pc.dictionary_encode(links)
            unique_links = encoded.dictionary.to_numpy()
            codes = encoded.indices.to_numpy()
            indices = np.searchsorted(pairs, unique_links)
            indices[pairs[indices] != unique_links] = -1
            sums = [
                row_sums(metric[indices].astype(np.int64)[codes], offsets)
                for metric in metrics
            ]
            return pa.StructArray.from_arrays(sums, ["n_best", "count_sum"])

        return self._column(compute_totals, "n_best long, count_sum long")

    def _joined(self, counts_df: DataFrame) -> DataFrame:
        id_type = self.id_type
        pairs = self._column(
            lambda *tokens: to_lists(*_links(id_type, *tokens)), "array<long>"
        )
        links_df = self.rows.select("row", F.explode_outer(pairs).alias("pair"))
        links_df = links_df.groupBy("row", "pair").agg(F.count("*").alias("uses"))
        totals = F.struct(
            F.expr("sum(IF(is_best, uses, 0)) AS n_best"),
            F.expr("sum(uses * coalesce(documents, 0)) AS count_sum"),
        )
        return (
            lookup(links_df, counts_df, "pair")
            .groupBy("row")
            .agg(totals.alias("totals"))
        )

    def _labels(self) -> Broadcast:
        """Broadcast a lookup table of every decimal id suffixed with each of the 3 separators."""
        labels = [f"{id_}{sep}" for id_ in range(self.vocabulary_size) for sep in ",|;"]
        return self.rows.sparkSession.sparkContext.broadcast(
            pa.array(labels, pa.binary())
        )

    @staticmethod
    def _column(func: Callable[..., pa.Array], return_type: str) -> Column:
        def run(a_ids: pa.Array, b_ids: pa.Array, steps: pa.Array) -> pa.Array:
            slices = iter_text_slices(steps, _STEPS_PER_BATCH)
            return pa.concat_arrays(
                [func(a_ids[s], b_ids[s], steps[s]) for s in slices]
            )

        return F.arrow_udf(run, return_type)(*Tokens._fields)


def align_tokens(
    documents_df: DataFrame,
    tokenizer_a: str = "byte_bpe_50k.json",
    tokenizer_b: str = "piece_bpe_32k.model",
    chunk_bytes: int = 1 << 16,
    fan_in: int = 8,
) -> Alignment:
    """Encode (doc_id, text) rows with both tokenizers and materialize the aligned tokens.

    A text yields no tokens if it is null or empty, or if either tokenization does not reproduce it
    byte for byte. Every row counts as a document, including duplicates and rows with a null
    ``doc_id``. Empty input gives empty output, and extra columns are ignored regardless of name.

    Args:
        tokenizer_a: a byte-level ``tokenizers`` file or a SentencePiece model, needed only on the
            driver. A bare file name is resolved against ``TOKENIZER_DIR``. The same applies to
            ``tokenizer_b``.
        chunk_bytes: longer texts are split into chunks of this size and encoded in parallel.
        fan_in: the number of fragments merged per task. Neither this nor ``chunk_bytes`` affects
            the result.
    """
    if chunk_bytes < 1 or fan_in < 2:
        raise ValueError("chunk_bytes must be at least 1, and fan_in at least 2")
    limit_arrow_batch_size(documents_df.sparkSession)
    definitions = [read_tokenizer_file(file) for file in (tokenizer_a, tokenizer_b)]
    encoder = PairEncoder(*map(ByteTokenizer.load, definitions))
    tokenizers_bc = documents_df.sparkSession.sparkContext.broadcast(
        {"definitions": definitions}
    )

    texts_df = documents_df.selectExpr(
        "bigint(doc_id) AS doc_id", "binary(IF(text != '', ' ' || text, '')) AS bytes"
    )
    is_long = F.length("bytes") > chunk_bytes
    short_df = _encode_fragments(texts_df.where(~is_long), tokenizers_bc)
    chunks_df = _split_into_chunks(
        texts_df.where(is_long), chunk_bytes, encoder.by_word
    )
    long_df = reduce_fragments(_encode_fragments(chunks_df, tokenizers_bc), fan_in)
    doc_hashes_df = texts_df.where(is_long).selectExpr(
        "doc_id", "sha2(bytes, 256) AS content"
    )
    fragments_df = short_df.unionByName(
        lookup(doc_hashes_df, long_df, "content", "inner").drop("content")
    )

    tokens = finalize_fragment(F.col("fragment"))
    token_cols = (
        F.coalesce(tokens[name], F.lit(b"")).alias(name) for name in Tokens._fields
    )
    aligned_df = fragments_df.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), *token_cols
    )
    vocabulary_size = max(len(encoder.a.spellings), len(encoder.b.spellings))
    return Alignment(materialize(aligned_df), encoder.id_type, vocabulary_size)


def _split_into_chunks(
    texts_df: DataFrame, chunk_bytes: int, by_word: bool
) -> DataFrame:
    """Split each distinct ``content`` into byte ranges, with context out to word boundaries.

    A word is split at most once, so even a very long word is encoded at most twice.
    """

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content_hash, text in zip(batch["content"], batch["bytes"]):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                word_offsets = np.array(
                    [0, *(word_starts(data).tolist() if by_word else ()), len(data)]
                )
                splits = np.arange(chunk_bytes, len(data), chunk_bytes)
                splits = splits[
                    np.unique(np.searchsorted(word_offsets, splits), return_index=True)[
                        1
                    ]
                ]
                lows = np.append(0, splits)
                highs = np.append(splits, len(data))
                starts = word_offsets[np.searchsorted(word_offsets, lows, "right") - 1]
                ends = word_offsets[np.searchsorted(word_offsets, highs)]
                yield pa.record_batch(
                    {
                        "content": pa.repeat(content_hash, len(lows)),
                        "chunk": np.arange(len(lows)),
                        "chunks": np.full(len(lows), len(lows)),
                        "low": lows - starts,
                        "high": highs - starts,
                        "bytes": [
                            data[start:end].tobytes()
                            for start, end in zip(starts, ends)
                        ],
                    }
                )

    schema = (
        "content string, chunk long, chunks long, low long, high long, bytes binary"
    )
    chunks_df = texts_df.selectExpr("sha2(bytes, 256) AS content", "bytes").mapInArrow(
        split_texts, schema
    )
    return chunks_df.dropDuplicates(["content", "chunk"])


def _encode_fragments(chunks_df: DataFrame, tokenizers_bc: Broadcast) -> DataFrame:
    """Replace each row's ``bytes``, or its ``low`` to ``high`` range, with a ``fragment``."""
    metadata_df = chunks_df.drop("bytes", "low", "high")
    schema = metadata_df.withColumn("fragment", F.lit(None).cast(FRAGMENT_TYPE)).schema
    names = metadata_df.columns
    arrow_schema = to_arrow_schema(schema)
    has_ranges = "low" in chunks_df.columns

    def encode_slice(batch: pa.RecordBatch, encoder: PairEncoder) -> pa.RecordBatch:
        encoded = map(
            Tokens, *(column.to_pylist() for column in encoder.encode(batch["bytes"]))
        )
        ranges = [None] * len(batch)
        if has_ranges:
            ranges = zip(batch["low"].to_pylist(), batch["high"].to_pylist())
        fragments = [
            build_fragment(tokens, encoder, byte_range)
            for tokens, byte_range in zip(encoded, ranges)
        ]
        fragment_array = pa.array(fragments, arrow_schema.field("fragment").type)
        return pa.record_batch(
            [*batch.select(names).columns, fragment_array], schema=arrow_schema
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse a broadcast value across tasks, which preserves the encoder's word cache.
        state = tokenizers_bc.value
        for batch in batches:
            if "encoder" not in state:
                state["encoder"] = PairEncoder(
                    *map(ByteTokenizer.load, state["definitions"])
                )
            for row_slice in iter_text_slices(batch["bytes"], _ENCODED_BYTES):
                yield encode_slice(batch[row_slice], state["encoder"])

    return chunks_df.mapInArrow(encode_batches, schema)


def _links(
    id_type: str, a_ids: pa.Array, b_ids: pa.Array, steps: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return all links packed as ``a_id * 2**32 + b_id``, and their row offsets."""
    flags, offsets = from_binary(steps)

    def get_link_ids(ids: pa.Array, end_flag: int) -> np.ndarray:
        is_end = flags & end_flag != 0
        return from_binary(ids, id_type)[0].take(np.cumsum(is_end) - is_end)

    return (
        get_link_ids(a_ids, ENDS_A).astype(np.int64) << 32
        | get_link_ids(b_ids, ENDS_B),
        offsets,
    )


def _render(
    id_type: str, labels: Broadcast, a_ids: pa.Array, b_ids: pa.Array, steps: pa.Array
) -> pa.Array:
    flags, _ = from_binary(steps)
    (a, a_offsets), (b, b_offsets) = from_binary(a_ids, id_type), from_binary(
        b_ids, id_type
    )
    a_ends_group, b_ends_group = (
        flags.compress(flags != other) == ENDS_BOTH for other in (ENDS_B, ENDS_A)
    )
    a_starts, b_starts = (
        np.append(0, np.flatnonzero(mask) + 1) for mask in (a_ends_group, b_ends_group)
    )
    # Tokens are written group by group, with each group's A tokens before its B tokens.
    label_indices = np.empty(len(a) + len(b), np.int32)
    a_positions = np.arange(len(a)) + b_starts.take(
        np.cumsum(a_ends_group) - a_ends_group
    )
    b_positions = np.arange(len(b)) + a_starts.take(
        np.cumsum(b_ends_group) - b_ends_group + 1
    )
    label_indices[a_positions] = a.astype(np.int32) * 3 + a_ends_group
    label_indices[b_positions] = b.astype(np.int32) * 3 + b_ends_group * np.int32(2)
    data, label_offsets = from_binary(labels.value.take(label_indices))
    return pc.binary_slice(to_binary(data, label_offsets[a_offsets + b_offsets]), 0, -1)
