"""Distributed training and scoring for a hashed maximum-entropy language model.

Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. The input is
scanned twice: once to count words and once to write the texts as encoded symbols. Training runs one
epoch of synchronous gradient steps, each over its own partition of the encoded data.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import from_binary, row_sums
from tillbook.llm.maxent import MaxEnt, Sequences, Templates, gradient_step
from tillbook.llm.texts import iter_text_slices
from tillbook.llm.vocabulary import SMOOTHING, Vocabulary, count_vocabulary
from tillbook.session import materialize, new_scratch_folder

_GRADIENT_BLOCKS = 256
_BLOCK_SCHEMA = "block int, values binary"
# Each task shuffles a full gradient. To amortize that cost, it should process about one token per
# this many weights.
_WEIGHTS_PER_TOKEN = 5
_MAX_INLINE_COUNT = 15
# Bounds the memory used by each gradient aggregation task.
_WEIGHTS_PER_REDUCER = 1 << 21
_MIN_HASH_BITS = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Attributes:
        templates: lookback distances of each feature's context words. Defaults to a bigram, a
            trigram and a skip-gram.
        symbol_templates: the same for features that reduce a rare word to its prefix and suffix.
        width: number of outputs per softmax, from 3 to 256.
        hash_bits: log2 of the number of table rows, each of ``width`` weights; at least 8. By
            default the table is sized to have a row per distinct word.
        steps: number of gradient steps. Each training text is used in exactly one.
        rate: initial learning rate, divided evenly among the features.
        damping: number of occurrences at which a weight updates half as fast as a frequent one.
        max_frequent: maximum number of word counts held in task memory; the rest are joined.
        max_weights: size limit for the weight table and, separately, the class tree's leaves, since
            every task holds the whole model. A task needs up to 13 bytes per entry.
    """

    templates: Templates = ((1,), (1, 2), (2,))
    symbol_templates: Templates = ((1,), (3,))
    width: int = 48
    hash_bits: int | None = None
    steps: int = 8
    rate: float = 1.8
    damping: float = 3.0
    max_frequent: int = 1 << 20
    max_weights: int = 1 << 24

    def __post_init__(self):
        if not (
            3 <= self.width <= 256 and self.table_rows(0) >= 256 and self.steps >= 1
        ):
            raise ValueError(
                "width must be 3 to 256, the table 256 rows and steps 1 at least"
            )
        if min(map(min, self.templates + self.symbol_templates)) < 1:
            raise ValueError("a feature can only look at earlier tokens")

    def table_rows(self, n_words: int) -> int:
        """Return the number of weight table rows for a vocabulary of ``n_words``."""
        max_bits = max(self.max_weights // self.width, 1).bit_length() - 1
        default_bits = min(max((n_words - 1).bit_length(), _MIN_HASH_BITS), max_bits)
        return 1 << (default_bits if self.hash_bits is None else self.hash_bits)

    def rate_at(self, step: int) -> float:
        """Return the per-feature learning rate, decayed linearly towards half its initial value."""
        return (
            self.rate
            / len(self.templates + self.symbol_templates)
            * (1 - step / self.steps / 2)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model: vocabulary counts and maximum-entropy weights over its symbols."""

    vocabulary: Vocabulary
    maxent: MaxEnt

    def score(self, documents: DataFrame) -> DataFrame:
        """Score new documents as held out, with the same output schema as ``train_and_score``."""
        input_df = documents.select("doc_id", F.lit(True).alias("held_out"), "text")
        return _score_documents(
            materialize(_with_row_id(self.vocabulary.encode(input_df))), self
        )


def train_and_score(
    documents: DataFrame, held_out: Column, config: TrainingConfig = TrainingConfig()
) -> tuple[LanguageModel, DataFrame]:
    """Train on the ``documents`` (``doc_id``, ``text``) not ``held_out``, then score all of them.

    Texts are not truncated. A null or empty text contains only the end token. Every row is counted
    and scored, including duplicates and rows with a null ID. A null ``held_out`` is treated as
    false. With no training data, all tokens are out of vocabulary and the base score is 0.

    Returns:
        The model and a DataFrame with ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens
        seen in training), ``train_tokens``, ``base_score`` (log10 probability under the smoothed
        unigram counts), ``score`` (log10 probability under the model) and ``perplexity``.
    """
    input_df = documents.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"
    )
    vocabulary = count_vocabulary(
        input_df.where("NOT held_out"),
        config.width,
        config.max_frequent,
        config.max_weights,
    )

    seeded_df = input_df.withColumn("seed", F.xxhash64("doc_id", "text"))
    encoded_df = _with_row_id(vocabulary.encode(seeded_df)).withColumn(
        "step", F.expr(f"IF(held_out, -1, int(pmod(seed, {config.steps})))")
    )
    spark = documents.sparkSession
    scratch_path = new_scratch_folder(spark, "symbols")
    encoded_df.write.partitionBy("step").parquet(scratch_path)
    encoded_df = spark.read.schema(encoded_df.schema).parquet(scratch_path)

    weights = np.zeros(
        (config.table_rows(vocabulary.n_words), config.width), np.float32
    )
    templates = config.templates, config.symbol_templates
    maxent = MaxEnt(*templates, vocabulary.mass, vocabulary.leaf_mass, weights)
    n_tasks = (
        vocabulary.n_tokens * _WEIGHTS_PER_TOKEN // (config.steps * weights.size) + 1
    )
    for step in range(config.steps):
        step_df = encoded_df.where(F.col("step") == step)
        _apply_gradient_step(
            step_df, maxent, config.rate_at(step), config.damping, n_tasks
        )
    model = LanguageModel(vocabulary, maxent.rounded())
    return model, _score_documents(encoded_df, model)


def _with_row_id(df: DataFrame) -> DataFrame:
    return df.withColumn("row", F.monotonically_increasing_id())


def _iter_sequences(
    symbols: pa.Array, words: pa.Array
) -> Iterator[tuple[slice, Sequences]]:
    """Yield a batch of encoded texts in slices of bounded size."""
    for row_slice in iter_text_slices(words):
        values, offsets = from_binary(symbols[row_slice], "<u2")
        yield row_slice, Sequences(
            values, from_binary(words[row_slice], "<u4")[0], offsets
        )


def _apply_gradient_step(
    encoded_df: DataFrame, maxent: MaxEnt, rate: float, damping: float, n_tasks: int
) -> None:
    """Compute one gradient step per weight block on the cluster and update ``maxent`` in place."""
    broadcast_params = encoded_df.sparkSession.sparkContext.broadcast(
        vars(maxent.rounded())
    )
    block_size = maxent.weights.size // _GRADIENT_BLOCKS

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = MaxEnt(**broadcast_params.value)
        counts = np.zeros((2, _GRADIENT_BLOCKS, block_size), np.uint32)
        for batch in batches:
            for row_slice, sequences in _iter_sequences(
                batch["symbols"], batch["words"]
            ):
                model.count_features(
                    sequences,
                    batch["seed"][row_slice].to_numpy(),
                    counts.reshape(2, -1),
                )
        for block in np.flatnonzero(counts.any(axis=(0, 2))):
            yield _make_block_batch(block, pack_counts(counts[:, block]))

    def compute_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for block, packed in zip(batch["block"].to_pylist(), batch["values"]):
                sums[block] = sums.get(block, 0) + unpack_counts(
                    packed.as_buffer(), block_size
                )
        for block, counts in sums.items():
            yield _make_block_batch(
                block, gradient_step(counts, rate, damping).astype("<f2").tobytes()
            )

    input_df = encoded_df.select("seed", "symbols", "words").coalesce(n_tasks)
    n_reducers = min(
        max(n_tasks, maxent.weights.size // _WEIGHTS_PER_REDUCER), _GRADIENT_BLOCKS
    )
    counts_df = input_df.mapInArrow(count_features, _BLOCK_SCHEMA).repartitionById(
        n_reducers, "block"
    )
    updates = counts_df.mapInArrow(compute_updates, _BLOCK_SCHEMA).toArrow()
    broadcast_params.destroy()
    for block, update in zip(updates["block"].to_pylist(), updates["values"]):
        maxent.move(block * block_size, np.frombuffer(update.as_buffer(), "<f2"))


def _make_block_batch(block: int, values: bytes) -> pa.RecordBatch:
    return pa.record_batch({"block": pa.array([block], pa.int32()), "values": [values]})


def pack_counts(counts: np.ndarray) -> bytes:
    """Pack each weight's two counts into one byte, then append overflow indices and values."""
    observed, expected = np.minimum(counts, _MAX_INLINE_COUNT).astype(np.uint8)
    overflow_indices = np.flatnonzero(counts > _MAX_INLINE_COUNT)
    overflow = np.stack([overflow_indices, counts.take(overflow_indices)]).astype("<u4")
    return (observed << 4 | expected).tobytes() + overflow.tobytes()


def unpack_counts(packed: bytes | pa.Buffer, n_weights: int) -> np.ndarray:
    """Decode counts serialized by ``pack_counts``."""
    inline_counts = np.frombuffer(packed, np.uint8, n_weights)
    counts = np.stack(
        [inline_counts >> 4, inline_counts & _MAX_INLINE_COUNT], dtype=np.int64
    )
    counts.put(*np.frombuffer(packed, "<u4", offset=n_weights).reshape(2, -1))
    return counts


def _score_documents(encoded_df: DataFrame, model: LanguageModel) -> DataFrame:
    broadcast_params = encoded_df.sparkSession.sparkContext.broadcast(
        vars(model.maxent)
    )

    @F.arrow_udf("double")
    def log_prob_per_count(symbols: pa.Array, words: pa.Array) -> pa.Array:
        """Sum log10(leaf probability / leaf count) over each text's tokens.

        A word's probability is its smoothed count times that ratio for its leaf.
        """
        maxent = MaxEnt(**broadcast_params.value)
        sums = np.zeros(len(symbols))
        for row_slice, sequences in _iter_sequences(symbols, words):
            log_ratios = maxent.log10_probabilities(sequences) - np.log10(
                maxent.masses(sequences)
            )
            sums[row_slice] = row_sums(log_ratios, sequences.offsets)
        return pa.array(sums)

    vocabulary = model.vocabulary
    log_total = float(
        np.log10(vocabulary.n_tokens + SMOOTHING * (vocabulary.n_words + 1))
    )
    log_probs_df = encoded_df.withColumn(
        "log_per_count", log_prob_per_count("symbols", "words")
    )
    log_counts = F.col("log_counts") + F.zeroifnull("rare_log_counts")
    scores_df = log_probs_df.join(
        vocabulary.rare_sums(encoded_df), "row", "left"
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("rare_known")).alias("n_known"),
        F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("log_per_count")).alias("score"),
    )
    return scores_df.withColumn("perplexity", F.expr("power(10, -score / n_tokens)"))
