"""A document quality classifier that learns passage importance from document-level labels.

Each passage is encoded from its surface statistics and the mean embedding of its words. Gated
attention pools a document's passage encodings into a weighted mean, which is then scored (Ilse,
Tomczak and Welling, "Attention-based deep multiple instance learning", 2018).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    to_lists,
)
from tillbook.llm.learning import Adam, sample_by_label, sigmoid
from tillbook.llm.passages import N_STATISTICS, WORD_BUCKETS, Bags, split_passages
from tillbook.llm.texts import make_text_udf, with_text_columns

_EMBEDDING, _ENCODING, _ATTENTION = 8, 24, 12
_BATCH, _RATE, _DECAY = 32, 0.01, 1e-3


class Activations(NamedTuple):
    """Forward-pass activations. ``pooled`` and ``score`` are per text, the rest per passage."""

    inputs: np.ndarray
    encoding: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier's weights, with the mean and scale that standardize its features."""

    weights: dict[str, np.ndarray]
    centre: np.ndarray
    spread: np.ndarray
    passage_words: int

    def assess(self, text: Column | str) -> Column:
        """Return a struct of the text's ``score`` (0 to 1) and per-passage ``attention`` weights.

        A text that is null or has no words has no passages and scores 0.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            bags = split_passages(texts, self.passage_words)
            activations = self.forward(bags)
            scores = np.where(np.diff(bags.offsets) > 0, activations.score, 0.0)
            attention = to_lists(activations.attention.astype(np.float32), bags.offsets)
            return pa.StructArray.from_arrays(
                [scores, attention], ["score", "attention"]
            )

        return make_text_udf(
            score_batch, "struct<score: double, attention: array<float>>"
        )(text)

    def forward(self, bags: Bags) -> Activations:
        """Encode the passages, apply attention pooling per text, and score the pooled encodings."""
        w = self.weights
        text_idx = offsets_to_row_indices(bags.offsets)
        embedding_sums = row_sums(
            w["embedding"].take(bags.buckets, axis=0), bags.word_offsets
        )
        inputs = np.column_stack(
            [
                embedding_sums / np.diff(bags.word_offsets)[:, None],
                np.clip((bags.statistics - self.centre) / self.spread, -6, 6),
            ]
        )
        encoding = np.tanh(inputs @ w["encoder"] + w["encoder_bias"])
        content = np.tanh(encoding @ w["content"])
        gate = sigmoid(encoding @ w["gate"])
        # Both factors are in [-1, 1], so the softmax is stable without subtracting the maximum.
        attention = np.exp((content * gate) @ w["attention"])
        attention /= row_sums(attention, bags.offsets)[text_idx]
        pooled = row_sums(attention[:, None] * encoding, bags.offsets)
        score = sigmoid(pooled @ w["output"] + w["output_bias"])
        return Activations(inputs, encoding, content, gate, attention, pooled, score)

    def gradients(
        self, bags: Bags, labels: np.ndarray, sample_weights: np.ndarray
    ) -> dict:
        """Compute the gradients of the summed cross-entropy loss, using ``sample_weights``."""
        w = self.weights
        text_idx = offsets_to_row_indices(bags.offsets)
        inputs, encoding, content, gate, attention, pooled, score = self.forward(bags)

        grad_logit = (score - labels) * sample_weights
        grad_pooled = np.outer(grad_logit, w["output"])[text_idx]
        grad_attn_logit = attention * ((encoding - pooled[text_idx]) * grad_pooled).sum(
            axis=1
        )
        grad_gated = np.outer(grad_attn_logit, w["attention"])
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_encoding = attention[:, None] * grad_pooled
        grad_encoding += grad_content @ w["content"].T + grad_gate @ w["gate"].T
        grad_encoding *= 1 - encoding**2

        word_counts = np.diff(bags.word_offsets)
        grad_embedding = [
            np.bincount(
                bags.buckets, np.repeat(grad / word_counts, word_counts), WORD_BUCKETS
            )
            for grad in w["encoder"][:_EMBEDDING] @ grad_encoding.T
        ]
        return {
            "embedding": np.stack(grad_embedding, axis=1, dtype=w["embedding"].dtype),
            "encoder": inputs.T @ grad_encoding,
            "encoder_bias": grad_encoding.sum(axis=0),
            "content": encoding.T @ grad_content,
            "gate": encoding.T @ grad_gate,
            "attention": grad_attn_logit @ (content * gate),
            "output": grad_logit @ pooled,
            "output_bias": grad_logit.sum(keepdims=True),
        }


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    passage_words: int = 64,
    docs_per_label: int = 4000,
    bytes_per_label: int = 32 << 20,
    steps: int = 400,
    seed: int = 0,
) -> QualityModel:
    """Train the classifier on the binary (0 or 1) labels in column ``label_col`` of ``labels``.

    Training uses a sample of whole texts, capped at ``docs_per_label`` documents and
    ``bytes_per_label`` bytes per label. See ``sample_by_label`` for label edge cases. Texts without
    words are skipped. With no training data, every text with words scores 0.5.
    """
    sample = sample_by_label(documents, labels, label_col, docs_per_label)
    bags, targets = _collect_bags(
        _limit_bytes_per_label(sample.rows, bytes_per_label), passage_words
    )

    rng = np.random.default_rng(seed)
    train_stats = bags.statistics if len(targets) else np.zeros((1, N_STATISTICS))
    # The added constant stops a feature with near-zero training variance from dominating inference.
    scale = train_stats.std(axis=0) + 0.05
    model = QualityModel(
        initial_weights(rng), train_stats.mean(axis=0), scale, passage_words
    )
    optimizer = Adam(model.weights, _RATE, steps)
    sample_weights = sample.weights(targets) / _BATCH
    for _ in range(steps if len(targets) else 0):
        batch = rng.integers(len(targets), size=_BATCH)
        gradients = model.gradients(
            bags.take(batch), targets[batch], sample_weights[batch]
        )
        optimizer.step(
            {name: g + _DECAY * model.weights[name] for name, g in gradients.items()}
        )
    return model


def _limit_bytes_per_label(df: DataFrame, max_bytes: int) -> DataFrame:
    """Cap a bounded sample at ``max_bytes`` of text per label, taking texts in hash order."""
    sizes = df.select("doc_id", "label", F.octet_length("text").alias("size"))
    running_size = F.sum("size").over(
        Window.partitionBy("label").orderBy(F.xxhash64("doc_id"))
    )
    flagged = sizes.where(F.col("size") <= max_bytes).withColumn(
        "fits", running_size <= max_bytes
    )
    return df.join(F.broadcast(flagged.where("fits").select("doc_id")), "doc_id")


def _collect_bags(df: DataFrame, passage_words: int) -> tuple[Bags, np.ndarray]:
    def extract_features(texts: pa.Array) -> list:
        bags = split_passages(texts, passage_words)
        return [
            to_lists(bags.statistics.ravel(), bags.offsets * N_STATISTICS),
            to_lists(bags.buckets, bags.word_offsets[bags.offsets]),
            to_lists(np.diff(bags.word_offsets), bags.offsets),
        ]

    features = with_text_columns(
        df,
        extract_features,
        "statistics array<float>, buckets array<short>, sizes array<long>",
    )
    table = features.where("size(sizes) > 0").toArrow().sort_by("doc_id")
    statistics = from_lists(table["statistics"])[0].reshape(-1, N_STATISTICS)
    sizes, offsets = from_lists(table["sizes"])
    bags = Bags(
        statistics, from_lists(table["buckets"])[0], lengths_to_offsets(sizes), offsets
    )
    return bags, table["label"].to_numpy()


def initial_weights(rng: np.random.Generator) -> dict[str, np.ndarray]:
    """Initialize the weights so that the untrained network scores every text 0.5."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(scale=shape[0] ** -0.5, size=shape)

    return {
        "embedding": np.zeros((WORD_BUCKETS, _EMBEDDING), np.float32),
        "encoder": sample_normal(_EMBEDDING + N_STATISTICS, _ENCODING),
        "encoder_bias": np.zeros(_ENCODING),
        "content": sample_normal(_ENCODING, _ATTENTION),
        "gate": sample_normal(_ENCODING, _ATTENTION),
        "attention": sample_normal(_ATTENTION),
        "output": np.zeros(_ENCODING),
        "output_bias": np.zeros(1),
    }


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``attention`` per row, including duplicates and null ids."""
    scored = documents.select("doc_id", model.assess("text").alias("quality"))
    return scored.select("doc_id", "quality.*")


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Keep rows that score at least ``threshold``, with all their columns. Empty texts score 0."""
    return documents.where(model.assess("text")["score"] >= threshold)
