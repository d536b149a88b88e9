"""Shared training utilities for the filters: bounded stratified sampling and an optimizer."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import semi_join
from tillbook.session import materialize


@dataclass(frozen=True)
class LabelledSample:
    """A training sample of labelled documents.

    Attributes:
        rows: ``doc_id``, ``text`` and ``label`` (0 or 1).
        totals: document counts for labels 0 and 1 before sampling.
    """

    rows: DataFrame
    totals: np.ndarray

    def weights(self, labels: np.ndarray) -> np.ndarray:
        """Return sample weights with mean 1 that restore the original class distribution."""
        weights = (self.totals / np.maximum(np.bincount(labels, minlength=2), 1))[
            labels
        ]
        return weights * len(labels) / max(weights.sum(), 1)


def sample_by_label(
    documents: DataFrame, labels: DataFrame, label_col: str, per_label: int
) -> LabelledSample:
    """Sample up to ``per_label`` documents per label, deterministically by ID hash.

    IDs are dropped if they are null, match no document, or lack an unambiguous 0 or 1 label in
    ``label_col``. If several documents share an ID, the one whose text sorts last is used.
    """
    consistent_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where("label = highest")
    )
    valid_labels = materialize(
        semi_join(consistent_labels.select("doc_id", "label"), documents, "doc_id")
    )
    totals = dict(valid_labels.groupBy("label").count().collect())
    negatives, positives = (
        valid_labels.where(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(per_label)
        for label in (0, 1)
    )
    sample_df = (
        documents.select("doc_id", "text")
        .join(F.broadcast(negatives.union(positives)), "doc_id")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"), "label")
        .agg(F.coalesce(F.max("text"), F.lit("")).alias("text"))
    )
    return LabelledSample(
        materialize(sample_df), np.array([totals.get(0, 0), totals.get(1, 0)])
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimizer that updates named parameter arrays in place."""

    def __init__(self, parameters: dict[str, np.ndarray], rate: float, steps: int):
        self.parameters = parameters
        self.rate = rate
        self.steps = steps
        self.taken = 0
        self.means = {name: np.zeros_like(value) for name, value in parameters.items()}
        self.squares = {
            name: np.zeros_like(value) for name, value in parameters.items()
        }

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        """Apply one descent step. The learning rate decays linearly in the last half of training."""
        rate = self.rate * min(1, 2 - 2 * self.taken / self.steps)
        self.taken += 1
        rate *= (1 - 0.999**self.taken) ** 0.5 / (1 - 0.9**self.taken)
        for name, gradient in gradients.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.001 * (gradient**2 - self.squares[name])
            self.parameters[name] -= (
                rate * self.means[name] / (np.sqrt(self.squares[name]) + 1e-8)
            )
