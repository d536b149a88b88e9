"""Detect toxic passages in texts of any length.

Each term is scored as its log-odds minus a small drift, so ordinary text scores negative on
average, and a single scan finds all maximal scoring segments. In clean text, segment scores have an
exponential tail, so their maximum follows a Gumbel distribution (Karlin and Altschul, 1990). This
converts a score to an E-value: the number of segments scoring at least as high that are expected by
chance in a text of that length. A text's evidence is the total surprisal, -log(E-value), of its
significant passages.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    to_lists,
)
from tillbook.llm.learning import sample_by_label, sigmoid
from tillbook.llm.lexicon import FOLDS, CONFIDENCE_Z, Lexicon, count_terms
from tillbook.llm.shingles import half_keys, shingle_sets
from tillbook.llm.texts import make_text_udf, iter_text_slices
from tillbook.llm.words import split_terms
from tillbook.session import materialize

_PASSAGE_TYPE = "struct<start: long, length: long, score: double, e_value: double>"
# Prior calibration: without labels, a text is toxic if its E-value is below about 1/500.
_PRIOR_CURVE = (-4.0, 2.0)


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Find all maximal scoring segments as (start, length, score) in linear time (Ruzzo-Tompa)."""
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    positive = np.flatnonzero(scores > 0)
    candidates = zip(
        positive.tolist(),
        prefix_sums[positive].tolist(),
        prefix_sums[positive + 1].tolist(),
    )
    # Each entry holds a start, an end, the prefix sums at both, and a pointer to the last earlier
    # entry with a lower starting sum. Following the pointers skips entries already searched.
    stack: list[tuple[int, int, float, float, int]] = []
    for position, low, high in candidates:
        start, predecessor = position, len(stack) - 1
        while True:
            while predecessor >= 0 and stack[predecessor][2] >= low:
                predecessor = stack[predecessor][4]
            if predecessor < 0 or stack[predecessor][3] >= high:
                break
            merge_index = predecessor
            start, _, low, _, predecessor = stack[merge_index]
            del stack[merge_index:]
        stack.append((start, position + 1, low, high, predecessor))
    return [(start, end - start, high - low) for start, end, low, high, _ in stack]


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity scorer.

    Attributes:
        lexicon: the log-odds of each term.
        drift: per-term penalty; toxic terms merge into one segment if their scores outweigh the
            terms between them.
        max_e_value: a segment is significant if its E-value is below this threshold.
        rate: expected segments per term in clean text.
        decay: exponential decay rate of the segment score tail in clean text.
        curve: intercept and slope of the toxicity log-odds as a function of log(1 + evidence).
    """

    lexicon: Lexicon
    drift: float
    max_e_value: float
    rate: float = 1.0
    decay: float = 1.0
    curve: tuple[float, float] = _PRIOR_CURVE

    def assess(self, text: Column | str) -> Column:
        """Return a struct of the text's overall ``score`` (0 to 1) and significant ``passages``.

        Passage positions are 0-based term offsets. A null or empty text has no passages and gets
        the minimum score.
        """

        def score_texts(texts: pa.Array) -> pa.Array:
            evidence, passages = self.evidence(texts)
            scores = sigmoid(self.curve[0] + self.curve[1] * np.log1p(evidence))
            return pa.StructArray.from_arrays([scores, passages], ["score", "passages"])

        return make_text_udf(
            score_texts, f"struct<score: double, passages: array<{_PASSAGE_TYPE}>>"
        )(text)

    def segments(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (start, length, score) rows, per-text row offsets, and per-text term counts."""
        words = split_terms(texts)
        scores = self.lexicon.weigh(words) - self.drift
        counts = np.zeros(len(texts), np.int64)
        all_segments = []
        for i in np.flatnonzero(row_sums(scores > 0, words.offsets)):
            segments = find_maximal_segments(
                scores[words.offsets[i] : words.offsets[i + 1]]
            )
            counts[i] = len(segments)
            all_segments += segments
        return (
            np.array(all_segments).reshape(-1, 3),
            lengths_to_offsets(counts),
            words.counts,
        )

    def excess(self, scores: np.ndarray) -> np.ndarray:
        """Return each score's excess over the minimum possible segment score."""
        return scores - (CONFIDENCE_Z - self.drift)

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each text's total -log(E-value) and the significant passages it is summed over."""
        segments, offsets, term_counts = self.segments(texts)
        expected_counts = self.rate * term_counts[offsets_to_row_indices(offsets)]
        surprisal = self.decay * self.excess(segments[:, 2]) - np.log(expected_counts)
        significant = np.flatnonzero(surprisal > -np.log(self.max_e_value))
        surprisal = surprisal[significant]
        offsets = np.searchsorted(significant, offsets)

        start, length, score = segments[significant].T
        passages = pa.StructArray.from_arrays(
            [
                start.astype(np.int64),
                length.astype(np.int64),
                score.copy(),
                np.exp(-surprisal),
            ],
            ["start", "length", "score", "e_value"],
        )
        passage_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), passages)
        return row_sums(surprisal, offsets), passage_lists


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_per_label: int = 20_000,
    drift: float = 0.25,
    max_e_value: float = 0.5,
) -> ToxicityModel:
    """Train a toxicity model on the documents labelled 0 or 1 in ``labels[label_col]``.

    Training uses the full text of at most ``max_per_label`` documents per label and keeps every
    significant term. Each sampled document is then scored with an out-of-fold lexicon, so that
    calibration reflects scores on unseen text. See ``sample_by_label`` for how invalid labels are
    handled. With no toxic examples, no text is classified as toxic.
    """
    if not (0 < drift < CONFIDENCE_Z and 0 < max_e_value <= 1):
        raise ValueError(
            f"drift must lie in (0, {CONFIDENCE_Z}) and max_e_value in (0, 1]"
        )
    sample = sample_by_label(documents, labels, label_col, max_per_label)
    train_df = _assign_folds_and_weights(sample.rows)
    counts = count_terms(train_df)
    fold_models = [
        ToxicityModel(counts.lexicon(fold), drift, max_e_value) for fold in range(FOLDS)
    ]

    tail_params = _fit_tail(
        _collect_out_of_fold_summaries(
            train_df.where("label = 0"), fold_models, _summarize_background_segments
        )
    )
    fold_models = [replace(model, **tail_params) for model in fold_models]
    scored = _collect_out_of_fold_summaries(
        train_df, fold_models, lambda model, texts: model.evidence(texts)[0][:, None]
    )
    targets = scored["label"].to_numpy()
    weights = scored["weight"].to_numpy() * sample.weights(targets)
    curve = _fit_calibration_curve(
        np.log1p(from_lists(scored["values"])[0]), targets, weights
    )
    return ToxicityModel(
        counts.lexicon(), drift, max_e_value, curve=curve, **tail_params
    )


def _assign_folds_and_weights(df: DataFrame) -> DataFrame:
    """Assign duplicates and most near-duplicates the same ``fold`` and a total ``weight`` of 1.

    Otherwise every rare word in a heavily duplicated toxic text would itself appear toxic.
    """

    def minhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            half_keys(*shingle_sets(texts, 3), count=1, hashes=1)[:, 0].view(np.int64)
        )

    cluster_key = make_text_udf(minhash, "long")("text").alias("family")
    clusters = materialize(df.select("doc_id", "label", cluster_key))
    weights = clusters.groupBy("family", "label").agg(F.expr("1 / count(*) AS weight"))
    assignments = clusters.join(F.broadcast(weights), ["family", "label"]).select(
        "doc_id", "weight", F.pmod("family", F.lit(FOLDS)).alias("fold")
    )
    return df.join(F.broadcast(materialize(assignments)), "doc_id")


def _collect_out_of_fold_summaries(
    df: DataFrame,
    fold_models: list[ToxicityModel],
    summarize: Callable[[ToxicityModel, pa.Array], np.ndarray],
) -> pa.Table:
    """Summarize each text as a few ``values`` using its fold's model, and collect to the driver."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, model in enumerate(fold_models):
                fold_batch = batch.filter(batch["fold"].to_numpy() == fold)
                for chunk in iter_text_slices(fold_batch["text"]):
                    values = summarize(model, fold_batch["text"][chunk])
                    summaries = to_lists(
                        values.ravel(), np.arange(len(values) + 1) * values.shape[1]
                    )
                    metadata = fold_batch[chunk].select(["doc_id", "label", "weight"])
                    yield metadata.append_column("values", summaries)

    schema = "doc_id long, label int, weight double, values array<double>"
    return df.mapInArrow(summarize_batches, schema).toArrow().sort_by("doc_id")


def _summarize_background_segments(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Return the term count, segment count and total excess score of each text."""
    segments, offsets, term_counts = model.segments(texts)
    excess = row_sums(model.excess(segments[:, 2]), offsets)
    return np.column_stack([term_counts, np.diff(offsets), excess])


def _fit_tail(clean_summaries: pa.Table) -> dict[str, float]:
    """Estimate the background ``rate`` and ``decay`` by maximum likelihood with a weak prior.

    Each text's mean excess is capped at the 90th percentile, so that a single mislabelled or
    highly repetitive text cannot dominate the tail estimate.
    """
    term_counts, segment_counts, excess = (
        from_lists(clean_summaries["values"])[0].reshape(-1, 3).T
    )
    weights = clean_summaries["weight"].to_numpy()
    pseudocount = 3.0
    means = excess / np.maximum(segment_counts, 1)
    means = np.minimum(
        means,
        np.quantile(np.append(means[segment_counts > 0], 1.0), 0.9, method="lower"),
    )
    smoothed_count = weights @ segment_counts + pseudocount
    return {
        "rate": smoothed_count / (weights @ term_counts + 1000 * pseudocount),
        "decay": smoothed_count / (weights @ (segment_counts * means) + pseudocount),
    }


def _fit_calibration_curve(
    values: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit a univariate logistic regression with weak L2 regularization towards the prior curve."""
    features = np.column_stack([np.ones(len(values)), values])
    l2_penalty = 0.1

    def loss(coef: np.ndarray) -> float:
        log_loss = weights @ np.logaddexp(0, (1 - 2 * labels) * (features @ coef))
        return log_loss + l2_penalty / 2 * ((coef - _PRIOR_CURVE) ** 2).sum()

    coef = np.array(_PRIOR_CURVE)
    while True:
        predicted = sigmoid(features @ coef)
        gradient = features.T @ (weights * (predicted - labels)) + l2_penalty * (
            coef - _PRIOR_CURVE
        )
        hessian = (
            features.T * weights * predicted * (1 - predicted)
        ) @ features + l2_penalty * np.eye(2)
        newton_step = np.linalg.solve(hessian, gradient)
        best_coef = min(
            (coef - newton_step / 2**halvings for halvings in range(12)), key=loss
        )
        if loss(coef) - loss(best_coef) < 1e-9:
            return float(coef[0]), max(float(coef[1]), 0.0)
        coef = best_coef


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``passages`` per row, including duplicates and null ids."""
    scored = documents.select("doc_id", model.assess("text").alias("toxicity"))
    return scored.select("doc_id", "toxicity.*")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return documents.where(model.assess("text")["score"] < threshold)
