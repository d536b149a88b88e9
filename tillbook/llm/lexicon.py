"""Estimation of each term's association with a label, as log-odds under Dirichlet priors."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import mix64, offsets_to_row_indices
from tillbook.llm.learning import sigmoid
from tillbook.llm.texts import iter_text_slices
from tillbook.llm.words import Words, split_terms
from tillbook.operators.joins import semi_join
from tillbook.session import materialize

FOLDS = 5
STEM_BYTES = 5
# Prior strength, as a pseudo-count of documents.
PRIOR = 2.0
# A term is scored by a lower confidence bound: its log-odds minus CAUTION standard errors. The
# bound is only used if it reaches CONFIDENCE_Z, the minimum log-odds.
CAUTION = 2.0
CONFIDENCE_Z = 0.7

# Allows for floating-point rounding differences in Spark's sums.
_MIN_LOG_ODDS_WITH_TOLERANCE = CONFIDENCE_Z - 1e-6
_COUNT_COLUMNS = [
    f"fold_{fold}_label_{label}" for fold in range(FOLDS) for label in (0, 1)
]


def stem_keys(words: Words) -> np.ndarray:
    """Hash each term's prefix, remixing the hash so it differs from whole-term keys."""
    return mix64(words.heads(STEM_BYTES).hashes())


@dataclass(frozen=True)
class Lexicon:
    """Log-odds keyed by term or stem hash. Unlisted terms fall back to their stem."""

    log_odds: pd.Series

    def weigh(self, words: Words) -> np.ndarray:
        """Return each word's log-odds, or 0 if neither the term nor its stem is listed."""
        term_idx, stem_idx = map(
            self.log_odds.index.get_indexer, (words.hashes(), stem_keys(words))
        )
        return np.append(self.log_odds.to_numpy(), 0.0)[
            np.where(term_idx >= 0, term_idx, stem_idx)
        ]


@dataclass(frozen=True)
class TermCounts:
    """Document frequencies of terms and stems, by fold and label.

    Attributes:
        keys: term and stem hashes.
        stems: the stem of each key; a stem maps to itself.
        counts: document counts indexed by key, fold and label.
        totals: counts by fold and label, summed over all keys, including those filtered out.
    """

    keys: np.ndarray
    stems: np.ndarray
    counts: np.ndarray
    totals: np.ndarray

    def lexicon(self, held_out_fold: int | None = None) -> Lexicon:
        """Estimate the log-odds of label 1 (following Monroe, Colaresi and Quinn, 2008).

        Each key is first estimated under a prior centred on the overall label distribution. A term
        with insufficient evidence then backs off to a prior centred on its stem. This catches
        inflected forms without flagging harmless words that happen to share a prefix.
        """
        folds = [fold for fold in range(FOLDS) if fold != held_out_fold]
        negatives, positives = self.counts[:, folds].sum(axis=1).T
        total_negatives, total_positives = self.totals[folds].sum(axis=0) + 1
        base_log_odds = np.log(total_positives / total_negatives)

        def compute_posterior(
            prior_log_odds: np.ndarray | float,
        ) -> tuple[np.ndarray, np.ndarray]:
            prior_prob = np.clip(
                sigmoid(base_log_odds + prior_log_odds), 1e-9, 1 - 1e-9
            )
            a = positives + PRIOR * prior_prob
            b = negatives + PRIOR * (1 - prior_prob)
            return np.log(a / b) - base_log_odds, np.sqrt(1 / a + 1 / b)

        estimate, std_error = compute_posterior(0.0)
        lower_bound = estimate - CAUTION * std_error
        lower_bound[lower_bound < CONFIDENCE_Z] = 0
        stem_bound = np.append(lower_bound, 0.0)[
            pd.Index(self.keys).get_indexer(self.stems)
        ]
        log_odds = np.maximum(
            lower_bound, np.minimum(compute_posterior(stem_bound)[0], stem_bound)
        )
        log_odds[log_odds < CONFIDENCE_Z] = 0
        return Lexicon(
            pd.Series(log_odds, self.keys)[(log_odds > 0) | (stem_bound > 0)]
        )


def count_terms(documents: DataFrame) -> TermCounts:
    """Count the terms in ``documents`` (``text``, ``label``, ``fold``, ``weight``) with Spark.

    Only keys that can receive log-odds are collected to the driver: those that are significant over
    all folds or with one fold held out, plus the terms whose stem is significant.
    """
    schema = "key long, stem long, " + ", ".join(
        f"{name} float" for name in _COUNT_COLUMNS
    )
    counts_df = materialize(
        documents.selectExpr("text", "2 * fold + label AS cell", "weight")
        .mapInArrow(_count_occurrences, schema)
        .groupBy("key")
        .agg(
            F.min("stem").alias("stem"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        )
    )
    totals_df = counts_df.agg(*(F.zeroifnull(F.sum(name)) for name in _COUNT_COLUMNS))
    totals = np.array(totals_df.first(), float).reshape(FOLDS, 2)

    fold_subsets = [
        [fold for fold in range(FOLDS) if fold != held_out]
        for held_out in range(FOLDS + 1)
    ]
    max_bound = F.greatest(
        *(_conservative_log_odds(totals, folds) for folds in fold_subsets)
    )
    is_significant = max_bound >= _MIN_LOG_ODDS_WITH_TOLERANCE
    candidates_df = counts_df.where(F.expr(" + ".join(_COUNT_COLUMNS)) > 1.5)
    significant_df = candidates_df.where(is_significant)
    inflected_df = semi_join(
        candidates_df.where(~is_significant),
        significant_df.selectExpr("key AS stem"),
        "stem",
    )
    table = significant_df.unionByName(inflected_df).toArrow()
    keys, stems, *count_arrays = (column.to_numpy() for column in table.columns)
    fold_counts = np.column_stack(count_arrays).reshape(-1, FOLDS, 2)
    return TermCounts(keys.view(np.uint64), stems.view(np.uint64), fold_counts, totals)


def _conservative_log_odds(totals: np.ndarray, folds: list[int]) -> Column:
    """Return a key's log-odds lower bound over ``folds``, mirroring ``TermCounts.lexicon``."""
    negatives, positives = (
        F.expr(" + ".join(_COUNT_COLUMNS[2 * fold + label] for fold in folds))
        for label in (0, 1)
    )
    total_negatives, total_positives = (totals[folds].sum(axis=0) + 1).tolist()
    prior_prob = total_positives / (total_negatives + total_positives)
    a = positives + PRIOR * prior_prob
    b = negatives + PRIOR * (1 - prior_prob)
    return F.log(a / b * (total_negatives / total_positives)) - CAUTION * F.sqrt(
        1 / a + 1 / b
    )


def _count_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each key's weighted document frequencies, pre-aggregated per batch slice."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], 4 << 20):
            words = split_terms(batch["text"][row_slice])
            cells = batch["cell"][row_slice].to_numpy()
            weights = batch["weight"][row_slice].to_numpy()
            row_idx = offsets_to_row_indices(words.offsets)
            stems = stem_keys(words).view(np.int64)
            for keys in (words.hashes().view(np.int64), stems):
                codes, uniques = pd.factorize(keys)
                key_stems = np.empty_like(uniques)
                key_stems[codes] = stems
                doc_idx, key_idx = np.divmod(
                    pd.unique(row_idx * len(uniques) + codes), len(uniques) or 1
                )
                sums = np.zeros((len(_COUNT_COLUMNS), len(uniques)))
                np.add.at(
                    sums.ravel(),
                    cells[doc_idx] * len(uniques) + key_idx,
                    weights[doc_idx],
                )
                columns = [uniques, key_stems, *sums.astype(np.float32)]
                yield pa.record_batch(columns, ["key", "stem", *_COUNT_COLUMNS])
