"""A hashed maximum-entropy model of word sequences with a class-factored softmax.

There are ``width`` classes of ``width`` consecutive symbols. A symbol's probability factors into
P(class) * P(symbol | class) (Goodman, 2001). A symbol shared by many words acts as a class itself,
and is subdivided level by level using the digits of the whole word's hash. Each context feature is
hashed together with the class to one weight row per softmax. A token therefore touches only a few
rows, regardless of table and vocabulary size.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from tillbook.llm.arrays import GOLDEN_GAMMA, mix64, concat_ranges

# Small enough for a batch's logits to fit in the CPU cache.
_TOKENS_PER_BATCH = 2048
# Bounds the logits so they can be exponentiated directly in float32 without overflow.
_MAX_LOGIT = 40.0

Templates = tuple[tuple[int, ...], ...]


class Sequences(NamedTuple):
    """Encoded texts: per-token symbols and 32-bit word hashes, plus each text's start offset."""

    symbols: np.ndarray
    words: np.ndarray
    offsets: np.ndarray


class SoftmaxBatch(NamedTuple):
    """One level of the hierarchical softmax for a batch of tokens.

    Attributes:
        tokens: indices of the tokens in the batch.
        level: 0 for the class, 1 for the symbol within the class, and so on.
        rows: weight row index for each feature and token.
        observed: each token's observed outcome.
        odds: unnormalized probabilities of each token's possible outcomes.
    """

    tokens: np.ndarray
    level: int
    rows: np.ndarray
    observed: np.ndarray
    odds: np.ndarray


def gradient_step(counts: np.ndarray, rate: float, damping: float) -> np.ndarray:
    """Compute weight updates from observed and expected feature counts.

    The gradient is divided by the curvature, approximated by the weight's activation count.
    ``damping`` is added to the curvature to shrink updates for rarely seen weights.
    """
    observed, expected = counts.astype(np.float32)
    return rate * (observed - expected) / ((observed + expected) / 2 + damping)


@dataclass(frozen=True)
class MaxEnt:
    """Model parameters. With all-zero weights, this is a unigram model of the smoothed counts.

    Attributes:
        templates: lookback distances of each feature's context words: (1, 2) is a trigram context
            and (3,) skips two words.
        symbol_templates: the same for features that use only the words' symbols, and so remain
            informative after an out-of-vocabulary word.
        mass: smoothed count of each symbol, indexed by class and position within the class.
        leaf_mass: leaf counts for the last symbols, which are subdivided. Has one axis for the
            symbol and one of size ``width`` per additional level.
        weights: table with a power-of-two number of rows and one column per softmax output.
        unit: scale factor that converts weights to logits.
    """

    templates: Templates
    symbol_templates: Templates
    mass: np.ndarray
    leaf_mass: np.ndarray
    weights: np.ndarray
    unit: float = 1.0

    def rounded(self) -> "MaxEnt":
        """Return a copy with weights quantized to int8, to reduce cache misses on random reads."""
        scale = max(float(self.weights.max()), -float(self.weights.min()), 1e-6) / 127
        scaled = self.weights / scale
        return replace(
            self,
            weights=np.rint(scaled, out=scaled).astype("i1"),
            unit=self.unit * scale,
        )

    def log10_probabilities(self, sequences: Sequences) -> np.ndarray:
        """Return the log10 probability of each token's leaf, given the preceding tokens."""
        probabilities = np.ones(len(sequences.symbols))
        ones = np.ones(len(self.mass), np.float32)
        for tokens, _, _, observed, odds in self._choices(sequences):
            probabilities[tokens] *= odds[np.arange(len(odds)), observed]
            probabilities[tokens] /= odds @ ones
        return np.log10(probabilities)

    def masses(self, sequences: Sequences) -> np.ndarray:
        """Return the total smoothed count of the words that share each token's leaf."""
        masses = self.mass.take(sequences.symbols)
        tokens, leaves = self._leaves(sequences)
        masses[tokens] = self.leaf_mass.take(leaves)
        return masses

    def count_features(
        self, sequences: Sequences, seeds: np.ndarray, counts: np.ndarray
    ) -> None:
        """Accumulate observed feature counts in ``counts[0]`` and expected ones in ``counts[1]``.

        Their difference is the log-likelihood gradient. The expectation is estimated from one model
        sample per softmax, which is unbiased and keeps the update sparse. Sampling is seeded per
        text, so the sums do not depend on partitioning or task retries.
        """
        width = len(self.mass)
        token_seeds = mix64(
            concat_ranges(seeds >> 1, np.diff(sequences.offsets)).view(np.uint64)
        )
        cumsum_matrix = np.tril(np.ones((width, width), np.float32))
        active_indices = []
        for tokens, level, rows, observed, odds in self._choices(sequences):
            uniform = (mix64(token_seeds[tokens] + level) >> 41).astype(np.float32) / (
                1 << 23
            )
            cum_odds = cumsum_matrix @ odds.T
            sampled = (
                (cum_odds <= uniform * cum_odds[-1])
                .view(np.uint8)
                .sum(axis=0, dtype=np.uint8)
            )
            outcomes = np.array([observed, sampled], np.uint32)[:, None]
            active_indices.append(
                (rows.astype(np.uint32) * width + outcomes).reshape(2, -1)
            )
        # Sort the indices so the counts are updated in one sequential pass, avoiding random access.
        for accumulator, indices in zip(counts, np.concatenate(active_indices, axis=1)):
            indices.sort()
            np.add.at(accumulator, indices, counts.dtype.type(1))

    def move(self, offset: int, update: np.ndarray) -> None:
        """Add ``update`` in place to the flattened weights from ``offset``, clipping the result."""
        limit = _MAX_LOGIT / len(self.templates + self.symbol_templates)
        weights = self.weights.reshape(-1)[offset : offset + len(update)]
        np.clip(weights + update, -limit, limit, out=weights)

    def _leaves(self, sequences: Sequences) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens with subdivided symbols and their flat indices into ``leaf_mass``."""
        first_shared = self.mass.size - len(self.leaf_mass)
        n_leaves = self.leaf_mass[0].size
        tokens = np.flatnonzero(sequences.symbols >= first_shared)
        symbols = sequences.symbols[tokens].astype(int) - first_shared
        return tokens, symbols * n_leaves + sequences.words[tokens] % n_leaves

    def _levels(
        self, sequences: Sequences
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield, per tree level, the tokens that reach it, their flat node indices and its masses."""
        width = len(self.mass)
        symbols = sequences.symbols.astype(int)
        all_tokens = np.arange(len(symbols))
        yield all_tokens, symbols // width, self.mass.sum(axis=1)
        yield all_tokens, symbols, self.mass
        tokens, leaves = self._leaves(sequences)
        for levels_below in reversed(range(self.leaf_mass.ndim - 1)):
            masses = self.leaf_mass.reshape(-1, width**levels_below)
            yield tokens, leaves // masses.shape[1], (
                masses.sum(axis=1) if levels_below else masses
            )

    def _choices(self, sequences: Sequences) -> Iterator[SoftmaxBatch]:
        width = len(self.mass)
        shift = 64 - (len(self.weights) - 1).bit_length()
        contexts = (self._contexts(sequences) >> shift).view(np.int64)
        first_class = 0
        for level, (level_tokens, nodes, masses) in enumerate(self._levels(sequences)):
            priors = masses.reshape(-1, width).astype(np.float32, copy=False)
            class_ids = np.arange(
                first_class, first_class + len(priors), dtype=np.uint64
            )
            class_rows = (mix64(class_ids) >> shift).view(np.int64)
            first_class += len(priors)
            for start in range(0, len(nodes), _TOKENS_PER_BATCH):
                batch = slice(start, start + _TOKENS_PER_BATCH)
                tokens = level_tokens[batch]
                classes = nodes[batch] // width
                rows = contexts.take(tokens, axis=1) ^ class_rows[classes]
                odds = self._odds(rows, priors.take(classes, axis=0))
                yield SoftmaxBatch(
                    tokens, level, rows, nodes[batch] - classes * width, odds
                )

    def _odds(self, rows: np.ndarray, prior: np.ndarray) -> np.ndarray:
        sum_dtype = np.result_type(self.weights, np.int16)
        logits = (
            self.weights.take(rows, axis=0)
            .astype(sum_dtype)
            .sum(axis=0, dtype=sum_dtype)
        )
        logits = logits.astype(np.float32)
        logits *= self.unit
        return np.multiply(np.exp(logits, out=logits), prior, out=logits)

    def _contexts(self, sequences: Sequences) -> np.ndarray:
        """Return a context hash per feature and token, left-padding each text with start tokens."""
        starts = sequences.offsets[:-1][np.diff(sequences.offsets) > 0]
        sources = (sequences.words, self.templates), (
            sequences.symbols,
            self.symbol_templates,
        )
        contexts = []
        for values, templates in sources:
            history = [values.astype(np.uint64) + 1]
            for _ in range(max(map(max, templates), default=0)):
                history.append(np.roll(history[-1], 1))
                history[-1][starts] = 0
            for template in templates:
                key = mix64(np.array([len(contexts) + 1], np.uint64))
                for distance in template:
                    key = key * GOLDEN_GAMMA + history[distance]
                contexts.append(mix64(key))
        return np.stack(contexts)
