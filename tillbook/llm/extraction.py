"""Main-text extraction from web pages using a conditional random field (CRF) over the DOM tree.

Each node is an article wrapper, article content, or boilerplate (``FURNITURE``). A node's features
define a pairwise potential over its own state and its parent's, so a short line inside an article
is kept while a long one inside a comment is dropped. Sum-product belief propagation gives each
block's marginal probability of being content.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    select,
    to_lists,
)
from tillbook.llm.dom import parse_page
from tillbook.llm.learning import Adam
from tillbook.llm.page_features import PageBatch
from tillbook.llm.texts import iter_text_slices, with_text_columns
from tillbook.llm.tree_model import Forest

WRAPPER, CONTENT, FURNITURE = range(3)

_LOG_ZERO = -1e9
# Indexed by [parent state, child state]. Content cannot contain a wrapper, and boilerplate can only
# contain boilerplate.
_TRANSITION_MASK = np.array([[0, 0, 0], [_LOG_ZERO, 0, 0], [_LOG_ZERO, _LOG_ZERO, 0]])
# Cap on the effective number of children that influence an element's state.
_FULL_VOTES = 2
_PAGES_PER_STEP, _RATE, _DECAY = 24, 0.08, 2e-3


@dataclass(frozen=True)
class Extractor:
    """A trained CRF with one weight per feature and (parent state, node state) pair."""

    features: pd.Index
    weights: np.ndarray

    def content_marginals(self, pages: PageBatch) -> np.ndarray:
        """Return each node's probability of being content. Unseen features get zero weight."""
        keys = pages.features()
        feature_ids = self.features.get_indexer(keys.ravel().view(np.int64)).reshape(
            keys.shape
        )
        weights = np.concatenate([self.weights, np.zeros((1, 3, 3))])
        potentials, _ = _compute_log_potentials(
            weights, feature_ids, pages.forest, pages.chars > 0
        )
        return pages.forest.marginals(potentials)[:, :, CONTENT].sum(axis=1)


def _compute_log_potentials(
    weights: np.ndarray, feature_ids: np.ndarray, forest: Forest, is_text: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log potentials and the damping term's gradient with respect to the scores.

    Each node also sends a message about its parent's state. Messages from nodes with many siblings
    are damped; otherwise a thousand short lines would outweigh all other evidence on their article.
    """
    scores = (
        sum(weights.take(feature, axis=0) for feature in feature_ids.T)
        + _TRANSITION_MASK
    )
    scores[is_text, :, WRAPPER] = _LOG_ZERO
    exp_scores = np.exp(scores)
    normalizers = exp_scores.sum(axis=2, keepdims=True)

    n_siblings = np.bincount(forest.parents + 1)[forest.parents + 1]
    message_weights = np.where(
        forest.parents >= 0, np.minimum(_FULL_VOTES / n_siblings, 1), 1
    )
    damping = 1 - forest.hand_down(message_weights, np.multiply)[:, None, None]
    return scores - damping * np.log(normalizers), damping * exp_scores / normalizers


def extract_main_text(pages: DataFrame, extractor: Extractor) -> DataFrame:
    """Extract the main text from the full HTML of ``pages`` (``page_id``, ``url``, ``html``).

    Blocks with a content probability above 0.5 are joined with newlines in document order, with
    character references decoded and whitespace collapsed. A ``<br>`` ends a block. Null or empty
    HTML, or a page with only boilerplate, gives an empty string. Every row produces a result,
    including duplicates and rows with a null ID or URL. Any nesting depth is supported, and extra
    columns are ignored.

    Returns:
        ``page_id``, ``url``, ``text`` and ``confidence``, the mean probability that a character is
        classified correctly (1 for a page without text).
    """

    def extract_batch(html: pa.Array) -> list:
        batch = PageBatch([parse_page(page) for page in html.to_pylist()])
        probs = extractor.content_marginals(batch)
        is_content = (probs > 0.5) & (batch.chars > 0)
        blocks, offsets = select(
            np.array(batch.texts, object), batch.offsets, is_content
        )
        expected_errors = row_sums(
            np.minimum(probs, 1 - probs) * batch.chars, batch.offsets
        )
        return [
            pa.array(
                ["\n".join(page) for page in np.split(blocks, offsets[1:-1])],
                pa.string(),
            ),
            1 - expected_errors / np.maximum(row_sums(batch.chars, batch.offsets), 1),
        ]

    html_df = pages.select("page_id", "url", F.make_valid_utf8("html").alias("text"))
    return with_text_columns(html_df, extract_batch, "text string, confidence double")


def train_extractor(
    labelled_pages: DataFrame,
    max_pages: int = 2000,
    max_nodes: int = 1000,
    steps: int = 300,
) -> Extractor:
    """Fit the CRF by maximum likelihood on (``html``, ``main_text``) rows.

    ``main_text`` has one line per content block; null means no content. Up to ``max_pages`` pages
    are sampled by hash, and sampled pages with more than ``max_nodes`` nodes are then dropped. A
    model trained on no pages extracts no text.
    """
    sample = labelled_pages.selectExpr(
        "make_valid_utf8(html) AS html", "make_valid_utf8(main_text) AS y"
    )
    sample = sample.orderBy(F.xxhash64("html", "y")).limit(max_pages).repartition(8)
    array_cols = ("features", "parents", "depths", "chars", "states")
    schema = "draw long, " + ", ".join(f"{name} array<long>" for name in array_cols)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["html"]):
                columns = _label_nodes(batch["html"][row_slice], batch["y"][row_slice])
                yield pa.record_batch(
                    [batch["draw"][row_slice], *columns], ["draw", *array_cols]
                )

    features_df = sample.withColumn("draw", F.xxhash64("html", "y")).mapInArrow(
        featurize, schema
    )
    table = features_df.where(F.size("states") <= max_nodes).toArrow().sort_by("draw")
    (keys, _), (parents, offsets), *rest = (
        from_lists(table[name]) for name in array_cols
    )
    depths, chars, states = (values for values, _ in rest)
    feature_ids, features = pd.factorize(keys)

    weights = {"pairs": np.zeros((len(features), 3, 3))}
    optimizer = Adam(weights, _RATE, steps)
    rng = np.random.default_rng(0)
    for _ in range(steps if len(table) else 0):
        batch_pages = rng.integers(len(table), size=_PAGES_PER_STEP)
        sizes = np.diff(offsets)[batch_pages]
        nodes = concat_ranges(offsets[batch_pages], sizes)
        batch_parents = parents[nodes] + np.repeat(
            lengths_to_offsets(sizes)[:-1], sizes
        )
        forest = Forest(np.where(depths[nodes] > 0, batch_parents, -1), depths[nodes])
        batch_features = feature_ids.reshape(len(states), -1)[nodes]
        grad = _compute_gradient(
            weights["pairs"], batch_features, forest, chars[nodes] > 0, states[nodes]
        )
        optimizer.step({"pairs": grad / _PAGES_PER_STEP + _DECAY * weights["pairs"]})
    return Extractor(pd.Index(features), weights["pairs"])


def _compute_gradient(
    weights: np.ndarray,
    feature_ids: np.ndarray,
    forest: Forest,
    is_text: np.ndarray,
    states: np.ndarray,
) -> np.ndarray:
    """Return the negative log-likelihood gradient: expected minus observed state-pair counts."""
    potentials, damping_grad = _compute_log_potentials(
        weights, feature_ids, forest, is_text
    )
    residuals = forest.marginals(potentials)
    parent_states = np.where(forest.parents >= 0, states[forest.parents], WRAPPER)
    residuals[np.arange(len(states)), parent_states, states] -= 1
    residuals -= damping_grad * residuals.sum(axis=2, keepdims=True)
    pair_grads = [
        np.bincount(
            feature_ids.ravel(), np.repeat(residual, feature_ids.shape[1]), len(weights)
        )
        for residual in residuals.reshape(-1, 9).T
    ]
    return np.column_stack(pair_grads).reshape(weights.shape)


def _label_nodes(html: pa.Array, main_texts: pa.Array) -> list[pa.Array]:
    """Return each page's node features, parents, depths, character counts and target states.

    The lowest common ancestor of all main-text blocks is content, and its ancestors are wrappers.
    """
    pages = PageBatch([parse_page(page) for page in html.to_pylist()])
    is_main = np.zeros(len(pages.page), bool)
    blocks, block_offsets = select(
        np.arange(len(is_main)), pages.offsets, pages.chars > 0
    )
    for nodes, main_text in zip(
        np.split(blocks, block_offsets[1:-1]), main_texts.to_pylist()
    ):
        texts = [pages.texts[node] for node in nodes]
        lines = (main_text or "").split("\n")
        for start, _, size in SequenceMatcher(
            None, texts, lines, False
        ).get_matching_blocks():
            is_main[nodes[start : start + size]] = True

    main_counts = pages.forest.sum_up(is_main)
    contains_all_main = (main_counts > 0) & (
        main_counts == main_counts[pages.offsets[pages.page]]
    )
    is_wrapper = pages.forest.sum_up(contains_all_main) > 1
    states = np.select([is_wrapper, main_counts > 0], [WRAPPER, CONTENT], FURNITURE)
    keys = pages.features()
    node_arrays = (
        pages.parents - pages.offsets[pages.page],
        pages.depths,
        pages.chars,
        states,
    )
    return [
        to_lists(keys.ravel(), pages.offsets * keys.shape[1]),
        *(to_lists(values, pages.offsets) for values in node_arrays),
    ]
