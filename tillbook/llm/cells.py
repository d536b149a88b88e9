"""Cluster vectors into any number of overlapping cells using a fixed-size codebook.

This is residual quantization: each level runs k-means on the residuals of the previous levels, and
a cell is a path of centroids through the first levels. A few dozen centroids can therefore address
billions of cells.
"""

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import from_lists, offsets_to_row_indices

BRANCHES = 8
LEVELS = 12

_NUM_TRIAL_PAIRS = 8192
_PATHS_PER_BATCH = 4096


def normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray, dim: int | None = None
) -> np.ndarray:
    """L2-normalize finite, non-zero vectors as float64, then pad or truncate them to ``dim``."""
    values, offsets = from_lists(vectors)
    row_indices = offsets_to_row_indices(offsets)
    matrix = np.zeros(
        (len(offsets) - 1, max(np.diff(offsets).max(initial=1), dim or 0))
    )
    matrix[row_indices, np.arange(len(values)) - offsets[row_indices]] = values
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix[:, :dim]


def fit_codebook(sample: np.ndarray, num_iterations: int = 10) -> np.ndarray:
    """Fit centroids by level and branch. They only partition the work, so need not converge."""
    rng = np.random.default_rng(0)
    codebook = rng.normal(scale=1e-3, size=(LEVELS, BRANCHES, sample.shape[1]))
    residuals = sample.copy()
    for centroids in codebook:
        for _ in range(num_iterations):
            nearest = (
                (centroids**2).sum(axis=1) - 2 * residuals @ centroids.T
            ).argmin(axis=1)
            for branch in np.unique(nearest):
                centroids[branch] = residuals[nearest == branch].mean(axis=0)
        residuals -= centroids[nearest]
    return codebook


def find_nearest_cells(vectors: np.ndarray, codebook: np.ndarray, k: int) -> np.ndarray:
    """Find the ``k`` nearest cells for each vector by beam search over the codebook levels."""
    batch_size = _PATHS_PER_BATCH // k + 1
    batches = np.split(vectors, range(batch_size, len(vectors), batch_size))
    return np.vstack([_beam_search(batch, codebook, k) for batch in batches])


def fit_overlaps(
    sample: np.ndarray,
    codebook: np.ndarray,
    similarity: float,
    target_recall: float,
    min_overlap: int,
    target_shards: float,
) -> list[int]:
    """Return the number of cells per vector needed to reach ``target_recall`` at each depth from 1.

    Recall is the fraction of pairs with cosine ``similarity`` that share a cell. Each level adds
    boundaries that can separate a pair, so the overlap grows from ``min_overlap``. The list ends at
    the depth that yields ``target_shards`` partitions, or when going deeper gives no improvement.
    """
    if not len(sample):
        return [min_overlap]
    left, right = _generate_trial_pairs(sample, similarity)

    def estimate_recall(depth: int, k: int) -> float:
        cells = np.hstack(
            [find_nearest_cells(side, codebook[:depth], k) for side in (left, right)]
        )
        return (np.diff(np.sort(cells, axis=1), axis=1) == 0).any(axis=1).mean()

    overlaps, k, effective_shards = [], min_overlap, 0.0
    for depth in range(1, LEVELS + 1):
        while (
            BRANCHES**depth / k > effective_shards
            and estimate_recall(depth, k) < target_recall
        ):
            k = min(k + 1 + k // 8, BRANCHES**depth)
        if BRANCHES**depth / k <= effective_shards:
            break
        overlaps.append(k)
        effective_shards = BRANCHES**depth / k
        if effective_shards >= target_shards:
            break
    return overlaps


def _generate_trial_pairs(
    sample: np.ndarray, similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Generate pairs with cosine ``similarity`` around sampled vectors.

    Each pair is separated along a direction in which the sample varies.
    """
    rng = np.random.default_rng(0)
    midpoint, start, end = sample[rng.integers(len(sample), size=(3, _NUM_TRIAL_PAIRS))]
    tangent = end - start + rng.normal(scale=1e-6, size=midpoint.shape)
    tangent -= midpoint * (tangent * midpoint).sum(axis=1, keepdims=True)
    tangent /= np.maximum(np.linalg.norm(tangent, axis=1, keepdims=True), 1e-12)
    half_angle = np.arccos(similarity) / 2
    midpoint = midpoint * np.cos(half_angle)
    tangent = tangent * np.sin(half_angle)
    return midpoint - tangent, midpoint + tangent


def _beam_search(vectors: np.ndarray, codebook: np.ndarray, k: int) -> np.ndarray:
    row_indices = np.arange(len(vectors))[:, None]
    cells = np.zeros((len(vectors), 1), np.int64)
    residuals = vectors[:, None, :]
    for centroids in codebook:
        errors = (residuals**2).sum(axis=2, keepdims=True) - 2 * residuals @ centroids.T
        errors = (errors + (centroids**2).sum(axis=1)).reshape(len(vectors), -1)
        beam = np.argsort(errors, axis=1, kind="stable")[:, : 2 * k]
        path, branch = np.divmod(beam, BRANCHES)
        cells = cells[row_indices, path] * BRANCHES + branch
        residuals = residuals[row_indices, path] - centroids[branch]
    return cells[:, :k]
