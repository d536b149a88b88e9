"""Count links within large, dense vector clusters without enumerating pairs.

By the triangle inequality, any two vectors within half the threshold angle of the same centroid are
linked. These vectors form a clique, so a member's link count is the clique's total row count minus
the member's own row count.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup

NO_CLIQUE = -1

# A cluster gets a centroid if it contains one of the first _PROBES sample points and at least
# _MIN_SAMPLED sample points in total.
_PROBES, _MIN_SAMPLED = 1024, 16
# Well above cosine rounding error, so no pair in a clique can fall below the threshold.
_MARGIN = 1e-9


@dataclass(frozen=True)
class Cliques:
    """Unit centroids (``centres``) and the minimum cosine similarity for membership (``least``)."""

    centres: np.ndarray
    least: float

    @classmethod
    def fit(cls, sample: np.ndarray, threshold: float) -> "Cliques":
        """Fit a centroid to each large cluster in ``sample``. Missing one only affects runtime."""
        centroids, remaining = [], sample
        for probe in sample[:_PROBES]:
            is_near = remaining @ probe >= max(threshold, 0.5)
            if is_near.sum() >= _MIN_SAMPLED:
                mean = remaining[is_near].mean(axis=0)
                centroids.append(mean / np.linalg.norm(mean))
                remaining = remaining[~is_near]
        min_cosine = np.cos(np.arccos(threshold) / 2) + _MARGIN
        return cls(np.reshape(centroids, (-1, sample.shape[1])), min_cosine)

    def of(self, points: np.ndarray) -> np.ndarray:
        """Return the clique index of each unit vector, or ``NO_CLIQUE``."""
        cosines = np.column_stack(
            [np.full(len(points), self.least), points @ self.centres.T]
        )
        return cosines.argmax(axis=1) + NO_CLIQUE


def compute_clique_links(nodes_df: DataFrame) -> DataFrame:
    """Return each clique member's ``node``, intra-clique ``n_links`` and component ``root``."""
    keys = ["label", "width", "clique"]
    members_df = nodes_df.where(F.col("clique") != NO_CLIQUE).select(
        *keys, "node", "copies"
    )
    totals_df = members_df.groupBy(*keys).agg(
        F.sum("copies").alias("rows"), F.min("node").alias("root")
    )
    joined_df = lookup(members_df, totals_df, keys, "inner")
    return joined_df.selectExpr("node", "rows - copies AS n_links", "root")
