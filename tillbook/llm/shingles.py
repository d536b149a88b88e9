"""Word shingling and MinHash signatures."""

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    unique_per_row,
    window_hashes,
)
from tillbook.llm.words import split_words


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's distinct ``width``-word shingles, and their offsets.

    A text with fewer words yields one shingle, and a text with no words yields none.
    """
    words = split_words(texts)
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    sizes = words.counts + padding
    counts = np.maximum(sizes - width + 1, 0)
    shingles = window_hashes(padded, width)[
        concat_ranges(lengths_to_offsets(sizes)[:-1], counts)
    ]
    return unique_per_row(shingles, lengths_to_offsets(counts))


def half_keys(
    shingles: np.ndarray, offsets: np.ndarray, count: int, hashes: int
) -> np.ndarray:
    """Compute ``count`` LSH keys per set, each combining its index with ``hashes`` MinHash values.

    Two sets with Jaccard similarity ``s`` collide on a given key with probability ``s ** hashes``.
    """
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    values = (shingles >> 32).astype(np.uint32)
    # The values are already random, so multiplying by an odd number is a good permutation.
    factors = (
        mix64(np.arange(1, count * hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    permuted = np.empty_like(values)
    signatures = [
        np.minimum.reduceat(np.multiply(values, f, out=permuted), starts)
        for f in factors
    ]

    combined = np.arange(1, count + 1, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
    for minhashes in np.reshape(signatures, (hashes, count, len(non_empty))):
        combined = mix64(combined + minhashes)
    keys = np.zeros((len(offsets) - 1, count), np.uint64)
    keys[non_empty] = combined.T
    return keys
