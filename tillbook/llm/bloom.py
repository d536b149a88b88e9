"""A bounded-size Bloom filter for dropping non-matching rows before a shuffle join."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_WORDS = 1 << 22
# Offsets of the three 6-bit hash fields that select which bits to set in a filter word.
_BIT_FIELDS = (40, 46, 52)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter capped at 32 MB. Saturation only raises the false positive rate."""

    words: Broadcast

    @classmethod
    def of(cls, hashes_df: DataFrame) -> "BloomFilter":
        """Build a filter from a column of 64-bit hashes on the cluster and broadcast it."""
        hashes_df = hashes_df.toDF("hash")
        num_words = min(2 << hashes_df.count().bit_length(), _MAX_WORDS)
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in _BIT_FIELDS
        )
        words_df = hashes_df.groupBy(F.pmod("hash", F.lit(num_words))).agg(
            F.expr(f"bit_or({mask_expr})")
        )
        indices, values = (column.to_numpy() for column in words_df.toArrow().columns)
        words = np.zeros(num_words, np.int64)
        words[indices] = values
        return cls(hashes_df.sparkSession.sparkContext.broadcast(words))

    def might_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible; false negatives are not."""
        hashes, words = hashes.view(np.int64), self.words.value
        probed_words = words[hashes & (len(words) - 1)]
        first, second, third = (
            probed_words >> (hashes >> shift & 63) for shift in _BIT_FIELDS
        )
        return (first & second & third & 1).astype(bool)

    def passes(self, hash_col: Column) -> Column:
        """Apply ``might_hold`` as a row predicate.

        Only ``hash_col`` leaves the JVM. It must not contain nulls.
        """

        def check_membership(values: pa.Array) -> pa.Array:
            return pa.array(self.might_hold(values.to_numpy()))

        # Mark as nondeterministic so Spark does not copy the predicate to the other side of a join.
        return F.arrow_udf(check_membership, "boolean").asNondeterministic()(hash_col)
