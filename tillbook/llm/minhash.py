"""Near-duplicate text detection using MinHash LSH with tensored banding.

Standard banding computes independent minhashes for every hash table. Here each text gets a small
set of half-keys, and every pair of them is the bucket key for one table (Andoni and Indyk, 2006).
The number of minhashes therefore grows with the square root of the number of tables: 96 instead of
2,208 for the 276 tables needed at a threshold of 0.85. Texts that collide in any table become
candidate pairs and are verified against their full shingle sets.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import mix64, row_sums, to_binary, to_lists
from tillbook.llm.bloom import BloomFilter
from tillbook.llm.grouping import deduplicate_by_fingerprint, with_components
from tillbook.llm.set_links import confirm_links
from tillbook.llm.shingles import half_keys, shingle_sets
from tillbook.llm.texts import document_key, with_text_columns
from tillbook.operators.joins import semi_join, lacking, lookup
from tillbook.session import materialize


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        threshold: minimum Jaccard similarity between the shingle sets of two near duplicates.
        shingle_words: number of words per shingle.
        half_key_hashes: number of minhashes per half-key; more make the tables more selective.
        max_miss: maximum false negative probability for a pair exactly at the threshold. The
            probability falls steeply for more similar pairs.
        block_size: approximate number of texts per block. A task verifies at most two blocks.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    half_key_hashes: int = 4
    max_miss: float = 1e-6
    block_size: int = 1024

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and self.max_miss > 0):
            raise ValueError("threshold must lie in (0, 1], and max_miss above 0")
        if min(self.shingle_words, self.half_key_hashes, self.block_size) < 1:
            raise ValueError("sizes must be at least 1")

    @property
    def n_half_keys(self) -> int:
        """Minimum number of half-keys that keeps the false negative rate within ``max_miss``."""
        p_match = self.threshold**self.half_key_hashes
        miss_probs = (
            (n, (1 - p_match) ** (n - 1) * (1 - p_match + n * p_match))
            for n in count(2)
        )
        return next(n for n, p_miss in miss_probs if p_miss <= self.max_miss)


def find_near_duplicates(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Group ``documents`` (``doc_id``, ``text``) into connected components of near duplicates.

    The full text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than
    one shingle is treated as a single shingle. A null or empty text has no shingles and matches
    nothing. Every input row produces an output row, including duplicates. A component's id is null
    only if all of its document ids are null.

    Returns:
        ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in the component) and ``kept``
        (whether ``doc_id`` equals ``component_id``).
    """
    return _find_components(documents, config).selectExpr(
        "document.doc_id",
        "n_shingles",
        "component_id",
        "document.doc_id <=> component_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component from ``find_near_duplicates``.

    The row with the lowest id is kept. Ties are broken by a hash of the text.
    """
    members = materialize(
        _find_components(documents, config).select("document", "component")
    )
    first_document = F.expr(
        "min_by(document, struct(isnull(document.doc_id), document)) AS first"
    )
    representatives = members.groupBy("component").agg(first_document)
    joined = lookup(
        members.where("component IS NOT NULL"), representatives, "component", "inner"
    )
    keys_to_drop = materialize(joined.where("document != first").select("document"))
    duplicate_keys = (
        members.groupBy("document").count().where("count > 1").select("document")
    )

    # Prefilter with a Bloom filter so only the few rows that might be dropped are shuffled.
    bloom_filter = BloomFilter.of(
        materialize(keys_to_drop.union(duplicate_keys).select(F.xxhash64("document")))
    )
    rows = documents.select(
        document_key(documents).alias("document"), F.struct("*").alias("row")
    )
    is_candidate = bloom_filter.passes(F.xxhash64("document"))
    deduplicated = lacking(
        rows.where(is_candidate), keys_to_drop, "document"
    ).dropDuplicates(["document"])
    return rows.where(~is_candidate).unionByName(deduplicated).select("row.*")


def _find_components(documents: DataFrame, config: MinHashConfig) -> DataFrame:
    texts = documents.select(document_key(documents).alias("document"), "text")
    signatures = materialize(_compute_signatures(texts, config))
    nodes = deduplicate_by_fingerprint(
        signatures, "document.doc_id", "document", "half_keys"
    )
    members = _build_neighbourhoods(build_lsh_entries(nodes))

    candidates = members.select(F.explode(F.array("leader", "node")).alias("node"))
    shingles = _compute_shingle_sets(
        texts, semi_join(nodes.select("node", "document"), candidates, "node"), config
    )
    threshold = Fraction(config.threshold).limit_denominator(1_000_000)
    edges = confirm_links(members, shingles, threshold, config.block_size)

    components = with_components(
        nodes.select("node", "fingerprint", "lowest_id"), edges
    )
    return lookup(signatures.drop("half_keys"), components, "fingerprint").selectExpr(
        "document",
        "n_shingles",
        "component",
        "coalesce(component_id, document.doc_id) AS component_id",
    )


def _compute_signatures(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Compute each text's ``n_shingles``, ``half_keys`` and 128-bit shingle set ``fingerprint``."""
    n_keys = config.n_half_keys

    def compute_batch(batch: pa.Array) -> list:
        shingles, offsets = shingle_sets(batch, config.shingle_words)
        keys = half_keys(shingles, offsets, n_keys, config.half_key_hashes)
        fingerprints = np.column_stack(
            [row_sums(shingles, offsets), row_sums(mix64(shingles), offsets)]
        )
        row_offsets = np.arange(len(batch) + 1)
        return [
            np.diff(offsets),
            to_lists(keys.ravel(), row_offsets * n_keys),
            to_binary(fingerprints.ravel(), row_offsets * 2),
        ]

    signatures = with_text_columns(
        texts,
        compute_batch,
        "n_shingles long, half_keys array<long>, fingerprint binary",
    )
    return signatures.withColumn(
        "fingerprint", F.expr("IF(n_shingles > 0, fingerprint, NULL)")
    )


def build_lsh_entries(nodes: DataFrame) -> DataFrame:
    """Emit a ``table_key`` for each pair of a node's ``half_keys``, with the node's ``popularity``.

    A half-key unique to one node cannot be part of a shared table key. These are dropped before
    pairing, so most texts never enter a hash table. ``popularity`` approximates centrality: the
    highest-scoring node of a cluster is the one closest to its centre.
    """
    node_keys = nodes.select("node", "copies", F.explode("half_keys").alias("half_key"))
    shared_keys = (
        node_keys.groupBy("half_key")
        .agg(F.count("*").alias("holders"), F.sum("copies").alias("weight"))
        .where("holders > 1")
    )
    # The fractional hash term breaks ties between nodes consistently across tables.
    popularity_expr = (
        "sum(weight) + max(copies) + pmod(xxhash64(node), 1048576) / 1048576"
    )
    candidates = materialize(
        lookup(node_keys, shared_keys, "half_key", "inner")
        .groupBy("node")
        .agg(
            F.collect_list("half_key").alias("halves"),
            F.expr(popularity_expr).alias("popularity"),
        )
        .where("size(halves) > 1")
    )
    first_keys = candidates.selectExpr("*", "posexplode(halves) AS (place, first)")
    key_pairs = first_keys.selectExpr("*", "explode(slice(halves, 1, place)) AS second")
    return key_pairs.selectExpr("node", "popularity", "first ^ second AS table_key")


def _build_neighbourhoods(entries: DataFrame) -> DataFrame:
    """Return (``leader``, ``node``) rows such that nodes in the same LSH bucket share a leader.

    Near duplicates collide in hundreds of buckets. Each bucket is assigned to its most popular
    node, then to the most popular node that one collides with, so the duplicates are verified
    together once. Stopping after two hops prevents random collisions from chaining unrelated texts
    into one neighbourhood.
    """
    bucket_heads = (
        entries.groupBy("table_key")
        .agg(
            F.count("*").alias("size"),
            F.max_by("node", "popularity").alias("head"),
            F.max("popularity").alias("rank"),
        )
        .where("size > 1")
    )
    collisions = lookup(entries.drop("popularity"), bucket_heads, "table_key", "inner")
    collisions = materialize(collisions.select("node", "head", "rank").distinct())
    leaders = collisions.groupBy("node").agg(F.max_by("head", "rank").alias("leader"))
    assignments = lookup(
        collisions, leaders.withColumnRenamed("node", "head"), "head", "inner"
    )
    return materialize(assignments.select("leader", "node").distinct())


def _compute_shingle_sets(
    texts: DataFrame, candidates: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Compute ``shingles`` for each node in ``candidates`` from the text of one ``document``.

    A Bloom filter on the candidate keys keeps other texts out of the join's shuffle.
    """
    candidates = materialize(candidates)
    bloom_filter = BloomFilter.of(candidates.select(F.xxhash64("document")))

    def might_be_candidate(hashes: pa.Array) -> pa.Array:
        return pa.array(bloom_filter.might_hold(hashes.to_numpy()))

    def compute_batch(batch: pa.Array) -> list:
        return [to_lists(*shingle_sets(batch, config.shingle_words))]

    # Marked nondeterministic so Spark does not propagate the filter to the other side of the join.
    bloom_udf = F.arrow_udf(might_be_candidate, "boolean").asNondeterministic()
    matched = lookup(
        texts.where(bloom_udf(F.xxhash64("document"))), candidates, "document", "inner"
    )
    matched = matched.select("node", "text").dropDuplicates(["node"])
    return materialize(
        with_text_columns(matched, compute_batch, "shingles array<long>")
    )
