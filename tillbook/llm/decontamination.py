"""Detect documents contaminated with benchmark items, even when sentences are reordered.

Texts are compared as normalized terms, ignoring case, punctuation and line breaks. A seed is an
n-gram of ``min_match`` terms. Documents and items are joined on shared seeds, and each candidate
pair is matched with greedy string tiling. An item has leaked if its tile coverage is high enough.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    from_lists,
    concat_ranges,
    unique_per_row,
    select,
    to_lists,
    window_hashes,
)
from tillbook.llm.bloom import BloomFilter
from tillbook.llm.texts import document_key, with_text_columns
from tillbook.llm.tiling import Tile, find_greedy_tiles
from tillbook.llm.words import Words, split_terms
from tillbook.operators.joins import lookup
from tillbook.session import materialize

_TILES_TYPE = "array<struct<item_start: int, text_start: int, length: int>>"


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding that a benchmark item has leaked into a document.

    Attributes:
        min_match: Minimum tile length in terms. Shorter items must match in full.
        min_coverage: Minimum fraction of the item's terms that tiles must cover.
        min_quote: Items with fewer terms must match the entire document, because they could
            appear in any text by chance.
    """

    min_match: int = 5
    min_coverage: float = 0.5
    min_quote: int = 3

    def __post_init__(self):
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_match must be positive, and min_coverage above 0 and at most 1"
            )


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Check the full text of each row in ``documents_df`` (``doc_id``, ``text``) for contamination.

    Null and empty texts are clean, as are all documents if ``benchmark_df`` (``item_id``, ``text``)
    is empty. Duplicate rows and rows with a null ID are checked like any other. Items with
    identical terms are deduplicated, keeping the lowest ID.

    Returns:
        One row per input row with ``doc_id``, ``contaminated`` and ``n_items`` (number of leaked
        items), plus the ``item_id``, ``coverage`` and ``tiles`` of the leaked item with the highest
        coverage (lowest ID on ties). Tile positions are zero-based term offsets. Clean documents
        have a null ``item_id``, zero coverage and no tiles.
    """
    scanned_df, leaks_df = _scan_and_tile(documents_df, benchmark_df, rule)
    top_leak_df = leaks_df.groupBy("row").agg(
        F.count("*").alias("n_items"),
        F.expr(
            "min_by(struct(item_id, coverage, tiles), struct(-coverage, item_id)) AS leak"
        ),
    )
    return scanned_df.join(top_leak_df, "row", "left").selectExpr(
        "document.doc_id",
        "leak IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "leak.item_id",
        "coalesce(leak.coverage, 0) AS coverage",
        "coalesce(leak.tiles, array()) AS tiles",
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the documents that ``find_contamination`` would flag, preserving all columns."""
    scanned_df, leaks_df = _scan_and_tile(documents_df, benchmark_df, rule)
    contaminated_df = materialize(
        scanned_df.join(leaks_df, "row", "left_semi").select("document").distinct()
    )
    return documents_df.join(
        contaminated_df,
        document_key(documents_df) == contaminated_df["document"],
        "left_anti",
    )


def _scan_and_tile(
    documents_df: DataFrame, benchmark_df: DataFrame, rule: ContaminationRule
) -> tuple[DataFrame, DataFrame]:
    """Return the document keys with row IDs, and one row per (document, leaked item) pair."""
    items_df = _prepare_benchmark_items(benchmark_df, rule)
    width = F.least(F.size("terms"), F.lit(rule.min_match))
    widths = items_df.where(width > 0).agg(F.collect_set(width)).first()[0] or [
        rule.min_match
    ]
    scanned_df = _scan_documents(
        documents_df, BloomFilter.of(items_df.select(F.explode("seeds"))), widths, rule
    )

    hits_df = scanned_df.select("row", F.explode("seeds").alias("seed"))
    pairs_df = (
        lookup(hits_df, _build_probe_seeds(items_df, rule), "seed", "inner")
        .groupBy("row", "item", "missing")
        .count()
        .where(F.col("count") * rule.min_match >= F.col("missing"))
    )
    pairs_df = lookup(
        pairs_df, items_df.select("item", "item_id", "terms"), "item", "inner"
    )
    pairs_df = lookup(
        pairs_df, scanned_df.select("row", "suspect_terms", "places"), "row", "inner"
    )

    def tile_pairs(
        item_terms: pa.Array, doc_terms: pa.Array, positions: pa.Array
    ) -> pa.Array:
        columns = map(from_lists, (item_terms, doc_terms, positions))
        rows = zip(*(np.split(values, offsets[1:-1]) for values, offsets in columns))
        tile_type = pa.struct([(name, pa.int32()) for name in Tile._fields])
        return pa.array(
            [_match_tiles(*row, rule.min_match) for row in rows], pa.list_(tile_type)
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for the filter below.
    tile_udf = F.arrow_udf(tile_pairs, _TILES_TYPE).asNondeterministic()
    leaks_df = (
        pairs_df.withColumn("tiles", tile_udf("terms", "suspect_terms", "places"))
        .withColumn(
            "coverage",
            F.expr("aggregate(tiles.length, 0, (a, b) -> a + b) / size(terms)"),
        )
        .where(F.col("coverage") >= rule.min_coverage)
    )
    return scanned_df.select("row", "document"), leaks_df


def _compute_seeds(
    terms: np.ndarray, words: Words, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the seed starting at each hashed term and a mask of seeds that fit in their text."""
    seeds = window_hashes(np.append(terms, np.zeros(width - 1, np.uint64)), width)
    n_truncated = np.minimum(words.counts, width - 1)
    is_valid = np.ones(len(terms), bool)
    is_valid[concat_ranges(words.offsets[1:] - n_truncated, n_truncated)] = False
    return seeds, is_valid


def _prepare_benchmark_items(
    benchmark_df: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Tokenize and deduplicate benchmark items, keeping ``terms`` and ``seeds`` in text order."""

    def extract_terms_and_seeds(texts: pa.Array) -> list:
        words = split_terms(texts)
        terms = words.hashes()
        seeds, is_valid = _compute_seeds(terms, words, rule.min_match)
        for start, count in zip(words.offsets.tolist(), words.counts.tolist()):
            if 0 < count < rule.min_match:
                seeds[start] = window_hashes(terms[start : start + count], count)[0]
                is_valid[start] = True
        return [
            to_lists(terms, words.offsets),
            to_lists(*select(seeds, words.offsets, is_valid)),
        ]

    tokenized_df = with_text_columns(
        benchmark_df.select("item_id", "text"),
        extract_terms_and_seeds,
        "terms array<long>, seeds array<long>",
    )
    deduped_df = tokenized_df.groupBy("terms", "seeds").agg(
        F.min("item_id").alias("item_id")
    )
    return materialize(deduped_df.withColumn("item", F.monotonically_increasing_id()))


def _build_probe_seeds(items_df: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Select the seeds to use as join keys for each item, with one row per occurrence.

    Joining on a common phrase would pair every item containing it with every document containing
    it. To avoid this, an item's most frequent seeds are skipped and assumed to match, as long as
    their combined coverage stays below the threshold. The remaining probe seeds must cover the
    ``missing`` terms, so this introduces no false negatives.
    """
    seeds_df = items_df.select("item", F.posexplode("seeds").alias("place", "seed"))
    frequencies_df = seeds_df.groupBy("seed").agg(F.count("*").alias("holders"))
    ranked_df = (
        lookup(seeds_df, frequencies_df, "seed", "inner")
        .groupBy("item")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(holders, place, seed)), false) AS seeds"
            )
        )
    )

    def select_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probes, missing = zip(
                *(_choose_probes(seeds.values, rule) for seeds in batch["seeds"])
            )
            yield pa.record_batch(
                {"item": batch["item"], "seeds": probes, "missing": missing}
            )

    probes_df = ranked_df.mapInArrow(
        select_probes, "item long, seeds array<long>, missing long"
    )
    return probes_df.select("item", "missing", F.explode("seeds").alias("seed"))


def _choose_probes(
    ranked_seeds: pa.StructArray, rule: ContaminationRule
) -> tuple[np.ndarray, int]:
    frequencies, positions, seeds = (
        field.to_numpy() for field in ranked_seeds.flatten()
    )
    n_terms = len(seeds) + rule.min_match - 1
    n_required = int(
        np.searchsorted(np.arange(n_terms + 1) / n_terms, rule.min_coverage)
    )
    covered: set[int] = set()
    n_skipped = 0
    for position in positions[frequencies > 1].tolist():
        newly_covered = set(range(position, position + rule.min_match)) - covered
        if len(covered) + len(newly_covered) >= n_required:
            break
        covered |= newly_covered
        n_skipped += 1
    return seeds[n_skipped:], n_required - len(covered)


def _scan_documents(
    documents_df: DataFrame,
    seed_filter: BloomFilter,
    widths: list[int],
    rule: ContaminationRule,
) -> DataFrame:
    """Reduce each document to the seeds that pass the Bloom filter and the terms they span.

    Tiles consist only of shared seeds, so other terms can be dropped and the text is not shuffled.
    """

    def extract_candidates(texts: pa.Array) -> list:
        words = split_terms(texts)
        terms, hits = words.hashes(), []
        is_candidate = np.zeros(len(terms), bool)
        for width in widths:
            seeds, is_valid = _compute_seeds(terms, words, width)
            if width < min(rule.min_quote, rule.min_match):
                is_valid &= np.repeat(words.counts == width, words.counts)
            hit_starts = np.flatnonzero(is_valid & seed_filter.might_hold(seeds))
            is_candidate[hit_starts[:, None] + np.arange(width)] = True
            hits.append((hit_starts, seeds[hit_starts]))
        starts, seeds = map(np.concatenate, zip(*hits))
        order = np.argsort(starts, kind="stable")
        positions, offsets = select(np.arange(len(terms)), words.offsets, is_candidate)
        return [
            to_lists(
                *unique_per_row(
                    seeds[order], np.searchsorted(starts[order], words.offsets)
                )
            ),
            to_lists(terms[positions], offsets),
            to_lists(
                positions - np.repeat(words.offsets[:-1], np.diff(offsets)), offsets
            ),
        ]

    scanned_df = with_text_columns(
        documents_df.select(document_key(documents_df).alias("document"), "text"),
        extract_candidates,
        "seeds array<long>, suspect_terms array<long>, places array<long>",
    )
    return materialize(scanned_df.withColumn("row", F.monotonically_increasing_id()))


def _match_tiles(
    item_terms: np.ndarray, doc_terms: np.ndarray, positions: np.ndarray, min_match: int
) -> list[Tile]:
    """Tile an item against a document's candidate terms, with a sentinel for each omitted span."""
    gaps = np.flatnonzero(np.diff(positions) > 1) + 1
    tiles = find_greedy_tiles(
        item_terms, np.insert(doc_terms, gaps, 0), min(min_match, len(item_terms))
    )
    positions = np.insert(positions, gaps, -1).tolist()
    return sorted(
        tile._replace(text_start=positions[tile.text_start]) for tile in tiles
    )
