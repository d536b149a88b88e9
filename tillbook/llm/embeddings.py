"""Find near-duplicate vectors by range search over a sharded, robust-pruned graph.

1. Deduplicate identical vectors into nodes and assign each node to its nearest cluster cells. Finer
   cells use more overlap, so that pairs right at the threshold still share a cell.
2. Build a graph per shard, which is a cell or one block of an oversized cell. Union each node's
   adjacency lists into a single flat graph.
3. Query each node against every shard of its cells, starting at the shard's medoid and following
   the flat graph's edges within that shard. Verify candidates in double precision.
4. Audit a sample of nodes against brute force, and widen the search if recall is too low for any
   stratum of nodes.

Shards return link counts and a spanning forest, never individual pairs. Members of a large, dense
cluster (a clique) are indexed as usual, but are known to be linked, so their pairs are skipped.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    component_roots,
    from_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    to_lists,
)
from tillbook.llm.cells import (
    BRANCHES,
    fit_codebook,
    fit_overlaps,
    find_nearest_cells,
    normalize_vectors,
)
from tillbook.llm.cliques import NO_CLIQUE, Cliques, compute_clique_links
from tillbook.llm.grouping import (
    deduplicate_by_fingerprint,
    deal_into_tiles,
    with_components,
)
from tillbook.llm.vector_graph import (
    QUERIES_PER_BATCH,
    RangeSearch,
    build_adjacency,
    build_graph,
    pair_cosines,
)
from tillbook.operators.joins import lookup
from tillbook.session import materialize

_SPACE_KEYS = ["label", "width"]
_CELL_KEYS = [*_SPACE_KEYS, "cell"]
_ROWS_PER_BATCH = 1024
# Fraction of the misses allowed by ``min_recall`` that is budgeted for pairs sharing no cell.
_BORDER_MISS_RATE = 0.02
_SHARDS_PER_AUDIT_BLOCK = 4


@dataclass(frozen=True)
class GraphSearchConfig:
    """Similarity threshold, index parameters and audit settings for near-duplicate search.

    Attributes:
        threshold: Minimum cosine similarity for two vectors to be linked.
        overlap: Minimum number of cells per vector. Increased as needed to reach ``min_recall``.
        shard_size: Approximate maximum number of vectors per shard.
        degree: Number of edges per node in a shard after pruning.
        beam: Number of candidates kept during greedy search.
        alpha: Pruning factor. Values above 1 keep more long-range edges.
        sample_size: Number of vectors sampled to fit cells and cliques. All vectors are indexed.
        audit_size: Approximate minimum number of vectors to audit by brute force.
        min_recall: Minimum audited recall. Below this, the search is retried with twice the
            overlap and beam width.
        audit_every: Audit every vector whose ID is a multiple of this value. If there are too few
            such IDs, other vectors are sampled to reach the same rate.
    """

    threshold: float = 0.98
    overlap: int = 2
    shard_size: int = 2048
    degree: int = 20
    beam: int = 24
    alpha: float = 1.2
    sample_size: int = 4096
    audit_size: int = 1024
    min_recall: float = 0.95
    audit_every: int = 50

    def __post_init__(self):
        if not (-1 < self.threshold < 1 and 1 <= self.overlap <= BRANCHES):
            raise ValueError(
                f"threshold must lie in (-1, 1), and overlap be 1 to {BRANCHES}"
            )
        if not (0 <= self.min_recall <= 1 and self.audit_every >= 1):
            raise ValueError(
                "min_recall must lie in [0, 1], and audit_every be at least 1"
            )


def find_similar_vectors(
    embeddings_df: DataFrame, search: GraphSearchConfig = GraphSearchConfig()
) -> DataFrame:
    """Link near-duplicate rows of ``embeddings_df`` (``vec_id``, ``embedding``, ``label``).

    Only vectors with the same dimension and the same non-null label are compared. Vectors that are
    null, empty or zero, or contain a null or non-finite value, are never linked. Every row,
    including duplicates, counts as a vector and gets a result. A null ID is used as the component
    ID only if the component has no other ID.

    Returns:
        ``vec_id``, ``n_links`` (number of other rows linked directly), ``component_id`` (lowest ID
        in the connected component), ``kept`` (whether ``vec_id`` equals ``component_id``) and
        ``audited_recall`` (the run's lowest recall across audit strata).

    Raises:
        RuntimeError: If recall is still below ``min_recall`` at the maximum overlap.
    """
    is_valid = (
        "label IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    fingerprint = (
        "struct(xxhash64(label, embedding) AS a, xxhash64(0, label, embedding) AS b)"
    )
    vectors_df = embeddings_df.selectExpr(
        "vec_id",
        "label",
        "embedding",
        f"IF({is_valid}, {fingerprint}, NULL) AS fingerprint",
    )
    nodes_df = deduplicate_by_fingerprint(
        vectors_df, "vec_id", "label", "embedding"
    ).withColumns({"width": F.size("embedding"), "draw": F.col("fingerprint.a")})
    matches_df, recall = _search_with_audit(
        _with_audit_flag(nodes_df, vectors_df, search), search
    )

    counts_df = matches_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    edges_df = matches_df.where("node != root").select("node", "root")
    components_df = with_components(
        nodes_df.select("node", "fingerprint", "copies", "lowest_id"), edges_df
    )
    components_df = components_df.join(counts_df, "node", "left")
    result_df = lookup(
        vectors_df.select("vec_id", "fingerprint"), components_df, "fingerprint"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) + coalesce(copies - 1, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )
    return result_df.withColumns(
        {"kept": F.expr("vec_id <=> component_id"), "audited_recall": F.lit(recall)}
    )


def _with_audit_flag(
    nodes_df: DataFrame, vectors_df: DataFrame, search: GraphSearchConfig
) -> DataFrame:
    """Add the ``audited`` flag and ``space_size``, the node count per label and width."""
    audit_keys_df = (
        vectors_df.where(F.col("vec_id") % search.audit_every == 0)
        .select("fingerprint")
        .distinct()
    )
    flagged_df = nodes_df.join(
        audit_keys_df.withColumn("named", F.lit(True)), "fingerprint", "left"
    )
    space_stats_df = flagged_df.groupBy(*_SPACE_KEYS).agg(
        F.count("*").alias("space_size"),
        (1 / search.audit_every - F.count("named") / F.count("*")).alias("lacking"),
    )
    sample_rate = F.greatest(
        "lacking", F.lit(search.audit_size / max(nodes_df.count(), 1))
    )
    is_sampled = F.pmod("fingerprint.b", F.lit(1 << 32)) < sample_rate * (1 << 32)
    joined_df = lookup(flagged_df, space_stats_df, _SPACE_KEYS, "inner")
    result_df = joined_df.withColumn("audited", F.col("named").isNotNull() | is_sampled)
    return materialize(result_df.drop("named", "lacking", "fingerprint", "lowest_id"))


def _search_with_audit(
    nodes_df: DataFrame, search: GraphSearchConfig
) -> tuple[DataFrame, float]:
    sample_table = (
        nodes_df.orderBy("draw").limit(search.sample_size).select("embedding").toArrow()
    )
    sample = normalize_vectors(sample_table["embedding"])
    cliques = Cliques.fit(sample, search.threshold)
    # Exclude clique members: fitting cells to a clique would split it across cells, leaving nearby
    # vectors unable to find most of its members.
    non_clique_sample = sample[cliques.of(sample) == NO_CLIQUE]
    codebook = fit_codebook(non_clique_sample)
    n_shards = (nodes_df.agg(F.max("space_size")).first()[0] or 0) / search.shard_size
    min_cell_recall = search.min_recall**_BORDER_MISS_RATE
    overlaps = fit_overlaps(
        non_clique_sample,
        codebook,
        search.threshold,
        min_cell_recall,
        search.overlap,
        n_shards,
    )

    assigned_df = materialize(
        _assign_cells(nodes_df, codebook, cliques, overlaps, search)
    )
    expected_df = materialize(_brute_force_counts(assigned_df, search))
    while True:
        shards = materialize(
            _build_shards(assigned_df.drop("audited", "depth"), search)
        )
        matches_df = materialize(
            _search(shards, _build_flat_graph(shards, search), search)
        )
        recall = _recall(matches_df, expected_df)
        if recall >= search.min_recall:
            return matches_df.unionByName(compute_clique_links(assigned_df)), recall
        if search.overlap == BRANCHES:
            raise RuntimeError(
                f"the search found only {recall:.1%} of the audited links"
            )
        search = replace(
            search, overlap=min(2 * search.overlap, BRANCHES), beam=2 * search.beam
        )
        overlaps = [
            min(2 * overlap, BRANCHES**depth)
            for depth, overlap in enumerate(overlaps, 1)
        ]
        assigned_df = materialize(
            _assign_cells(nodes_df, codebook, cliques, overlaps, search)
        )


def _assign_cells(
    nodes_df: DataFrame,
    codebook: np.ndarray,
    cliques: Cliques,
    overlaps: list[int],
    search: GraphSearchConfig,
) -> DataFrame:
    """Add each node's nearest ``cells``, their codebook ``depth`` and the node's ``clique``."""

    def assign_batch(vectors: pa.Array, depths: pa.Array) -> pa.Array:
        depths = depths.to_numpy()
        offsets = lengths_to_offsets(np.take(overlaps, depths - 1))
        cells = np.zeros(offsets[-1], np.int64)
        clique = np.zeros(len(vectors), np.int64)
        for depth in np.unique(depths):
            rows = np.flatnonzero(depths == depth)
            overlap = overlaps[depth - 1]
            for batch in np.split(
                rows, range(_ROWS_PER_BATCH, len(rows), _ROWS_PER_BATCH)
            ):
                points = normalize_vectors(vectors.take(batch), codebook.shape[2])
                slots = offsets[batch, None] + np.arange(overlap)
                cells[slots] = find_nearest_cells(points, codebook[:depth], overlap)
                clique[batch] = cliques.of(points)
        return pa.StructArray.from_arrays(
            [to_lists(cells, offsets), clique], ["cells", "clique"]
        )

    depth = F.lit(1)
    for level, overlap in enumerate(overlaps[:-1], 1):
        depth += (
            F.col("space_size") > search.shard_size * BRANCHES**level / overlap
        ).cast("int")
    with_depth_df = nodes_df.withColumn("depth", depth).drop("space_size")
    assignments = F.arrow_udf(assign_batch, "struct<cells: array<long>, clique: long>")(
        "embedding", "depth"
    )
    return (
        with_depth_df.withColumn("places", assignments)
        .select("*", "places.*")
        .drop("places")
    )


def _build_shards(assigned_df: DataFrame, search: GraphSearchConfig) -> DataFrame:
    """Return one row per node and cell, with its ``block`` and paired block count (``partners``).

    A cell's largest clique occupies its last blocks, which are paired only with the blocks outside
    that clique. The tile count for a hot cluster therefore grows linearly, not quadratically.
    """
    members_df = assigned_df.withColumn("cell", F.explode("cells"))
    clique_size = f"IF(clique = {NO_CLIQUE}, 0, count)"
    layouts_df = (
        members_df.groupBy(*_CELL_KEYS, "clique")
        .count()
        .groupBy(*_CELL_KEYS)
        .agg(
            F.expr(
                f"nullif(max_by(clique, struct({clique_size}, clique)), {NO_CLIQUE}) AS core"
            ),
            F.expr(f"ceil(max({clique_size}) / {search.shard_size}) AS inner_blocks"),
            F.expr(
                f"ceil((sum(count) - max({clique_size})) / {search.shard_size}) AS outer_blocks"
            ),
        )
    )
    block = "IF(clique = core, outer_blocks + pmod(draw, inner_blocks), pmod(draw, outer_blocks))"
    return lookup(members_df, layouts_df, _CELL_KEYS, "inner").selectExpr(
        *members_df.columns,
        f"{block} AS block",
        "outer_blocks + IF(clique = core, 0, inner_blocks) AS partners",
    )


def _build_flat_graph(shards: DataFrame, search: GraphSearchConfig) -> DataFrame:
    """Build a graph per shard and union each node's adjacency lists into ``neighbours``."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        points = normalize_vectors(shard["embedding"]).astype(np.float32)
        graph = build_graph(points, search.degree, search.beam, search.alpha)
        nodes = shard["node"].to_numpy()
        is_edge = graph >= 0
        neighbours = to_lists(
            nodes[graph[is_edge]], lengths_to_offsets(is_edge.sum(axis=1))
        )
        return pa.table({"node": nodes, "neighbours": neighbours})

    return (
        _group_without_coalescing(
            shards.select(*_CELL_KEYS, "block", "node", "draw", "embedding"),
            *_CELL_KEYS,
            "block",
        )
        .applyInArrow(build_shard_graph, "node long, neighbours array<long>")
        .groupBy("node")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias(
                "neighbours"
            )
        )
    )


def _group_without_coalescing(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` without AQE partition coalescing, as byte size poorly predicts the cost."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n_partitions, *keys).groupBy(*keys)


def _search(
    shards: DataFrame, graph: DataFrame, search: GraphSearchConfig
) -> DataFrame:
    """Search each tile and return its linked nodes with their ``n_links`` and component ``root``."""

    def search_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        cell, low, high = (part.as_py() for part in key[-3:])
        tile = tile.sort_by("draw")
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        n_links = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for a, b in _find_verified_pairs(tile, cell, low, high, search):
            np.add.at(n_links, a, copies[b])
            np.add.at(n_links, b, copies[a])
            roots = component_roots(len(tile), roots[a], roots[b])[roots]
        return pa.table(
            {"node": nodes, "n_links": n_links, "root": nodes[roots]}
        ).filter(n_links > 0)

    tiles_df = deal_into_tiles(
        shards.where("partners > 0").join(graph, "node"), F.col("partners")
    )
    grouped_tiles = _group_without_coalescing(tiles_df, *_CELL_KEYS, "low", "high")
    return grouped_tiles.applyInArrow(search_tile, "node long, n_links long, root long")


def _find_verified_pairs(
    tile: pa.Table, cell: int, low: int, high: int, search: GraphSearchConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Query block ``low`` against block ``high`` and yield batches of verified index pairs.

    To avoid double counting, a pair is emitted only in the lowest-numbered cell it shares.
    Intra-clique pairs are skipped because they are counted separately.
    """
    block = tile["block"].to_numpy()
    clique = tile["clique"].to_numpy()
    queries = np.flatnonzero(block == low)
    targets = np.flatnonzero(block == high)
    if not (len(queries) and len(targets)):
        return
    points_f64 = normalize_vectors(tile["embedding"])
    points = points_f64.astype(np.float32)
    cells = from_lists(tile["cells"])[0].reshape(len(tile), -1)

    neighbours, offsets = from_lists(tile["neighbours"].take(targets))
    local_idx = pd.Index(tile["node"].to_numpy()[targets]).get_indexer(neighbours)
    graph = build_adjacency(
        offsets_to_row_indices(offsets)[local_idx >= 0],
        local_idx[local_idx >= 0],
        len(targets),
    )
    index = RangeSearch(points[targets], graph, search.threshold, search.beam)
    starts = range(0, len(queries), QUERIES_PER_BATCH)
    is_candidate = np.vstack(
        [index.candidates(points[queries[i:][:QUERIES_PER_BATCH]]) for i in starts]
    )
    if low == high:
        is_candidate = np.triu(is_candidate | is_candidate.T, 1)

    for start in starts:
        a, b = np.nonzero(is_candidate[start : start + QUERIES_PER_BATCH])
        a, b = queries[start + a], targets[b]
        is_eligible = (clique[a] != clique[b]) | (clique[a] == NO_CLIQUE)
        a, b = a[is_eligible], b[is_eligible]
        for other_cell in cells.T:
            is_first_shared_cell = (other_cell[a] >= cell) | (
                other_cell[a, None] != cells[b]
            ).all(axis=1)
            a = a[is_first_shared_cell]
            b = b[is_first_shared_cell]
        is_linked = pair_cosines(points_f64, points_f64, a, b) >= search.threshold
        yield a[is_linked], b[is_linked]


def _brute_force_counts(assigned_df: DataFrame, search: GraphSearchConfig) -> DataFrame:
    """Compute the ground-truth link count (``expected``) and stratum (``kind``) of audited nodes.

    Within each label and width, blocks of audited nodes are crossed with blocks of all nodes, one
    tile per block pair. Intra-clique links are excluded because they do not measure search quality.
    """

    def count_tile_links(tile: pa.Table) -> pa.Table:
        is_query = tile["is_query"].to_numpy()
        node, copies, clique = (
            tile[name].to_numpy() for name in ("node", "copies", "clique")
        )
        queries = np.flatnonzero(is_query)
        targets = np.flatnonzero(~is_query)
        points = normalize_vectors(tile["embedding"])
        target_matrix = points[targets].T
        expected, n_neighbours = np.zeros((2, len(tile)), np.int64)
        min_cosine = np.ones(len(tile))
        for batch in np.split(
            queries, range(QUERIES_PER_BATCH, len(queries), QUERIES_PER_BATCH)
        ):
            cosines = points[batch] @ target_matrix
            rows, columns = np.nonzero(cosines >= search.threshold)
            a, b = batch[rows], targets[columns]
            is_eligible = (node[a] != node[b]) & (
                (clique[a] != clique[b]) | (clique[a] == NO_CLIQUE)
            )
            a, b = a[is_eligible], b[is_eligible]
            np.add.at(expected, a, copies[b])
            np.add.at(n_neighbours, a, 1)
            np.minimum.at(min_cosine, a, cosines[rows, columns][is_eligible])
        stats = {
            "node": node,
            "expected": expected,
            "linked": n_neighbours,
            "weakest": min_cosine,
        }
        return pa.table(stats).filter(n_neighbours > 0)

    block_size = _SHARDS_PER_AUDIT_BLOCK * search.shard_size
    layouts_df = assigned_df.groupBy(*_SPACE_KEYS).agg(
        F.ceil(F.count_if("audited") / block_size).alias("query_blocks"),
        F.ceil(F.count("*") / block_size).alias("blocks"),
    )
    nodes_df = lookup(
        assigned_df, layouts_df.where("query_blocks > 0"), _SPACE_KEYS, "inner"
    )
    common_cols = [*_SPACE_KEYS, "node", "copies", "clique", "embedding"]
    queries_df = nodes_df.where("audited").selectExpr(
        *common_cols,
        "true AS is_query",
        "pmod(draw, query_blocks) AS query_block",
        "explode(sequence(0L, blocks - 1)) AS block",
    )
    targets_df = nodes_df.selectExpr(
        *common_cols,
        "false AS is_query",
        "explode(sequence(0L, query_blocks - 1)) AS query_block",
        "pmod(draw, blocks) AS block",
    )
    stats_df = (
        _group_without_coalescing(
            queries_df.unionByName(targets_df), *_SPACE_KEYS, "query_block", "block"
        )
        .applyInArrow(
            count_tile_links, "node long, expected long, linked long, weakest double"
        )
        .groupBy("node")
        .agg(
            F.sum("expected").alias("expected"),
            (F.sum("linked") > search.degree).alias("in_large_group"),
            (F.min("weakest") < (1 + search.threshold) / 2).alias("near_threshold"),
        )
    )
    in_clique = (F.col("clique") != NO_CLIQUE).alias("in_clique")
    stratum = F.struct("depth", in_clique, "in_large_group", "near_threshold").alias(
        "kind"
    )
    return stats_df.join(assigned_df.where("audited"), "node").select(
        "node", "expected", stratum
    )


def _recall(matches_df: DataFrame, expected: DataFrame) -> float:
    """Return the lowest micro-averaged or mean per-vector recall across strata (``kind``).

    Evaluating strata separately prevents many easy links from masking a few missed hard ones.
    Returns 1 if no links are expected.
    """
    counts_df = matches_df.groupBy("node").agg(F.sum("n_links").alias("found"))
    joined_df = expected.join(counts_df, "node", "left").fillna(0)
    recall = F.expr(
        "least(sum(found) / sum(expected), avg(found / expected)) AS recall"
    )
    return (
        joined_df.groupBy("kind")
        .agg(recall)
        .selectExpr("coalesce(min(recall), 1D)")
        .first()[0]
    )
