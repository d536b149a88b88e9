"""Test near-duplicate vector search against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from tests.llm.corpus import sort_null_safe, reference_component_ids, table
from tillbook.llm import embeddings as vector_search
from tillbook.llm.cliques import NO_CLIQUE, Cliques
from tillbook.llm.embeddings import GraphSearchConfig, find_similar_vectors
from tillbook.llm.grouping import deal_into_tiles
from tillbook.llm.vector_graph import RangeSearch, build_graph, robust_prune


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_clustered_vectors(cluster_sizes: list[int], noise: float = 0.1) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = np.repeat(
        rng.normal(size=(len(cluster_sizes), 48)), cluster_sizes, axis=0
    )
    points = unit(centroids + rng.normal(scale=noise, size=centroids.shape))
    return rng.permutation(points).astype(np.float32)


def embeddings(spark, rows):
    return table(spark, rows, "vec_id long, embedding array<float>, label int")


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    indices_by_label_and_dim, edges = {}, []
    for index, (_, vector, label) in enumerate(rows):
        if label is not None and vector and any(vector):
            if all(x is not None and math.isfinite(x) for x in vector):
                indices_by_label_and_dim.setdefault((label, len(vector)), []).append(
                    index
                )
    for indices in indices_by_label_and_dim.values():
        points = unit(np.array([rows[index][1] for index in indices]))
        similar_pairs = np.argwhere(points @ points.T >= 0.98)
        edges += [(indices[a], indices[b]) for a, b in similar_pairs if a != b]
    ids = [row[0] for row in rows]
    degrees = np.bincount([a for a, _ in edges], minlength=len(rows)).tolist()
    return [
        (i, n, min_id, i == min_id)
        for i, n, min_id in zip(ids, degrees, reference_component_ids(ids, edges))
    ]


def test_pruning_keeps_one_edge_per_direction():
    angles = np.radians([0, 10, 12, -30])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbors = robust_prune(
        points, np.array([0]), np.array([[3, 2, 1, 1, 0, -1]]), 3, alpha=1.2
    )
    assert neighbors.tolist() == [[1, 3, -1]]


def test_range_search_has_high_recall_when_cluster_exceeds_beam_width():
    points = make_clustered_vectors([500] + [3] * 300)
    index = RangeSearch(points, build_graph(points, 20, 24, 1.2), 0.98, 24)
    is_similar = points @ points.T >= 0.98
    recall = (index.candidates(points) & is_similar).sum(axis=1) / is_similar.sum(
        axis=1
    )
    assert is_similar.sum(axis=1).max() > 400 and recall.mean() > 0.98


def test_edge_case_rows_match_brute_force(spark):
    base, similar = [1.0, 0.0, 0.0], [1.0, 0.125, 0.0]
    vectors = [
        base,
        base,
        [4.0, 0.0, 0.0],
        similar,
        [1.0, 0.25, 0.0],
        [1.0, 0.5, 0.0],
        [1.0, 0.0],
    ]
    invalid = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 0.0],
        [math.nan, 0.0, 0.0],
        [math.inf, 0.0, 0.0],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(vectors + invalid * 2)]
    rows += [
        (30, base, 2),
        (31, base, None),
        (32, base, None),
        (None, similar, 2),
        rows[3],
    ]
    result_df = find_similar_vectors(embeddings(spark, rows)).drop("audited_recall")
    assert sort_null_safe(result_df.collect()) == sort_null_safe(
        brute_force_dedup(rows)
    )


def test_counts_links_across_blocks_when_cluster_exceeds_shard_size(spark, spread_out):
    points = make_clustered_vectors([400] + [2] * 300 + [1] * 200, noise=0.125)
    rows = [(i, point.tolist(), int(i % 10 == 0)) for i, point in enumerate(points)]
    config = GraphSearchConfig(shard_size=128, audit_size=2000)
    actual = (
        find_similar_vectors(embeddings(spark, rows), config)
        .orderBy("vec_id")
        .collect()
    )
    expected = brute_force_dedup(rows)

    assert all(
        row.n_links <= ref_row[1] for row, ref_row in zip(actual, expected, strict=True)
    )
    assert all(
        expected[row.component_id][2] == expected[row.vec_id][2] for row in actual
    )
    recall = sum(row.n_links for row in actual) / sum(
        ref_row[1] for ref_row in expected
    )
    assert 0.95 <= actual[0].audited_recall <= recall + 1e-9


def test_every_pair_in_a_clique_is_linked():
    points = unit(make_clustered_vectors([300, 200] + [1] * 100).astype(float))
    clique_ids = Cliques.fit(points, 0.98).of(points)
    assert (
        set(clique_ids) == {NO_CLIQUE, 0, 1} and (clique_ids == NO_CLIQUE).sum() > 100
    )
    for clique_id in (0, 1):
        members = points[clique_ids == clique_id]
        assert (members @ members.T).min() >= 0.98


def test_counts_links_in_large_dense_cluster_without_self_join(spark, monkeypatch):
    tiled_dfs = []

    def tiling_spy(members, partners):
        tiled_dfs.append(deal_into_tiles(members, partners))
        return tiled_dfs[-1]

    monkeypatch.setattr("tillbook.llm.embeddings.deal_into_tiles", tiling_spy)
    border_points = make_clustered_vectors([20] + [0] * 30, noise=0.12)
    points = np.vstack(
        [make_clustered_vectors([900] + [1] * 30, noise=0.02), border_points]
    )
    rows = [(i, point.tolist(), int(i % 10 == 0)) for i, point in enumerate(points)]
    rows += [(2000 + i, vector, label) for i, vector, label in rows[:5]]
    config = GraphSearchConfig(shard_size=64, overlap=8)
    result_df = find_similar_vectors(embeddings(spark, rows), config).drop(
        "audited_recall"
    )

    assert sort_null_safe(result_df.collect()) == sort_null_safe(
        brute_force_dedup(rows)
    )
    assert tiled_dfs[0].count() < 2 * config.overlap * len(rows)


def test_single_clique_input_matches_brute_force(spark):
    rows = [
        (i, point.tolist(), 0)
        for i, point in enumerate(make_clustered_vectors([60], 0.01))
    ]
    result_df = find_similar_vectors(embeddings(spark, rows)).drop("audited_recall")
    assert sort_null_safe(result_df.collect()) == sort_null_safe(
        brute_force_dedup(rows)
    )


def test_low_audited_recall_widens_search(spark):
    rows = [
        (i, point.tolist(), 0)
        for i, point in enumerate(make_clustered_vectors([2] * 300))
    ]
    narrow_params = {"overlap": 1, "shard_size": 64, "sample_size": 16}
    baseline_df = find_similar_vectors(
        embeddings(spark, rows), GraphSearchConfig(min_recall=0, **narrow_params)
    )
    widened_df = find_similar_vectors(
        embeddings(spark, rows), GraphSearchConfig(**narrow_params)
    )
    assert (
        baseline_df.first().audited_recall < 0.95 <= widened_df.first().audited_recall
    )


def make_pairs_at_cosine(cosine: float, count: int) -> np.ndarray:
    """Generate well-separated pairs where rows ``i`` and ``i + count`` have the given cosine."""
    base, ortho = unit(np.random.default_rng(count).normal(size=(2, count, 48)))
    ortho = unit(ortho - base * (ortho * base).sum(axis=1, keepdims=True))
    return np.vstack([base, cosine * base + math.sqrt(1 - cosine**2) * ortho]).astype(
        np.float32
    )


def test_finds_near_threshold_pairs_with_deep_partitioning(spark):
    rows = [
        (i, point.tolist(), 0)
        for i, point in enumerate(make_pairs_at_cosine(0.981, 600))
    ]
    # Most vectors are outside the sample, as in a large table. Lower min_recall to avoid a retry.
    config = GraphSearchConfig(shard_size=32, sample_size=256, min_recall=0.8)
    result_df = find_similar_vectors(embeddings(spark, rows), config)
    assert result_df.where("n_links = 1").count() >= 0.99 * len(rows)


@pytest.mark.parametrize(
    "easy_groups", [[600], [2] * 300], ids=["clique", "tight pairs"]
)
def test_audit_detects_missed_links_despite_many_easy_matches(
    spark, monkeypatch, easy_groups
):
    original_search = vector_search._search

    def search_with_strict_first_pass(shards, graph, config):
        is_first = config.beam == GraphSearchConfig().beam
        return original_search(
            shards, graph, GraphSearchConfig(threshold=0.99) if is_first else config
        )

    monkeypatch.setattr(vector_search, "_search", search_with_strict_first_pass)
    points = np.vstack(
        [
            make_clustered_vectors(easy_groups, noise=0.02),
            make_pairs_at_cosine(0.985, 10),
        ]
    )
    rows = [(i, point.tolist(), 0) for i, point in enumerate(points)]
    result_df = find_similar_vectors(embeddings(spark, rows)).drop("audited_recall")
    assert sort_null_safe(result_df.collect()) == sort_null_safe(
        brute_force_dedup(rows)
    )


@pytest.mark.parametrize("id_step", [1, 2], ids=["all ids", "odd ids"])
def test_audit_sample_scales_with_table_size(spark, monkeypatch, id_step):
    audited_counts = []

    def fake_recall(actual_df, expected_df):
        audited_counts.extend(row.expected for row in expected_df.collect())
        return 1.0

    monkeypatch.setattr(vector_search, "_recall", fake_recall)
    rows = [
        (1 + id_step * i, point.tolist(), 0)
        for i, point in enumerate(make_pairs_at_cosine(0.99, 1000))
    ]
    find_similar_vectors(
        embeddings(spark, rows), GraphSearchConfig(shard_size=256, audit_size=4)
    )
    assert len(audited_counts) >= (40 if id_step == 1 else 25) and set(
        audited_counts
    ) == {1}


def test_handles_empty_input(spark):
    assert find_similar_vectors(embeddings(spark, [])).collect() == []


def test_rejects_invalid_config():
    with pytest.raises(ValueError):
        GraphSearchConfig(overlap=0)
