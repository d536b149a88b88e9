"""Proximity graph construction and range search over one shard of unit vectors.

Builds a Vamana graph with robust pruning (Subramanya et al., 2019). Searches are vectorized, so all
queries in a batch advance one hop at a time. Adjacency lists are stored as a matrix of point
indices, padded with -1.
"""

import numpy as np

from tillbook.llm.arrays import concat_ranges

QUERIES_PER_BATCH = 256
# Shortcut edges link to arbitrary points and are never pruned. They let a search escape a dense
# cluster whose neighbour lists contain only its own members.
_SHORTCUTS = 3
_VALUES_PER_BATCH = 1 << 20
_EXPANSIONS_PER_BATCH = 1 << 14


def find_medoid(points: np.ndarray) -> int:
    """Return the index of the point closest to the mean."""
    return int((points @ points.mean(axis=0)).argmax())


def pair_cosines(
    left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Compute the row-wise cosine similarity of the unit vectors ``left[a]`` and ``right[b]``."""
    cosines = np.empty(len(a), left.dtype)
    batch_size = _VALUES_PER_BATCH // left.shape[1] + 1
    for start in range(0, len(a), batch_size):
        batch = slice(start, start + batch_size)
        cosines[batch] = np.einsum(
            "ij,ij->i", left.take(a[batch], 0), right.take(b[batch], 0)
        )
    return cosines


def build_adjacency(
    sources: np.ndarray, targets: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Build padded adjacency lists from edges, which must be sorted by source."""
    slots = np.arange(len(sources)) - np.searchsorted(sources, sources)
    graph = np.full((n_nodes, slots.max(initial=0) + 1), -1)
    graph[sources, slots] = targets
    return graph


def build_graph(points: np.ndarray, degree: int, beam: int, alpha: float) -> np.ndarray:
    """Build the graph by inserting points in batches of increasing size.

    A second pass lets points from the same batch link to each other.
    """
    size, medoid = len(points), find_medoid(points)
    shortcuts = np.random.default_rng(size).integers(size, size=(size, _SHORTCUTS))
    shortcuts[:, 0] = np.roll(np.arange(size), -1)
    graph = np.hstack(
        [np.full((size, degree), -1), _deduplicate_within_rows(shortcuts)]
    )

    uniform_splits = list(range(QUERIES_PER_BATCH, size, QUERIES_PER_BATCH))
    for splits in (
        [n for n in (8, 32, 96) if n < size] + uniform_splits,
        uniform_splits,
    ):
        for batch in np.split(np.arange(size), splits):
            nearest, _ = greedy_search(points, graph, points[batch], medoid, beam)
            candidates = np.hstack([nearest, graph[batch, :degree]])
            graph[batch, :degree] = edges = robust_prune(
                points, batch, candidates, degree, alpha
            )

            slots, rows = np.nonzero(edges.T >= 0)
            order = np.argsort(edges[rows, slots], kind="stable")
            in_edges = build_adjacency(
                edges[rows, slots][order], batch[rows][order], size
            )[:, :degree]
            targets = np.flatnonzero(in_edges[:, 0] >= 0)
            for nodes in np.split(
                targets, range(QUERIES_PER_BATCH, len(targets), QUERIES_PER_BATCH)
            ):
                candidates = np.hstack([graph[nodes, :degree], in_edges[nodes]])
                graph[nodes, :degree] = robust_prune(
                    points, nodes, candidates, degree, alpha
                )
    return _deduplicate_within_rows(graph)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours for each node from its row of ``candidates``.

    Repeatedly selects the nearest remaining candidate and prunes every candidate that is ``alpha``
    times closer to it than to the node, since a search can reach those through the selected one.
    """
    candidates = _deduplicate_within_rows(candidates)
    vectors = points.take(candidates, 0)
    rows = np.arange(len(nodes))
    # For unit vectors, cosine distance is half the squared Euclidean distance.
    distances = 1 - (vectors @ points[nodes, :, None])[:, :, 0]
    distances[(candidates < 0) | (candidates == nodes[:, None])] = np.inf
    scaled_pair_distances = alpha**2 * (1 - vectors @ vectors.transpose(0, 2, 1))
    edges = np.full((len(nodes), degree), -1)
    for slot in range(min(degree, candidates.shape[1])):
        nearest = distances.argmin(axis=1)
        edges[:, slot] = np.where(
            distances[rows, nearest] < np.inf, candidates[rows, nearest], -1
        )
        distances[scaled_pair_distances[rows, nearest] < distances] = np.inf
        distances[rows, nearest] = np.inf
    return edges


def greedy_search(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, start: int, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """Search best-first from ``start`` and return the top ``beam`` points and their cosines."""
    # The last column is a sentinel for index -1, so padding always counts as visited.
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, [start, -1]] = True
    best = np.full((len(queries), beam), -1)
    cosines = np.full((len(queries), beam), -np.inf, np.float32)
    frontier = np.zeros((len(queries), beam), bool)
    best[:, 0], cosines[:, 0], frontier[:, 0] = start, queries @ points[start], True

    while len(active := np.flatnonzero(frontier.any(axis=1))):
        nearest = frontier[active].argmax(axis=1)
        frontier[active, nearest] = False
        neighbours = graph[best[active, nearest]]
        flat_indices = (
            active[:, None] * visited.shape[1] + neighbours % visited.shape[1]
        )
        is_new = ~visited.take(flat_indices)
        visited.put(flat_indices, True)
        neighbour_cosines = (points.take(neighbours, 0) @ queries[active, :, None])[
            :, :, 0
        ]

        merged = np.hstack(
            [cosines[active], np.where(is_new, neighbour_cosines, -np.inf)]
        )
        order = np.argsort(-merged, axis=1)[:, :beam]
        order += np.arange(len(active))[:, None] * merged.shape[1]
        cosines[active] = merged.take(order)
        best[active] = np.hstack([best[active], np.where(is_new, neighbours, -1)]).take(
            order
        )
        frontier[active] = np.hstack([frontier[active], is_new]).take(order)
    return best, cosines


class RangeSearch:
    """Finds graph points whose cosine similarity to a query is at least ``threshold``."""

    def __init__(
        self, points: np.ndarray, graph: np.ndarray, threshold: float, beam: int
    ):
        self.points = points
        self.graph = graph
        self.beam = beam
        self.start = find_medoid(points)
        # The search also traverses points within 1.5 times the angular radius.
        angle = 1.5 * np.arccos(threshold) + 0.01
        self.reach = np.cos(min(angle, np.pi))

        src, slots = np.nonzero(graph >= 0)
        dst = graph[src, slots]
        is_short = pair_cosines(points, points, src, dst) >= np.cos(
            min(2 * angle, np.pi)
        )
        src, dst = src[is_short], dst[is_short]
        edge_keys = np.unique(
            np.concatenate([src * len(points) + dst, dst * len(points) + src])
        )
        sources, self.near = np.divmod(edge_keys, len(points))
        self.offsets = np.searchsorted(sources, np.arange(len(points) + 1))

    def candidates(self, queries: np.ndarray) -> np.ndarray:
        """Return a (query, point) mask of the points within or near the search radius.

        A greedy search from the medoid locates the query's neighbourhood. The result is then
        expanded along short edges, in both directions, until no new point falls within the widened
        radius, so the beam width does not limit the number of results.
        """
        best, cosines = greedy_search(
            self.points, self.graph, queries, self.start, self.beam
        )
        query_ids, slots = np.nonzero(cosines >= self.reach)
        point_ids = best[query_ids, slots]
        is_candidate = np.zeros((len(queries), len(self.points)), bool)
        visited = is_candidate.copy()
        while len(query_ids):
            is_candidate[query_ids, point_ids] = visited[query_ids, point_ids] = True
            is_neighbour = np.zeros_like(visited)
            for start in range(0, len(query_ids), _EXPANSIONS_PER_BATCH):
                batch = slice(start, start + _EXPANSIONS_PER_BATCH)
                degrees = np.diff(self.offsets)[point_ids[batch]]
                neighbours = self.near[
                    concat_ranges(self.offsets[point_ids[batch]], degrees)
                ]
                is_neighbour[np.repeat(query_ids[batch], degrees), neighbours] = True
            query_ids, point_ids = np.nonzero(is_neighbour & ~visited)
            visited |= is_neighbour
            in_range = (
                pair_cosines(queries, self.points, query_ids, point_ids) >= self.reach
            )
            query_ids = query_ids[in_range]
            point_ids = point_ids[in_range]
        return is_candidate


def _deduplicate_within_rows(rows: np.ndarray) -> np.ndarray:
    rows = np.sort(rows, axis=1)
    rows[:, 1:][rows[:, 1:] == rows[:, :-1]] = -1
    return rows
