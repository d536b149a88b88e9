"""Graph algorithms that traverse paths of any length in a logarithmic number of joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup
from tillbook.session import materialize


def tagged_node(id_column: str, tag: int) -> str:
    """Return SQL encoding an id and ``tag`` (0 or 1) as a node id unique across two tables."""
    return f"shiftleft({id_column}, 1) + {tag}"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node`` in ``edges``, a two-column edge list.

    Each iteration assigns every node a representative, the lowest-hashed among itself and its
    neighbours, merges the node into that representative's own representative, and drops self-loops
    (after Boegeholz, Brand and Todor, "In-database connected component analysis", 2020). The graph
    shrinks geometrically regardless of topology. Representatives come from an ordinary aggregate,
    so a high-degree node costs no more than its edges.
    """
    edges = materialize(edges.toDF("a", "b"))
    merges = [_find_merges(edges)]
    while not (edges := materialize(_contract_edges(edges, merges[-1]))).isEmpty():
        merges.append(_find_merges(edges))

    labels = merges.pop()
    for prev_labels in reversed(merges):
        next_labels = labels.selectExpr("node AS component", "component AS merged")
        labels = lookup(prev_labels, next_labels, "component").selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return materialize(labels)


def _find_merges(edges: DataFrame) -> DataFrame:
    min_hash_node = "IF(xxhash64(a) < xxhash64(b), a, b)"
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_hash_node} AS candidate"
    )
    parents = endpoints.groupBy("node").agg(
        F.expr("min_by(candidate, xxhash64(candidate)) AS pick")
    )
    grandparents = parents.selectExpr("node AS pick", "pick AS component")
    return materialize(lookup(parents, grandparents, "pick", "inner").drop("pick"))


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    for endpoint in "ab":
        joined = lookup(
            edges.withColumnRenamed(endpoint, "node"), merges, "node", "inner"
        )
        edges = joined.drop("node").withColumnRenamed("component", endpoint)
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def trace_to_roots(parents: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` in a (node, parent) table.

    A root is a parent that has no row of its own. Both columns are null for a node that lies on a
    cycle or leads into one. Uses pointer jumping, so each iteration doubles the distance traversed.
    """
    nodes = parents.toDF("node", "root").selectExpr(
        "*", "1L AS depth", "false AS found"
    )
    nodes, unresolved_count = materialize(nodes), None
    while True:
        # Each iteration resolves at least the shallowest unresolved node that has a root, so an
        # unchanged count means that the remaining nodes have none.
        unresolved = nodes.where("NOT found")
        prev_count = unresolved_count
        unresolved_count = unresolved.count()
        if unresolved_count in (0, prev_count):
            return nodes.selectExpr(
                "node",
                "IF(found, root, NULL) AS root",
                "IF(found, depth, NULL) AS depth",
            )
        ancestors = nodes.selectExpr(
            "node AS root", "struct(root, depth, found) AS above"
        )
        updated = lookup(unresolved, ancestors, "root").selectExpr(
            "node",
            "coalesce(above.root, root) AS root",
            "depth + coalesce(above.depth, 0) AS depth",
            "coalesce(above.found, true) AS found",
        )
        nodes = materialize(nodes.where("found").unionByName(updated))
