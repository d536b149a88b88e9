"""Shared near-duplicate helpers: exact deduplication, group tiling and component labelling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.graphs import connected_components
from tillbook.operators.joins import lookup
from tillbook.session import materialize


def deduplicate_by_fingerprint(
    df: DataFrame, id_column: str, *extra_columns: str
) -> DataFrame:
    """Materialize one ``node`` per non-null ``fingerprint``, with its ``copies`` and ``lowest_id``.

    Values for ``extra_columns`` come from an arbitrary duplicate. Partial aggregation merges
    duplicates before the shuffle, so heavily skewed fingerprints are safe.
    """
    deduplicated_df = (
        df.where("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            F.count("*").alias("copies"),
            F.min(id_column).alias("lowest_id"),
            *(F.any_value(name).alias(name) for name in extra_columns),
        )
    )
    return materialize(
        deduplicated_df.withColumn("node", F.monotonically_increasing_id())
    )


def deal_into_tiles(members: DataFrame, n_partners: Column) -> DataFrame:
    """Replicate each row to the tiles that pair its ``block`` with the first ``n_partners`` blocks.

    A tile (``low``, ``high``) pairs two blocks of a group, or one block with itself. This bounds
    the work per task regardless of group size, and each pair of blocks occurs at most once.
    """
    replicated_df = members.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    return replicated_df.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    ).drop("partner")


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's connected ``component`` and that component's lowest ID, ``component_id``."""
    components = connected_components(edges)
    connected_nodes = components.join(nodes.select("node", "lowest_id"), "node")
    min_ids = connected_nodes.groupBy("component").agg(
        F.min("lowest_id").alias("component_id")
    )
    return nodes.join(
        lookup(components, min_ids, "component"), "node", "left"
    ).withColumns(
        {
            "component": F.coalesce("component", "node"),
            "component_id": F.coalesce("component_id", "lowest_id"),
        }
    )
