"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration labels every node with the lowest-hash ID among itself and its neighbors, then rewrites the
edges using the new labels. On average this shrinks a component by a constant factor regardless of its
topology, and fully contracted components drop out. The iteration count is therefore logarithmic even for
long chains, and no node's adjacency list is ever collected in one place.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deadhead.workspace import materialize, materialize_and_count


def connected_components(
    edges: DataFrame,
    final_solver: Callable[[DataFrame], DataFrame] | None = None,
    edge_threshold: int = 0,
) -> DataFrame:
    """Return the ``component`` of each ``node`` in ``edges`` (columns ``one`` and ``other``).

    Each component is identified by one of its node IDs. Nodes with only self-loops are excluded.
    Once at most ``edge_threshold`` edges remain, ``final_solver`` replaces the remaining iterations.
    """
    label_mappings = []
    edges, edge_count = materialize_and_count(_deduplicate_edges(edges))
    while edge_count > edge_threshold:
        labels = materialize(_assign_component_labels(edges, step=len(label_mappings)))
        label_mappings.append(labels)
        for endpoint in ("one", "other"):
            edges = (
                edges.join(labels.toDF(endpoint, "_name"), endpoint)
                .withColumn(endpoint, F.col("_name"))
                .drop("_name")
            )
        edges, edge_count = materialize_and_count(_deduplicate_edges(edges))
    if edge_count:
        label_mappings.append(materialize(final_solver(edges)))

    # Compose the mappings in reverse order because the later ones are smaller.
    components = (
        label_mappings.pop() if label_mappings else edges.toDF("node", "component")
    )
    for labels in reversed(label_mappings):
        joined_df = labels.join(
            components.toDF("component", "_final"), "component", "left"
        )
        components = joined_df.select(
            "node", F.coalesce("_final", "component").alias("component")
        )
    return components


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each node in ``node_col``. An isolated node forms its own component."""
    components = connected_components(edges).withColumnRenamed("node", node_col)
    return df.join(components, node_col, "left").withColumn(
        "component", F.coalesce("component", node_col)
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = F.least("one", "other").alias("one"), F.greatest("one", "other").alias(
        "other"
    )
    return edges.filter(F.col("one") != F.col("other")).select(*endpoints).distinct()


def _assign_component_labels(edges: DataFrame, step: int) -> DataFrame:
    src_hash, dst_hash = (
        F.xxhash64(F.lit(step), endpoint) for endpoint in ("one", "other")
    )
    candidate_labels = edges.select(
        F.explode(F.array("one", "other")).alias("node"),
        F.when(src_hash <= dst_hash, F.col("one"))
        .otherwise(F.col("other"))
        .alias("name"),
        F.least(src_hash, dst_hash).alias("rank"),
    )
    return candidate_labels.groupBy("node").agg(
        F.min_by("name", "rank").alias("component")
    )
