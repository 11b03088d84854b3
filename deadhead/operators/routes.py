"""Shortest paths through the mileage table, from many sources at once.

This is Bellman-Ford as iterative joins. A table holds the best known distance from each source to each
node. Each iteration relaxes only the edges out of the frontier: nodes that the previous one improved. It prunes
paths already longer than the source's best path to its furthest destination, and all of a source's intermediate
paths once none improves. The search runs until convergence, so routes may have any number of lanes.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deadhead.functions.numbers import is_finite
from deadhead.workspace import materialize, materialize_and_count

_FRONTIER_ROWS_PER_TASK = 200_000


def filter_valid_lanes(lanes: DataFrame) -> DataFrame:
    """Return the lanes with finite, positive mileage."""
    return lanes.filter(is_finite("miles") & (F.col("miles") > 0))


def with_route_miles(trips: DataFrame, lanes: DataFrame) -> DataFrame:
    """Add ``route_miles``: the shortest-path distance from ``origin`` to a different ``destination``, or null."""
    lanes = filter_valid_lanes(lanes).select("origin", "destination", "miles")
    labels = lanes.select(
        F.explode(F.array("origin", "destination")).alias("label")
    ).distinct()
    nodes = materialize(labels.withColumn("place", F.monotonically_increasing_id()))

    def with_node_ids(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
        df = df.join(nodes.toDF("origin", src_col), "origin", "left")
        return materialize(
            df.join(nodes.toDF("destination", dst_col), "destination", "left")
        )

    # A zero-weight self-loop on each node preserves its known distance through the join.
    edges = with_node_ids(
        lanes.union(nodes.select("label", "label", F.lit(0.0))),
        "road_start",
        "road_end",
    )
    trips = with_node_ids(trips, "source", "place")
    # A destination with no incoming lane would leave its source's search unbounded.
    pairs = trips.dropna(subset="source").join(
        lanes.select("destination").distinct(), "destination", "semi"
    )
    return trips.join(
        _find_shortest_paths(pairs, edges), ["source", "place"], "left"
    ).drop("source", "place")


def _find_shortest_paths(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``route_miles`` for each reachable (``source``, ``place``) pair in ``pairs``."""
    columns = ("source", "place", "route_miles", "is_wanted", "is_fresh")
    targets = pairs.select(
        "source", "place", F.lit(math.inf), F.lit(True), F.lit(False)
    ).toDF(*columns)
    sources = pairs.select(
        "source", "source", F.lit(0.0), F.lit(False), F.lit(True)
    ).toDF(*columns)
    paths = targets.union(sources.distinct()).withColumn("bound", F.lit(math.inf))
    n_active = 1
    while n_active:
        # Spark would size the tasks by the join's input, ignoring its fan-out.
        tasks = max(
            paths.sparkSession.sparkContext.defaultParallelism,
            n_active // _FRONTIER_ROWS_PER_TASK,
        )
        paths, n_active = materialize_and_count(
            _prune_paths(_relax_edges(paths, edges, tasks)), where=F.col("is_fresh")
        )
    return paths.filter(is_finite("route_miles")).select(
        "source", "place", "route_miles"
    )


def _relax_edges(paths: DataFrame, edges: DataFrame, n_partitions: int) -> DataFrame:
    # Partition by source (at most one row per node) so that aggregating its many candidate paths needs no shuffle.
    join_condition = F.when(F.col("is_fresh"), F.col("place")) == F.col("road_start")
    candidates = paths.repartition(n_partitions, "source").join(
        edges, join_condition, "left"
    )
    is_same_node = F.zeroifnull("miles") == 0
    distance = F.col("route_miles") + F.zeroifnull("miles")
    previous_distance = F.min(F.when(is_same_node, distance).otherwise(math.inf))
    return (
        candidates.filter(is_same_node | (distance < F.col("bound")))
        .groupBy("source", F.coalesce("road_end", "place").alias("place"))
        .agg(
            F.min(distance).alias("route_miles"),
            F.bool_or(is_same_node & F.col("is_wanted")).alias("is_wanted"),
            (F.min(distance) < previous_distance).alias("is_fresh"),
        )
    )


def _prune_paths(paths: DataFrame) -> DataFrame:
    source_window = Window.partitionBy("source")
    paths = paths.withColumns(
        {
            "bound": F.max(F.when(F.col("is_wanted"), F.col("route_miles"))).over(
                source_window
            ),
            "is_searching": F.bool_or("is_fresh").over(source_window),
        }
    )
    can_improve_target = F.col("is_searching") & (F.col("route_miles") < F.col("bound"))
    return paths.filter(F.col("is_wanted") | can_improve_target).drop("is_searching")
