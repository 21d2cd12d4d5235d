"""Connected components and shortest-path distances for ids linked by shared group membership.

Groups are never expanded into pairwise edges, so a single group can safely contain much of the graph.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, posexplode, when

from tokensieve.operators.skew import SaltedJoin
from tokensieve.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``id`` with the minimum id in its ``component``. Edges ``(high, low)`` must satisfy ``low < high``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), which collapse a path of length n in O(log n) iterations.
    """
    edges = materialize(edges.select("high", "low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    roots = edges.select("low").distinct().select(col("low").alias("high"), "low")
    return edges.unionByName(roots).select(
        col("high").alias("id"), col("low").alias("component")
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id among the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = SaltedJoin(edges, ["low"], ["high"]).join(min_neighbours, "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    joined = SaltedJoin(edges, ["high"], ["low"]).join(_min_neighbours(edges))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "id"))
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return degrees.where("is_high = 1 AND degree > 1").isEmpty()


def find_nearest_sources(
    memberships: DataFrame, group_cols: Sequence[str], sources: DataFrame
) -> DataFrame:
    """Run a multi-source breadth-first search, returning ``hops`` and ``nearest_source`` for each reachable ``id``.

    ``memberships`` has one row per ``id`` and group. Ties between equidistant sources are broken by the smallest id.
    """
    # Disable broadcasting: it is rebuilt for every join, so the whole graph would be collected twice per hop.
    by_id = SaltedJoin(memberships, ["id"], group_cols, may_broadcast=False)
    by_group = SaltedJoin(memberships, group_cols, ["id"], may_broadcast=False)
    min_source = F.min("nearest_source").alias("nearest_source")
    levels = [
        materialize(sources.select("id", col("id").alias("nearest_source")).distinct())
    ]
    while not levels[-1].isEmpty():
        groups = by_id.join(levels[-1]).groupBy(*group_cols).agg(min_source)
        neighbours = by_group.join(groups).groupBy("id").agg(min_source)
        # The graph is undirected, so any visited neighbour is in one of the last two levels.
        visited = reduce(DataFrame.union, levels[-2:])
        levels.append(
            materialize(neighbours.join(visited.hint("merge"), "id", "left_anti"))
        )
    labelled = (
        level.select("id", lit(hops).alias("hops"), "nearest_source")
        for hops, level in enumerate(levels)
    )
    return reduce(DataFrame.union, labelled)
