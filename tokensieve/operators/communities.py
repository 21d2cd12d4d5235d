"""Community detection on a weighted graph using greedy modularity maximization, with multiple merges per iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from tokensieve.operators.skew import SaltedJoin
from tokensieve.sources.scratch import materialize


def detect_communities(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` to a ``community``. Edges ``(one, other, weight)`` must be given in both directions.

    Each community selects the neighbour with the highest modularity gain (Clauset, Newman and Moore, 2004). It merges
    into that neighbour if the neighbour has a higher weighted degree and is not merging elsewhere. The graph is then
    contracted, and the process repeats until no merge has a positive gain.
    """
    edges = materialize(edges)
    total_weight = float(edges.agg(F.sum("weight")).first()[0] or 1)
    memberships = edges.select(
        col("one").alias("node"), col("one").alias("community")
    ).distinct()
    merge_history = []
    while not (merges := _find_community_merges(edges, total_weight)).isEmpty():
        merged = _apply_community_merges(
            _apply_community_merges(edges, "one", "other", merges),
            "other",
            "one",
            merges,
        )
        edges = materialize(
            merged.groupBy("one", "other").agg(F.sum("weight").alias("weight"))
        )
        merge_history.append(merges)
    for merges in merge_history:
        memberships = _apply_community_merges(memberships, "community", "node", merges)
    return memberships


def _find_community_merges(edges: DataFrame, total_weight: float) -> DataFrame:
    volumes = materialize(
        edges.groupBy("one").agg(F.sum("weight").cast("double").alias("volume"))
    )
    dst_volumes = volumes.select(
        col("one").alias("other"), col("volume").alias("their_volume")
    )
    pairs = SaltedJoin(edges.where("one != other"), ["one"], ["other"]).join(volumes)
    gain = col("weight") - col("volume") * col("their_volume") / total_weight
    best = F.max(struct(gain.alias("excess"), "their_volume", "other")).alias("best")
    proposals = (
        SaltedJoin(pairs, ["other"], ["one"])
        .join(dst_volumes)
        .where(gain > 0)
        .groupBy("one", "volume")
        .agg(best)
    )
    eligible = proposals.where(
        struct("volume", "one") < struct("best.their_volume", "best.other")
    )
    candidates = materialize(
        eligible.select(col("one").alias("mover"), col("best.other").alias("target"))
    )
    return candidates.join(
        candidates.select(col("mover").alias("target")), "target", "left_anti"
    )


def _apply_community_merges(
    df: DataFrame, label_col: str, salt_col: str, merges: DataFrame
) -> DataFrame:
    joined = SaltedJoin(df, [label_col], [salt_col]).join(
        merges.withColumnRenamed("mover", label_col), "left"
    )
    return joined.withColumn(label_col, coalesce("target", label_col)).drop("target")
