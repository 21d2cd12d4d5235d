"""Exact top-k inner product search over a distributed M-tree.

The root page partitions the vectors into regions. Each region is hash-partitioned into shards of bounded size, and each
shard becomes one subtree, stored as a table of pages.

A query first probes one shard of its most promising region. The k-th score found there becomes its score threshold
(``floor``), and the query is then routed only to regions whose covering radius allows that score. This pruning reduces
both shuffles and inner product computations. Each call searches one subtree for a bounded block of queries and emits
only the top k results per query.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tokensieve.llm.arrays import (
    list_offsets,
    lengths_to_offsets,
    pack_lists,
    pack_records,
)
from tokensieve.llm.mtree import NO_SCORE, PAGE_SIZE, MTree, Page
from tokensieve.llm.regions import Root, nearest_pivots, select_farthest_pivots
from tokensieve.llm.workers import prepare_workers
from tokensieve.sources.scratch import materialize

SHARD_ROWS = 16_384
BLOCK_QUERIES = 1024
SAMPLE_ROWS = 8192
# Limits the size of the root page, the only part of the index that is collected or broadcast.
MAX_REGIONS = 1024

_PAGE = pa.schema(
    {
        "region": pa.int32(),
        "shard": pa.int32(),
        "page": pa.int32(),
        "sphere": pa.float64(),
        "is_leaf": pa.bool_(),
        "links": pa.list_(pa.int64()),
        "vectors": pa.list_(pa.int64()),
        "radii": pa.list_(pa.float64()),
        "parent_distances": pa.list_(pa.float64()),
    }
)


class Index(NamedTuple):
    """An index as two persistable tables: ``root``, with ``(region, pivot, radius, shards)``, and subtree ``pages``."""

    root: DataFrame
    pages: DataFrame


def quantize(embedding: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if the result is not finite or overflows a long."""
    scaled = transform(embedding, lambda component: component.cast("double") * scale)
    return transform(scaled, lambda value: when(F.abs(value) < 2.0**63, floor(value)))


def build_index(
    vectors: DataFrame,
    shard_rows: int = SHARD_ROWS,
    page_size: int = PAGE_SIZE,
    sample_rows: int = SAMPLE_ROWS,
) -> Index:
    """Build an index over integer ``(vec_id, vector)`` rows, choosing pivots from at most ``sample_rows`` of them.

    A row is skipped if its id, its vector or any component is null, or if its scores could overflow a long. Duplicate
    rows are indexed separately, and vectors of different lengths are treated as zero-padded. The three size parameters
    affect search cost but never the results.
    """
    spark = vectors.sparkSession
    valid_vectors = _filter_valid_vectors(vectors)
    num_rows = max(vectors.count(), 1)
    prepare_workers(spark)
    sample = (
        valid_vectors.sample(min(sample_rows / num_rows, 1.0), seed=0)
        .limit(sample_rows)
        .toArrow()
    )
    pivots = select_farthest_pivots(
        _to_matrix(sample["vector"].combine_chunks()),
        min(math.ceil(num_rows / shard_rows), MAX_REGIONS),
    )
    assigned = _assign_regions(valid_vectors, pivots)

    radii = [0.0] * len(pivots)
    shard_counts = [1] * len(pivots)
    for region, radius, size in (
        assigned.groupBy("region").agg(F.max("distance"), F.count("*")).collect()
    ):
        radii[region], shard_counts[region] = radius, math.ceil(size / shard_rows)
    root = pa.table(
        {
            "region": range(len(pivots)),
            "pivot": list(pivots),
            "radius": radii,
            "shards": shard_counts,
        }
    )

    def build_subtree(members: pa.Table) -> pa.Table:
        tree = MTree.build(*_to_ids_and_matrix(members), page_size)
        shard_fields = {
            "region": members["region"][0].as_py(),
            "shard": members["shard"][0].as_py(),
            "sphere": tree.sphere,
        }
        pages = (
            page._replace(vectors=page.vectors.ravel())._asdict() for page in tree.pages
        )
        return pa.Table.from_pylist(
            [
                shard_fields | page | {"page": page_id}
                for page_id, page in enumerate(pages)
            ],
            _PAGE,
        )

    sharded = assigned.select(
        "region",
        pmod(F.hash("serial"), _lookup_by_region(shard_counts)).alias("shard"),
        "vec_id",
        "vector",
    )
    pages = sharded.groupBy("region", "shard").applyInArrow(
        build_subtree, from_arrow_schema(_PAGE)
    )
    return Index(spark.createDataFrame(root), materialize(pages))


def top_k(
    index: Index, queries: DataFrame, k: int, block_queries: int = BLOCK_QUERIES
) -> DataFrame:
    """Return the top ``k`` inner products for each ``(vec_id, vector)`` query as ``query_id, rank, vec_id, score``.

    Ties are broken by ascending ``vec_id``, and a query returns fewer than ``k`` rows if the index has too few. Vectors
    with the query's own id are excluded. Invalid queries are skipped by the same rules as in ``build_index``. Identical
    queries are deduplicated, and different vectors with the same id share one ranking.
    """
    spark = queries.sparkSession
    root_entries = index.root.toArrow().sort_by("region")
    prepare_workers(spark)
    root = spark.sparkContext.broadcast(
        Root(
            _to_matrix(root_entries["pivot"].combine_chunks()),
            root_entries["radius"].to_numpy(),
        )
    )
    shard_counts = root_entries["shards"].to_pylist()
    search = partial(
        _search_shards,
        pages=index.pages,
        shards=shard_counts,
        k=k,
        block_queries=block_queries,
    )

    @arrow_udf("int")
    def find_best_region(vectors: pa.Array) -> pa.Array:
        return pa.array(root.value.most_promising(_to_matrix(vectors)), pa.int32())

    @arrow_udf("array<int>")
    def find_candidate_regions(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
        is_candidate = root.value.within_reach(
            _to_matrix(vectors), thresholds.to_numpy()
        )
        return pack_lists(
            is_candidate.nonzero()[1].astype(np.int32),
            lengths_to_offsets(is_candidate.sum(axis=1)),
        )

    routed = (
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("region", find_best_region("vector"))
    )
    routed = materialize(
        routed.withColumn(
            "shard",
            pmod(xxhash64("vec_id"), _lookup_by_region(shard_counts)).cast("int"),
        )
    )
    initial_matches = materialize(
        _rank_top_k(search(routed.withColumn("floor", lit(NO_SCORE))), k)
    )

    thresholds = initial_matches.where(col("rank") == k).select(
        col("query_id").alias("vec_id"), "score"
    )
    threshold = coalesce("score", lit(NO_SCORE)).alias("floor")
    visited = struct("region", "shard").alias("visited")
    with_thresholds = routed.join(thresholds, "vec_id", "left").select(
        "vec_id", "vector", threshold, visited
    )
    remaining_visits = (
        materialize(
            with_thresholds.withColumn(
                "regions", find_candidate_regions("vector", "floor")
            )
        )
        .withColumn("region", explode("regions"))
        .withColumn("shard", _explode_range(_lookup_by_region(shard_counts)))
        .where(struct("region", "shard") != col("visited"))
    )
    return _rank_top_k(
        initial_matches.drop("rank").unionByName(search(remaining_visits)), k
    )


def _assign_regions(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add ``region``, the ``distance`` to its pivot, and a unique ``serial`` to spread identical rows across shards."""
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(pivots)

    @arrow_udf("struct<region: int, distance: double>")
    def assign_region(batch: pa.Array) -> pa.Array:
        regions, distances = nearest_pivots(_to_matrix(batch), broadcast_pivots.value)
        return pack_records(region=regions.astype(np.int32), distance=distances)

    assigned = vectors.withColumn("place", assign_region("vector"))
    return materialize(
        assigned.select(
            "vec_id", "vector", "place.*", monotonically_increasing_id().alias("serial")
        )
    )


def _search_shards(
    visits: DataFrame, pages: DataFrame, shards: list[int], k: int, block_queries: int
) -> DataFrame:
    """Return each query's top matches per visited ``region`` and ``shard``. Unvisited regions are not shuffled."""

    def search_subtree(subtree: pa.Table, block: pa.Table) -> pa.Table:
        columns = [np.zeros(0, np.int64)] * 3
        if len(subtree) and len(block):
            columns = _load_tree(subtree).search(
                *_to_ids_and_matrix(block), k, block["floor"].to_numpy()
            )[:3]
        return pa.table(list(columns), ["query_id", "vec_id", "score"])

    visit_counts = dict(visits.groupBy("region").count().collect())
    shard_loads = (
        visit_counts.get(region, 0) / count for region, count in enumerate(shards)
    )
    num_blocks = _lookup_by_region(
        [math.ceil(load / block_queries) for load in shard_loads]
    )
    group_keys = ("region", "shard", "block")
    page_groups = (
        pages.where(col("region").isin(*visit_counts))
        .withColumn("block", _explode_range(num_blocks))
        .groupBy(*group_keys)
    )
    salted_visits = visits.withColumn(
        "block", pmod(F.hash("vec_id", "vector"), num_blocks)
    )
    query_groups = salted_visits.select(
        *group_keys, "vec_id", "vector", "floor"
    ).groupBy(*group_keys)
    return page_groups.cogroup(query_groups).applyInArrow(
        search_subtree, "query_id long, vec_id long, score long"
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _lookup_by_region(counts: list[int]) -> Column:
    return lit(counts)[col("region")]


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_vectors = vectors.where(col("vec_id").isNotNull() & (squared_norm < 2.0**62))
    return valid_vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["vec_id"].to_numpy(), _to_matrix(table["vector"].combine_chunks())


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = np.diff(list_offsets(vectors))
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _load_tree(table: pa.Table) -> MTree:
    pages = []
    for row in table.sort_by("page").to_struct_array():
        links, vectors, radii, parent_distances = (
            row[name].values.to_numpy() for name in Page._fields[1:]
        )
        pages.append(
            Page(
                row["is_leaf"].as_py(),
                links,
                vectors.reshape(len(links), -1),
                radii,
                parent_distances,
            )
        )
    return MTree(pages, table["sphere"][0].as_py())
