import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from tests.comparison import assert_same_rows
from tests.llm.corpora import assert_matches_sql
from tokensieve.llm import queries, search
from tokensieve.llm.mtree import MTree
from tokensieve.llm.regions import Root, nearest_pivots, select_farthest_pivots
from tokensieve.llm.search import Index, build_index, quantize, top_k


def brute_force_top_k(
    rows: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


def clustered(rng: np.random.Generator, count: int) -> np.ndarray:
    return rng.integers(-500, 500, (20, 8))[rng.integers(0, 20, count)] + rng.integers(
        -5, 5, (count, 8)
    )


VECTOR_GENERATORS = {
    "clusters": clustered,
    "ties": lambda rng, count: rng.integers(-1, 2, (count, 3)),
    "all alike": lambda rng, count: np.full((count, 4), 7),
    "zeros": lambda rng, count: np.zeros((count, 4), int),
    "uneven norms": lambda rng, count: rng.integers(-9, 9, (count, 6))
    * rng.integers(0, 200, (count, 1)),
    "beyond doubles": lambda rng, count: 2**29 + rng.integers(-3, 3, (count, 4)),
}


@pytest.mark.parametrize("shape", VECTOR_GENERATORS)
@pytest.mark.parametrize(("page_size", "k"), [(2, 1), (8, 10), (64, 500)])
def test_mtree_search_matches_brute_force(shape, page_size, k):
    rng = np.random.default_rng(1)
    ids = rng.permutation(300) - 50
    vectors = VECTOR_GENERATORS[shape](rng, 300)
    result = MTree.build(ids, vectors, page_size).search(ids[::15], vectors[::15], k)
    rows = list(zip(ids.tolist(), vectors.tolist(), strict=True))
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(rows, rows[::15], k)
    ]
    assert list(zip(*result[:3], strict=True)) == expected


def test_stored_bounds_prune_most_comparisons_on_clustered_vectors():
    ids = np.arange(8000)
    vectors = clustered(np.random.default_rng(2), 8000)
    assert (
        MTree.build(ids, vectors, 32).search(ids[:200], vectors[:200], 10).computed
        < 0.15 * 200 * 8000
    )


@pytest.mark.parametrize("shape", VECTOR_GENERATORS)
def test_minimum_score_is_inclusive(shape):
    ids = np.arange(300)
    vectors = VECTOR_GENERATORS[shape](np.random.default_rng(4), 300)
    tree = MTree.build(ids, vectors, 8)
    unbounded = tree.search(ids[:20], vectors[:20], 10)
    min_scores = unbounded.scores[4::10]
    bounded = tree.search(ids[:20], vectors[:20], 10, min_scores)
    assert (
        bounded.ids.tolist()
        == unbounded.ids[unbounded.scores >= min_scores.repeat(10)].tolist()
    )


@pytest.mark.parametrize("shape", VECTOR_GENERATORS)
def test_root_never_prunes_regions_containing_matches(shape):
    vectors = VECTOR_GENERATORS[shape](np.random.default_rng(5), 200)
    pivots = select_farthest_pivots(vectors[:100], 60)
    regions, distances = nearest_pivots(vectors, pivots)
    root = Root(
        pivots,
        np.array(
            [
                distances[regions == region].max(initial=0)
                for region in range(len(pivots))
            ]
        ),
    )
    for vector, region in zip(vectors, regions, strict=True):
        assert root.within_reach(vectors, vectors @ vector)[:, region].all()


def test_persisted_index_prunes_most_shards_on_clustered_vectors(
    spark, tmp_path, monkeypatch
):
    rows = list(enumerate(clustered(np.random.default_rng(6), 2000).tolist()))
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    for name, table in (
        build_index(vectors, shard_rows=100, page_size=16)._asdict().items()
    ):
        table.write.parquet(str(tmp_path / name))
    index = Index(*(spark.read.parquet(str(tmp_path / name)) for name in Index._fields))
    probe_counts = []
    search_shards = search._search_shards

    def search_shards_spy(probes, **options):
        probe_counts.append(probes.count())
        return search_shards(probes, **options)

    monkeypatch.setattr(search, "_search_shards", search_shards_spy)
    assert_same_rows(
        top_k(index, vectors.where("vec_id < 50"), 5).collect(),
        brute_force_top_k(rows, rows[:50], 5),
    )
    assert (
        sum(probe_counts)
        < 0.15 * 50 * index.pages.select("region", "shard").distinct().count()
    )


def test_heavily_duplicated_row_is_distributed_across_shards(spark):
    rows = (
        list(enumerate(clustered(np.random.default_rng(7), 600).tolist()))
        + [(600, [400] * 8)] * 600
    )
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    index = build_index(vectors, shard_rows=100, page_size=16, sample_rows=50)
    sizes = (
        index.pages.where("is_leaf")
        .groupBy("region", "shard")
        .agg(F.sum(size("links")).alias("size"))
        .collect()
    )
    assert (
        sum(row.size for row in sizes) == len(rows)
        and max(row.size for row in sizes) < 150
    )
    assert_same_rows(
        top_k(index, vectors.where("vec_id >= 590"), 5).collect(),
        brute_force_top_k(rows, rows[590:601], 5),
    )


def test_top_k_handles_edge_cases_across_shards_and_query_blocks(spark):
    rng = np.random.default_rng(3)
    valid_rows = list(enumerate(rng.integers(-3, 4, (200, 4)).tolist()))
    valid_rows += [
        (300, []),
        (301, [9]),
        (302, [1, 1, 1, 1, 9]),
        (303, [3, 3, 3, 3]),
        (303, [3, 3, 3, 3]),
    ]
    invalid_rows = [
        *enumerate([None, [1.0, None], [np.nan], [np.inf], [1e30], [1e9]], start=400),
        (None, [9.0]),
    ]
    scaled_rows = [
        (vec_id, [x / 4 + 0.1 for x in vector]) for vec_id, vector in valid_rows
    ]
    rows = [(*row, "extra") for row in scaled_rows + invalid_rows]
    vectors = spark.createDataFrame(
        rows, "vec_id long, embedding array<float>, shard string"
    )
    vectors = vectors.withColumn("vector", quantize(col("embedding"), 4))
    result = top_k(
        build_index(vectors, shard_rows=60, page_size=8),
        vectors.where("vec_id >= 180"),
        5,
        block_queries=10,
    )
    assert_same_rows(
        result.collect(), brute_force_top_k(valid_rows, valid_rows[180:-1], 5)
    )


def test_empty_index_or_queries_return_no_matches(spark):
    vectors = spark.createDataFrame([(1, [1])], "vec_id long, vector array<long>")
    assert top_k(build_index(vectors.limit(0)), vectors, 3).collect() == []
    assert top_k(build_index(vectors), vectors.limit(0), 3).collect() == []


def test_nearest_vectors_matches_sql(spark, large):
    assert_matches_sql(
        queries.nearest_vectors(spark, large),
        "highest_inner_products",
        large,
        "embeddings",
    )
