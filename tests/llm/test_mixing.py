import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import EDGE_CASE_ROWS, assert_passed_through, make_documents
from tokensieve.llm import mixing, queries
from tokensieve.llm.mixing import (
    fixed_weights,
    mix_sources,
    poisson_quantile,
    repetition_rates,
    tempered_weights,
)


@pytest.fixture(scope="module")
def skewed(spark):
    sources = ["web"] * 6 + ["books"] * 2 + [None, "spam"]
    return make_documents(
        spark, [(doc_id, "x" * 9, sources[doc_id % 10]) for doc_id in range(10_000)]
    )


def test_poisson_quantile_inverts_cdf(spark):
    def reference_quantile(mean: float, level: float) -> int:
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return (
            next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > level)
            if mean
            else 0
        )

    cases = [
        (mean, level)
        for mean in (0.0, 0.01, 1.0, 3.7, 900.0)
        for level in (1e-9, 0.2, 0.5, 0.9, 0.999999)
    ]
    cases_df = spark.createDataFrame(cases, "mean double, level double")
    actual_df = cases_df.select(poisson_quantile(col("mean"), col("level")))
    assert [row[0] for row in actual_df.collect()] == [
        reference_quantile(*case) for case in cases
    ]


def test_mix_matches_source_weights_and_is_shuffled(skewed):
    rows = mix_sources(
        skewed, fixed_weights({"web": 2, "books": 5, None: 3}), epochs=2
    ).collect()
    source_counts = Counter(row.source for row in rows)
    assert source_counts == pytest.approx(
        {"web": 4000, "books": 10_000, None: 6000}, rel=0.05
    )
    assert [row.position for row in rows] == sorted(row.position for row in rows)
    assert Counter(row.source for row in rows[:2000]) == pytest.approx(
        {"web": 400, "books": 1000, None: 600}, rel=0.2
    )
    copy_counts = Counter(row.doc_id for row in rows)
    assert sorted((row.doc_id, row.copy) for row in rows) == sorted(
        (doc_id, copy + 1)
        for doc_id, total in copy_counts.items()
        for copy in range(total)
    )


def test_temperature_rebalances_sources(skewed):
    rates = {
        row.source: row.rate
        for row in repetition_rates(skewed, tempered_weights(2)).collect()
    }
    assert rates["spam"] / rates["web"] == pytest.approx(math.sqrt(6))
    assert 6 * rates["web"] + 2 * rates["books"] + rates[None] + rates[
        "spam"
    ] == pytest.approx(10)


def test_mix_depends_on_seed_but_not_query_plan(skewed, monkeypatch, tiny_slices):
    def collect_mix_order(docs, seed: int = 0) -> list:
        return (
            mix_sources(docs, tempered_weights(2), seed=seed)
            .select("doc_id", "copy")
            .collect()
        )

    baseline = collect_mix_order(skewed)
    assert collect_mix_order(skewed, seed=1) != baseline
    monkeypatch.setattr(mixing, "BROADCAST_BYTES", 0)
    assert collect_mix_order(skewed.repartition(5)) == baseline


def test_upsamples_single_document_source_to_target_weight(spark):
    docs = make_documents(
        spark,
        [(0, "rare", "tiny"), *((doc_id, "text", "big") for doc_id in range(1, 6000))],
    )
    mixed_df = mix_sources(docs, fixed_weights({}, others=1), size=lit(1))
    copies = sorted(row.copy for row in mixed_df.where("doc_id = 0").collect())
    assert copies == list(range(1, len(copies) + 1)) and len(copies) == pytest.approx(
        3000, rel=0.1
    )


def test_upsampling_preserves_edge_case_rows(spark):
    rows = mix_sources(
        make_documents(spark, EDGE_CASE_ROWS, clashing=True),
        tempered_weights(1),
        epochs=12,
    ).collect()
    assert {(row.doc_id, row.text) for row in rows} == set(EDGE_CASE_ROWS)
    assert set(Counter(row.copy for row in rows if row.doc_id == 8).values()) == {2}
    assert_passed_through(rows)


def test_mix_is_empty_for_empty_input_or_zero_weights(spark, skewed):
    assert mix_sources(make_documents(spark, []), tempered_weights(2)).collect() == []
    assert mix_sources(skewed, fixed_weights({"absent": 1})).collect() == []


def test_production_mix_is_approximately_one_epoch(spark, medium):
    epoch_size = queries.read_documents(spark, medium).count()
    assert queries.source_mix(spark, medium).count() == pytest.approx(
        epoch_size, rel=0.15
    )
