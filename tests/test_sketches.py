"""Check approximate jobs against exact results, within their documented error bounds."""

from collections import Counter, defaultdict
from datetime import UTC, datetime
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import hll_sketch_estimate, hll_union_agg

from tests.builders import NOW, read_rows
from tokensieve.plans import sketches
from tokensieve.schemas import METRICS
from tokensieve.sources.store import read_table


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory) -> str:
    """A source with too many tokens per hour for exact sketches, a few on either side of the heavy-hitter threshold."""
    source_dir = str(tmp_path_factory.mktemp("crowded"))
    spark.range(200_000, numPartitions=5).selectExpr(
        "id AS seq",
        f"{NOW} + id DIV 100000 * 3600 AS observed_ts",
        """CASE WHEN id % 1000 < 300 THEN 'third' WHEN id % 1000 < 310 THEN 'on the limit'
           WHEN id % 1000 < 314 THEN 'under half' WHEN id % 1000 < 999 THEN string(id % 70001) END AS id""",
        "nullif(int(id % 3), 0) AS dex_i",
    ).write.parquet(f"{source_dir}/pair_observations.parquet")
    return source_dir


def test_active_token_estimates(spark, crowded, output):
    groups = defaultdict(list)
    for row in read_rows(crowded, "pair_observations"):
        period = datetime.fromtimestamp(row["observed_ts"], UTC).strftime("%Y-%m-%dT%H")
        for group in product((period, "all"), (str(row["dex_i"] or "unknown"), "all")):
            groups[group] += [row["id"]] if row["id"] else []

    actual = {
        (row.period, row.dex): row[2:]
        for row in sketches.approx_active_tokens(spark, crowded, output).collect()
    }
    assert actual == {
        group: (len(ids), pytest.approx(len(set(ids)), rel=0.05))
        for group, ids in groups.items()
    }
    merged_df = read_table(spark, output, "activity_sketches").agg(
        hll_sketch_estimate(hll_union_agg("sketch"))
    )
    assert merged_df.first()[0] == pytest.approx(
        len(set(groups["all", "all"])), rel=0.05
    )


def test_duplicates_do_not_affect_active_token_estimates(spark, crowded, tmp_path):
    df = read_table(spark, crowded, "pair_observations")
    df.union(df).repartition(3).write.parquet(
        str(tmp_path / "pair_observations.parquet")
    )
    baseline_df, duplicated_df = (
        sketches.approx_active_tokens(spark, source)
        for source in (crowded, str(tmp_path))
    )
    assert sorted(baseline_df.drop("observations").collect()) == sorted(
        duplicated_df.drop("observations").collect()
    )


def test_hot_tokens(spark, crowded):
    hour_ids = [
        (row["observed_ts"], row["id"])
        for row in read_rows(crowded, "pair_observations")
        if row["id"]
    ]
    counts = Counter(hour_ids)
    totals = Counter(hour for hour, _ in hour_ids)
    actual = {
        (row.hour_start, row.id): row[2:]
        for row in sketches.approx_hot_tokens(spark, crowded).collect()
    }
    assert actual == {
        (hour, token_id): (
            pytest.approx(counts[hour, token_id], abs=0.005 * totals[hour]),
            totals[hour],
        )
        for hour, token_id in product(totals, ("third", "on the limit"))
    }


@pytest.mark.parametrize("tables", ["large", "awkward"])
def test_ratio_quantiles(spark, tables, request):
    source = request.getfixturevalue(tables)
    rows = read_rows(source, "score_snapshots")
    values = {
        metric: np.array([row[metric] for row in rows if row[metric] is not None])
        for metric in METRICS
    }
    quantiles = sketches.approx_ratio_quantiles(spark, source).collect()
    assert sorted(row[:2] for row in quantiles) == sorted(
        product(METRICS, sketches.PERCENTILES)
    )
    for metric, percentile, value_count, estimate in quantiles:
        assert value_count == len(values[metric]) and estimate in values[metric]
        assert (values[metric] < estimate).mean() <= percentile / 100 + 0.005
        assert (values[metric] <= estimate).mean() >= percentile / 100 - 0.005
