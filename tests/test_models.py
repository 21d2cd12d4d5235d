"""Model tests: held-out performance, data leakage, agreement with brute force, and degenerate input."""

import random
import string
from itertools import combinations

import numpy as np
import pytest

from tests.builders import (
    NOW,
    collect_by_key,
    observations,
    read_rows,
    token,
    write_source,
)
from tests.comparison import assert_same_rows, connect
from tokensieve.definitions import definition
from tokensieve.jobs import GROUPS
from tokensieve.models import (
    anomalies,
    crash_risk,
    holder_profiles,
    narratives,
    score_weights,
    suspicion,
)
from tokensieve.rules import DEFAULT_RULES
from tokensieve.schemas import RATIOS
from tokensieve.sources.store import Store, read_table


def run_reference_query(name: str, source: str, clause: str = "") -> list[tuple]:
    with connect(source) as connection:
        return connection.sql(f"{definition(name)} {clause}").fetchall()


def held_out_auc(rows, label_col: str, probability_col: str) -> float:
    pos, neg = (
        [
            row[probability_col]
            for row in rows
            if row.held_out and row[label_col] == label
        ]
        for label in (True, False)
    )
    assert min(len(pos), len(neg)) >= 30
    return (np.sign(np.subtract.outer(pos, neg)).mean() + 1) / 2


def test_crash_risk_generalises_and_saved_model_reproduces_predictions(
    spark, large, output
):
    rows = crash_risk.crash_risk_model(spark, large, output).collect()
    assert_same_rows(
        [row[:4] for row in rows], run_reference_query("crash_labels", large)
    )
    store = Store(spark, output)
    auc = held_out_auc(rows, "crashed", "risk")
    assert auc >= 0.7
    assert store.read(crash_risk.MODEL_NAME).first().held_out_auc == pytest.approx(
        auc, abs=0.01
    )
    input_dfs = (
        read_table(spark, large, name)
        for name in ("pair_observations", "holder_reports")
    )
    predictions = collect_by_key(
        crash_risk.predict_crash_risk(store, *input_dfs, DEFAULT_RULES), "id", "risk"
    )
    assert all(predictions[row.id] == pytest.approx(row.risk) for row in rows)


def test_crash_features_ignore_data_after_cutoff(spark, tmp_path):
    def build_features(later_price: float, later_holders: int) -> list:
        records = observations(
            *[{}] * 10, {"price_usd": later_price, "address": f"pool-{later_holders}"}
        )
        reports = [
            {
                "report_id": 1,
                "address": "pool-a",
                "reported_ts": NOW + 10,
                "holders": 5,
            },
            {
                "report_id": 2,
                "address": "pool-a",
                "reported_ts": NOW + 11,
                "holders": later_holders,
            },
        ]
        source = write_source(
            tmp_path, pair_observations=records, holder_reports=reports
        )
        input_dfs = (
            read_table(spark, source, name)
            for name in ("pair_observations", "holder_reports")
        )
        return crash_risk.build_early_features(*input_dfs, DEFAULT_RULES).collect()

    baseline = build_features(1.0, 7)
    assert baseline == build_features(99.0, 7000)
    assert baseline[0].holder_count == pytest.approx(np.log1p(5))


def test_suspicion_generalises_and_saved_model_reproduces_predictions(
    spark, large, output
):
    rows = suspicion.blacklist_model(spark, large, output).collect()
    assert_same_rows(
        [row[:3] for row in rows], run_reference_query("scam_labels", large)
    )
    assert held_out_auc(rows, "blacklisted", "suspicion") >= 0.65
    input_df = read_table(spark, large, "token_data").select("id", *suspicion.FIELDS)
    predictions_df = suspicion.predict_suspicion(Store(spark, output), input_df)
    assert_same_rows(
        predictions_df.collect(), [(row.id, row.suspicion) for row in rows]
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    tokens = [
        token(name, name=name, token_address=name, created_timestamp=0)
        for name in ("old scam", "old", "older")
    ]
    tokens += [
        token("new", name="old scam", token_address="new"),
        token("blank", name=None, symbol=None),
    ]

    def fit_predict(*mints: str) -> dict:
        entries = [
            {"id": n, "status": "confirmed", "address": "", "token_address": m}
            for n, m in enumerate(mints)
        ]
        source = write_source(tmp_path, token_data=tokens, blacklist=entries)
        return collect_by_key(
            suspicion.blacklist_model(spark, source), "id", "suspicion"
        )

    baseline = fit_predict("old scam")
    assert baseline["new"] == baseline["old scam"] > baseline["old"]
    assert fit_predict("old scam", "new") == pytest.approx(baseline)
    assert set(fit_predict("new").values()) == {1 / 5}


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_score_weights_match_closed_form_ridge_solution(spark, tables, request):
    source = request.getfixturevalue(tables)
    samples = np.array(run_reference_query("return_samples", source))
    inputs = np.column_stack([np.ones(len(samples)), samples[:, :5]])
    count = len(samples)
    weights = np.linalg.solve(
        inputs.T @ inputs / count + np.diag([0] + [0.001] * 5),
        inputs.T @ samples[:, 5] / count,
    )
    expected = [
        (term, weight, count)
        for term, weight in zip(("intercept", *RATIOS), weights, strict=True)
    ]
    assert_same_rows(score_weights.score_weight_fit(spark, source).collect(), expected)


def best_kmeans_cost(points: np.ndarray) -> float:
    """Return the lowest k-means cost across 200 random initialisations."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(200):
        centroids = rng.choice(points, 5, replace=False)
        for _ in range(30):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_holder_clusters_converge_with_low_cost(spark, medium, output):
    rows = (
        holder_profiles.holder_profile_clusters(spark, medium, output)
        .orderBy("report_id")
        .collect()
    )
    profiles = run_reference_query("launch_profiles", medium, "ORDER BY report_id")
    assert [row[:2] for row in rows] == [profile[:2] for profile in profiles]
    features = np.array([profile[2:] for profile in profiles])
    clusters = np.array([row.cluster for row in rows])
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    distances = np.linalg.norm(
        points[:, None] - [points[clusters == n].mean(axis=0) for n in range(5)], axis=2
    )
    assigned_distances = distances[np.arange(len(rows)), clusters]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 1.25 * best_kmeans_cost(points)
    summaries = collect_by_key(
        read_table(spark, output, "holder_profiles"),
        "cluster",
        "pools",
        *holder_profiles.FEATURE_COLUMNS,
    )
    assert summaries == {
        n: pytest.approx((sum(clusters == n), *features[clusters == n].mean(axis=0)))
        for n in range(5)
    }


def test_identical_holder_profiles_share_one_cluster(spark, tmp_path):
    features = dict(
        zip(holder_profiles.FEATURE_COLUMNS, (0.1, 0.7, 3.3, 2), strict=True)
    )
    reports = [
        {"report_id": i, "address": str(i), "reported_ts": NOW, **features}
        for i in range(7)
    ]
    clusters_df = holder_profiles.holder_profile_clusters(
        spark, write_source(tmp_path, holder_reports=reports)
    )
    assert set(
        collect_by_key(clusters_df, "address", "cluster", "distance").values()
    ) == {(0, 0.0)}


def test_narratives_recover_synthetic_themes(spark, tmp_path):
    themes = {
        "pets": "dog cat hamster parrot",
        "space": "moon rocket comet orbit",
        "food": "taco waffle pickle noodle",
    }
    rng, tokens = random.Random(0), []
    for theme, words in themes.items():
        names = [
            " ".join(["The", *rng.sample(words.split(), rng.choice([1, 2, 3]))])
            for _ in range(60)
        ]
        tokens += [
            token(f"{theme} {i}", name=name, symbol=None)
            for i, name in enumerate(names)
        ]
    tokens += [
        token("pets inside", name="Megahamster"),
        token("space by symbol", name=None, symbol="ORBIT"),
    ]
    tokens += [
        token("none", name="Zzz"),
        token("space mostly", name="Rocket Comet Dog"),
    ]

    assignments = collect_by_key(
        narratives.name_narratives(spark, write_source(tmp_path, token_data=tokens)),
        "id",
        "narrative",
    )
    pairs = {
        (token_id.split()[0], narrative) for token_id, narrative in assignments.items()
    }
    assert len(assignments) == len(tokens) and ("none", 0) in pairs
    assert sorted(narrative for _, narrative in pairs) == [0, 1, 2, 3]


def test_narratives_do_not_limit_vocabulary_size(spark, tmp_path):
    rng = random.Random(0)
    themes = [
        ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(5)]
        for _ in range(300)
    ]
    names = [
        (theme_id, " ".join(words))
        for theme_id, theme in enumerate(themes)
        for words in combinations(theme, 2)
    ]
    source = write_source(
        tmp_path,
        token_data=[token(f"{theme_id} {name}", name=name) for theme_id, name in names],
    )
    assignments = collect_by_key(
        narratives.name_narratives(spark, source), "id", "narrative"
    )
    pairs = {
        (token_id.split()[0], narrative) for token_id, narrative in assignments.items()
    }
    assert sorted(narrative for _, narrative in pairs) == list(range(1, 301))


def test_anomalies_include_short_histories_and_exclude_risky_holders(spark, tmp_path):
    records = observations(
        *(
            {"id": name, "address": name, "volume": 100.0 * len(name)}
            for name in ("once", "risky")
        )
    )
    report = {
        "report_id": 1,
        "address": "risky",
        "reported_ts": NOW,
        "sniper_wallets_count": 11,
    }
    source = write_source(tmp_path, pair_observations=records, holder_reports=[report])
    assert collect_by_key(
        anomalies.market_anomalies(spark, source), "id", "observations"
    ) == {"once": 1}


def test_anomalies_rank_wash_trading_first_and_exclude_known_scams(
    spark, medium, tmp_path
):
    wash_trades = [
        {"id": "washed", "volume": 10.0 + n, "buys_count": 90_000 * n}
        for n in range(1, 13)
    ]
    source = write_source(
        tmp_path,
        pair_observations=read_rows(medium, "pair_observations")
        + observations(*wash_trades),
        holder_reports=read_rows(medium, "holder_reports"),
    )
    ranked = anomalies.market_anomalies(spark, source).orderBy("rank").collect()
    assert (ranked[0].id, ranked[0].main_trait) == ("washed", "trade_size")
    assert [row.rank for row in ranked] == list(range(1, len(ranked) + 1))
    assert [row.anomaly_score for row in ranked] == sorted(
        (row.anomaly_score for row in ranked), reverse=True
    )
    rug_pulls = run_reference_query("rug_pull_events", source)
    bundled = run_reference_query("bundler_signals", source, "WHERE bundled")
    assert not {row[0] for row in rug_pulls + bundled} & {row.id for row in ranked}


@pytest.mark.slow
@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("job", GROUPS["Models"])
def test_models_return_finite_values_on_edge_case_rows(spark, awkward, job):
    result_df = job(spark, awkward)
    values = result_df.select(
        *(name for name, dtype in result_df.dtypes if dtype == "double")
    ).collect()
    assert np.isfinite(np.array(values, dtype=float)).all()
