"""Detect and rank tokens with anomalous trading and ownership patterns."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    max_by,
    min_by,
    nullifzero,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tokensieve.functions.gate import is_admitted
from tokensieve.functions.retention import is_illiquid, liquidity_ratio
from tokensieve.functions.trading import buy_share, trade_size, turnover
from tokensieve.models.moments import compute_moments
from tokensieve.operators.holders import (
    INSIDER_SHARE,
    REPORT_ORDER,
    SNIPERS,
    TOP_HOLDER_SHARE,
    valid_percentage,
)
from tokensieve.operators.scams import detect_market_scams
from tokensieve.operators.skew import SaltedJoin
from tokensieve.operators.timeline import Timeline, running_count
from tokensieve.rules import DEFAULT_RULES, Rules
from tokensieve.schemas import TIME_ORDER
from tokensieve.sources.scratch import materialize
from tokensieve.sources.store import Store, read_table

# Distance between the 10th and 90th percentiles of a normal distribution, in standard deviations.
NORMAL_INTERDECILE_RANGE = 2.563
# Z-scores are clipped to this limit when estimating the covariance, so outliers do not distort the baseline.
MAX_TRAINING_DEVIATION = 3
# Added to the covariance diagonal, so nearly collinear features do not amplify noise in the distance.
VARIANCE_FLOOR = 0.1
# Pseudo-observations at the baseline added to each token, to shrink scores based on little data.
PRIOR_OBSERVATIONS = 2


def market_anomalies(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank tokens not flagged by any scam rule by how anomalous their trading and ownership features are.

    ``anomaly_score`` is the Mahalanobis distance from the feature medians, so it also captures unusual combinations
    of normal values. ``main_trait`` is the feature furthest from its median, and ``deviation`` is its robust z-score.
    Both scores are shrunk towards zero for tokens with few observations. Each feature's median and spread are
    written to the ``market_norms`` table.
    """
    observations = read_table(spark, source, "pair_observations").where(
        "id IS NOT NULL"
    )
    tokens = materialize(
        _build_unflagged_token_features(
            observations, read_table(spark, source, "holder_reports"), rules
        )
    )
    feature_cols = [*_trading_features(), *_ownership_features()]
    stats = _compute_robust_stats(tokens, feature_cols)
    store = Store(spark, output)
    with store.transaction():
        store.replace(
            "market_norms",
            spark.createDataFrame(stats, "trait string, median double, spread double"),
        )

    z_scores = tokens.withColumns(
        {
            name: zeroifnull(try_divide(col(name) - median, lit(spread)))
            for name, median, spread in stats
        }
    )
    candidates = [
        struct(
            F.abs(name).alias("size"),
            lit(name).alias("main_trait"),
            col(name).alias("deviation"),
        )
        for name in feature_cols
    ]
    shrinkage_factor = col("observations") / (col("observations") + PRIOR_OBSERVATIONS)
    top_feature = greatest(*candidates)
    scored = z_scores.select(
        "id",
        "address",
        "observations",
        (shrinkage_factor * _mahalanobis_distance(z_scores, feature_cols)).alias(
            "anomaly_score"
        ),
        top_feature["main_trait"].alias("main_trait"),
        (shrinkage_factor * top_feature["deviation"]).alias("deviation"),
    )
    ranking = Timeline.of(
        materialize(scored).withColumn("by_score", -col("anomaly_score")),
        [],
        ["by_score", "id"],
    )
    return ranking.forward(rank=running_count()).rows.select("rank", *scored.columns)


def _build_unflagged_token_features(
    observations: DataFrame, reports: DataFrame, rules: Rules
) -> DataFrame:
    """Build features for tokens that pass the admission rules, stay liquid and trigger no trading or holder rule."""
    trading_features = observations.groupBy("id").agg(
        count("*").alias("observations"),
        (
            bool_or(is_admitted(rules.gate)) & ~bool_or(is_illiquid(rules.retention))
        ).alias("is_sound"),
        max_by("address", when(isnotnull("address"), col("seq"))).alias("address"),
        *(expr.alias(name) for name, expr in _trading_features().items()),
    )
    eligible_tokens = materialize(trading_features.where("is_sound"))
    flagged_ids = (
        df.select("id")
        for df in detect_market_scams(
            eligible_tokens, observations, reports, rules
        ).values()
    )
    ownership_features = (
        reports.distinct()
        .groupBy("address")
        .agg(*(expr.alias(name) for name, expr in _ownership_features().items()))
    )
    token_features = SaltedJoin(eligible_tokens, ["address"], ["id"]).join(
        ownership_features, "left"
    )
    return token_features.join(reduce(DataFrame.union, flagged_ids), "id", "left_anti")


def _trading_features() -> dict[str, Column]:
    log_price = log("price_usd")
    log_liquidity = log("cur_liq_usd")
    return {
        "price_change": _net_change(log_price, TIME_ORDER),
        "price_volatility": log(stddev_pop(log_price)),
        "liquidity_change": _net_change(log_liquidity, TIME_ORDER),
        "liquidity_cover": avg(log(liquidity_ratio())),
        "turnover": avg(log(turnover())),
        "buy_share": avg(buy_share()),
        "trade_size": avg(log(trade_size())),
        "trade_size_spread": stddev_pop(log(trade_size())),
    }


def _ownership_features() -> dict[str, Column]:
    return {
        "holder_growth": _net_change(log1p("holders"), REPORT_ORDER),
        "top_holder_share": avg(valid_percentage(TOP_HOLDER_SHARE)),
        "top_holder_change": _net_change(
            valid_percentage(TOP_HOLDER_SHARE), REPORT_ORDER
        ),
        "insider_share": log1p(F.max(valid_percentage(INSIDER_SHARE))),
        "snipers": log1p(F.max(SNIPERS)),
    }


def _net_change(value: Column, order_cols: Sequence[str]) -> Column:
    """Return the last non-null value minus the first."""
    sort_key = when(value.isNotNull(), struct(*order_cols))
    return max_by(value, sort_key) - min_by(value, sort_key)


def _compute_robust_stats(
    tokens: DataFrame, feature_cols: Sequence[str]
) -> list[tuple[str, float, float]]:
    """Return each feature's median and outlier-resistant spread.

    The spread is the scaled interdecile range, falling back to the standard deviation when that range is zero.
    """

    def median_and_spread(feature: str) -> Column:
        deciles = percentile_approx(feature, [0.1, 0.5, 0.9])
        spread = coalesce(
            nullifzero(deciles[2] - deciles[0]) / NORMAL_INTERDECILE_RANGE,
            stddev_pop(feature),
        )
        return array(zeroifnull(deciles[1]), zeroifnull(spread))

    stats = tokens.agg(*map(median_and_spread, feature_cols)).first()
    return [
        (feature, median, spread)
        for feature, (median, spread) in zip(feature_cols, stats, strict=True)
    ]


def _mahalanobis_distance(z_scores: DataFrame, feature_cols: Sequence[str]) -> Column:
    limit = lit(MAX_TRAINING_DEVIATION)
    clipped = z_scores.withColumns(
        {name: greatest(-limit, least(limit, name)) for name in feature_cols}
    )
    _, _, covariance = compute_moments(clipped, feature_cols)
    whitening = np.linalg.inv(
        np.linalg.cholesky(covariance + VARIANCE_FLOOR * np.eye(len(feature_cols)))
    )
    components = (
        sum(
            col(name) * weight
            for name, weight in zip(feature_cols, row, strict=True)
            if weight
        )
        for row in whitening
    )
    return sqrt(sum(component**2 for component in components))
