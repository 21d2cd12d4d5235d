"""Market ratios for an observation and the composite score derived from them."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from tokensieve.functions.conditions import is_true
from tokensieve.rules import ScoreRules
from tokensieve.schemas import RATIOS


def market_ratios() -> dict[str, Column]:
    """Return the five market ratios. Each is 0 if its denominator is 0, and otherwise null if an input is null."""
    initial_liquidity_usd = col("init_liq_usd")
    launch_price = when(initial_liquidity_usd == 0, 0.0).otherwise(
        _safe_ratio(initial_liquidity_usd, col("init_liq_token"))
    )
    return {
        "liquidity_growth": _safe_ratio(col("cur_liq_usd"), initial_liquidity_usd),
        "volume_to_fdv_ratio": _safe_ratio(col("volume"), col("fdv")),
        "buy_sell_ratio": _safe_ratio(col("buys_count"), col("sells_count")),
        "fdv_growth": _safe_ratio(col("fdv"), initial_liquidity_usd),
        "price_momentum": _safe_ratio(col("price_usd"), launch_price),
    }


def score_terms(rules: ScoreRules) -> dict[str, Column]:
    """Return the unweighted score terms, capped at 1. A null ratio gives a null term, except for the buy/sell ratio."""
    ratios = market_ratios()
    return {
        "liquidity_growth": _normalize_to_cap(
            ratios["liquidity_growth"], rules.liquidity_cap
        ),
        "volume_to_fdv_ratio": _normalize_to_cap(
            ratios["volume_to_fdv_ratio"], rules.volume_cap
        ),
        "buy_sell_ratio": is_true(
            ratios["buy_sell_ratio"].between(*rules.buy_sell_band)
        ).cast("double"),
        "fdv_growth": _normalize_to_cap(ratios["fdv_growth"], rules.fdv_cap),
        "price_momentum": _normalize_to_cap(
            ratios["price_momentum"], rules.momentum_cap
        ),
    }


def term_weights(rules: ScoreRules) -> dict[str, float]:
    return {
        "liquidity_growth": rules.liquidity_weight,
        "volume_to_fdv_ratio": rules.volume_weight,
        "buy_sell_ratio": rules.buy_sell_weight,
        "fdv_growth": rules.fdv_weight,
        "price_momentum": rules.momentum_weight,
    }


def composite_score(rules: ScoreRules) -> Column:
    """Return the weighted sum of the five terms, or ``unknown_score`` if any term is null."""
    weights = term_weights(rules)
    weighted_sum = sum(
        term * weights[name] for name, term in score_terms(rules).items()
    )
    return coalesce(weighted_sum, lit(rules.unknown_score))


def metric_defaults(rules: ScoreRules) -> dict[str, Column]:
    """Return the default values for snapshot metrics that cannot be computed."""
    defaults = dict.fromkeys(RATIOS, rules.unknown_ratio)
    defaults.update(
        buy_sell_ratio=rules.unknown_buy_sell_ratio, composite_score=rules.unknown_score
    )
    return {name: lit(float(value)) for name, value in defaults.items()}


def snapshot_metrics(rules: ScoreRules) -> dict[str, Column]:
    """Return the six snapshot metrics. Null ratios are filled after scoring, so their defaults are not scored."""
    defaults = metric_defaults(rules)
    ratios = {
        name: coalesce(ratio, defaults[name]) for name, ratio in market_ratios().items()
    }
    return {**ratios, "composite_score": composite_score(rules)}


def percent_change(score: Column, previous: Column) -> Column:
    """Return the percent change between two scores, or null if either is null or ``previous`` is 0."""
    return try_divide(score - previous, previous) * 100


def _safe_ratio(numerator: Column, denominator: Column) -> Column:
    return when(denominator == 0, 0.0).otherwise(try_divide(numerator, denominator))


def _normalize_to_cap(ratio: Column, cap: float) -> Column:
    # least() ignores nulls, so it would give a null ratio the maximum value of 1.
    return when(ratio > cap, 1.0).otherwise(ratio / cap)
