"""Priority tiers based on a token's average score, growth and market cap."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from tokensieve.functions.conditions import is_true
from tokensieve.rules import TierRules
from tokensieve.schemas import (
    AVERAGE_SCORE,
    SCORE_GROWTH,
    PRIORITY,
    PROMOTABLE,
    TOP_TIERS,
)


def tier_classes(rules: TierRules) -> dict[str, Column]:
    return {
        "score_class": _bucketize(AVERAGE_SCORE, rules.score_steps, lowest=1),
        "growth_class": _bucketize(SCORE_GROWTH, rules.growth_steps, lowest=0),
        "cap_class": _bucketize("fdv", rules.cap_steps, lowest=1),
    }


def points(rules: TierRules) -> Column:
    weights = {
        "score_class": rules.score_points,
        "growth_class": rules.growth_points,
        "cap_class": rules.cap_points,
    }
    return sum(
        value * float(weights[name]) for name, value in tier_classes(rules).items()
    )


def tier(rules: TierRules) -> Column:
    """Return the tier, where 1 is best. Points outside every range (e.g. 8.5 and 11.5 by default) map to tier 4."""
    total_points = points(rules)
    ranges = {1: rules.tier_1, 2: rules.tier_2, 3: rules.tier_3}
    return coalesce(
        *(
            when(total_points.between(*bounds), tier_id)
            for tier_id, bounds in ranges.items()
        ),
        lit(4)
    )


def is_scored() -> Column:
    return isnotnull(AVERAGE_SCORE) & isnotnull(SCORE_GROWTH)


def in_top_tier() -> Column:
    return col(PRIORITY).isin(*TOP_TIERS)


def is_promotable() -> Column:
    return col(PRIORITY).isin(*PROMOTABLE)


def _bucketize(column: str, thresholds: Sequence[float], lowest: int) -> Column:
    return sum(
        (is_true(col(column) >= threshold).cast("int") for threshold in thresholds),
        lit(lowest),
    )
