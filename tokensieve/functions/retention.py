"""Retention rules for purging low-quality and expired tokens from the store."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, least, lit, try_add, try_divide, when

from tokensieve.functions.conditions import any_true, is_true
from tokensieve.rules import RetentionRules
from tokensieve.schemas import UPDATE_TIMESTAMP


def liquidity_ratio() -> Column:
    """Return liquidity divided by market cap (``fdv``), or null if either is null or the market cap is 0."""
    return try_divide("cur_liq_usd", "fdv")


def is_illiquid(rules: RetentionRules) -> Column:
    return is_true(liquidity_ratio() < rules.min_liquidity_ratio)


def is_healthy(rules: RetentionRules, min_fdv: float) -> Column:
    """Return whether a token meets both ``min_fdv`` and the minimum liquidity ratio, treating null as false."""
    return is_true(
        (col("fdv") >= min_fdv) & (liquidity_ratio() >= rules.min_liquidity_ratio)
    )


def has_reached_age(seconds: int, now: int | Column) -> Column:
    return is_true(col("created_timestamp") <= now - seconds)


def purge_causes(rules: RetentionRules, now: int | Column) -> dict[str, Column]:
    """Return non-null purge predicates keyed by cause, in reporting priority order."""
    return {
        "low_cap": is_true(col("fdv") < rules.min_fdv)
        & has_reached_age(rules.low_cap_age, now),
        "never_updated": isnull(UPDATE_TIMESTAMP)
        & has_reached_age(rules.never_updated_age, now),
        "illiquid": is_illiquid(rules),
        "expired": has_reached_age(rules.max_age, now),
    }


def purge_deadline(rules: RetentionRules) -> Column:
    """Return the earliest epoch second at which any of ``purge_causes`` is true, or null if none ever will be."""
    age_limits = (
        when(col("fdv") < rules.min_fdv, rules.low_cap_age),
        when(isnull(UPDATE_TIMESTAMP), rules.never_updated_age),
        lit(rules.max_age),
    )
    return when(is_illiquid(rules), -(2**63)).otherwise(
        try_add("created_timestamp", least(*age_limits))
    )


def is_purgeable(rules: RetentionRules, now: int | Column) -> Column:
    return any_true(purge_causes(rules, now))
