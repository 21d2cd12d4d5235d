"""Steps that update a token's priority: tier assignment, trending boost and promotion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when

from tokensieve.functions.tiers import (
    tier_classes,
    in_top_tier,
    is_promotable,
    is_scored,
    points,
    tier,
)
from tokensieve.operators.trends import find_recurring_words, match_words_in_names
from tokensieve.rules import TierRules, TrendRules
from tokensieve.schemas import (
    PRIORITY,
    PROMOTED,
    SHORTLIST,
    SHORTLIST_PRIORITY,
    UPDATE_TIMESTAMP,
    TRENDING,
)
from tokensieve.sources.scratch import materialize


def assign_tiers(tokens: DataFrame, now: int, rules: TierRules) -> DataFrame:
    """Assign a tier to every scored, unpromoted token, adding the classes and ``points`` used to derive it."""
    is_rankable = is_scored() & (col(PRIORITY) != PROMOTED)
    tier_inputs = {**tier_classes(rules), "points": points(rules)}
    with_tier_inputs = tokens.withColumns(
        {name: when(is_rankable, value) for name, value in tier_inputs.items()}
    )
    return _set_priority(with_tier_inputs, is_rankable, tier(rules), now)


def boost_trending(tokens: DataFrame, now: int, rules: TrendRules) -> DataFrame:
    """Mark top-tier tokens as trending if their name contains a word that recurs among them, adding ``matched_words``."""
    candidates = tokens.where(in_top_tier()).select("id", "name")
    word_matches = match_words_in_names(
        candidates, find_recurring_words(candidates, rules)
    )
    match_counts = materialize(
        word_matches.groupBy("id").agg(count("*").alias("matched_words"))
    )
    with_counts = tokens.join(match_counts, "id", "left").fillna({"matched_words": 0})
    return _set_priority(with_counts, col("matched_words") > 0, TRENDING, now)


def get_new_shortlist_rows(tokens: DataFrame, shortlist: DataFrame) -> DataFrame:
    """Return shortlist rows for promotable tokens that are not listed yet. Existing rows are never overwritten."""
    candidates = tokens.where(is_promotable()).withColumnRenamed(
        PRIORITY, SHORTLIST_PRIORITY
    )
    return candidates.join(shortlist, "id", "left_anti").select(*SHORTLIST.columns)


def mark_promoted(tokens: DataFrame, now: int) -> DataFrame:
    return _set_priority(tokens, is_promotable(), PROMOTED, now)


def _set_priority(
    tokens: DataFrame, condition: Column, priority: float | Column, now: int
) -> DataFrame:
    updates = {PRIORITY: priority, UPDATE_TIMESTAMP: now}
    return tokens.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )
