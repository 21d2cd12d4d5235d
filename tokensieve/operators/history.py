"""Compute each token's time-decayed average score and cumulative growth.

Both derive from a *summary*, a partial aggregate of consecutive snapshots. Adjacent summaries merge exactly, so a hot
token can be scored in slices, a stream can resume from saved state, and hourly summaries can replace the raw rows.

A summary's weights are 1 at its ``latest_timestamp`` and decay exponentially with age, so they cannot overflow.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    exp,
    first,
    greatest,
    isnotnull,
    lag,
    last,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from tokensieve.clock import HOUR
from tokensieve.functions.conditions import is_true
from tokensieve.functions.scores import percent_change
from tokensieve.functions.tiers import tier
from tokensieve.functions.times import floor_to
from tokensieve.operators.skew import SaltedJoin
from tokensieve.operators.timeline import (
    SLICE_COLUMN,
    Timeline,
    running_max,
    last_non_null,
    running_min,
    adjacent_row,
    running_sum,
)
from tokensieve.rules import HistoryRules, Rules
from tokensieve.schemas import AVERAGE_SCORE, SCORE_GROWTH, UPDATE_TIMESTAMP
from tokensieve.sources.scratch import materialize

SUMMARY_COLUMNS = (
    "snapshot_count",
    "latest_timestamp",
    "weight_sum",
    "weighted_score_sum",
    "first_score",
    "last_score",
    "growth",
    "lowest_score",
    "highest_score",
)
SNAPSHOT_ORDER = ("created_timestamp", "id")

# Running weights reach at most e**400, well within a double's range. A relative weight of e**-200 is far below
# double precision.
MAX_WEIGHT_EXPONENT = 400


def single_snapshot_summary(timestamp_col: str) -> dict[str, Column]:
    """Return the summary columns for a single snapshot. Requires a ``composite_score`` column."""
    score = col("composite_score")
    return {
        "snapshot_count": lit(1).cast("long"),
        "latest_timestamp": col(timestamp_col),
        "weight_sum": lit(1.0),
        "weighted_score_sum": score,
        "first_score": score,
        "last_score": score,
        "growth": lit(0.0),
        "lowest_score": zeroifnull(score),
        "highest_score": zeroifnull(score),
    }


def summary_scores(rules: HistoryRules) -> dict[str, Column]:
    """Return a summary's average score and growth. A null score adds nothing to the sum, but its weight counts."""
    # Clamp to the score range so a constant history has an exact average and rounding cannot push it past a threshold.
    clamped = least(
        greatest(col("weighted_score_sum") / col("weight_sum"), "lowest_score"),
        "highest_score",
    )
    average = when(isnotnull("weighted_score_sum"), clamped).otherwise(
        rules.unknown_average
    )
    return {AVERAGE_SCORE: average, SCORE_GROWTH: col("growth")}


def has_enough_history(rules: HistoryRules) -> Column:
    return col("snapshot_count") >= rules.min_snapshots


def is_fresh(rules: HistoryRules, now: int) -> Column:
    return col("latest_timestamp") > now - rules.fresh_seconds


def decay_factor_at(reference_time: Column, rules: HistoryRules) -> Column:
    """Return the factor that rescales a summary's weights to be relative to ``reference_time``."""
    return exp(
        (col("latest_timestamp") - reference_time) * (rules.decay_per_hour / HOUR)
    )


def growth_after(previous_score: Column) -> Column:
    """Return a summary's growth plus the percent change from ``previous_score`` to its first score."""
    return col("growth") + coalesce(
        percent_change(col("first_score"), previous_score), lit(0.0)
    )


def merge_summaries(
    summaries: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    rules: HistoryRules,
) -> DataFrame:
    """Merge consecutive summaries into one per key. Each key runs in a single task, so its row count must be bounded."""
    ordered_window = Window.partitionBy(*keys).orderBy(*order_by)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    windowed = summaries.withColumns(
        {
            "fade": decay_factor_at(F.max("latest_timestamp").over(full_window), rules),
            "growth": growth_after(lag("last_score").over(ordered_window)),
            "first_score": first("first_score").over(full_window),
            "last_score": last("last_score").over(full_window),
        }
    )
    return windowed.groupBy(*keys).agg(
        F.sum("snapshot_count").alias("snapshot_count"),
        F.max("latest_timestamp").alias("latest_timestamp"),
        F.sum(col("weight_sum") * col("fade")).alias("weight_sum"),
        F.sum(col("weighted_score_sum") * col("fade")).alias("weighted_score_sum"),
        F.max("first_score").alias("first_score"),
        F.max("last_score").alias("last_score"),
        F.sum("growth").alias("growth"),
        F.min("lowest_score").alias("lowest_score"),
        F.max("highest_score").alias("highest_score"),
    )


def build_snapshot_timeline(
    snapshots: DataFrame, keys: Sequence[str] = ("token_id",)
) -> Timeline:
    """Build an ordered timeline of each token's snapshots, with a single-snapshot summary on each row."""
    timeline = Timeline.of(
        snapshots.where("token_id IS NOT NULL"), keys, SNAPSHOT_ORDER
    )
    return timeline.with_columns(**single_snapshot_summary("created_timestamp"))


def summarize_snapshots(
    snapshots: DataFrame, rules: HistoryRules, keys: Sequence[str] = ("token_id",)
) -> DataFrame:
    """Aggregate snapshots into one summary per key, shuffling the snapshots only once."""
    timeline = build_snapshot_timeline(snapshots, keys)
    partials = merge_summaries(
        timeline.sliced, [*keys, SLICE_COLUMN], SNAPSHOT_ORDER, rules
    )
    return (
        merge_summaries(partials, keys, [SLICE_COLUMN], rules)
        if timeline.is_cut
        else partials.drop(SLICE_COLUMN)
    )


def count_snapshots_per_token(snapshots: DataFrame) -> DataFrame:
    """Return each token's ``id``, ``snapshot_count`` and ``latest_timestamp``."""
    return snapshots.groupBy(col("token_id").alias("id")).agg(
        count("*").alias("snapshot_count"),
        F.max("created_timestamp").alias("latest_timestamp"),
    )


def select_scoring_inputs(snapshots: DataFrame) -> DataFrame:
    return snapshots.select("token_id", *SNAPSHOT_ORDER, "composite_score")


def get_score_history(snapshots: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return the given tokens' snapshots, with only the columns needed for scoring."""
    scores = select_scoring_inputs(snapshots)
    return SaltedJoin(scores, ["token_id"], ["id"]).join(
        tokens.select(col("id").alias("token_id")), "left_semi"
    )


def with_scores(
    tokens: DataFrame, summaries: DataFrame, rules: HistoryRules
) -> DataFrame:
    """Update the scores of tokens whose summaries have enough history, and flag them as ``rescored``."""
    rescored = is_true(has_enough_history(rules))
    scores = {
        name: when(rescored, value).otherwise(col(name))
        for name, value in summary_scores(rules).items()
    }
    joined = tokens.join(summaries.withColumnRenamed("token_id", "id"), "id", "left")
    return joined.withColumns(scores).select(
        *tokens.columns, rescored.alias("rescored")
    )


def rescore(
    tokens: DataFrame,
    snapshots: DataFrame,
    now: int,
    rules: HistoryRules,
    stamp: bool = True,
) -> DataFrame:
    """Recompute the scores of tokens with enough fresh history, adding ``rescored`` and ``snapshot_count``.

    A count aggregation identifies the eligible tokens first, so only their snapshots are shuffled and sorted.
    """
    counts = materialize(count_snapshots_per_token(snapshots))
    eligible = get_score_history(
        snapshots, counts.where(has_enough_history(rules) & is_fresh(rules, now))
    )
    tokens = with_scores(tokens, summarize_snapshots(eligible, rules), rules)
    if stamp:
        tokens = tokens.withColumn(
            UPDATE_TIMESTAMP,
            when(col("rescored"), now).otherwise(col(UPDATE_TIMESTAMP)),
        )
    return tokens.join(counts.drop("latest_timestamp"), "id", "left").fillna(
        {"snapshot_count": 0}
    )


def accumulate(timeline: Timeline, rules: HistoryRules) -> Timeline:
    """Compute the cumulative summary at each row, adding ``previous_score`` and ``step_perc``."""
    reference_times = _weight_reference_times(timeline.rows, rules)
    previous_score = col("previous.last_score")
    timeline = timeline.forward(
        previous=adjacent_row("last_score"),
        count_so_far=running_sum("snapshot_count"),
        clock=running_max("latest_timestamp"),
        lowest_so_far=running_min("lowest_score"),
        highest_so_far=running_max("highest_score"),
        any_score=running_max(isnotnull("weighted_score_sum")),
    ).forward(growth_so_far=running_sum(growth_after(previous_score)))

    scale = decay_factor_at(col("era"), rules)
    for name, reference_time in reference_times.items():
        timeline = (
            timeline.with_columns(era=reference_time)
            .forward(
                "era",
                weights=running_sum(col("weight_sum") * scale),
                scores=running_sum(col("weighted_score_sum") * scale),
            )
            .with_columns(**{name: struct("era", "weights", "scores")})
        )

    oldest_window = array_min(array(*reference_times))
    latest_scale = decay_factor_at(oldest_window["era"], rules)
    return timeline.with_columns(latest_timestamp=col("clock")).with_columns(
        snapshot_count=col("count_so_far"),
        weight_sum=oldest_window["weights"] / latest_scale,
        weighted_score_sum=when(
            col("any_score"), coalesce(oldest_window["scores"] / latest_scale, lit(0.0))
        ),
        growth=col("growth_so_far"),
        lowest_score=col("lowest_so_far"),
        highest_score=col("highest_so_far"),
        previous_score=previous_score,
        step_perc=percent_change(col("first_score"), previous_score),
    )


def include_future_snapshots(
    timeline: Timeline, is_stored: Column, rules: HistoryRules
) -> Timeline:
    """Extend cumulative summaries with later-dated snapshots that were already stored, as flagged by ``is_stored``."""
    score, timestamp = (
        when(is_stored, col(name)) for name in ("composite_score", "created_timestamp")
    )
    pct_change = percent_change(
        col("following.composite_score"), col("composite_score")
    )
    weight = exp((timestamp - col("last_time")) * (rules.decay_per_hour / HOUR))
    future_aggs = {
        "later_count": running_sum(is_stored.cast("int")),
        "later_weight": running_sum(weight),
        "later_sum": running_sum(weight * score),
        "later_growth": running_sum(when(is_stored, pct_change)),
        "later_lowest": running_min(when(is_stored, zeroifnull(score))),
        "later_highest": running_max(when(is_stored, zeroifnull(score))),
    }
    next_stored = last_non_null(
        when(is_stored, struct("composite_score"))
    ).excluding_own_row()
    latest_time = greatest("latest_timestamp", "last_time")
    decayed_sum = col("weighted_score_sum") * decay_factor_at(latest_time, rules)
    return (
        timeline.backward(following=next_stored, last_time=running_max(timestamp))
        .backward(
            **{name: agg.excluding_own_row() for name, agg in future_aggs.items()}
        )
        .with_columns(
            snapshot_count=col("snapshot_count") + zeroifnull("later_count"),
            latest_timestamp=latest_time,
            weight_sum=col("weight_sum") * decay_factor_at(latest_time, rules)
            + zeroifnull("later_weight"),
            weighted_score_sum=coalesce(
                decayed_sum + col("later_sum"), decayed_sum, "later_sum"
            ),
            growth=col("growth") + zeroifnull(pct_change) + zeroifnull("later_growth"),
            lowest_score=least("lowest_score", "later_lowest"),
            highest_score=greatest("highest_score", "later_highest"),
        )
    )


def _weight_reference_times(
    summaries: DataFrame, rules: HistoryRules
) -> dict[str, Column]:
    """Return reference times that keep the running weights from overflowing.

    One reference time covers months of history. Longer histories use two series of tumbling windows offset by half a
    window, so one always starts early enough that any older weights are negligible at double precision.
    """
    earliest, latest = summaries.agg(
        F.min("latest_timestamp"), F.max("latest_timestamp")
    ).first()
    if (
        earliest is None
        or (latest - earliest) * rules.decay_per_hour / HOUR <= MAX_WEIGHT_EXPONENT
    ):
        return {"only_era": lit(earliest or 0)}
    offset = max(1, int(MAX_WEIGHT_EXPONENT / 2 / rules.decay_per_hour * HOUR))
    return {
        "even_era": floor_to("clock", 2 * offset),
        "odd_era": floor_to(col("clock") + offset, 2 * offset) - offset,
    }


def with_running_tiers(timeline: Timeline, rules: Rules) -> Timeline:
    """Add cumulative summaries, running scores and the ``tier``, which is null until there is enough history."""
    scored = accumulate(timeline, rules.history).with_columns(
        **summary_scores(rules.history)
    )
    return scored.with_columns(
        tier=when(has_enough_history(rules.history), tier(rules.tiers))
    )
