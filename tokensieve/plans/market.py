"""Jobs that analyze prices and momentum."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from tokensieve.clock import MINUTE
from tokensieve.functions.gate import is_admitted
from tokensieve.functions.scores import composite_score
from tokensieve.functions.times import floor_to, hour_start
from tokensieve.operators.lookups import shift_to_next_hour
from tokensieve.operators.quotes import candle_aggregates, get_price_quotes
from tokensieve.operators.skew import SaltedJoin
from tokensieve.operators.timeline import Timeline, running_max, running_count
from tokensieve.rules import DEFAULT_RULES, Rules
from tokensieve.schemas import SHORTLIST_PRIORITY, UPDATE_TIMESTAMP, TIME_ORDER
from tokensieve.sources.scratch import materialize
from tokensieve.sources.store import read_table

# Round mean scores to this precision so that floating-point summation order cannot affect the ranking.
SCORE_DECIMALS = 9


def price_candles(
    spark: SparkSession, source: str, *, seconds: int = 5 * MINUTE
) -> DataFrame:
    """Aggregate the observation log into price candles per token."""
    quotes = get_price_quotes(
        read_table(spark, source, "pair_observations"), "id", "volume"
    )
    return quotes.groupBy(
        "id", floor_to("observed_ts", seconds).alias("bucket_start")
    ).agg(*candle_aggregates())


def hourly_leaderboard(
    spark: SparkSession, source: str, *, places: int = 10, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the top ``places`` tokens per hour by mean score, with their rank in the previous hour."""
    hourly_scores = (
        read_table(spark, source, "pair_observations")
        .where(is_admitted(rules.gate))
        .groupBy(hour_start("observed_ts"), "id")
        .agg(
            count("*").alias("observations"),
            avg(composite_score(rules.score)).alias("mean_score"),
        )
        .where(col("observations") >= rules.history.min_snapshots)
        .withColumns(
            {
                "by_score": -F.round("mean_score", SCORE_DECIMALS),
                "by_activity": -col("observations"),
            }
        )
    )
    ordered_scores = Timeline.of(
        materialize(hourly_scores), ["hour_start"], ["by_score", "by_activity", "id"]
    )
    ranked = materialize(ordered_scores.forward(place=running_count()).rows)
    return (
        ranked.where(col("place") <= places)
        .join(
            shift_to_next_hour(ranked, "hour_start", "id", previous_place="place"),
            ["hour_start", "id"],
            "left",
        )
        .select(
            "hour_start", "place", "id", "observations", "mean_score", "previous_place"
        )
    )


def shortlist_performance(spark: SparkSession, source: str) -> DataFrame:
    """Compute each shortlisted token's price multiples and maximum drawdown since its shortlist row was last updated."""
    shortlist = read_table(spark, source, "shortlist")
    quotes = (
        SaltedJoin(
            get_price_quotes(read_table(spark, source, "pair_observations"), "id"),
            ["id"],
            ["seq"],
        )
        .join(shortlist.select("id", UPDATE_TIMESTAMP))
        .where(isnull(UPDATE_TIMESTAMP) | (col("observed_ts") > col(UPDATE_TIMESTAMP)))
    )
    running_highs = Timeline.of(materialize(quotes), ["id"], TIME_ORDER).forward(
        high_so_far=running_max("price_usd")
    )
    price_stats = running_highs.rows.groupBy("id").agg(
        count("*").alias("quotes"),
        max_by("price_usd", struct(*TIME_ORDER)).alias("last_price"),
        F.max("price_usd").alias("peak_price"),
        F.max(1 - col("price_usd") / col("high_so_far")).alias("max_drawdown"),
    )
    baseline_price = when(col("price_usd") > 0, col("price_usd"))
    return shortlist.join(price_stats, "id", "left").select(
        "id",
        SHORTLIST_PRIORITY,
        coalesce("quotes", lit(0)).alias("quotes"),
        (col("last_price") / baseline_price).alias("last_multiple"),
        (col("peak_price") / baseline_price).alias("peak_multiple"),
        "max_drawdown",
    )
