"""Streaming jobs that generate alerts from the observation feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, max_by, when

from tokensieve.functions.conditions import is_true
from tokensieve.functions.gate import is_admitted
from tokensieve.functions.retention import is_illiquid, liquidity_ratio
from tokensieve.functions.scores import composite_score
from tokensieve.operators.history import (
    SUMMARY_COLUMNS,
    with_running_tiers,
    single_snapshot_summary,
)
from tokensieve.operators.picks import first_per_key, last_per_key
from tokensieve.operators.scams import most_severe_status, get_blacklisted_mints
from tokensieve.operators.skew import SaltedJoin
from tokensieve.operators.timeline import Timeline, adjacent_row
from tokensieve.rules import DEFAULT_RULES, Rules
from tokensieve.schemas import AVERAGE_SCORE, SHORTLIST_PRIORITY, TOP_TIERS
from tokensieve.sources.scratch import materialize
from tokensieve.sources.store import Store, read_table
from tokensieve.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_stream,
    run_in_order,
    run_stream,
)

TIER_ALERTS_SCHEMA = f"id string, name string, seq long, observed_ts long, observations long, tier int, {AVERAGE_SCORE} double"
LIQUIDITY_ALERTS_SCHEMA = f"seq long, id string, observed_ts long, alert string, liquidity_ratio double, {SHORTLIST_PRIORITY} double"
BLACKLIST_HITS_SCHEMA = "token_address string, seq long, observed_ts long, id string, admitted boolean, status string"


def stream_shortlist_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Append one alert to ``tier_alerts`` when a token first reaches tier 1 or 2.

    State is one summary row per token, regardless of history length. A file that arrives out of ``seq`` order triggers
    a full recomputation of the alerts.
    """
    store = Store(spark, output)
    score = composite_score(rules.score).alias("composite_score")

    def process_batch(batch_df: DataFrame, full_refresh: bool) -> None:
        if full_refresh:
            store.rewind(["tier_state", "tier_alerts"], version=0)
        admitted_df = batch_df.where(is_admitted(rules.gate)).select(
            "id", "seq", "observed_ts", "name", "fdv", score
        )
        summaries_df = admitted_df.withColumns(single_snapshot_summary("observed_ts"))
        # A token's saved summary has a null seq, so it sorts before the token's new rows.
        state_df = summaries_df.select("id", *SUMMARY_COLUMNS)
        saved_state_df = store.read("tier_state", state_df.schema).join(
            summaries_df.select("id").distinct(), "id", "left_semi"
        )
        timeline = Timeline.of(
            summaries_df.unionByName(saved_state_df, allowMissingColumns=True),
            ["id"],
            ["seq"],
        )
        tiered_df = with_running_tiers(timeline, rules).rows.where("seq IS NOT NULL")
        tiered_df = materialize(
            tiered_df.select(*summaries_df.columns, "tier", AVERAGE_SCORE)
        )
        store.upsert(
            "tier_state",
            last_per_key(tiered_df, ["id"], ["seq"]).select(*state_df.columns),
            ["id"],
        )
        top_tier_df = tiered_df.where(col("tier").isin(*TOP_TIERS)).select(
            "id",
            "name",
            "seq",
            "observed_ts",
            col("snapshot_count").alias("observations"),
            "tier",
            AVERAGE_SCORE,
        )
        store.insert_missing(
            "tier_alerts", first_per_key(top_tier_df, ["id"], ["seq"]), ["id"]
        )

    run_in_order(source, store, "shortlist_alerts", process_batch, pace)
    return store.read("tier_alerts", TIER_ALERTS_SCHEMA)


def stream_liquidity_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Append to ``liquidity_alerts`` whenever a shortlisted token falls below the liquidity threshold or recovers.

    Every token is initially considered liquid, and ``liquidity_states`` stores its state as of its latest alert. A file
    that arrives out of ``seq`` order triggers a full recomputation of the alerts.
    """
    store = Store(spark, output)
    liquidity_cols = liquidity_ratio().alias("liquidity_ratio"), is_illiquid(
        rules.retention
    ).alias("illiquid")

    def process_batch(batch_df: DataFrame, full_refresh: bool) -> None:
        if full_refresh:
            store.rewind(["liquidity_states", "liquidity_alerts"], version=0)
        liquidity_df = batch_df.select(
            "seq", "id", "observed_ts", *liquidity_cols
        ).dropna()
        saved_state_df = store.read(
            "liquidity_states", "id string, was_illiquid boolean"
        )
        shortlist_df = (
            read_table(spark, source, "shortlist")
            .select("id", SHORTLIST_PRIORITY)
            .join(saved_state_df, "id", "left")
        )
        transitions_df = materialize(
            Timeline.of(
                materialize(
                    SaltedJoin(liquidity_df, ["id"], ["seq"]).join(shortlist_df)
                ),
                ["id"],
                ["seq"],
            )
            .forward(before=adjacent_row("illiquid"))
            .rows.where(
                col("illiquid") != is_true(coalesce("before.illiquid", "was_illiquid"))
            )
            .withColumn(
                "alert", when(col("illiquid"), "illiquid").otherwise("recovered")
            )
            .select(
                "seq",
                "id",
                "observed_ts",
                "alert",
                "liquidity_ratio",
                SHORTLIST_PRIORITY,
            )
        )
        store.append("liquidity_alerts", transitions_df)
        is_illiquid_now = max_by(col("alert") == "illiquid", "seq").alias(
            "was_illiquid"
        )
        store.upsert(
            "liquidity_states",
            transitions_df.groupBy("id").agg(is_illiquid_now),
            ["id"],
        )

    run_in_order(source, store, "liquidity_alerts", process_batch, pace)
    return store.read("liquidity_alerts", LIQUIDITY_ALERTS_SCHEMA)


def stream_blacklist_hits(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Append observations of blacklisted mints to ``blacklist_hits``, and return total and admitted hit counts per mint."""
    store = Store(spark, output)

    def process_batch(batch_df: DataFrame) -> None:
        blacklist_df = get_blacklisted_mints(read_table(spark, source, "blacklist"))
        store.append(
            "blacklist_hits",
            SaltedJoin(batch_df, ["token_address"], ["seq"]).join(blacklist_df),
        )

    stream_df = read_stream(spark, source, "pair_observations", pace).select(
        "token_address",
        "seq",
        "observed_ts",
        "id",
        is_admitted(rules.gate).alias("admitted"),
    )
    run_stream(stream_df, store, "blacklist_hits", process_batch, pace)
    hits_by_mint = store.read("blacklist_hits", BLACKLIST_HITS_SCHEMA).groupBy(
        "token_address"
    )
    return hits_by_mint.agg(
        most_severe_status(),
        count("*").alias("hits"),
        count_if("admitted").alias("admitted_hits"),
        F.min("seq").alias("first_seq"),
        F.max("observed_ts").alias("last_seen"),
    )
