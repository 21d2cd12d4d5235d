"""Streaming jobs that incrementally update the token table and its scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tokensieve.functions.gate import is_admitted, rejection_conditions
from tokensieve.functions.times import hour_start
from tokensieve.operators.history import (
    SNAPSHOT_ORDER,
    has_enough_history,
    merge_summaries,
    summarize_snapshots,
    summary_scores,
)
from tokensieve.operators.ingest import (
    get_latest_updates,
    get_rejected_rows,
    upsert_tokens,
)
from tokensieve.operators.skew import SaltedJoin
from tokensieve.plans.cycle import replay_into, get_replayed_tokens
from tokensieve.rules import DEFAULT_RULES, Rules
from tokensieve.schemas import AVERAGE_SCORE, SCORE_GROWTH, PRIORITY
from tokensieve.sources.scratch import materialize
from tokensieve.sources.store import Store
from tokensieve.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_stream,
    run_in_order,
    run_stream,
)

TOKEN_PROGRESS_SCHEMA = "id string, last_seq long, admitted_count long"
RUNNING_SCORES_SCHEMA = f"token_id string, snapshot_count long, latest_timestamp long, {AVERAGE_SCORE} double, {SCORE_GROWTH} double"


def stream_token_state(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Update tokens, snapshots and scores from the observation stream, purging after every record.

    A record with a late ``observed_ts`` is applied on arrival; a file that is out of ``seq`` order triggers a full
    replay of the log. Returns the remaining tokens.
    """
    store = Store(spark, output)
    run_in_order(
        source,
        store,
        "token_state",
        lambda observations, full_replay: replay_into(
            store, observations, rules, full_replay
        ),
        pace,
    )
    return get_replayed_tokens(store).drop("first_seq")


def stream_token_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert a stream of observations into the token table, and append rejected ones to ``rejected_observations``.

    Spark's state store holds each token's admitted observation with the highest ``seq``, so files may arrive in any
    order. That observation's time is used as the token's update timestamp.
    """
    store = Store(spark, output, seed=source)
    observations = read_stream(spark, source, "pair_observations", pace)
    rejected = get_rejected_rows(observations, rejection_conditions(rules.gate))
    latest_updates = get_latest_updates(observations.where(is_admitted(rules.gate)))

    def process_batch(batch_df: DataFrame) -> None:
        materialized_batch = materialize(batch_df)
        store.append(
            "rejected_observations",
            materialized_batch.where("reasons IS NOT NULL").select(*rejected.columns),
        )
        updates = materialized_batch.where("reasons IS NULL")
        existing_tokens = store.read("token_data").join(updates, "id", "left_semi")
        store.upsert(
            "token_data",
            upsert_tokens(existing_tokens, updates, col("observed_ts")),
            ["id"],
        )
        store.upsert(
            "token_progress",
            updates.selectExpr("id", "seq AS last_seq", "writes AS admitted_count"),
            ["id"],
        )

    run_stream(
        latest_updates.unionByName(rejected, allowMissingColumns=True),
        store,
        "token_upsert",
        process_batch,
        pace,
    )
    tokens = store.read("token_data").select(
        "id", "name", "twitter", "fdv", "price_usd", AVERAGE_SCORE, PRIORITY
    )
    return tokens.join(
        store.read("token_progress", TOKEN_PROGRESS_SCHEMA), "id", "left"
    ).fillna({"admitted_count": 0})


def stream_running_scores(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Update each token's decayed average and cumulative growth in ``running_scores`` from the snapshot stream.

    A late snapshot changes the deltas before and after it, so its hourly summary is recomputed and merged with
    the token's other hourly summaries.
    """
    store = Store(spark, output)
    token_hour_key = ["token_id", "hour_start"]

    def process_batch(snapshots: DataFrame) -> None:
        affected_keys = materialize(snapshots.select(*token_hour_key).distinct())
        earliest_hour = affected_keys.agg(F.min("hour_start")).first()[0]
        recent_snapshots = store.append("score_log", snapshots).where(
            col("hour_start") >= lit(earliest_hour)
        )
        affected_snapshots = materialize(
            SaltedJoin(recent_snapshots, token_hour_key, ["id"]).join(
                affected_keys, "left_semi"
            )
        )
        hourly_summaries = store.upsert(
            "score_summaries",
            summarize_snapshots(affected_snapshots, rules.history, token_hour_key),
            token_hour_key,
        )
        affected_token_summaries = hourly_summaries.join(
            affected_keys, "token_id", "left_semi"
        )
        totals = merge_summaries(
            affected_token_summaries, ["token_id"], ["hour_start"], rules.history
        )
        has_min_history = has_enough_history(rules.history)
        score_columns = [
            when(has_min_history, value).alias(name)
            for name, value in summary_scores(rules.history).items()
        ]
        updated_scores = totals.select(
            "token_id", "snapshot_count", "latest_timestamp", *score_columns
        )
        store.upsert("running_scores", updated_scores, ["token_id"])

    stream = (
        read_stream(spark, source, "score_snapshots", pace)
        .where("token_id IS NOT NULL")
        .select(
            "token_id",
            hour_start("created_timestamp"),
            *SNAPSHOT_ORDER,
            "composite_score",
        )
    )
    run_stream(stream, store, "running_scores", process_batch, pace)
    return store.read("running_scores", RUNNING_SCORES_SCHEMA)
