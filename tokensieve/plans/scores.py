"""Jobs that query and compact the score history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, when

from tokensieve.clock import EXPORT_TIME, HOUR
from tokensieve.functions.times import hour_start
from tokensieve.operators.history import (
    SNAPSHOT_ORDER,
    accumulate,
    growth_after,
    has_enough_history,
    count_snapshots_per_token,
    is_fresh,
    build_snapshot_timeline,
    summarize_snapshots,
    summary_scores,
    decay_factor_at,
)
from tokensieve.operators.skew import SaltedJoin
from tokensieve.operators.timeline import Timeline, running_count
from tokensieve.rules import DEFAULT_RULES, Rules
from tokensieve.schemas import AVERAGE_SCORE, PRIORITY
from tokensieve.sources.scratch import materialize
from tokensieve.sources.store import Store, read_table


def snapshot_stats(
    spark: SparkSession,
    source: str,
    *,
    now: int = EXPORT_TIME,
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report each token's snapshot count, and whether its history is long and recent enough for scoring."""
    snapshot_counts = count_snapshots_per_token(
        read_table(spark, source, "score_snapshots")
    )
    tokens = (
        read_table(spark, source, "token_data")
        .join(snapshot_counts, "id", "left")
        .fillna({"snapshot_count": 0})
    )
    status = (
        when(col("snapshot_count") == 0, "no_history")
        .when(~has_enough_history(rules.history), "too_few")
        .when(~is_fresh(rules.history, now), "stale")
        .otherwise("eligible")
    )
    return tokens.select(
        "id", "snapshot_count", "latest_timestamp", status.alias("status")
    )


def score_history(
    spark: SparkSession, source: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the previous score and the token's running average and growth as of each snapshot."""
    history = accumulate(
        build_snapshot_timeline(read_table(spark, source, "score_snapshots")),
        rules.history,
    )
    return history.rows.select(
        "id",
        "token_id",
        col("snapshot_count").alias("position"),
        "previous_score",
        "step_perc",
        col("growth").alias("running_growth"),
        summary_scores(rules.history)[AVERAGE_SCORE].alias("running_average"),
    )


def token_history_scan(
    spark: SparkSession, source: str, *, ids: DataFrame | None = None
) -> DataFrame:
    """Fetch the current row and full score history of the tokens in ``ids``, which defaults to the shortlist.

    ``ids`` is a DataFrame of any size with an ``id`` column. ``recency`` ranks a token's snapshots, newest first.
    """
    target_ids = (
        read_table(spark, source, "shortlist")
        if ids is None
        else ids.select("id").distinct()
    )
    tokens = (
        read_table(spark, source, "token_data")
        .join(target_ids, "id", "left_semi")
        .withColumnRenamed("id", "token_id")
    )
    snapshots = read_table(spark, source, "score_snapshots").select(
        "token_id", *SNAPSHOT_ORDER, "composite_score"
    )
    matched = SaltedJoin(snapshots, ["token_id"], ["id"]).join(
        tokens.select("token_id", "name", PRIORITY)
    )
    history = Timeline.of(materialize(matched), ["token_id"], SNAPSHOT_ORDER).backward(
        recency=running_count()
    )
    output_cols = (
        "token_id",
        "name",
        PRIORITY,
        "composite_score",
        "created_timestamp",
        "recency",
    )
    return history.rows.select(col("id").alias("snapshot_id"), *output_cols)


def snapshot_compaction(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compact the history into the ``hourly_scores`` table, from which averages and growth can be recomputed exactly.

    Weights are decayed to the end of their hour, and each hour's growth includes the change from the preceding snapshot.
    """
    snapshots = read_table(spark, source, "score_snapshots").select(
        "*", hour_start("created_timestamp")
    )
    hourly_stats = summarize_snapshots(
        snapshots, rules.history, ["token_id", "hour_start"]
    )
    decay_factor = decay_factor_at(col("hour_start") + HOUR, rules.history)
    previous_score = lag("last_score").over(
        Window.partitionBy("token_id").orderBy("hour_start")
    )
    summaries = hourly_stats.select(
        "token_id",
        "hour_start",
        col("snapshot_count").alias("snapshots"),
        "latest_timestamp",
        (col("weight_sum") * decay_factor).alias("weight_sum"),
        (col("weighted_score_sum") * decay_factor).alias("weighted_score_sum"),
        "first_score",
        "last_score",
        growth_after(previous_score).alias("growth"),
    )
    store = Store(spark, output)
    with store.transaction():
        return store.replace("hourly_scores", summaries)
