"""Scam signals that several jobs share: blacklist statuses, rug pulls, dumps and bundled trading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    greatest,
    isnotnull,
    stddev_pop,
    try_divide,
    when,
)

from tokensieve.functions.conditions import any_true
from tokensieve.functions.trading import trade_count, trade_size
from tokensieve.operators.holders import (
    DEVELOPER_SHARE,
    holder_risk_conditions,
    get_latest_reports,
    build_share_timeline,
)
from tokensieve.operators.picks import first_per_key
from tokensieve.operators.sequences import with_trailing_max
from tokensieve.operators.skew import SaltedJoin
from tokensieve.operators.timeline import adjacent_row
from tokensieve.rules import Rules, ScamRules
from tokensieve.schemas import CONFIRMED, PENDING


def most_severe_status() -> Column:
    """Aggregate valid blacklist entries into one ``status``: confirmed if any entry is confirmed, otherwise pending."""
    return (
        when(bool_or(col("status") == CONFIRMED), CONFIRMED)
        .otherwise(PENDING)
        .alias("status")
    )


def get_blacklisted_mints(blacklist: DataFrame) -> DataFrame:
    """Return one row per mint that has a pending or confirmed blacklist entry."""
    return (
        blacklist.where(col("status").isin(PENDING, CONFIRMED))
        .groupBy("token_address")
        .agg(most_severe_status())
    )


def get_confirmed_mints(blacklist: DataFrame) -> DataFrame:
    return (
        blacklist.where(col("status") == CONFIRMED).select("token_address").distinct()
    )


def detect_rug_pulls(observations: DataFrame, rules: ScamRules) -> DataFrame:
    """Return each token's first observation with liquidity below its recent ``peak_liq_usd`` divided by the rug factor."""

    def is_rug_pull(liquidity_col: str) -> Column:
        return col(liquidity_col) * rules.rug_factor < col("peak_liq_usd")

    join_keys = ["id", "observed_ts"]
    valid_observations = observations.where(
        "id IS NOT NULL AND cur_liq_usd >= 0"
    ).select("id", "seq", "observed_ts", "address", "token_address", "cur_liq_usd")
    ranges = valid_observations.groupBy(*join_keys).agg(
        F.max("cur_liq_usd").alias("high"), F.min("cur_liq_usd").alias("low")
    )
    peaks = with_trailing_max(ranges, "id", "observed_ts", "high", rules.rug_lookback)
    liquidity_drops = (
        peaks.withColumnRenamed("trailing_max", "peak_liq_usd")
        .where(is_rug_pull("low"))
        .drop("high", "low")
    )
    candidates = SaltedJoin(valid_observations, join_keys, ["seq"]).join(
        first_per_key(liquidity_drops, ["id"], ["observed_ts"])
    )
    rug_pulls = first_per_key(
        candidates.where(is_rug_pull("cur_liq_usd")), ["id"], ["seq"]
    )
    return rug_pulls.select(*valid_observations.columns, "peak_liq_usd")


def detect_developer_dumps(reports: DataFrame, rules: Rules) -> DataFrame:
    """Return reports where an over-limit developer ``share`` fell by at least the dump factor since the previous report."""
    return (
        build_share_timeline(reports, DEVELOPER_SHARE)
        .forward(before=adjacent_row("share", "reported_ts"))
        .rows.where(col("before.share") > rules.holders.max_developer_share)
        .where(col("share") * rules.scams.dump_factor <= col("before.share"))
    )


def compute_trading_regularity(observations: DataFrame, rules: Rules) -> DataFrame:
    """Compute each token's coefficients of variation for trade size and count, flagging it ``bundled`` if both are low."""
    trades, size = trade_count(), trade_size()
    return (
        observations.where(isnotnull("id") & (col("volume") > 0) & (trades > 0))
        .groupBy("id")
        .agg(
            count("*").alias("observations"),
            avg(size).alias("mean_trade_size"),
            try_divide(stddev_pop(size), avg(size)).alias("size_variation"),
            (stddev_pop(trades) / avg(trades)).alias("rate_variation"),
        )
        .where(col("observations") >= rules.history.min_snapshots)
        .withColumn(
            "bundled",
            greatest("size_variation", "rate_variation")
            < rules.scams.bundled_variation,
        )
    )


def detect_market_scams(
    tokens: DataFrame, observations: DataFrame, reports: DataFrame, rules: Rules
) -> dict[str, DataFrame]:
    """Map each trading and holder rule to rows with the ``id`` of the tokens it flags. ``tokens`` supplies their pools."""
    pool_join = SaltedJoin(tokens.select("id", "address"), ["address"], ["id"])
    return {
        "rug_pull": detect_rug_pulls(observations, rules.scams),
        "developer_dump": pool_join.join(
            detect_developer_dumps(reports, rules).select("address").distinct()
        ),
        "bundled": compute_trading_regularity(observations, rules).where("bundled"),
        "risky_holders": pool_join.join(
            get_latest_reports(reports).where(
                any_true(holder_risk_conditions(rules.holders))
            )
        ),
    }
