"""Helpers for selecting valid trades and measuring them against each pool's first launch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_subtract, when

from tokensieve.functions.conditions import is_true
from tokensieve.operators.picks import first_per_key

TRADE_ORDER = ("traded_ts", "trade_id")
POSITION_KEY = ["address", "wallet"]


def get_valid_trades(trades: DataFrame, *extra_cols: str) -> DataFrame:
    """Return deduplicated buys and sells with a positive amount and a non-null wallet and pool address."""
    valid = trades.dropna(subset=POSITION_KEY).where(
        col("side").isin("buy", "sell") & (col("token_amount") > 0)
    )
    is_buy = (col("side") == "buy").alias("is_buy")
    return valid.select(
        *POSITION_KEY, *TRADE_ORDER, is_buy, "token_amount", *extra_cols
    ).distinct()


def get_first_launches(launches: DataFrame) -> DataFrame:
    """Return the first launch of each pool. Relisted pools have multiple launches."""
    return first_per_key(launches, ["address"], ["launch_id"])


def token_amount_if(condition: Column) -> Column:
    """Return the trade amount if ``condition`` holds and 0 otherwise, cast to decimal so sums do not overflow."""
    return when(condition, col("token_amount")).otherwise(0).cast("decimal(20, 0)")


def is_early_buy(max_delay_seconds: int) -> Column:
    """Check for a non-developer buy within ``max_delay_seconds`` of launch. Requires trades joined with launches."""
    delay = try_subtract("traded_ts", "launch_ts")
    return (
        col("is_buy")
        & is_true(delay.between(0, max_delay_seconds))
        & ~col("wallet").eqNullSafe(col("dev_wallet"))
    )


def is_developer_funded() -> Column:
    return is_true(
        col("funding_wallet").isin(col("dev_wallet"), col("dev_funding_wallet"))
    )


def supply_percent(amount: Column) -> Column:
    """Return ``amount`` as a percentage of the launch supply, or null if the supply is not positive."""
    return when(col("supply") > 0, amount.cast("double") * 100 / col("supply"))
