"""Trading metrics for a single token observation. Each metric is null where it is undefined."""

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide


def trade_count() -> Column:
    return col("buys_count").cast("long") + col("sells_count")


def trade_size() -> Column:
    return try_divide("volume", trade_count())


def buy_share() -> Column:
    return try_divide("buys_count", trade_count())


def turnover() -> Column:
    """Return the trading volume over the last five minutes as a fraction of market cap."""
    return try_divide("volume", "fdv")
