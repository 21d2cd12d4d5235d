"""Extract valid price quotes from the observation log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, max_by, min_by, struct

from tokensieve.schemas import TIME_ORDER


def get_price_quotes(
    observations: DataFrame, key: str, *extra_columns: str
) -> DataFrame:
    """Return the observations, admitted or not, that have a positive price and a non-null ``key``."""
    quotes = observations.where(isnotnull(key) & (col("price_usd") > 0))
    return quotes.select(key, *TIME_ORDER, "price_usd", *extra_columns)


def candle_aggregates() -> list[Column]:
    """Return the OHLCV aggregates for one candle. Volume is the last quoted value, as each already covers five minutes."""
    sort_key = struct(*TIME_ORDER)
    return [
        min_by("price_usd", sort_key).alias("open_price"),
        F.max("price_usd").alias("high_price"),
        F.min("price_usd").alias("low_price"),
        max_by("price_usd", sort_key).alias("close_price"),
        max_by("volume", sort_key).alias("volume"),
        count("*").alias("observations"),
    ]
