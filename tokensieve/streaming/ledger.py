"""Incrementally update wallet balances and holder metrics from the trade stream."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    desc,
    greatest,
    isnotnull,
    lit,
    row_number,
    when,
    zeroifnull,
)

from tokensieve.operators.holders import (
    DEVELOPER_SHARE,
    INSIDER_SHARE,
    SNIPERS,
    TOP_HOLDER_SHARE,
)
from tokensieve.operators.lookups import filter_by_batch_keys
from tokensieve.operators.skew import SaltedJoin
from tokensieve.operators.trades import (
    POSITION_KEY,
    get_first_launches,
    is_developer_funded,
    is_early_buy,
    supply_percent,
    token_amount_if,
    get_valid_trades,
)
from tokensieve.schemas import HOLDER_METRICS, TEXT, struct_of
from tokensieve.sources.scratch import materialize
from tokensieve.sources.store import Store, read_table
from tokensieve.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream

TOP_HOLDERS = 10


def stream_holder_ledger(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    sniper_seconds: int = 5,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Upsert wallet balances into ``wallet_balances`` and per-pool holder metrics into ``pool_holders``.

    Trades are deduplicated no matter how late they are redelivered. Insiders are wallets funded by the developer or
    the developer's funder. Snipers are wallets that bought within ``sniper_seconds`` of the launch.
    """
    store = Store(spark, output)

    def process_batch(batch_df: DataFrame) -> None:
        trades = materialize(get_valid_trades(batch_df, "funding_wallet"))
        if store.has("counted_trades"):
            processed_trades = filter_by_batch_keys(
                store.read("counted_trades"), trades, "trade_id"
            )
            trades = materialize(trades.join(processed_trades, "trade_id", "left_anti"))
        store.append("counted_trades", trades.select("trade_id"))
        launches = read_table(spark, source, "pool_launches")
        pools = materialize(
            get_first_launches(
                trades.select("address").distinct().join(launches, "address", "left")
            )
        )
        enriched_trades = SaltedJoin(trades, ["address"], ["trade_id"]).join(pools)
        balances = store.upsert(
            "wallet_balances",
            _compute_updated_balances(store, enriched_trades, sniper_seconds),
            POSITION_KEY,
        )
        store.upsert(
            "pool_holders",
            _compute_holder_metrics(
                SaltedJoin(balances, ["address"], ["wallet"]).join(pools)
            ),
            ["address"],
        )

    run_stream(
        read_stream(spark, source, "trades", pace),
        store,
        "holder_ledger",
        process_batch,
        pace,
    )
    return store.read("pool_holders", struct_of({"address": TEXT, **HOLDER_METRICS}))


def _compute_updated_balances(
    store: Store, trades: DataFrame, sniper_seconds: int
) -> DataFrame:
    """Add the trades to the stored balances. ``net`` is buys minus sells, and may be negative until a late buy arrives."""
    deltas = trades.select(
        *POSITION_KEY,
        (token_amount_if(col("is_buy")) - token_amount_if(~col("is_buy")))
        .cast("decimal(38, 0)")
        .alias("net"),
        is_developer_funded().alias("is_insider"),
        is_early_buy(sniper_seconds).alias("is_sniper"),
    )
    stored_balances = store.read("wallet_balances", deltas.schema).select(
        *deltas.columns
    )
    combined = deltas.unionByName(
        stored_balances.join(
            deltas.select(*POSITION_KEY).distinct(), POSITION_KEY, "left_semi"
        )
    )
    flags = (bool_or(flag).alias(flag) for flag in ("is_insider", "is_sniper"))
    balance = greatest(F.sum("net"), lit(0)).alias("balance")
    return combined.groupBy(*POSITION_KEY).agg(
        F.sum("net").alias("net"), *flags, balance
    )


def _compute_holder_metrics(balances: DataFrame) -> DataFrame:
    def supply_share(condition: Column) -> Column:
        return supply_percent(zeroifnull(F.sum(when(condition, col("balance")))))

    # Spark applies the top-10 limit per partition before the shuffle, so a skewed pool does not overload one task.
    balance_rank = row_number().over(
        Window.partitionBy("address").orderBy(desc("balance"))
    )
    top_holders = balances.withColumn("place", balance_rank).where(
        col("place") <= TOP_HOLDERS
    )
    is_developer = col("wallet").eqNullSafe(col("dev_wallet"))
    pool_metrics = balances.groupBy("address", "supply", "launch_ts").agg(
        count_if(col("balance") > 0).cast("int").alias("holders"),
        supply_share(col("is_insider") & ~is_developer).alias(INSIDER_SHARE),
        supply_share(is_developer).alias(DEVELOPER_SHARE),
        when(isnotnull("launch_ts"), count_if("is_sniper").cast("int")).alias(SNIPERS),
    )
    top_holder_shares = top_holders.groupBy("address", "supply").agg(
        supply_share(lit(True)).alias(TOP_HOLDER_SHARE)
    )
    return pool_metrics.join(top_holder_shares, "address").select(
        "address", *HOLDER_METRICS
    )
