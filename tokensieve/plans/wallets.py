"""Wallet analysis jobs: coordinated buying, wash trading, and profit and loss."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    least,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
    zeroifnull,
)

from tokensieve.functions.conditions import is_true
from tokensieve.functions.times import floor_div
from tokensieve.operators.skew import SaltedJoin
from tokensieve.operators.timeline import (
    Timeline,
    running_max,
    running_min,
    running_count,
    running_sum,
)
from tokensieve.operators.trades import (
    POSITION_KEY,
    TRADE_ORDER,
    get_first_launches,
    is_developer_funded,
    is_early_buy,
    supply_percent,
    token_amount_if,
    get_valid_trades,
)
from tokensieve.rules import DEFAULT_RULES, Rules
from tokensieve.sources.scratch import materialize
from tokensieve.sources.store import read_table

BLOCK_TRADES = 10_000


def multi_wallet_buys(
    spark: SparkSession,
    source: str,
    *,
    seconds: int = 60,
    min_wallets: int = 3,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find groups of wallets with a common funder that buy at launch, and compute their share of the supply.

    ``over_limit`` flags groups that exceed the developer holding limit. ``dev_linked`` flags groups whose funder is
    the developer or also funded the developer.
    """
    trades = materialize(
        get_valid_trades(read_table(spark, source, "trades"), "funding_wallet")
    )
    launches = get_first_launches(read_table(spark, source, "pool_launches"))
    funded_buys = SaltedJoin(
        trades.where("is_buy AND funding_wallet IS NOT NULL"), ["address"], ["trade_id"]
    ).join(launches)
    group_keys = ["address", "funding_wallet", "dev_wallet", "dev_linked", "supply"]
    early_buys = funded_buys.where(is_early_buy(seconds)).withColumn(
        "dev_linked", is_developer_funded()
    )
    sell_totals = (
        trades.where("NOT is_buy")
        .groupBy(*POSITION_KEY)
        .agg(F.sum("token_amount").alias("sold"))
    )
    supply_share = supply_percent(col("tokens_bought"))
    return (
        early_buys.groupBy(*group_keys, "wallet")
        .agg(F.sum("token_amount").alias("bought"))
        .join(sell_totals, POSITION_KEY, "left")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("wallets"),
            F.sum("bought").alias("tokens_bought"),
            zeroifnull(F.sum("sold")).alias("tokens_sold"),
        )
        .where(col("wallets") >= min_wallets)
        .withColumns(
            {
                "supply_perc": supply_share,
                "over_limit": is_true(supply_share > rules.holders.max_developer_share),
            }
        )
        .drop("supply")
    )


def bundler_wallets(
    spark: SparkSession, source: str, *, run_length: int = 10, jitter: int = 2
) -> DataFrame:
    """Find wallets that wash trade a fixed amount at regular intervals, and compute their share of pool turnover.

    A trade is bundled if it belongs to a run of ``run_length`` consecutive trades for the same pool and amount that
    includes both buys and sells, and whose time gaps are all positive and within ``jitter`` seconds of each other.
    """
    trades = materialize(get_valid_trades(read_table(spark, source, "trades")))
    turnover = F.sum(col("token_amount").cast("double"))
    wallet_stats = materialize(
        _detect_bundled_trades(trades, run_length, jitter)
        .groupBy(*POSITION_KEY)
        .agg(
            count_if("is_buy").alias("bundled_buys"),
            count_if(~col("is_buy")).alias("bundled_sells"),
            F.min("traded_ts").alias("first_ts"),
            F.max("traded_ts").alias("last_ts"),
            turnover.alias("turnover_share"),
        )
    )
    pool_stats = wallet_stats.groupBy("address").agg(count("*").alias("pool_wallets"))
    pool_stats = pool_stats.join(
        trades.groupBy("address").agg(turnover.alias("turnover")), "address"
    )
    joined = SaltedJoin(wallet_stats, ["address"], ["wallet"]).join(pool_stats)
    return joined.withColumn(
        "turnover_share", col("turnover_share") / col("turnover")
    ).drop("turnover")


def _detect_bundled_trades(
    trades: DataFrame, run_length: int, jitter: int
) -> DataFrame:
    """Return bundled trades. Long series are split into blocks that overlap to catch runs crossing a boundary."""
    series_keys = ["address", "token_amount"]
    overlap = run_length - 1
    numbered_trades = (
        Timeline.of(trades, series_keys, TRADE_ORDER)
        .forward(number=running_count())
        .backward(left=running_count())
        .rows
    )
    block_ids = sequence(
        *(
            floor_div(col("number") + offset, BLOCK_TRADES)
            for offset in (0, 2 * overlap)
        )
    )
    block_window = Window.partitionBy(*series_keys, "block").orderBy("number")
    gap_window = block_window.rowsBetween(min(1 - overlap, 0), 0)
    run_window = block_window.rowsBetween(-overlap, 0)
    has_regular_gaps = (F.min("gap").over(gap_window) > 0) & (
        F.max("gap").over(gap_window) - F.min("gap").over(gap_window) <= jitter
    )
    has_both_sides = F.min("is_buy").over(run_window) != F.max("is_buy").over(
        run_window
    )
    return (
        numbered_trades.where(col("number") + col("left") > run_length)
        .withColumn("block", explode(block_ids))
        .withColumn("gap", col("traded_ts") - lag("traded_ts").over(block_window))
        .withColumn(
            "ends_run",
            (count("gap").over(gap_window) == overlap)
            & has_regular_gaps
            & has_both_sides,
        )
        .withColumn(
            "bundled", F.max("ends_run").over(block_window.rowsBetween(0, overlap))
        )
        .where(
            col("bundled")
            & (col("block") == floor_div(col("number") + overlap, BLOCK_TRADES))
        )
    )


def wallet_tracker(spark: SparkSession, source: str) -> DataFrame:
    """Compute cost basis, proceeds and holdings per wallet and pool, matching sells to buys in FIFO order.

    Tokens sold in excess of a wallet's earlier buys are ``unmatched`` and excluded from proceeds. Holdings are valued
    at the pool's last price.
    """
    valid_trades = get_valid_trades(
        read_table(spark, source, "trades").where("amount_usd >= 0"), "amount_usd"
    )
    trades = materialize(
        valid_trades.withColumn("price", col("amount_usd") / col("token_amount"))
    )
    last_prices = trades.groupBy("address").agg(
        max_by("price", struct(*TRADE_ORDER)).alias("last_price")
    )

    def sum_usd_value(quantity: Column) -> Column:
        return F.sum(quantity * col("price"))

    sold, held = col("sold"), col("held")
    proceeds = sum_usd_value(sold)
    cost_basis = sum_usd_value(token_amount_if(col("is_buy")) - held)
    positions = (
        _match_trades_fifo(trades)
        .groupBy("wallet", "address")
        .agg(
            count("*").alias("trades"),
            F.sum(sold).cast("long").alias("sold_tokens"),
            F.sum(token_amount_if(~col("is_buy")) - sold)
            .cast("long")
            .alias("unmatched_tokens"),
            proceeds.alias("proceeds_usd"),
            cost_basis.alias("cost_usd"),
            try_divide(proceeds, cost_basis).alias("realised_multiple"),
            F.sum(held).cast("long").alias("held_tokens"),
            sum_usd_value(held).alias("held_cost_usd"),
        )
    )
    priced_positions = SaltedJoin(materialize(positions), ["address"], ["wallet"]).join(
        last_prices
    )
    return priced_positions.select(
        *positions.columns,
        (col("held_tokens") * col("last_price")).alias("held_value_usd"),
    )


def _match_trades_fifo(trades: DataFrame) -> DataFrame:
    """Add ``sold``, the quantity of each sell matched to earlier buys, and ``held``, the unsold quantity of each buy.

    No queue is needed: a balance floored at zero equals the running sum minus its running minimum, and the final
    balance consists of the latest buys.
    """
    bought = token_amount_if(col("is_buy"))
    balance_change = bought - token_amount_if(~col("is_buy"))
    previous_balance = col("net") - balance_change - least("lowest_before", lit(0))
    bought_later = col("bought_from_here") - bought
    return (
        Timeline.of(trades, POSITION_KEY, TRADE_ORDER)
        .forward(net=running_sum(balance_change))
        .forward(lowest_before=running_min("net").excluding_own_row())
        .with_columns(
            balance=greatest(previous_balance + balance_change, lit(0)),
            sold=least(previous_balance, bought - balance_change),
        )
        .backward(
            bought_from_here=running_sum(bought),
            final=running_max(struct(*TRADE_ORDER, "balance")),
        )
        .rows.withColumn(
            "held", least(greatest(col("final.balance") - bought_later, lit(0)), bought)
        )
    )
