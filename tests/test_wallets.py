"""Test trade jobs against hand-computed cases and a FIFO reference implementation. All wallets are synthetic."""

from collections import defaultdict, deque

import pytest

from tests.builders import NOW, collect_by_key, read_rows, write_source
from tests.comparison import assert_matches_definition, assert_same_rows
from tokensieve.plans import wallets


def trades(*overrides: dict) -> list[dict]:
    defaults = {
        "address": "pool",
        "traded_ts": NOW,
        "wallet": "w",
        "side": "buy",
        "token_amount": 10,
        "amount_usd": 1.0,
    }
    return [
        defaults | {"trade_id": trade_id} | override
        for trade_id, override in enumerate(overrides)
    ]


def reference_fifo_positions(source: str) -> list[tuple]:
    histories = defaultdict(list)
    last_price = {}
    positions = []
    for _, trade in sorted(
        {
            (row["traded_ts"], row["trade_id"]): row
            for row in read_rows(source, "trades")
        }.items()
    ):
        wallet, pool, side, amount, usd = map(
            trade.get, ("wallet", "address", "side", "token_amount", "amount_usd")
        )
        if (
            None not in (wallet, pool, amount, usd)
            and side in ("buy", "sell")
            and amount > 0
            and usd >= 0
        ):
            last_price[pool] = usd / amount
            histories[wallet, pool].append((side, amount, usd / amount))
    for (wallet, pool), history in histories.items():
        lots, sold, unmatched, proceeds, cost = deque(), 0, 0, 0.0, 0.0
        for side, amount, price in history:
            if side == "buy":
                lots.append((amount, price))
                continue
            while amount and lots:
                size, unit_cost = lots.popleft()
                matched = min(size, amount)
                amount = amount - matched
                sold = sold + matched
                proceeds = proceeds + matched * price
                cost = cost + matched * unit_cost
                lots.extendleft([(size - matched, unit_cost)] * (size > matched))
            unmatched += amount
        held = sum(size for size, _ in lots)
        held_cost = float(sum(size * unit_cost for size, unit_cost in lots))
        metrics = (
            sold,
            unmatched,
            proceeds,
            cost,
            proceeds / cost if cost else None,
            held,
            held_cost,
        )
        positions.append(
            (wallet, pool, len(history), *metrics, held * last_price[pool])
        )
    return positions


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_positions_match_fifo_reference(spark, tables, request):
    source = request.getfixturevalue(tables)
    assert_same_rows(
        wallets.wallet_tracker(spark, source).collect(),
        reference_fifo_positions(source),
    )


def test_early_buyer_window_starts_at_first_recorded_launch(spark, tmp_path):
    launch = {
        "launch_id": 1,
        "address": "pool",
        "launch_ts": NOW,
        "dev_wallet": "dev",
        "supply": 800,
    }
    buys = [("a", 0), ("b", 60), ("c", 1), ("dev", 1), ("late", 61), ("before", -1)]
    trade_rows = trades(
        *(
            {"wallet": wallet, "traded_ts": NOW + delay, "funding_wallet": "dev"}
            for wallet, delay in buys
        ),
        {"wallet": "a", "side": "sell", "token_amount": 4, "traded_ts": NOW + 999},
    )
    relaunch = launch | {"launch_id": 2, "launch_ts": NOW - 1, "supply": 1}
    source = write_source(
        tmp_path, trades=trade_rows + trade_rows[:1], pool_launches=[relaunch, launch]
    )
    assert wallets.multi_wallet_buys(spark, source).collect() == [
        ("pool", "dev", "dev", True, 3, 30, 4, 3.75, False)
    ]


def test_bundle_requires_ten_evenly_spaced_trades_with_buys_and_sells(spark, tmp_path):
    def make_trade_series(
        pool: str, timestamps: list[int], sides: tuple[str, str] = ("buy", "sell")
    ) -> list[dict]:
        return [
            {"address": pool, "traded_ts": ts, "side": sides[n % 2]}
            for n, ts in enumerate(timestamps)
        ]

    nine_timestamps = list(range(0, 90, 10))
    trade_rows = trades(
        *make_trade_series("steady", [*nine_timestamps, 92, 500]),
        {"address": "steady", "traded_ts": 15, "token_amount": 90},
        *make_trade_series("short", nine_timestamps),
        *make_trade_series("uneven", [*nine_timestamps, 93]),
        *make_trade_series("one side", [*nine_timestamps, 90], ("buy", "buy")),
        *make_trade_series("at once", [0] * 10),
    )
    bundles_df = wallets.bundler_wallets(
        spark, write_source(tmp_path, trades=trade_rows)
    )
    assert collect_by_key(bundles_df, "address", *bundles_df.columns[2:]) == {
        "steady": (5, 5, 0, 92, 0.5, 1)
    }


def test_detects_bundles_across_block_boundaries(spark, awkward, monkeypatch):
    monkeypatch.setattr(wallets, "BLOCK_TRADES", 7)
    bundles_df = wallets.bundler_wallets(spark, awkward)
    assert_matches_definition(bundles_df, "bundler_wallets", awkward)
    assert not bundles_df.isEmpty()
