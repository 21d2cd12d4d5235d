"""Synthetic tables with frequent nulls, ties, duplicates and boundary values, skewed toward one hot key."""

import json
import random
from pathlib import Path

from tests.builders import NOW, VALID_PAIR, write_source
from tokensieve.clock import BACKLOG_END
from tokensieve.schemas import (
    AVERAGE_SCORE,
    SCORE_GROWTH,
    METRICS,
    PRIORITY,
    SHORTLIST_PRIORITY,
    UPDATE_TIMESTAMP,
)

IDS = [
    "hot",
    "HOT",
    "",
    "hot ",
    "é",
    "🚀",
    "￮",
    *(f"t{number}" for number in range(33)),
]
WORDS = [
    "Moon",
    "moon",
    "Honeymoon",
    "DOG",
    "the",
    "a",
    "",
    "犬",
    "d_g",
    "%%%",
    "up\\only",
    "Café",
    "x\ty",
    "🚀",
]
LINKS = [
    None,
    "",
    " ",
    "/",
    "https://",
    "a.example",
    "HTTP://WWW.A.EXAMPLE//",
    "www.www.a.example",
    "a.example\n",
]
BAD_BODIES = [
    None,
    "",
    " \t\r\n",
    "<html>",
    '{"data": [{"id": "a"}',
    '{"data": []} x',
    "[]",
    "null",
    '{"data": {}}',
]


class EdgeCaseTables:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def write(self, directory: Path) -> str:
        reports = [self.report(number) for number in self.serials(400)]
        responses = [self.response(number) for number in self.serials(80)]
        return write_source(
            directory,
            pair_observations=self.observations(1500),
            holder_reports=reports + self.random.choices(reports, k=40),
            feed_responses=responses + self.random.choices(responses, k=15),
            pair_arrivals=[self.arrival(number) for number in self.serials(120)],
            token_data=[self.token(token_id) for token_id in IDS[:32]],
            shortlist=[self.token(token_id) for token_id in IDS[::4]],
            score_snapshots=[self.snapshot(number) for number in self.serials(600)],
            blacklist=[self.blacklist_entry(number) for number in self.serials(8)],
            deletion_log=[self.deletion(address) for address in IDS[::2]],
            pool_launches=[self.launch(number) for number in self.serials(40)],
            trades=self.trades(900),
        )

    def pick(self, *values):
        return self.random.choice(values)

    def rarely(self, default, *edge_cases):
        return self.pick(*edge_cases) if self.random.random() < 0.04 else default

    def serials(self, count: int) -> list[int]:
        return self.random.sample(range(-50, 5 * count), count)

    def key(self) -> str | None:
        return self.rarely(self.pick("hot", *self.random.choices(IDS, k=2)), None)

    def time(self) -> int:
        return self.pick(NOW, NOW + 3600, NOW + 7200, BACKLOG_END - 60) + self.pick(
            -1, 0, 0, 1, 59, 60, 119, 300, 900
        )

    def name(self) -> str | None:
        return self.rarely(
            " ".join(self.random.choices(WORDS, k=self.pick(1, 1, 2, 3, 7))),
            None,
            "犬" * 255,
            "y" * 256,
        )

    def link(self, token_id: str | None) -> str | None:
        return self.rarely(
            f"{token_id}.example", None, "", self.pick(None, None, self.pick(*LINKS))
        )

    def pair(self, token_id: str | None) -> dict:
        pair = VALID_PAIR | {
            "address": self.rarely(token_id, "hot"),
            "token_address": f"{self.rarely(token_id, 'hot')}{self.rarely('pump', 'PuMp', 'pump ', '')}",
            "name": self.rarely(f"Moon {token_id}", self.name()),
            "volume": self.rarely(self.random.uniform(1, 3000), 0.0, -1.0),
            "buys_count": self.pick(0, 12, 30, 31, 2**31 - 1),
            "sells_count": self.pick(0, 10, 10, 2**31 - 1),
            "fdv": self.rarely(
                self.pick(10_000.0, 19_999.0, 20_000.0, 40_000.0), 0.0, 9_999.0, -5.0
            ),
            "price_usd": self.rarely(self.pick(0.0005, 0.001, 0.002), 0.0, -1.0),
            "cur_liq_usd": self.rarely(
                self.pick(1500.0, 3000.0), 0.0, 299.0, 300.0, 600.0, -1.0
            ),
            "created_timestamp": self.pick(
                self.time(), BACKLOG_END, self.rarely(NOW - 300, 0, NOW * 1000, -7)
            ),
            "init_liq_usd": self.rarely(1000.0, 0.0),
            "init_liq_token": self.rarely(1e6, 0.0),
            "init_liq_quote": self.rarely(80.0, 60.0, 59.99, 30.0, -1.0),
            "lp_burned_perc": self.rarely(100.0, 97.0, 96.99, 50.0, -1.0),
            "dex_i": self.rarely(6, 1),
            **{link: self.link(token_id) for link in ("twitter", "website", "img_url")},
            **{
                flag: self.rarely(False, True, None)
                for flag in ("ignored", "mint_authority", "freeze_authority")
            },
            **{
                flag: self.pick(True, False, None)
                for flag in ("from_pump", "from_moonshot")
            },
        }
        return {
            column: self.rarely(value, value, None) for column, value in pair.items()
        } | {"id": token_id}

    def observations(self, count: int) -> list[dict]:
        records = [
            self.pair(self.key()) | {"observed_ts": self.time()} for _ in range(count)
        ]
        records += self.random.choices(records[:20], k=count // 20)
        return [
            record | {"seq": seq}
            for record, seq in zip(records, self.serials(len(records)), strict=True)
        ]

    def token(self, token_id: str) -> dict:
        return self.pair(token_id) | {
            "name": self.name(),
            "created_timestamp": self.pick(
                None,
                *(NOW - age for age in (-5, 299, 300, 3599, 3600, 172_799, 172_800)),
            ),
            AVERAGE_SCORE: self.pick(None, 0.49, 0.5, 0.7),
            SCORE_GROWTH: self.pick(None, 0.0, 99.0, 100.0),
            PRIORITY: self.pick(None, 0.0, 0.5, 1.0, 1.0, 2.0, 2.0, 3.0, 5.0, 7.0),
            SHORTLIST_PRIORITY: self.pick(None, 0.5, 1.0, 2.0),
            UPDATE_TIMESTAMP: self.pick(None, NOW, NOW - 5, NOW + 3600),
        }

    def snapshot(self, number: int) -> dict:
        metrics = {
            metric: self.rarely(self.random.random(), None, 0.0) for metric in METRICS
        }
        timestamp = self.rarely(
            NOW - self.pick(59, 60, 60, 61, 3600, 3601, 90_000), 0, -1, NOW * 1000
        )
        return metrics | {
            "id": number,
            "token_id": self.key(),
            "created_timestamp": timestamp,
        }

    def report(self, number: int) -> dict:
        return {
            "report_id": number,
            "address": self.key(),
            "reported_ts": self.time(),
            "holders": self.pick(None, 0, 10, 2**31 - 1, -5),
            "top10_holders_supply_perc": self.pick(
                None, -1.0, 3.2, 8.2, 30.0, 35.0, 100.0, 104.0
            ),
            "insider_wallets_supply_perc": self.pick(
                None, -1.0, 0.0, 1.0, 10.0, 20.0, 21.0, 100.0
            ),
            "dev_holding_supply_perc": self.pick(None, 0.0, 2.0, 3.75, 4.0, 101.0),
            "sniper_wallets_count": self.pick(None, 0, 10, 11),
        }

    def received_ms(self) -> int:
        return 1000 * self.pick(NOW, BACKLOG_END - 10) + self.pick(
            -1, 0, 1, 4999, 5000, 9999
        )

    def response(self, number: int) -> dict:
        def make_record() -> dict:
            fields = {
                "id": self.rarely(self.key(), 17),
                "name": self.name(),
                "buys": self.pick(3, -3, "3", "n/a", 2.5, 2**31, True, [1]),
                "marketCapUSD": self.pick(5, 5.25, 1e21, "5", "NaN", False, {}),
                "liquidityPoolBurnPercentage": self.pick(None, 96.9, 97, 100.0),
                "poolCreationBlockTimestamp": self.pick(NOW, NOW + 0.5, 2**63, "soon"),
                "links": self.pick(
                    None, "none", {}, {"twitter": self.pick(*LINKS), "website": 5}
                ),
                "chain_id": self.rarely(1399811149, 1, "1399811149"),
                "mint_authority": self.rarely(False, True, 0, "false"),
                "freeze_authority": False,
            }
            return {
                name: value
                for name, value in fields.items()
                if self.rarely(True, False)
            }

        records = [
            self.rarely(make_record(), None, 7, "text", [])
            for _ in range(self.pick(0, 1, 5, 9))
        ]
        body = json.dumps({"data": records}, indent=self.pick(None, 1))
        body = self.pick(body, body, self.pick(*BAD_BODIES))
        return {"response_id": number, "received_ms": self.received_ms(), "body": body}

    def arrival(self, number: int) -> dict:
        def make_record() -> dict:
            return {
                "id": self.key(),
                "name": self.name(),
                "buys": self.pick(None, 1, 2),
                "market_cap_usd": self.pick(None, 0.1 + 0.2, 1e-320, 1.5e300),
                "liquidity_pool_burn_percentage": self.pick(None, 96.9, 97.0, 100.0),
                "links": self.pick(
                    None, {"twitter": self.pick(*LINKS), "website": None}
                ),
            }

        pairs = [
            self.rarely(make_record(), None, {}) for _ in range(self.pick(0, 1, 5, 9))
        ]
        return {
            "arrival_id": number,
            "received_ms": self.received_ms(),
            "pairs": self.rarely(pairs, None),
        }

    def launch(self, number: int) -> dict:
        wallets = {
            "dev_wallet": self.pick(None, *IDS[:3]),
            "dev_funding_wallet": self.pick(None, *IDS[:3]),
        }
        supply = self.pick(None, 0, 800, 10**12)
        return wallets | {
            "launch_id": number,
            "address": self.key(),
            "launch_ts": self.time(),
            "supply": supply,
        }

    def trades(self, count: int) -> list[dict]:
        trades = [
            {
                "trade_id": number,
                "address": self.key(),
                "traded_ts": self.time() + self.pick(0, 5, 6),
                "wallet": self.key(),
                "funding_wallet": self.pick(None, *IDS[:3]),
                "side": self.rarely(self.pick("buy", "sell"), None, "BUY"),
                "token_amount": self.rarely(self.pick(1, 10, 2**40), None, 0, -1),
                "amount_usd": self.rarely(self.pick(0.0, 0.1, 30.0), None, -1.0),
            }
            for number in self.serials(count)
        ]
        for i, trade in enumerate(trades[: count // 4]):
            trade.update(
                address="hot",
                token_amount=7,
                traded_ts=NOW + 10 * i + self.rarely(self.pick(0, 1), 2, 10),
            )
        return trades + self.random.choices(trades, k=count // 10)

    def blacklist_entry(self, number: int) -> dict:
        status = self.pick(
            "confirmed", "confirmed", "pending", "pending", "", "Confirmed"
        )
        return {
            "id": number,
            "status": status,
            "address": "pool",
            "token_address": f"{self.pick(*IDS[:9])}pump",
        }

    def deletion(self, address: str) -> dict:
        return {
            "address": address,
            "cause": self.pick("", "low_cap", "LOW_CAP"),
            "delete_timestamp": self.time(),
        }
