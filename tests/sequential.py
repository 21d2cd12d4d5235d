"""Record-by-record reference implementation of screening in plain Python, used to validate the Spark jobs."""

import math
from collections import Counter, defaultdict
from itertools import pairwise

from tests.builders import collect_by_key, read_rows
from tests.comparison import assert_same_rows, connect
from tokensieve.definitions import definition
from tokensieve.rules import STOP_WORDS
from tokensieve.schemas import (
    AVERAGE_SCORE,
    SCORE_GROWTH,
    PAIR_COLUMNS,
    PRIORITY,
    SHORTLIST,
    SHORTLIST_PRIORITY,
    UPDATE_TIMESTAMP,
    TOKENS,
)
from tokensieve.sources.store import Store

# Maps (score class, market cap class) to (tier if growth < 100, tier if growth >= 100).
TIERS = {
    (1, 1): (4, 4),
    (1, 2): (3, 3),
    (1, 3): (2, 2),
    (2, 1): (3, 4),
    (2, 2): (2, 2),
    (2, 3): (1, 1),
    (3, 1): (2, 4),
    (3, 2): (1, 1),
    (3, 3): (1, 1),
}


def read_scored_observations(source_dir: str) -> list[dict]:
    """Return observations in arrival order with a ``score`` field, which is ``None`` for rows not admitted."""
    with connect(source_dir) as connection:
        admitted_sql = definition("admitted_observations")
        scores = dict(
            connection.sql(
                f"SELECT seq, composite_score FROM ({admitted_sql})"
            ).fetchall()
        )
    observations = [
        row | {"score": scores.get(row["seq"])}
        for row in read_rows(source_dir, "pair_observations")
    ]
    return sorted(observations, key=lambda row: row["seq"])


def average_and_growth(history: list[tuple[int, float | None]]) -> tuple[float, float]:
    """Return the time-decayed average and summed percentage change of (timestamp, score) pairs, in input order."""
    latest_ts = max(timestamp for timestamp, _ in history)
    weighted = [
        (math.exp((timestamp - latest_ts) / 36_000), score)
        for timestamp, score in history
    ]
    non_null_terms = [weight * score for weight, score in weighted if score is not None]
    average = (
        sum(non_null_terms) / sum(weight for weight, _ in weighted)
        if non_null_terms
        else 0.1
    )
    score_pairs = pairwise(score for _, score in history)
    return average, float(
        sum(
            (new - old) / old * 100
            for old, new in score_pairs
            if old and new is not None
        )
    )


class SequentialStore:
    def __init__(self, source_dir: str | None = None):
        self.tokens = {}
        self.shortlist = {}
        self.histories = defaultdict(list)
        self.deletions, self.blocked_mints = {}, set()
        if source_dir:
            self.deletions = {
                row["address"]: row for row in read_rows(source_dir, "deletion_log")
            }
            self.tokens = {
                row["id"]: row for row in read_rows(source_dir, "token_data")
            }
            self.shortlist = {
                row["id"]: row | {"promoted_at": None}
                for row in read_rows(source_dir, "shortlist")
            }
            for row in sorted(
                read_rows(source_dir, "score_snapshots"), key=lambda row: row["id"]
            ):
                self.histories[row["token_id"]].append(
                    (row["created_timestamp"], row["composite_score"])
                )

    def replay(self, observations: list[dict]) -> None:
        clock = -math.inf
        for observation in observations:
            clock = max(clock, observation["observed_ts"])
            self._write(observation, clock, clock)
            self._purge(clock)
            self._rescore(clock, [observation["id"]])

    def screen_live(
        self, observations: list[dict], blocked_mints: set[str], interval: int = 300
    ) -> None:
        self.blocked_mints, clock, last_ranked_window = blocked_mints, -math.inf, None
        for observation in observations:
            clock = max(clock, observation["observed_ts"])
            self._write(observation, clock, clock)
            self._purge(clock)
            self._rescore(clock, self.tokens)
            if last_ranked_window != clock // interval:
                last_ranked_window = clock // interval
                self._classify(clock)
                self._promote(clock)

    def screen(self, batch: list[dict], now: int) -> None:
        for observation in batch:
            self._write(observation, observation["observed_ts"], now)
        self._purge(now)
        self._rescore(now, self.tokens)
        self._classify(now)
        self._promote(now)

    def _write(self, observation: dict, snapshot_ts: int, now: int) -> None:
        if observation["score"] is None:
            return
        token_id = observation["id"]
        pair = {column: observation[column] for column in PAIR_COLUMNS}
        if token_id in self.tokens:
            self.tokens[token_id].update(pair, **{UPDATE_TIMESTAMP: now})
        else:
            self.tokens[token_id] = pair | {
                AVERAGE_SCORE: None,
                SCORE_GROWTH: None,
                PRIORITY: 0.0,
                UPDATE_TIMESTAMP: None,
            }
        self.histories[token_id].append((snapshot_ts, observation["score"]))

    def _purge(self, now: int) -> None:
        for token_id, token in sorted(self.tokens.items(), reverse=True):
            fdv = token["fdv"]
            liquidity = token["cur_liq_usd"]
            created_ts = token["created_timestamp"]
            ttl = (
                300
                if token[UPDATE_TIMESTAMP] is None
                else 3600 if fdv is not None and fdv < 10_000 else 172_800
            )
            is_illiquid = fdv and liquidity is not None and liquidity / fdv < 0.03
            if is_illiquid or (created_ts is not None and now - created_ts >= ttl):
                del self.tokens[token_id]
                self.histories.pop(token_id, None)
                self._log(token, is_illiquid, now)

    def _log(self, token: dict, is_illiquid: bool, now: int) -> None:
        age = (
            -1
            if token["created_timestamp"] is None
            else now - token["created_timestamp"]
        )
        causes = {
            "low_cap": token["fdv"] is not None
            and token["fdv"] < 10_000
            and age >= 3600,
            "never_updated": token[UPDATE_TIMESTAMP] is None and age >= 300,
            "illiquid": is_illiquid,
            "expired": True,
        }
        entry = {
            "address": token["address"],
            "cause": next(filter(causes.get, causes)),
            "delete_timestamp": now,
        }
        if (
            token["address"] is not None
            and self.deletions.get(token["address"], entry)["delete_timestamp"] <= now
        ):
            self.deletions[token["address"]] = entry

    def _rescore(self, now: int, token_ids) -> None:
        for token_id in self.tokens.keys() & token_ids:
            history = sorted(self.histories[token_id], key=lambda snapshot: snapshot[0])
            if len(history) >= 10 and now - history[-1][0] < 60:
                average, growth = average_and_growth(history)
                self.tokens[token_id].update(
                    {
                        AVERAGE_SCORE: average,
                        SCORE_GROWTH: growth,
                        UPDATE_TIMESTAMP: now,
                    }
                )

    def _classify(self, now: int) -> None:
        for token in self.tokens.values():
            if None not in (token[AVERAGE_SCORE], token[SCORE_GROWTH]) and token[
                PRIORITY
            ] not in (None, 5):
                score_class = 1 + sum(
                    token[AVERAGE_SCORE] >= threshold for threshold in (0.5, 0.7)
                )
                cap_class = 1 + sum(
                    (token["fdv"] or 0) >= threshold for threshold in (10_000, 20_000)
                )
                token.update(
                    {
                        PRIORITY: float(
                            TIERS[score_class, cap_class][token[SCORE_GROWTH] >= 100]
                        ),
                        UPDATE_TIMESTAMP: now,
                    }
                )

    def _promote(self, now: int) -> None:
        top_tier = [
            (token, (token["name"] or "").lower())
            for token in self.tokens.values()
            if token[PRIORITY] in (1, 2)
        ]
        counts = Counter(
            word
            for _, name in top_tier
            for word in name.split(" ")[:5]
            if len(word.encode()) >= 3
        )
        trending = [
            word
            for word, count in counts.items()
            if count > 1 and word not in STOP_WORDS
        ]
        for token, name in top_tier:
            if any(word in name for word in trending):
                token.update({PRIORITY: 0.5, UPDATE_TIMESTAMP: now})
        for token in self.tokens.values():
            if (
                token[PRIORITY] in (0.5, 1, 2)
                and token["token_address"] not in self.blocked_mints
            ):
                shortlist_row = token | {
                    SHORTLIST_PRIORITY: token[PRIORITY],
                    "promoted_at": now,
                }
                self.shortlist.setdefault(token["id"], shortlist_row)
                token.update({PRIORITY: 5.0, UPDATE_TIMESTAMP: now})


def assert_store_equals(store: Store, reference: SequentialStore) -> None:
    for name, table, rows in (
        ("token_data", TOKENS, reference.tokens),
        ("shortlist", SHORTLIST, reference.shortlist),
    ):
        expected = [[row[column] for column in table.columns] for row in rows.values()]
        assert_same_rows(store.read(name).collect(), expected)
    snapshots = store.read("score_snapshots")
    assert_same_rows(
        collect_by_key(
            snapshots, "id", "token_id", "created_timestamp", "composite_score"
        ).values(),
        [
            (token_id, *snapshot)
            for token_id, history in reference.histories.items()
            for snapshot in history
        ],
    )
