"""Test reports against small hand-computed cases covering ties, nulls and boundary values."""

import pytest

from tests.builders import NOW, observations, snapshots, token, write_source
from tests.comparison import assert_same_rows
from tokensieve.clock import HOUR
from tokensieve.jobs import JOBS
from tokensieve.rules import DEFAULT_RULES
from tokensieve.schemas import AVERAGE_SCORE, SCORE_GROWTH, PRIORITY


@pytest.fixture
def report(spark, tmp_path):
    def run_job(job_name: str, options: dict | None = None, **tables) -> list:
        return JOBS[job_name](
            spark, write_source(tmp_path, **tables), **(options or {})
        ).collect()

    return run_job


def make_pool_reports(
    column: str, *shares: float | None, address: str = "pool-a", first_id: int = 0
) -> list[dict]:
    """Build holder reports for one pool at ten-second intervals."""
    return [
        {
            "report_id": first_id + n,
            "address": address,
            "reported_ts": NOW + 10 * n,
            "holders": n,
            column: share,
        }
        for n, share in enumerate(shares)
    ]


def test_constant_score_at_threshold_never_changes_tier(report):
    rules = DEFAULT_RULES.override(score={"unknown_score": 0.7})
    rows = observations(
        *(
            {"volume": None, "fdv": 10_000.0, "observed_ts": NOW + 37 * n}
            for n in range(60)
        )
    )
    actual = report("tier_timeline", {"rules": rules}, pair_observations=rows)
    assert actual == [("a", 10, 1, None, NOW + 333, None, 51)]


def test_backtest_horizon_is_exactly_one_hour(report):
    prices = [(0, 0.00001), (1, 0.001), (HOUR, 0.00075), (HOUR + 1, 0.00001)]
    follow_ups = (
        {"observed_ts": NOW + 10 + delay, "price_usd": price, "ignored": True}
        for delay, price in prices
    )
    actual = report(
        "tier_backtest", pair_observations=observations(*[{}] * 10, *follow_ups)
    )
    assert_same_rows(actual, [(3, 1, 1, 1, 0, 1.5, 1.5)])


def test_survival_curve_counts_late_entries_and_exits_in_same_minute(report):
    samples = [("a", 0, 150), ("a", 60, 149), ("b", 0, 150), ("b", 119, None)]
    samples += [("c", 120, 1), ("d", 0, 150), ("d", 300, 150)]
    rows = [
        {"id": token_id, "observed_ts": NOW + age, "cur_liq_usd": liquidity}
        for token_id, age, liquidity in samples
    ]
    undated_row = {"id": "e", "created_timestamp": None, "cur_liq_usd": 1}
    actual = report(
        "survival_curve", pair_observations=observations(*rows, undated_row)
    )
    assert_same_rows(actual, [(1, 3, 1, 2 / 3), (2, 2, 1, 1 / 3)])


def test_threshold_sweep_admits_boundary_and_null_values(report):
    at_threshold = {"lp_burned_perc": 97, "init_liq_quote": 60}
    rows = observations(
        *[at_threshold] * 9,
        {"lp_burned_perc": None},
        {"ignored": True, "cur_liq_usd": 1},
    )
    actual = {
        row[:2]: row[2:] for row in report("threshold_sweep", pair_observations=rows)
    }
    assert (len(actual), actual[97, 60], actual[99, 60], actual[97, 80]) == (
        24,
        (10, 1, 1, 1),
        (1, 1, 0, 0),
        (1, 1, 0, 0),
    )


def test_purge_regret_counts_pools_observed_strictly_after_deletion(report):
    deletions = [
        {"address": address, "cause": "low_cap", "delete_timestamp": NOW + 1}
        for address in "wxyz"
    ]
    quotes = [
        ("w", 90_000, 9000),
        ("x", 20_000, 600),
        ("x", 20_000, 600),
        ("y", 30_000, None),
    ]
    rows = observations(
        *(
            {"address": address, "fdv": fdv, "cur_liq_usd": usd}
            for address, fdv, usd in quotes
        )
    )
    assert report("purge_regret", deletion_log=deletions, pair_observations=rows) == [
        ("low_cap", 4, 2, 1, 0.25, 30_000.0)
    ]


def test_cohorts_ignore_nulls_and_interpolate_median(report):
    shared_fields = {"from_pump": True, "from_moonshot": True, "dex_i": None}
    tokens = [
        token("a", fdv=1, **shared_fields, **{AVERAGE_SCORE: 0.5, PRIORITY: 0.5}),
        token("b", fdv=4, **shared_fields, **{PRIORITY: 5}),
        token("c", fdv=None, cur_liq_usd=None, **shared_fields),
    ]
    groups = [(origin, dex) for origin in ("pump", "all") for dex in ("unknown", "all")]
    expected = [(*group, 3, 1, 1, 1, 0.5, 3000.0, 2.5) for group in groups]
    assert_same_rows(report("launch_cohorts", token_data=tokens), expected)


def test_leaderboard_breaks_ties_by_observation_count_then_id(report):
    counts = [
        (0, "b", 10),
        (0, "a", 10),
        (0, "c", 11),
        (0, "d", 9),
        (1, "b", 10),
        (3, "b", 10),
    ]
    rows = [
        {"id": token_id, "observed_ts": NOW + hour * HOUR}
        for hour, token_id, count in counts
        for _ in range(count)
    ]
    actual = sorted(report("hourly_leaderboard", pair_observations=observations(*rows)))
    expected_ranks = [
        ("c", 1, None),
        ("a", 2, None),
        ("b", 3, None),
        ("b", 1, 3),
        ("b", 1, None),
    ]
    assert [(row.id, row.place, row.previous_place) for row in actual] == expected_ranks


def test_whale_move_at_threshold_is_detected_across_invalid_reports(report):
    shares = make_pool_reports("top10_holders_supply_perc", 3.2, None, 104, 8.2, 3.3)
    assert report("whale_moves", holder_reports=shares * 2) == [
        (3, "pool-a", NOW + 30, "buy", 3.2, 8.2, 30, 3)
    ]


def test_developer_dump_requires_share_above_threshold_to_halve(report):
    prices = [(20, 1.0), (21, 2.0), (30, 0.0), (30, 3.0), (30, 4.0)]
    rows = observations(
        *({"observed_ts": NOW + delay, "price_usd": price} for delay, price in prices)
    )
    shares = make_pool_reports("dev_holding_supply_perc", 3.75, 0, 4, 2)
    actual = report("developer_dumps", holder_reports=shares, pair_observations=rows)
    assert actual == [(3, "pool-a", NOW + 30, 4.0, 2.0, 1.0, 3.0)]


def test_insider_bands_use_first_valid_report(report):
    quotes = [(9, 1, 0), (10, 100, None), (11, 200, 6)]
    rows = observations(
        *(
            {"observed_ts": NOW + delay, "fdv": fdv, "cur_liq_usd": usd}
            for delay, fdv, usd in quotes
        )
    )
    shares = make_pool_reports("insider_wallets_supply_perc", -1, 100, 5)
    assert report(
        "insider_outcomes", holder_reports=shares, pair_observations=rows
    ) == [(50, 1, 1, 0, 2.0)]


def test_insider_exit_requires_minimum_prior_share(report):
    column = "insider_wallets_supply_perc"
    shares = make_pool_reports(column, 0, 10, 1, 50, 0) + make_pool_reports(
        column, 9.9, 0, address="never", first_id=9
    )
    rows = observations(
        {"observed_ts": NOW + 20},
        {"observed_ts": NOW + 21, "fdv": 10_000, "cur_liq_usd": None},
    )
    actual = report(
        "insider_exit_recovery", holder_reports=shares, pair_observations=rows
    )
    assert actual == [("pool-a", NOW + 20, 10.0, 5000.0, 10_000.0, False)]


def test_copycat_detection_excludes_pools_with_same_mint(report):
    tokens = [
        token("b", name="Moon Cat"),
        token("c", name="moon cat"),
        token("a", name=" MOON  cat", created_timestamp=None, token_address=None),
        token("d", name="moon\tcat", token_address="other"),
    ]
    assert report("copycat_tokens", token_data=tokens) == [
        ("a", " MOON  cat", "b", None, 3)
    ]


def test_rising_words_must_exceed_previous_hour_count(report):
    names = [
        (-1, "cat dog"),
        (-HOUR, "cat"),
        (0, "Cat DOG dog"),
        (HOUR - 1, "cat dog"),
        (5, None),
        (5, "the"),
    ]
    tokens = [
        token(str(n), name=name, created_timestamp=NOW + delay)
        for n, (delay, name) in enumerate(names)
    ]
    expected = [(NOW - HOUR, "cat", 2, 0, 1.0), (NOW, "dog", 2, 1, 0.5)]
    assert_same_rows(report("rising_words", token_data=tokens), expected)


def test_store_audit_reports_all_inconsistencies(report):
    tokens = [
        token("null", **{PRIORITY: None}),
        token("half", **{PRIORITY: 5, AVERAGE_SCORE: 0.5}),
        token("sound", **{PRIORITY: 5, AVERAGE_SCORE: 0.5, SCORE_GROWTH: 0}),
    ]
    history = snapshots("null", [0.5] * 10, range(10)) + snapshots(
        "sound", [0.5], [0], first_id=99
    )
    actual = report(
        "store_audit",
        token_data=tokens,
        shortlist=[token("null"), token("sound")],
        score_snapshots=history,
    )
    assert {
        key: sorted(row.finding for row in actual if row.id == key)
        for key in ("null", "half", "sound")
    } == {
        "null": ["bad_priority", "listed_not_promoted", "score_missing"],
        "half": ["half_scored", "no_history", "promoted_not_listed", "ranked_unscored"],
        "sound": [],
    }


def test_key_and_domain_checks_use_exact_matching(report):
    rows = observations(
        {"name": "犬" * 255}, {"id": "A", "name": "x" + " " * 255}, {"id": None}
    )
    history = (
        snapshots("a ", [0, 0], [9, 3])
        + snapshots(None, [0], [0], 5)
        + snapshots("a", [0], [0], 6)
    )
    tables = {
        "pair_observations": rows,
        "token_data": [token("a")],
        "blacklist": [{"id": 7, "status": "Pending", "address": "pool"}],
        "score_snapshots": history,
    }
    key_violations = [
        ("token_data", "duplicate", "a", 1, 1),
        ("token_data", "null_key", "", 0, 1),
    ]
    domain_violations = [
        ("pair_observations", 2, "name", "too_long", 256),
        ("pair_observations", 3, "id", "not_null", None),
        ("blacklist", 7, "status", "not_allowed", 7),
        ("blacklist", 7, "token_address", "not_null", None),
    ]
    assert_same_rows(report("primary_key_check", **tables), key_violations)
    assert_same_rows(report("domain_check", **tables), domain_violations)
    assert report("foreign_key_check", **tables) == [("a ", 2, 1, 9)]
