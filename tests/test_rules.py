"""Hand-computed test cases for the admission, scoring, retention, tier and trend rules."""

import pytest

from tests.builders import (
    NOW,
    collect_by_key,
    observations,
    snapshots,
    token,
    write_source,
)
from tests.sequential import TIERS
from tokensieve.plans import names, scores, steps
from tokensieve.rules import DEFAULT_RULES, STOP_WORDS, Rules
from tokensieve.schemas import (
    AVERAGE_SCORE,
    SCORE_GROWTH,
    METRICS,
    PRIORITY,
    UPDATE_TIMESTAMP,
)


def test_admission_gate_rejects_only_incomplete_or_known_unsafe_records(
    spark, tmp_path
):
    cases = [
        ({}, ""),
        ({"id": None}, "no_id"),
        ({"init_liq_timestamp": None}, "incomplete"),
        ({"ignored": None, "mint_authority": None, "freeze_authority": None}, ""),
        ({"ignored": True, "freeze_authority": True}, "ignored,freeze_authority"),
        ({"lp_burned_perc": 96.99}, "low_burn"),
        ({"lp_burned_perc": 97.0}, ""),
        ({"lp_burned_perc": None}, ""),
        ({"init_liq_quote": 59.99}, "thin_launch"),
        ({"init_liq_quote": 60.0}, ""),
        ({"dex_i": 1, "token_address": "abcPuMp"}, "foreign_pump"),
        ({"dex_i": 1, "token_address": "abcpump ", "init_liq_quote": 1.0}, ""),
        ({"dex_i": None, "init_liq_quote": 1.0}, ""),
    ]
    source = write_source(
        tmp_path, pair_observations=observations(*(overrides for overrides, _ in cases))
    )
    actual = collect_by_key(
        steps.admission_gate(spark, source), "seq", "admitted", "reasons"
    )
    assert actual == {
        seq: (not reasons, reasons) for seq, (_, reasons) in enumerate(cases, 1)
    }


def test_scores_treat_zero_divisors_and_nulls_differently(spark, tmp_path):
    cases = [
        ({}, (1.5, 0.05, 2, 5, 0.5, 0.6375)),
        ({"sells_count": 0}, (1.5, 0.05, 0, 5, 0.5, 0.4875)),
        ({"buys_count": None}, (1.5, 0.05, 1, 5, 0.5, 0.4875)),
        ({"volume": None}, (1.5, 0.1, 2, 5, 0.5, 0.1)),
        ({"init_liq_usd": 0.0, "init_liq_token": None}, (0, 0.05, 2, 0, 0, 0.275)),
        ({"fdv": 0.0, "volume": None}, (1.5, 0, 2, 0, 0.5, 0.4125)),
        ({"volume": -5000.0}, (1.5, -1, 2, 5, 0.5, -1.9875)),
        (
            {
                "cur_liq_usd": 3000.0,
                "fdv": 20_000.0,
                "volume": 5000.0,
                "price_usd": 0.002,
            },
            (3, 0.25, 2, 20, 2, 1),
        ),
    ]
    source = write_source(
        tmp_path, pair_observations=observations(*(overrides for overrides, _ in cases))
    )
    actual = collect_by_key(steps.observation_scores(spark, source), "seq", *METRICS)
    assert actual == {
        seq: pytest.approx(metrics) for seq, (_, metrics) in enumerate(cases, 1)
    }


def test_purge_rules_at_threshold_boundaries(spark, tmp_path):
    tokens = [
        token("young and small", fdv=9999.0, created_timestamp=NOW - 3599),
        token("low_cap", fdv=9999.0, created_timestamp=NOW - 3600),
        token("just inserted", created_timestamp=NOW - 299, **{UPDATE_TIMESTAMP: None}),
        token("never_updated", created_timestamp=NOW - 300, **{UPDATE_TIMESTAMP: None}),
        token("on the floor", fdv=10_000.0, cur_liq_usd=300.0),
        token("illiquid", fdv=10_000.0, cur_liq_usd=299.0, **{PRIORITY: 5.0}),
        token("worthless", fdv=0.0, cur_liq_usd=0.0),
        token("nearly expired", fdv=10_000.0, created_timestamp=NOW - 172_799),
        token("expired", fdv=10_000.0, created_timestamp=NOW - 172_800),
        token("undated", created_timestamp=None, **{UPDATE_TIMESTAMP: None}),
    ]
    causes = collect_by_key(
        steps.purge_candidates(spark, write_source(tmp_path, token_data=tokens)),
        "id",
        "cause",
    )
    assert causes == {
        cause: cause for cause in ("low_cap", "never_updated", "illiquid", "expired")
    }


def test_rescoring_requires_ten_snapshots_including_a_recent_one(spark, tmp_path):
    history = [0.2, 0.4, 0.2, 0.0, 0.5, 0.5, 0.5, 0.5, 0.5, 1.0]
    timestamps = [NOW - 3600 * hours_ago for hours_ago in range(9, -1, -1)]
    source = write_source(
        tmp_path,
        token_data=[
            token(name, **{AVERAGE_SCORE: 0.9, SCORE_GROWTH: 7.0})
            for name in ("fresh", "stale", "short", "unknown")
        ],
        score_snapshots=[
            *snapshots("fresh", history, [ts - 59 for ts in timestamps]),
            *snapshots("stale", history, [ts - 60 for ts in timestamps], first_id=100),
            *snapshots("short", history[1:], timestamps[1:], first_id=200),
            *snapshots("unknown", [None] * 10, timestamps, first_id=300),
        ],
    )
    assert collect_by_key(
        steps.refresh_scores(spark, source), "id", AVERAGE_SCORE, SCORE_GROWTH
    ) == {
        "fresh": pytest.approx((0.486408, 100 - 50 - 100 + 100), abs=1e-6),
        "stale": (0.9, 7.0),
        "short": (0.9, 7.0),
        "unknown": (0.1, 0.0),
    }
    statuses = collect_by_key(scores.snapshot_stats(spark, source), "id", "status")
    assert statuses == {
        "fresh": "eligible",
        "stale": "stale",
        "short": "too_few",
        "unknown": "eligible",
    }


def test_every_class_combination_maps_to_expected_tier(spark, tmp_path):
    averages = {1: 0.499, 2: 0.5, 3: 0.7}
    caps = {1: None, 2: 10_000.0, 3: 20_000.0}
    tokens, expected = [], {}
    for (score_class, cap_class), tiers in TIERS.items():
        for growth, tier in zip((99.9, 100.0), tiers, strict=True):
            name = f"{score_class} {cap_class} {growth}"
            tokens.append(
                token(
                    name,
                    fdv=caps[cap_class],
                    **{AVERAGE_SCORE: averages[score_class], SCORE_GROWTH: growth},
                )
            )
            expected[name] = tier
    assert (
        collect_by_key(
            steps.classify_tokens(spark, write_source(tmp_path, token_data=tokens)),
            "id",
            PRIORITY,
        )
        == expected
    )


def test_trend_boost_matches_literal_substrings(spark, tmp_path):
    boosted = [
        "Moon Dog",
        "moon cat",
        "Honeymoon",
        "zap zap",
        "犬 犬",
        "柴犬",
        "d_g d_g",
        "a b c d e f MOON",
    ]
    not_boosted = [
        "The Ape",
        "The Owl",
        "dig",
        "1 2 3 4 5 late",
        "6 7 8 9 0 late",
        "café",
        "cafe",
        "ab ab",
        "mo",
    ]
    tokens = [
        token(name, name=name, **{PRIORITY: 1.0}) for name in boosted + not_boosted
    ]
    source = write_source(
        tmp_path,
        token_data=[*tokens, token("third tier", name="Moon Rat", **{PRIORITY: 3.0})],
    )
    words = collect_by_key(
        names.trending_words(spark, source), "word", "frequency", "tokens"
    )
    assert words == {"moon": (2, 2), "zap": (2, 1), "犬": (2, 1), "d_g": (2, 1)}
    assert collect_by_key(
        steps.trend_boost(spark, source).where("boosted"), "id", PRIORITY
    ) == dict.fromkeys(boosted, 0.5)


def test_names_are_split_on_single_spaces_and_lowercased_by_unicode_rules(
    spark, tmp_path
):
    source = write_source(
        tmp_path, token_data=[token("a", name=" İI  ΟΔΟΣ A\tB\xa0C sixth")]
    )
    words = collect_by_key(names.name_words(spark, source), "position", "word")
    assert words == {1: "", 2: "i\u0307i", 3: "", 4: "οδος", 5: "a\tb\xa0c"}


def test_jobs_apply_toml_rule_overrides(spark, tmp_path):
    (tmp_path / "rules.toml").write_text(
        '[gate]\nmin_burn = 90\n[trends]\nstop_words = ["moon"]\n'
    )
    rules = Rules.from_toml(str(tmp_path / "rules.toml"))
    source = write_source(
        tmp_path,
        pair_observations=observations({"lp_burned_perc": 90.0}),
        token_data=[token("a", name="The Moon")],
    )
    assert steps.admission_gate(spark, source, rules=rules).first().admitted
    assert collect_by_key(
        names.stopword_filter(spark, source, rules=rules), "id", "word"
    ) == {"a": "the"}
    assert rules.score == DEFAULT_RULES.score


@pytest.mark.parametrize("sections", [{"gates": {}}, {"gate": {"max_burn": 1}}])
def test_unknown_rule_settings_are_rejected(sections):
    with pytest.raises(ValueError, match="no setting named"):
        DEFAULT_RULES.override(**sections)


def test_stop_words_are_sorted_unique_and_meet_min_length():
    assert list(STOP_WORDS) == sorted(set(STOP_WORDS))
    assert len(STOP_WORDS) == 123 and min(map(len, STOP_WORDS)) == 3
