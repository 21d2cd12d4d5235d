"""Tests for job options passed through the Python API and the CLI."""

import json

import pytest

from tests.builders import (
    NOW,
    collect_by_key,
    observations,
    snapshots,
    token,
    write_source,
)
from tests.comparison import assert_matches_definition
from tokensieve import cli
from tokensieve.jobs import JOBS
from tokensieve.operators.constraints import conform_to_schema
from tokensieve.plans import feeds, fraud, lists, scores
from tokensieve.rules import DEFAULT_RULES
from tokensieve.schemas import AVERAGE_SCORE, METRICS, PRIORITY, SNAPSHOTS, TOKENS
from tokensieve.sources.store import read_table


@pytest.mark.parametrize(
    ("request_settings", "wanted"),
    [
        ({}, {"plain", "large"}),
        ({"chain_ids": [1], "require_mint_disabled": False}, {"elsewhere"}),
        (
            {
                "min_liquidity": 50,
                "min_market_cap": 500,
                "created_from": 9,
                "require_lp_burned": True,
            },
            {"large"},
        ),
        ({"max_liquidity": 5, "max_market_cap": 50, "created_until": 1}, {"plain"}),
    ],
)
def test_new_pairs_load_applies_request_filters(
    spark, tmp_path, request_settings, wanted
):
    base = {
        "id": "plain",
        "chain_id": 1399811149,
        "mint_authority": False,
        "freeze_authority": False,
    }
    base |= {"liquidityUSD": 5, "marketCapUSD": 50, "poolCreationBlockTimestamp": 1}
    large_overrides = {"id": "large", "liquidityPoolBurnPercentage": 97}
    large_overrides |= {
        "liquidityUSD": 50,
        "marketCapUSD": 500,
        "poolCreationBlockTimestamp": 9,
    }
    records = [
        base,
        base | large_overrides,
        base | {"id": "elsewhere", "chain_id": 1, "mint_authority": True},
    ]
    response = {
        "response_id": 1,
        "received_ms": 0,
        "body": json.dumps({"data": records}),
    }
    rules = DEFAULT_RULES.override(feed=request_settings)
    loaded_df = feeds.new_pairs_load(
        spark, write_source(tmp_path, feed_responses=[response]), rules=rules
    )
    assert {row.id for row in loaded_df.collect()} == wanted


def test_invalid_response_bodies_are_quarantined(spark, tmp_path):
    # Synthetic response bodies, deliberately corrupted for this test.
    expected_reasons = {
        '{"data": []} trailing': "malformed",
        '{"data": []}{"data": []}': "malformed",
        '{"data": []}, 1': "malformed",
        '{"data": []}] and more': "malformed",
        '{"data": [1,]}': "malformed",
        "{'data': []}": "malformed",
        '{"data": [NaN]}': "malformed",
        "\x0b": "malformed",
        "\r\n\t ": "empty",
        '"text"': "no_data",
        '[{"data": []}]': "no_data",
        '{"data": "[]"}': "no_data",
        '{"Data": []}': "no_data",
    }
    bodies = [*expected_reasons, ' {"data":\n[null, 1]}\n']
    responses = [
        {"response_id": i, "received_ms": 0, "body": body}
        for i, body in enumerate(bodies)
    ]
    quarantine_df = feeds.feed_quarantine(
        spark, write_source(tmp_path, feed_responses=responses)
    )
    assert collect_by_key(quarantine_df, "body", "reason") == expected_reasons


def test_duplicate_json_keys_use_last_value(spark, tmp_path):
    response = {
        "response_id": 1,
        "received_ms": 0,
        "body": '{"data": null, "data": [{"id": "old", "id": "new"}]}',
    }
    assert (
        feeds.last_pair(spark, write_source(tmp_path, feed_responses=[response]))
        .first()
        .id
        == "new"
    )


def test_blacklist_screen_can_block_on_pending_status(spark, tmp_path):
    entry = {
        "id": 1,
        "status": "pending",
        "address": "pool",
        "token_address": "suspect",
    }
    source = write_source(
        tmp_path,
        token_data=[token("a", token_address="suspect"), token("b")],
        blacklist=[entry],
    )
    assert collect_by_key(
        lists.blacklist_screen(spark, source), "id", "pending_entries"
    ) == {"a": 1, "b": 0}
    assert collect_by_key(
        lists.blacklist_screen(spark, source, blocking=["pending"]),
        "id",
        "pending_entries",
    ) == {"b": 0}


def test_history_scan_accepts_duplicate_and_unknown_ids(spark, tmp_path):
    history = snapshots("a", [0.1, 0.2], [NOW, NOW]) + snapshots(
        "b", [0.3], [NOW], first_id=3
    )
    source = write_source(
        tmp_path, token_data=[token("a"), token("b")], score_snapshots=history
    )
    ids_df = spark.createDataFrame([("a",), ("a",), ("unknown",)], "id string")
    assert collect_by_key(
        scores.token_history_scan(spark, source, ids=ids_df), "snapshot_id", "recency"
    ) == {1: 2, 2: 1}


def test_rug_pull_lookback_and_factor(spark, tmp_path):
    records = observations(
        *({"cur_liq_usd": liquidity} for liquidity in (1000.0, 400.0, 99.0))
    )
    source = write_source(tmp_path, pair_observations=records)

    def find_rug_pulls(**settings) -> dict:
        events_df = fraud.rug_pull_events(
            spark, source, rules=DEFAULT_RULES.override(scams=settings)
        )
        return collect_by_key(events_df, "seq", "peak_liq_usd")

    assert (
        find_rug_pulls(),
        find_rug_pulls(rug_lookback=1),
        find_rug_pulls(rug_factor=2),
    ) == ({3: 1000}, {}, {2: 1000})


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    input_df = spark.createDataFrame([(1, None)], "id long, composite_score double")
    assert [
        conform_to_schema(input_df, SNAPSHOTS).first()[metric] for metric in METRICS
    ] == [0, 0, 0, 0, 0, None]
    assert conform_to_schema(input_df, TOKENS).select(
        "id", PRIORITY, AVERAGE_SCORE
    ).first() == ("1", 0, None)


@pytest.mark.parametrize("name", ["observation_archive", "stream_price_candles"])
def test_results_do_not_depend_on_session_time_zone(spark, small, name):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    try:
        assert_matches_definition(JOBS[name](spark, small), name, small)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_cli_applies_now_and_rules_options(spark, tmp_path, output, capsys):
    source = write_source(
        tmp_path, token_data=[token("old", created_timestamp=NOW - 10), token("young")]
    )
    rules_path = tmp_path / "rules.toml"
    rules_path.write_text("[retention]\nmax_age = 15\n")
    cli.main(
        [
            "purge_cascade",
            "--input",
            source,
            "--output",
            output,
            "--now",
            str(NOW + 5),
            "--rules",
            str(rules_path),
        ]
    )
    assert [row.id for row in read_table(spark, output, "token_data").collect()] == [
        "young"
    ]
    assert "young" in capsys.readouterr().out


def test_cli_writes_report_table(spark, small, output):
    cli.main(
        [
            "price_candles",
            "--input",
            small,
            "--output",
            output,
            "--seconds",
            "300",
            "--show",
            "0",
        ]
    )
    assert_matches_definition(
        read_table(spark, output, "price_candles"), "price_candles", small
    )


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        (["--output", "out"], "--now"),
        (["--now", "1"], "--output"),
        (["--now", "1", "--output", "out", "--rules", "missing.toml"], "missing.toml"),
    ],
)
def test_cli_rejects_missing_or_invalid_options(options, complaint, capsys):
    with pytest.raises(SystemExit):
        cli.main(["screen_shortlist", "--input", "in", *options])
    assert complaint in capsys.readouterr().err.splitlines()[-1]


@pytest.mark.parametrize("name", JOBS)
def test_every_job_has_help(name, capsys):
    with pytest.raises(SystemExit):
        cli.main([name, "--help"])
    assert JOBS[name].__doc__.split()[0] in capsys.readouterr().out
