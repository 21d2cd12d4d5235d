"""Tests for incremental runs against existing output, with late, duplicate and split input batches."""

import json

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    NOW,
    collect_by_key,
    publish_stream_file,
    observations,
    read_rows,
    token,
    write_file,
    write_source,
)
from tests.comparison import assert_matches_definition
from tokensieve.clock import DAY
from tokensieve.jobs import JOBS
from tokensieve.operators.ingest import get_latest_observations
from tokensieve.schemas import EXPORTED_TABLES, PRIORITY, SHORTLIST_PRIORITY
from tokensieve.session import setting
from tokensieve.sources.intake import consume_new_rows
from tokensieve.sources.store import Store, read_table
from tokensieve.streaming.runner import Pace


@pytest.fixture
def feed(tmp_path):
    """Create an input directory with empty store tables, where tests can publish feed files."""
    for table in EXPORTED_TABLES:
        write_file(tmp_path / "feed" / f"{table}.parquet", table, [])
    return tmp_path / "feed"


@pytest.mark.parametrize(
    ("name", "options"), [("ingest_cycle", {"now": NOW + 9}), ("ingest_replay", {})]
)
def test_late_file_is_applied_exactly_once(spark, feed, output, name, options):
    a, b, c = observations({"id": "a"}, {"id": "b"}, {"id": "c"})
    for file_index, rows in enumerate([[a, c], [b, c], [b]]):
        publish_stream_file(feed, "pair_observations", file_index, rows)
        result = JOBS[name](spark, str(feed), output, **options)
    assert collect_by_key(result, "id", "snapshot_count") == {"a": 1, "b": 1, "c": 1}


def test_growing_backlog_is_consumed_exactly_once(spark, feed, output):
    def consume(cutoff_seconds: int | None) -> list[int]:
        store = Store(spark, output)
        before = cutoff_seconds and ("observed_ts", NOW + cutoff_seconds)
        with store.transaction():
            return sorted(
                collect_by_key(
                    consume_new_rows(
                        store, str(feed), "pair_observations", before=before
                    ),
                    "seq",
                    "id",
                )
            )

    events = observations(
        *({"observed_ts": NOW + second} for second in (25, 5, 10, 9, 1, 2))
    )
    publish_stream_file(feed, "pair_observations", 0, events[:4])
    assert consume(10) == [2, 4]
    publish_stream_file(feed, "pair_observations", 1, events[3:5])
    assert consume(20) == [3, 5]
    publish_stream_file(feed, "pair_observations", 1, events[3:])
    assert consume(None) == [1, 6]
    assert consume(None) == []


def test_read_highest_finds_max_row_across_writes(spark, output):
    def make_df(*values: int):
        return spark.range(10).where(f"id IN ({', '.join(map(str, (-1, *values)))})")

    store = Store(spark, output)
    with store.transaction():
        store.append("numbers", make_df(1, 5))
        for deleted, added, expected_max in [
            ((), (7,), 7),
            ((7,), (2,), 5),
            ((5,), (), 2),
        ]:
            store.delete_and_append("numbers", make_df(*deleted), make_df(*added))
            assert (
                max(row.id for row in store.read_highest("numbers", "id").collect())
                == expected_max
            )


def test_latest_observations_looked_up_by_seq_count_all_writes(spark, tmp_path):
    events = observations(*({"id": "ab"[i % 2], "name": str(i)} for i in range(1000)))
    batch = read_table(
        spark,
        write_source(tmp_path, pair_observations=events + events[-1:]),
        "pair_observations",
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "4k"):
        assert collect_by_key(
            get_latest_observations(batch), "id", "name", "writes"
        ) == {"a": ("998", 500), "b": ("999", 501)}


def test_lite_batch_can_span_runs_out_of_order(spark, feed, output):
    def make_arrival(arrival_id: int, second: int, *names: str) -> dict:
        pairs = [{"id": name[0], "name": name} for name in names]
        return {
            "arrival_id": arrival_id,
            "received_ms": (NOW + second) * 1000,
            "pairs": pairs,
        }

    runs = [
        [make_arrival(2, 1, "a2", "b2"), make_arrival(5, 9, "c5")],
        [make_arrival(3, 2, "a3")],
        [make_arrival(1, 0, "b1", "c1")],
    ]
    for file_index, rows in enumerate(runs):
        publish_stream_file(feed, "pair_arrivals", file_index, rows)
        result = JOBS["ingest_cycle_lite"](spark, str(feed), output)
    assert collect_by_key(result, "id", "name", "snapshot_count") == {
        "a": ("a2", 1),
        "b": ("b1", 1),
        "c": ("c5", 2),
    }


def test_future_timestamp_does_not_drop_candles(spark, feed, output):
    events = observations(
        {"id": "a"},
        {"id": "ahead", "observed_ts": NOW + 3 * DAY},
        {"id": "b"},
        {"id": "a"},
    )
    for file_index, row in enumerate(events):
        publish_stream_file(feed, "pair_observations", file_index, [row])
    candles = JOBS["stream_price_candles"](
        spark, str(feed), output, pace=Pace(files_per_batch=1)
    )
    assert collect_by_key(candles, "id", "observations") == {"a": 2, "ahead": 1, "b": 1}


def test_later_batch_is_merged_into_existing_hourly_sketch(spark, feed, output):
    events = observations({"id": "a"}, {"id": "b"}, {"id": "b"}, {"id": "c"})
    for file_index, rows in enumerate([events[:2], events[2:], events[2:]]):
        publish_stream_file(feed, "pair_observations", file_index, rows)
        result = JOBS["approx_active_tokens"](spark, str(feed), output)
    assert {row[2:] for row in result.collect()} == {(4, 3)}


@pytest.mark.parametrize(
    "name", ["feed_quarantine", "new_pairs_load", "stream_feed_to_store"]
)
def test_redelivered_response_increments_delivery_count(spark, feed, output, name):
    for file_index in range(2):
        publish_stream_file(
            feed,
            "feed_responses",
            file_index,
            [{"response_id": 1, "received_ms": 0, "body": "<html>"}],
        )
        JOBS[name](spark, str(feed), output)
    assert collect_by_key(
        Store(spark, output).read("quarantined_responses"), "response_id", "deliveries"
    ) == {1: 2}


def test_feed_scan_parses_equivalent_numbers_and_preserves_session_config(
    spark, tmp_path
):
    body = json.dumps({"data": [{"buys": "N"}] * 4}).replace('"N"', "%s") % (
        "12",
        "12.0",
        "1.2e1",
        "1.25e1",
    )
    source = write_source(
        tmp_path, feed_responses=[{"response_id": 1, "received_ms": 0, "body": body}]
    )
    assert collect_by_key(
        JOBS["pair_feed_scan"](spark, source), "position", "buys"
    ) == {1: 12, 2: 12, 3: 12, 4: None}
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_shortlist_safety_reads_current_store_state(spark, tmp_path, output):
    source = write_source(
        tmp_path,
        token_data=[
            token(
                "original",
                created_timestamp=NOW - 9,
                token_address="own",
                **{PRIORITY: 1.0},
            )
        ],
        shortlist=[token("purged", token_address="gone", **{SHORTLIST_PRIORITY: 1.0})],
        pair_observations=observations(
            *(
                {
                    "id": "copy",
                    "address": "pool-copy",
                    "fdv": 30_000.0,
                    "volume": 100.0 * n,
                }
                for n in range(10)
            ),
            {"id": "pulled", "name": "Other", "token_address": "gone"},
            {
                "id": "pulled",
                "name": "Other",
                "token_address": "gone",
                "cur_liq_usd": 1.0,
            },
        ),
        holder_reports=[
            {"report_id": report_id, "address": f"pool-{name}", "reported_ts": NOW}
            for report_id, name in enumerate(("original", "copy", "purged"))
        ],
    )
    JOBS["screen_shortlist"](spark, source, output, now=NOW + 20)
    JOBS["blacklist_merge"](spark, source, output)
    assert collect_by_key(
        JOBS["shortlist_safety"](spark, source, output), "id", "warnings", "whitelisted"
    ) == {
        "original": ("", True),
        "copy": ("copycat", False),
        "purged": ("blacklisted,copycat", False),
    }


@pytest.mark.parametrize(
    "name",
    [
        "stream_token_state",
        "stream_token_upsert",
        "stream_price_candles",
        "stream_coverage_sessions",
    ],
)
def test_single_new_row_has_bounded_write_amplification(
    spark, medium, feed, tmp_path, output, name
):
    events = sorted(read_rows(medium, "pair_observations"), key=lambda row: row["seq"])
    now = max(row["observed_ts"] for row in events)
    publish_stream_file(feed, "pair_observations", 0, events)
    JOBS[name](spark, str(feed), output)
    existing_files = set(tmp_path.glob("output/*/write=*/*.parquet"))

    new_events = observations(
        {"seq": events[-1]["seq"] + 1, "observed_ts": now, "created_timestamp": now}
    )
    publish_stream_file(feed, "pair_observations", 1, new_events)
    assert_matches_definition(JOBS[name](spark, str(feed), output), name, str(feed))
    new_files = set(tmp_path.glob("output/*/write=*/*.parquet")) - existing_files
    assert 0 < sum(pq.read_metadata(file).num_rows for file in new_files) <= 4
