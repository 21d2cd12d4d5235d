"""Compare live screening with a reference model that purges, rescores and ranks one record at a time."""

import random

import pytest

from tests.builders import (
    NOW,
    collect_by_key,
    publish_stream_file,
    observations,
    read_rows,
    snapshots,
    token,
    write_file,
    write_source,
)
from tests.comparison import assert_same_rows
from tests.sequential import (
    SequentialStore,
    assert_store_equals,
    read_scored_observations,
)
from tests.writes import count_copied_values
from tokensieve.schemas import EXPORTED_TABLES, PRIORITY, SHORTLIST_PRIORITY
from tokensieve.sources.store import Store
from tokensieve.streaming.live_screening import stream_screening
from tokensieve.streaming.runner import Pace


def assert_matches_model(spark, result_df, source: str, output: str) -> SequentialStore:
    model = SequentialStore(source)
    blacklisted = {
        row["token_address"]
        for row in read_rows(source, "blacklist")
        if row["status"] == "confirmed"
    }
    model.screen_live(read_scored_observations(source), blacklisted)
    assert_store_equals(Store(spark, output), model)
    tables = {
        "token_data": {
            key: row | {"snapshot_count": len(model.histories[key])}
            for key, row in model.tokens.items()
        },
        "shortlist": {
            key: row | {PRIORITY: row[SHORTLIST_PRIORITY]}
            for key, row in model.shortlist.items()
        },
        "deletion_log": model.deletions,
    }
    expected = [
        (name, key, *map(row.get, result_df.columns[2:]))
        for name in tables
        for key, row in tables[name].items()
    ]
    assert_same_rows(result_df.collect(), expected)
    return model


def test_backlog_output_matches_reference_model(spark, medium, output):
    model = assert_matches_model(
        spark, stream_screening(spark, medium, output), medium, output
    )
    assert len({row["promoted_at"] for row in model.shortlist.values()}) > 5


@pytest.mark.usefixtures("either_plan")
def test_output_is_unaffected_by_batching_restarts_and_late_files(
    spark, awkward, tmp_path, output
):
    for table in EXPORTED_TABLES:
        write_file(tmp_path / f"{table}.parquet", table, read_rows(awkward, table))
    records = sorted(
        read_rows(awkward, "pair_observations"), key=lambda row: row["observed_ts"]
    )
    records = [row | {"seq": seq} for seq, row in enumerate(records)]
    for file_index, batch in enumerate(
        [records[300:800], records[:300], records[800:]]
    ):
        publish_stream_file(
            tmp_path,
            "pair_observations",
            file_index,
            random.Random(0).sample(batch, len(batch)),
        )
        result_df = stream_screening(
            spark, str(tmp_path), output, pace=Pace(files_per_batch=1)
        )
    assert_matches_model(spark, result_df, str(tmp_path), output)


def test_shortlist_excludes_scams_but_counts_their_trends_and_orphaned_snapshots(
    spark, tmp_path, output
):
    high_cap = {"fdv": 30_000.0, "cur_liq_usd": 9000.0}
    scam = {"token_address": "badpump"}

    def make_burst(token_id: str, name: str, ts: int, **overrides) -> list[dict]:
        return [
            high_cap
            | {
                "id": token_id,
                "name": name,
                "created_timestamp": ts,
                "observed_ts": ts,
                **overrides,
            }
        ] * 10

    records = [
        *make_burst("first", "Moon Cat", NOW + 10),
        *make_burst("scam", "Dog Days", NOW + 310, **scam),
        *make_burst("alone", "Moon Rock", NOW + 320),
        *make_burst("follower", "Dog Star", NOW + 610),
        high_cap
        | {"id": "heir", "created_timestamp": NOW + 400, "observed_ts": NOW + 620},
        {"id": None, "observed_ts": NOW + 910},
    ]
    source = write_source(
        tmp_path,
        pair_observations=observations(*records),
        token_data=[
            token("unscored", name="Moon", **high_cap, **scam, **{PRIORITY: 1.0})
        ],
        score_snapshots=snapshots(
            "heir", [0.2, 0.4, None] * 3, range(NOW - 100, NOW + 1700, 200)
        ),
        blacklist=[{"id": 1, "status": "confirmed", "address": "pool", **scam}],
    )
    result_df = stream_screening(spark, source, output)
    assert_matches_model(spark, result_df, source, output)
    assert collect_by_key(
        result_df.where("table_name = 'shortlist'"), "row_id", PRIORITY, "promoted_at"
    ) == {
        "first": (0.5, NOW + 310),
        "alone": (1.0, NOW + 610),
        "follower": (0.5, NOW + 910),
        "heir": (2.0, NOW + 910),
    }


def test_string_columns_are_copied_only_for_writes_that_affect_output(
    spark, tmp_path, output, monkeypatch
):
    high_cap = {"fdv": 30_000.0, "cur_liq_usd": 9000.0}
    records = [
        high_cap
        | {"name": f"Name {n}", "address": f"pool-{n}", "token_address": f"{n}pump"}
        for n in range(400)
    ]
    records[20]["cur_liq_usd"] = 1.0
    source = write_source(tmp_path, pair_observations=observations(*records))
    copy_counts = count_copied_values(monkeypatch)
    model = assert_matches_model(
        spark, stream_screening(spark, source, output), source, output
    )
    assert (list(model.deletions), model.shortlist["a"]["name"]) == (
        ["pool-20"],
        "Name 299",
    )
    assert all(
        0 < copy_counts[column] < 40
        for column in ("name", "address", "token_address", "website")
    )
