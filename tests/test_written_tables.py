"""Tests for job output tables and idempotent reruns."""

import json
from collections import defaultdict
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    NOW,
    collect_by_key,
    observations,
    snapshots,
    token,
    write_source,
)
from tests.comparison import assert_same_rows
from tokensieve.clock import HOUR
from tokensieve.functions.records import LITE_COLUMNS
from tokensieve.jobs import JOBS
from tokensieve.plans import feeds, lists, monitoring, quality
from tokensieve.schemas import OBSERVATIONS, VETTED_LISTS
from tokensieve.sources.store import Store

WRITTEN_TABLES = {
    "ingest_cycle_lite": ["token_data", "score_snapshots", "rejected_records"],
    "ingest_replay": ["token_data", "score_snapshots"],
    "purge_cascade": ["token_data", "score_snapshots"],
    "refresh_scores": ["token_data"],
    "classify_tokens": ["token_data"],
    "promote_shortlist": ["token_data", "shortlist"],
    "new_pairs_load": ["new_pairs", "quarantined_responses"],
    "feed_quarantine": ["quarantined_responses"],
    "batch_payload_export": ["payloads"],
    "store_import": ["token_data", "score_snapshots", "refused_score_snapshots"],
    "blacklist_merge": ["blacklist"],
    "deletion_log_merge": ["deletion_log"],
    "golden_silver_lists": ["golden_list", "silver_list"],
    "shortlist_safety": ["safety_verdicts", "whitelist"],
    "snapshot_compaction": ["hourly_scores"],
    "token_identity_history": ["identity_history"],
}


def written_payloads(store: Store) -> list[dict]:
    files = [
        file
        for folder in store.folders("payloads")
        for file in Path(urlparse(folder).path).glob("part-*")
    ]
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


@pytest.mark.parametrize("name", WRITTEN_TABLES)
def test_rerun_is_idempotent(spark, small, output, name):
    runs = []
    for _ in range(2):
        JOBS[name](spark, small, output)
        store = Store(spark, output)
        assert all(map(store.has, WRITTEN_TABLES[name]))
        runs.append([store.read(table).collect() for table in WRITTEN_TABLES[name]])
    for initial_rows, rerun_rows in zip(*runs, strict=True):
        assert_same_rows(rerun_rows, initial_rows)


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_payloads_deserialize_to_deduplicated_records(spark, output, tables, request):
    source = request.getfixturevalue(tables)
    batches = defaultdict(list)
    received_counts = defaultdict(int)
    for row in (
        feeds.batch_dedup_first(spark, source)
        .orderBy("arrival_id", "position")
        .collect()
    ):
        batches[row.batch_start].append(
            {
                name.replace("market_cap", "marketCap"): row[name]
                for name in LITE_COLUMNS
            }
        )
        received_counts[row.batch_start] += row.copies

    exported_rows = feeds.batch_payload_export(spark, source, output).collect()
    assert len(exported_rows) == len(batches)
    for row in exported_rows:
        expected = batches[row.batch_start]
        assert json.loads(row.payload) == {"tokens": expected}
        assert row[1:5] == (
            received_counts[row.batch_start],
            len(expected),
            expected[0]["id"],
            expected[-1]["id"],
        )
    stored_payloads = written_payloads(Store(spark, output))
    assert sorted(stored_payloads, key=repr) == sorted(
        (json.loads(row.payload) for row in exported_rows), key=repr
    )


def test_large_batch_exports_single_payload(spark, tmp_path, output):
    pairs_expr = "transform(sequence(1, 1000), n -> named_struct('id', string(id * 1000 + n))) AS pairs"
    arrivals_df = spark.range(510).selectExpr(
        "id AS arrival_id", f"{NOW * 1000} AS received_ms", pairs_expr
    )
    arrivals_df.write.parquet(str(tmp_path / "pair_arrivals.parquet"))
    exported_df = feeds.batch_payload_export(spark, str(tmp_path), output).drop(
        "payload"
    )
    assert exported_df.collect() == [(NOW, 510_000, 510_000, "1", "510000")]
    assert spark.read.text(f"{output}/payloads").count() == 1


def test_direct_spark_reads_return_no_duplicates_after_reruns(spark, tmp_path, output):
    rows = observations({}, {}, {"observed_ts": NOW + HOUR})
    arrivals = [
        {
            "arrival_id": n,
            "received_ms": (NOW + 5 * n) * 1000,
            "pairs": [{"id": f"t{n}"}],
        }
        for n in range(3)
    ]
    for count in (1, 1, 3, 3):
        source = write_source(
            tmp_path, pair_observations=rows[:count], pair_arrivals=arrivals[:count]
        )
        monitoring.observation_archive(spark, source, output)
        feeds.batch_payload_export(spark, source, output)
    assert collect_by_key(
        spark.read.parquet(f"{output}/observation_archive"), "seq", "obs_hour"
    ) == {1: 20, 2: 20, 3: 21}
    assert sorted(
        row.tokens[0].id for row in spark.read.json(f"{output}/payloads").collect()
    ) == ["t0", "t1", "t2"]


def test_archive_overwrites_only_hourly_partitions_in_input(spark, tmp_path, output):
    first = {"observed_ts": NOW, "name": "first"}
    second = {"observed_ts": NOW + 4 * HOUR, "name": "second"}
    for rows in (
        observations(first, first, second),
        observations(second | {"name": "corrected"}),
    ):
        report_df = monitoring.observation_archive(
            spark, write_source(tmp_path, pair_observations=rows), output
        )
    store = Store(spark, output)
    assert collect_by_key(store.read("observation_archive"), "obs_hour", "name") == {
        20: "first",
        0: "corrected",
    }
    assert store.read("observation_archive").columns == [
        *OBSERVATIONS.columns,
        "obs_date",
        "obs_hour",
    ]
    assert store.folders("observation_archive")[-1].endswith(
        "obs_date=2025-03-04/obs_hour=0"
    )
    assert collect_by_key(report_df, "obs_hour", "records", "resends") == {0: (1, 0)}


def test_import_rejects_invalid_and_orphaned_rows(spark, tmp_path, output):
    token_ids = "fits", "long", "FITS", None
    source = write_source(
        tmp_path,
        token_data=[token("fits", name="犬" * 255), token("long", name="x" * 256)],
        score_snapshots=[
            snapshots(token_id, [0.5], [NOW], index)[0]
            for index, token_id in enumerate(token_ids)
        ],
    )
    counts = collect_by_key(
        quality.store_import(spark, source, output),
        "table_name",
        "invalid",
        "orphaned",
        "rows_loaded",
    )
    assert (counts["token_data"], counts["score_snapshots"], counts["blacklist"]) == (
        (1, 0, 1),
        (0, 2, 2),
        (0, 0, 0),
    )
    store = Store(spark, output)
    assert collect_by_key(store.read("refused_token_data"), "id", "reasons") == {
        "long": "name:too_long"
    }
    for name, table in VETTED_LISTS.items():
        assert (
            store.has(name)
            and store.read(name).schema == table.schema
            and store.read(name).isEmpty()
        )


def test_import_of_malformed_export_does_not_commit(spark, tmp_path, output):
    source = write_source(tmp_path, token_data=[token("twice"), token("twice")])
    with pytest.raises(ValueError, match="repeats its key"):
        quality.store_import(spark, source, output)
    pq.write_table(pa.table({"id": [1]}), tmp_path / "token_data.parquet")
    with pytest.raises(
        ValueError, match="id is bigint, expected string; pair_type is missing"
    ):
        quality.store_import(spark, source, output)
    assert Store(spark, output).version == 0


def test_vetted_lists_have_independent_sequential_ids(spark, medium, output):
    lists.golden_silver_lists(spark, medium, output)
    for name, table in VETTED_LISTS.items():
        vetted_df = Store(spark, output).read(name)
        assert vetted_df.columns == list(table.columns)
        assert (
            sorted(collect_by_key(vetted_df, "id", "token_id"))
            == list(range(1000, 1000 + vetted_df.count()))
            != []
        )
