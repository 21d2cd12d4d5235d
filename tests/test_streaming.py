"""Test that streaming jobs match their reference SQL regardless of batching, arrival order and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import publish_stream_file, observations, read_rows, write_file
from tests.comparison import assert_matches_definition, assert_same_rows
from tokensieve.definitions import QUERIES
from tokensieve.jobs import JOBS
from tokensieve.plans.feeds import batch_payload_export
from tokensieve.plans.steps import admission_gate
from tokensieve.schemas import EXPORTED_TABLES, TABLES
from tokensieve.sources.folders import Folder
from tokensieve.sources.store import Store
from tokensieve.streaming.runner import Pace

STREAMED_TABLES = {
    **{name: ["pair_observations"] for name in JOBS if name.startswith("stream_")},
    "stream_batch_export": ["pair_arrivals"],
    "stream_feed_to_store": ["feed_responses"],
    "stream_running_scores": ["score_snapshots"],
    "stream_holder_ledger": ["trades"],
    "stream_holder_join": ["holder_reports", "pair_observations"],
}
# These jobs resume from saved state on ordered input and replay the log on out-of-order input.
ORDER_SENSITIVE = (
    "stream_token_state",
    "stream_shortlist_alerts",
    "stream_liquidity_alerts",
)
FILE_BY_FILE = Pace(files_per_batch=1)
PIECES = 3


def split_table(source: str, table: str, in_order: bool) -> list[list[dict]]:
    rows = sorted(read_rows(source, table), key=lambda row: row[TABLES[table].key])
    if not in_order:
        random.Random(0).shuffle(rows)
    return [
        rows[len(rows) * index // PIECES : len(rows) * (index + 1) // PIECES]
        for index in range(PIECES)
    ]


def crash_while_publishing(monkeypatch, after: bool) -> None:
    """Inject a failure just before the store commit, or just after it but before Spark checkpoints the batch."""
    create_file = Folder.create_file

    def failing_create_file(folder, name, text):
        if after:
            create_file(folder, name, text)
        raise RuntimeError("stopped")

    monkeypatch.setattr(Folder, "create_file", failing_create_file)


def assert_side_tables_match(
    spark, job_name: str, store: Store, result_df, source: str
) -> None:
    if job_name == "stream_batch_export":
        exported_df = batch_payload_export(spark, source)
        assert_same_rows(
            store.read("payloads").select("payload").collect(),
            exported_df.select("payload").collect(),
        )
    if job_name == "stream_token_upsert":
        rejected_df = (
            admission_gate(spark, source).where("NOT admitted").select("seq", "reasons")
        )
        assert_same_rows(
            store.read("rejected_observations").select("seq", "reasons").collect(),
            rejected_df.collect(),
        )
    snapshot_tables = {
        "stream_token_state": "score_snapshots",
        "stream_feed_to_store": "lite_snapshots",
    }
    if job_name in snapshot_tables:
        snapshots_df = store.read(snapshot_tables[job_name])
        counts_df = snapshots_df.groupBy("token_id").count()
        assert_same_rows(
            counts_df.collect(), result_df.select("id", "snapshot_count").collect()
        )
        assert snapshots_df.select("id").distinct().count() == snapshots_df.count()


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize(
    ("name", "in_order"),
    [
        *((name, False) for name in STREAMED_TABLES if name in QUERIES),
        *((name, True) for name in ORDER_SENSITIVE),
    ],
)
def test_batching_late_data_and_restart_preserve_results(
    spark, awkward, tmp_path, output, monkeypatch, name, in_order
):
    feed_dir = tmp_path / "feed"
    for table in {*EXPORTED_TABLES, "pool_launches"}.difference(STREAMED_TABLES[name]):
        write_file(feed_dir / f"{table}.parquet", table, read_rows(awkward, table))
    for table in STREAMED_TABLES[name]:
        for file_number, rows in enumerate(split_table(awkward, table, in_order)):
            publish_stream_file(feed_dir, table, file_number, rows)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        crash_while_publishing(patch, after=True)
        JOBS[name](spark, str(feed_dir), output, pace=FILE_BY_FILE)
    result_df = JOBS[name](spark, str(feed_dir), output, pace=FILE_BY_FILE)

    assert Store(spark, output).version == PIECES
    assert_matches_definition(result_df, name, awkward)
    assert_side_tables_match(spark, name, Store(spark, output), result_df, awkward)


def test_uncommitted_batch_is_replayed_on_restart(spark, tmp_path, output, monkeypatch):
    rows = observations({"price_usd": 1.0}, {"price_usd": 2.0})
    publish_stream_file(tmp_path, "pair_observations", 0, rows[:1])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        crash_while_publishing(patch, after=False)
        JOBS["stream_price_candles"](spark, str(tmp_path), output)
    publish_stream_file(tmp_path, "pair_observations", 1, rows[1:])
    candles_df = JOBS["stream_price_candles"](spark, str(tmp_path), output)
    assert candles_df.select("open_price", "close_price", "observations").collect() == [
        (1.0, 2.0, 2)
    ]


def test_polling_stream_commits_while_running(spark, tmp_path, output):
    (tmp_path / "pair_observations.parquet").mkdir()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            JOBS["stream_coverage_sessions"],
            spark,
            str(tmp_path),
            output,
            pace=Pace(poll_seconds=1),
        )
        try:
            for file_number, observation in enumerate(observations({}, {}), 1):
                publish_stream_file(
                    tmp_path, "pair_observations", file_number, [observation]
                )
                deadline = time.monotonic() + 120
                while Store(spark, output).version < file_number:
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.2)
                assert (
                    Store(spark, output).read("coverage_sessions").first().observations
                    == file_number
                )
        finally:
            for query in spark.streams.active:
                query.stop()


def test_missing_input_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="pair_observations"):
        JOBS["stream_token_state"](spark, str(tmp_path / "missing"))


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_without_input_files_returns_no_rows(spark, tmp_path, name):
    for table in STREAMED_TABLES[name]:
        (tmp_path / f"{table}.parquet").mkdir()
    for table in EXPORTED_TABLES.keys() - STREAMED_TABLES[name]:
        write_file(tmp_path / f"{table}.parquet", table, [])
    assert JOBS[name](spark, str(tmp_path)).collect() == []
