"""Compare screening with a sequential reference model, and test crash recovery and reruns."""

import pytest
from pyspark.sql.functions import col

from tests.builders import NOW, collect_by_key, observations, read_rows, write_source
from tests.comparison import assert_matches_definition, assert_same_rows
from tests.sequential import (
    SequentialStore,
    assert_store_equals,
    read_scored_observations,
)
from tests.writes import count_copied_values
from tokensieve.clock import BACKLOG_END, HOUR
from tokensieve.plans import cycle, screening, steps
from tokensieve.schemas import TOKENS
from tokensieve.sources.store import Store


class Stopped(Exception):
    """Raised to simulate the job being killed."""


def crash_before_token_write(monkeypatch, crash_ts: int) -> None:
    """Crash the run at ``crash_ts`` after it writes snapshots and the shortlist, but before it writes tokens."""
    original_mark_promoted = cycle.mark_promoted

    def mark_promoted_or_crash(tokens, now):
        if now == crash_ts:
            raise Stopped
        return original_mark_promoted(tokens, now)

    monkeypatch.setattr(cycle, "mark_promoted", mark_promoted_or_crash)


def test_screening_recovers_from_crash_and_is_idempotent(
    spark, medium, output, monkeypatch
):
    model = SequentialStore(medium)
    model.screen(read_scored_observations(medium), BACKLOG_END)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        crash_before_token_write(patch, BACKLOG_END)
        screening.screen_shortlist(spark, medium, output)
    assert Store(spark, output).version == 0

    for _ in range(2):
        screening.screen_shortlist(spark, medium, output)
        assert_store_equals(Store(spark, output), model)
    rejected = collect_by_key(
        Store(spark, output).read("rejected_observations"), "seq", "reasons"
    )
    assert rejected == collect_by_key(
        steps.admission_gate(spark, medium).where("NOT admitted"), "seq", "reasons"
    )


def test_individual_steps_on_shared_output_match_full_screening(spark, awkward, output):
    for job in (
        screening.ingest_cycle,
        steps.classify_tokens,
        steps.trend_boost,
        steps.promote_shortlist,
    ):
        job(spark, awkward, output, now=BACKLOG_END)
    model = SequentialStore(awkward)
    model.screen(read_scored_observations(awkward), BACKLOG_END)
    assert_store_equals(Store(spark, output), model)


def test_schedule_resumes_from_first_incomplete_run(spark, medium, output, monkeypatch):
    model, pending = SequentialStore(medium), read_scored_observations(medium)
    for now in range(NOW + HOUR, BACKLOG_END + 1, HOUR):
        model.screen(
            [row for row in pending if row["observed_ts"] < now or now == BACKLOG_END],
            now,
        )
        pending = [row for row in pending if row["observed_ts"] >= now]

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        crash_before_token_write(patch, NOW + 3 * HOUR)
        screening.scheduled_screening(spark, medium, output)
    assert Store(spark, output).version == 2
    result_df = screening.scheduled_screening(spark, medium, output)

    assert Store(spark, output).version == 5
    assert_store_equals(Store(spark, output), model)
    expected = [
        row | {"still_stored": row["id"] in model.tokens}
        for row in model.shortlist.values()
    ]
    assert_same_rows(
        result_df.collect(),
        [[row[column] for column in result_df.columns] for row in expected],
    )


def test_extended_schedule_processes_each_observation_exactly_once(
    spark, tmp_path, output
):
    records = observations(
        {"observed_ts": NOW + 5}, {"observed_ts": NOW + 15}, {"observed_ts": NOW + 1}
    )
    source = write_source(tmp_path, pair_observations=records[:2])
    screening.scheduled_screening(
        spark, source, output, start=NOW, end=NOW + 10, interval=10
    )
    write_source(tmp_path, pair_observations=records)
    screening.scheduled_screening(
        spark, source, output, start=NOW, end=NOW + 20, interval=10
    )
    assert collect_by_key(
        Store(spark, output).read("score_snapshots"), "id", "seq"
    ) == {1000: 1, 1001: 2, 1002: 3}


def test_schedule_does_not_copy_backlog(spark, tmp_path, output, monkeypatch):
    records = observations(*({"observed_ts": NOW + i % 20} for i in range(200)))
    source = write_source(tmp_path, pair_observations=records)
    copy_counts = count_copied_values(monkeypatch)
    screening.scheduled_screening(
        spark, source, output, start=NOW, end=NOW + 20, interval=10
    )
    assert sorted(
        collect_by_key(Store(spark, output).read("score_snapshots"), "seq", "id")
    ) == list(range(1, 201))
    assert 0 < copy_counts["website"] < 20


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_replay_matches_purging_after_every_record(spark, output, tables, request):
    source = request.getfixturevalue(tables)
    screening.ingest_replay(spark, source, output)
    model = SequentialStore()
    model.replay(read_scored_observations(source))
    assert model.tokens
    assert_store_equals(Store(spark, output), model)


def test_token_first_seen_at_five_minutes_old_is_kept_in_batch_but_purged_in_replay(
    spark, tmp_path
):
    seen_late = {"created_timestamp": NOW - 299}
    source = write_source(
        tmp_path, pair_observations=observations(seen_late, seen_late)
    )
    assert screening.ingest_cycle(spark, source, now=NOW + 2).count() == 1
    assert screening.ingest_replay(spark, source).count() == 0


@pytest.mark.parametrize("job", [steps.token_upsert, steps.snapshot_append])
def test_growing_feed_is_processed_incrementally(spark, small, tmp_path, output, job):
    records = sorted(read_rows(small, "pair_observations"), key=lambda row: row["seq"])
    initial_tables = {
        name: read_rows(small, name) for name in ("token_data", "score_snapshots")
    }
    for num_records in (300, 300, len(records)):
        result_df = job(
            spark,
            write_source(
                tmp_path, pair_observations=records[:num_records], **initial_tables
            ),
            output,
        )
    assert_matches_definition(result_df, job.__name__, small)


def test_change_records_contain_full_new_row(spark, small, output):
    screening.store_changes(spark, small, output)
    store = Store(spark, output)
    upserts_df = store.read("token_changes").where(col("change") != "delete")
    tokens_df = store.read("token_data").join(upserts_df, "id", "left_semi")
    assert not tokens_df.isEmpty()
    assert_same_rows(upserts_df.select(*TOKENS.columns).collect(), tokens_df.collect())


def test_shortlist_is_sorted_by_priority(spark, awkward):
    shortlist = [
        (row.vip_priority_level, row.id)
        for row in steps.promote_shortlist(spark, awkward).collect()
    ]
    assert shortlist == sorted(
        shortlist, key=lambda row: (row[0] is None, row[0] or 0, row[1])
    )
