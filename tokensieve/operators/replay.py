"""Replay a log against the store as if the purge ran after every record, without looping over records.

An age rule stays true once the clock reaches it, so only the last purge between two writes of a token matters.
If the token has a low market cap, is illiquid or has expired at that purge, all of its writes so far are deleted.
After the last such purge, each insert is deleted as never updated until one stays within the age limit up to the
next write. That insert and all later writes are retained.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit

from tokensieve.functions.conditions import any_true
from tokensieve.functions.gate import is_admitted
from tokensieve.functions.retention import is_purgeable, purge_causes
from tokensieve.functions.scores import snapshot_metrics
from tokensieve.operators.ingest import get_latest_updates, upsert_tokens
from tokensieve.operators.lookups import with_membership
from tokensieve.operators.timeline import (
    Timeline,
    running_max,
    adjacent_row,
    running_sum,
)
from tokensieve.rules import RetentionRules, Rules
from tokensieve.schemas import FIRST_SERIAL_ID, METRICS, UPDATE_TIMESTAMP
from tokensieve.sources.scratch import materialize

PURGE_INPUTS = ("id", "created_timestamp", "fdv", "cur_liq_usd")


@dataclass(frozen=True)
class Progress:
    """Checkpoint of how far the log has been applied. ``clock`` is the maximum ``observed_ts`` so far."""

    clock: int | None = None
    next_snapshot_id: int = FIRST_SERIAL_ID

    def after(self, observations: DataFrame, rules: Rules) -> "Progress":
        clock = greatest(F.max("observed_ts"), lit(self.clock))
        clock, write_count = observations.agg(
            clock, count_if(is_admitted(rules.gate))
        ).first()
        return Progress(clock, self.next_snapshot_id + write_count)


@dataclass(frozen=True)
class ChangeSet:
    """The changes that a log batch makes to the store.

    ``erased`` holds the ids of stored tokens that were purged with their history, even if they were later reinserted.
    ``written`` holds the new rows of the tokens that were written and retained, with their previous scores.
    """

    erased: DataFrame
    written: DataFrame
    snapshots: DataFrame
    progress: Progress


def replay(
    tokens: DataFrame, progress: Progress, observations: DataFrame, rules: Rules
) -> ChangeSet:
    """Apply the next log batch in ``seq`` order, processing only tokens that are written or purgeable by its end."""
    end_progress = progress.after(observations, rules)
    writes = materialize(_get_timestamped_writes(observations, progress, rules))
    flagged = with_membership(tokens, writes.select("id").distinct(), "seen")
    affected = materialize(
        flagged.where(
            col("seen") | is_purgeable(rules.retention, lit(end_progress.clock))
        )
    )
    # A stored token is treated as a write with a null seq, which sorts first.
    events = writes.unionByName(
        affected.select(*PURGE_INPUTS, UPDATE_TIMESTAMP), allowMissingColumns=True
    )
    unpurged = materialize(
        _filter_unpurged_writes(events, end_progress.clock, rules.retention)
    )
    retained_ids = unpurged.where("seq IS NULL").select("id")
    new_writes = unpurged.where("seq IS NOT NULL")

    write_stats = new_writes.groupBy("id").agg(
        count("*").alias("writes"), F.max("clock").alias("clock")
    )
    updates = (
        get_latest_updates(observations.where(is_admitted(rules.gate)))
        .drop("writes")
        .join(write_stats, "id")
    )
    written = upsert_tokens(
        affected.join(retained_ids, "id", "left_semi"), updates, col("clock")
    )
    return ChangeSet(
        affected.join(retained_ids, "id", "left_anti").select("id"),
        written,
        as_snapshots(new_writes),
        end_progress,
    )


def as_snapshots(writes: DataFrame) -> DataFrame:
    return writes.selectExpr(
        "snapshot_id AS id",
        "id AS token_id",
        *METRICS,
        "clock AS created_timestamp",
        "seq"
    )


def build_clock_timeline(
    observations: DataFrame, progress: Progress, rules: Rules
) -> Timeline:
    """Score the log and add the clock before and at each observation. Rejected observations also advance the clock."""
    log = observations.withColumns(
        {"admitted": is_admitted(rules.gate), **snapshot_metrics(rules.score)}
    )
    clock_before = greatest("seen_before", lit(progress.clock))
    return (
        Timeline.of(log, [], ["seq"])
        .forward(
            seen_before=running_max("observed_ts").excluding_own_row(),
            number=running_sum(col("admitted").cast("int")),
        )
        .with_columns(
            clock_before=clock_before,
            clock=greatest(clock_before, "observed_ts"),
            snapshot_id=col("number") + (progress.next_snapshot_id - 1),
        )
    )


def _get_timestamped_writes(
    observations: DataFrame, progress: Progress, rules: Rules
) -> DataFrame:
    writes = build_clock_timeline(observations, progress, rules).rows.where("admitted")
    return writes.select(
        "seq", *PURGE_INPUTS, *METRICS, "clock_before", "clock", "snapshot_id"
    )


def _filter_unpurged_writes(
    writes: DataFrame, final_clock: int | None, rules: RetentionRules
) -> DataFrame:
    causes = purge_causes(rules, coalesce("next_write.clock_before", lit(final_clock)))
    is_purged_if_inserted = causes.pop("never_updated")
    return (
        Timeline.of(writes, ["id"], ["seq"])
        .backward(next_write=adjacent_row("clock_before"))
        .backward(erased=running_max(any_true(causes)))
        .where("NOT erased")
        .forward(established=running_max(~is_purged_if_inserted))
        .rows.where("established")
        .select("id", "seq", "snapshot_id", "clock", *METRICS)
    )
