"""The steps of a screening cycle, run within a store transaction."""

from dataclasses import astuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tokensieve.functions.gate import is_admitted, rejection_conditions
from tokensieve.functions.retention import is_purgeable
from tokensieve.operators.history import (
    merge_summaries,
    rescore,
    select_scoring_inputs,
    summarize_snapshots,
    with_scores,
)
from tokensieve.operators.ingest import (
    select_token_ids,
    get_latest_observations,
    build_observation_snapshots,
    get_rejected_rows,
    upsert_tokens,
)
from tokensieve.operators.ranking import (
    boost_trending,
    assign_tiers,
    mark_promoted,
    get_new_shortlist_rows,
)
from tokensieve.operators.replay import Progress, replay
from tokensieve.operators.sequences import next_serial_id
from tokensieve.operators.skew import SaltedJoin
from tokensieve.rules import Rules
from tokensieve.schemas import AVERAGE_SCORE, SCORE_GROWTH
from tokensieve.sources.scratch import materialize
from tokensieve.sources.store import Store

REPLAYED_TABLES = ("token_data", "score_snapshots", "token_summaries")


def ingest(store: Store, observations: DataFrame, now: int, rules: Rules) -> DataFrame:
    """Filter, upsert, snapshot, purge and rescore. Writes rejected rows and snapshots; returns the tokens to write."""
    store.append(
        "rejected_observations",
        get_rejected_rows(observations, rejection_conditions(rules.gate)),
    )
    admitted = observations.where(is_admitted(rules.gate))
    upserted = materialize(
        upsert_tokens(store.read("token_data"), get_latest_observations(admitted), now)
    )
    return purge_and_rescore(store, upserted, admitted, now, rules)


def purge_and_rescore(
    store: Store, tokens: DataFrame, admitted: DataFrame, now: int, rules: Rules
) -> DataFrame:
    """Snapshot ``admitted`` observations, delete purged tokens' history, and return the remaining tokens rescored."""
    purged_ids = select_token_ids(tokens.where(is_purgeable(rules.retention, now)))
    new_snapshots = build_observation_snapshots(
        admitted,
        next_serial_id(store.read_highest("score_snapshots", "id")),
        rules.score,
    )
    retained = SaltedJoin(new_snapshots, ["token_id"], ["id"]).join(
        purged_ids, "left_anti"
    )
    history = select_scoring_inputs(
        store.delete_and_append("score_snapshots", purged_ids, retained)
    )
    if len(store.folders("score_snapshots")) > 1:
        # Rescoring scans the history up to four times, so materialize it to avoid reapplying deletes on each scan.
        history = materialize(history)
    return rescore(
        tokens.where(~is_purgeable(rules.retention, now)), history, now, rules.history
    )


def rank(tokens: DataFrame, now: int, rules: Rules) -> DataFrame:
    """Assign tiers, then boost tokens with a trending name."""
    return boost_trending(
        materialize(assign_tiers(tokens, now, rules.tiers)), now, rules.trends
    )


def promote(store: Store, tokens: DataFrame, now: int) -> None:
    """Append top-tier tokens to the shortlist, mark them as promoted, and overwrite ``token_data`` with all tokens."""
    store.append("shortlist", get_new_shortlist_rows(tokens, store.read("shortlist")))
    store.replace("token_data", mark_promoted(tokens, now))


def screen(store: Store, observations: DataFrame, now: int, rules: Rules) -> None:
    promote(store, rank(ingest(store, observations, now, rules), now, rules), now)


def track_progress_and_detect_late_data(
    store: Store, name: str, observations: DataFrame
) -> bool:
    """Update the ``seq`` high-water mark for ``name`` and return whether any row is at or below the previous mark."""
    min_seq, max_seq = observations.agg(F.min("seq"), F.max("seq")).first()
    if min_seq is None:
        return False
    high_water_mark = store.marks.get(f"{name}:seq", min_seq - 1)
    store.marks[f"{name}:seq"] = max(high_water_mark, max_seq)
    return min_seq <= high_water_mark


def replay_into(
    store: Store, observations: DataFrame, rules: Rules, full_refresh: bool = False
) -> None:
    """Apply observations record by record, resuming from the store's tables and clock unless ``full_refresh`` is set.

    Only changed tokens are written, and each is rescored from its stored summary.
    """
    if full_refresh:
        store.rewind(REPLAYED_TABLES, version=0)
    progress = Progress() if full_refresh else Progress(*store.marks.get("replay", ()))
    changes = replay(store.read("token_data"), progress, observations, rules)
    deleted_ids = select_token_ids(changes.erased)
    store.delete_and_append("score_snapshots", deleted_ids, changes.snapshots)

    summaries = summarize_snapshots(changes.snapshots, rules.history)
    if store.has("token_summaries"):
        updated_ids = select_token_ids(changes.written.where("NOT inserted"))
        existing = (
            store.read("token_summaries")
            .join(updated_ids, "token_id", "left_semi")
            .withColumn("part", lit(0))
        )
        partial_summaries = existing.unionByName(summaries.withColumn("part", lit(1)))
        summaries = merge_summaries(
            partial_summaries, ["token_id"], ["part"], rules.history
        )
    summaries = materialize(summaries)
    store.upsert("token_summaries", summaries, ["token_id"], deleted_ids)
    # Tokens are rescored on every write, so their history is never stale.
    store.upsert(
        "token_data",
        with_scores(changes.written, summaries, rules.history),
        ["id"],
        changes.erased,
    )
    store.marks["replay"] = astuple(changes.progress)


def get_replayed_tokens(store: Store) -> DataFrame:
    """Return the stored tokens with the ``seq`` range and count of their retained snapshots."""
    return (
        store.read("score_snapshots")
        .groupBy(col("token_id").alias("id"))
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            count("*").alias("snapshot_count"),
        )
        .join(store.read("token_data"), "id")
        .select(
            "id",
            "name",
            "fdv",
            "first_seq",
            "last_seq",
            "snapshot_count",
            AVERAGE_SCORE,
            SCORE_GROWTH,
        )
    )
