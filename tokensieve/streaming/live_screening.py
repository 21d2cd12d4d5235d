"""Streaming version of the end-to-end screening pipeline."""

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tokensieve.clock import MINUTE
from tokensieve.functions.gate import is_admitted
from tokensieve.functions.tiers import is_promotable
from tokensieve.operators.history import count_snapshots_per_token
from tokensieve.operators.ingest import (
    select_token_ids,
    find_purgeable_tokens,
    get_deletion_log_updates,
    build_pool_deletions,
    upsert_tokens,
)
from tokensieve.operators.live import screen_log
from tokensieve.operators.ranking import mark_promoted
from tokensieve.operators.replay import Progress
from tokensieve.operators.sequences import next_serial_id
from tokensieve.operators.skew import SaltedJoin
from tokensieve.plans.cycle import purge_and_rescore, rank
from tokensieve.rules import DEFAULT_RULES, Rules
from tokensieve.schemas import AVERAGE_SCORE, CONFIRMED, PRIORITY, SHORTLIST_PRIORITY
from tokensieve.sources.scratch import materialize
from tokensieve.sources.store import Store
from tokensieve.streaming.runner import AVAILABLE_NOW, Pace, run_in_order

SCREENED_TABLES = (
    "token_data",
    "score_snapshots",
    "shortlist",
    "promotions",
    "deletion_log",
)


def stream_screening(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    interval: int = 5 * MINUTE,
    blocking: Sequence[str] = (CONFIRMED,),
    pace: Pace = AVAILABLE_NOW,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run streaming screening on the stored tables, logging every purge and excluding confirmed scams from promotion.

    Tokens are purged and rescored after every observation, using the maximum ``observed_ts`` so far as the current
    event time. Ranking runs after the first observation and whenever event time enters a new ``interval``. A token
    whose mint has a blacklist entry with a ``blocking`` status is ranked but not promoted. Returns one row for each
    token, shortlist entry and logged deletion.
    """
    store = Store(spark, output, seed=source)

    def process_batch(observations: DataFrame, full_replay: bool) -> None:
        initial_version = store.marks.setdefault("screening:began", store.version)
        if full_replay:
            store.rewind(SCREENED_TABLES, initial_version)
        blacklist_entries = store.read("blacklist").where(col("status").isin(*blocking))
        blocked_mints = blacklist_entries.select(
            "token_address", lit(True).alias("is_blocked")
        ).distinct()
        if full_replay or "screening:progress" not in store.marks:
            if (first_seq := observations.agg(F.min("seq")).first()[0]) is None:
                return
            progress = _run_initial_screening(
                store, observations.where(col("seq") == first_seq), blocked_mints, rules
            )
            observations = observations.where(col("seq") > first_seq)
        else:
            progress = Progress(*store.marks["screening:progress"])

        stored_tables = store.read("token_data"), store.read("score_snapshots")
        screening = screen_log(
            *stored_tables, blocked_mints, progress, observations, interval, rules
        )
        changes = screening.changes
        store.delete_and_append(
            "score_snapshots", select_token_ids(changes.erased), changes.snapshots
        )
        store.upsert("token_data", changes.written, ["id"], changes.erased)
        _write_promotions_and_deletions(
            store, screening.promotions, screening.deletions
        )
        store.marks["screening:progress"] = astuple(changes.progress)

    run_in_order(source, store, "screening", process_batch, pace)
    return _read_inventory(store)


def _run_initial_screening(
    store: Store, first_observation: DataFrame, blocked_mints: DataFrame, rules: Rules
) -> Progress:
    """Apply the first observation with a full screening cycle, which brings all stored tokens up to date."""
    progress = Progress(None, next_serial_id(store.read("score_snapshots"))).after(
        first_observation, rules
    )
    admitted = first_observation.where(is_admitted(rules.gate))
    now = progress.clock
    upserted = materialize(
        upsert_tokens(
            store.read("token_data"), admitted.withColumn("writes", lit(1)), now
        )
    )
    ranked = materialize(
        rank(purge_and_rescore(store, upserted, admitted, now, rules), now, rules)
    )
    with_block_flag = SaltedJoin(ranked, ["token_address"], ["id"]).join(
        blocked_mints, "left"
    )
    unblocked = with_block_flag.where("is_blocked IS NULL")
    store.replace(
        "token_data",
        mark_promoted(unblocked, now).unionByName(with_block_flag.where("is_blocked")),
    )
    promotions = unblocked.where(is_promotable()).withColumnRenamed(
        PRIORITY, SHORTLIST_PRIORITY
    )
    deletions = build_pool_deletions(
        find_purgeable_tokens(upserted, now, rules.retention), now
    )
    _write_promotions_and_deletions(
        store, promotions.withColumn("promoted_at", lit(now).cast("long")), deletions
    )
    return progress


def _write_promotions_and_deletions(
    store: Store, promotions: DataFrame, deletions: DataFrame
) -> None:
    new_promotions = materialize(
        promotions.join(store.read("shortlist"), "id", "left_anti")
    )
    store.append("shortlist", new_promotions)
    store.append("promotions", new_promotions.select("id", "promoted_at"))
    store.upsert(
        "deletion_log",
        get_deletion_log_updates(store.read("deletion_log"), deletions),
        ["address"],
    )


def _read_inventory(store: Store) -> DataFrame:
    def to_inventory_rows(
        table_name: str, df: DataFrame, key_column: str, *columns: str
    ) -> DataFrame:
        return df.select(
            lit(table_name).alias("table_name"),
            col(key_column).alias("row_id"),
            *columns,
        )

    tokens_with_counts = store.read("token_data").join(
        count_snapshots_per_token(store.read("score_snapshots")), "id", "left"
    )
    shortlist = store.read("shortlist").join(
        store.read("promotions", "id string, promoted_at long"), "id", "left"
    )
    metric_columns = "fdv", AVERAGE_SCORE, PRIORITY
    token_rows = to_inventory_rows(
        "token_data",
        tokens_with_counts.fillna({"snapshot_count": 0}),
        "id",
        *metric_columns,
        "snapshot_count",
    )
    shortlist_rows = to_inventory_rows(
        "shortlist",
        shortlist.withColumnRenamed(SHORTLIST_PRIORITY, PRIORITY),
        "id",
        *metric_columns,
        "promoted_at",
    )
    deletion_rows = to_inventory_rows(
        "deletion_log",
        store.read("deletion_log"),
        "address",
        "cause",
        "delete_timestamp",
    )
    return token_rows.unionByName(shortlist_rows, allowMissingColumns=True).unionByName(
        deletion_rows, allowMissingColumns=True
    )
