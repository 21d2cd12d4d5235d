"""End-to-end jobs that apply a feed to the stored tables and produce a shortlist."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from tokensieve.clock import BACKLOG_END, EXPORT_TIME, HOUR
from tokensieve.functions.conditions import is_true, matched_conditions_csv
from tokensieve.functions.gate import (
    is_admitted,
    is_admitted_lite,
    lite_rejection_conditions,
)
from tokensieve.functions.tiers import is_promotable, is_scored
from tokensieve.operators.batching import ARRIVAL_ORDER, explode_arrivals
from tokensieve.operators.history import rescore
from tokensieve.operators.ingest import (
    get_latest_updates,
    get_rejected_rows,
    upsert_tokens,
)
from tokensieve.operators.lookups import with_membership
from tokensieve.operators.skew import SaltedJoin
from tokensieve.plans.batcher import merge_into_batches, update_lite_snapshots
from tokensieve.plans.cycle import (
    ingest,
    rank,
    track_progress_and_detect_late_data,
    replay_into,
    get_replayed_tokens,
    screen,
)
from tokensieve.rules import DEFAULT_RULES, Rules
from tokensieve.schemas import (
    AVERAGE_SCORE,
    SCORE_GROWTH,
    PAIR_COLUMNS,
    PRIORITY,
    SHORTLIST_PRIORITY,
    UPDATE_TIMESTAMP,
)
from tokensieve.sources.intake import read_consumed_rows, consume_new_rows
from tokensieve.sources.scratch import materialize, scratch_scope
from tokensieve.sources.store import Store, read_table


def screen_shortlist(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    now: int = BACKLOG_END,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Ingest a batch of observations, rank the tokens and promote the top-ranked ones to the shortlist.

    Commits tokens, snapshots, the shortlist and rejected observations in one transaction. Returns the full shortlist.
    """
    store = Store(spark, output, seed=source)
    previous_shortlist = store.read("shortlist")
    with scratch_scope(), store.transaction():
        screen(store, consume_new_rows(store, source, "pair_observations"), now, rules)
    shortlist = with_membership(
        store.read("shortlist"), previous_shortlist, "was_listed"
    )
    columns = (
        "id",
        "name",
        "symbol",
        "fdv",
        "price_usd",
        AVERAGE_SCORE,
        SCORE_GROWTH,
        SHORTLIST_PRIORITY,
    )
    return shortlist.select(*columns, (~col("was_listed")).alias("newly_promoted"))


def scheduled_screening(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    start: int = EXPORT_TIME,
    end: int = BACKLOG_END,
    interval: int = HOUR,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Process a backlog incrementally, running one full screening per interval.

    Each run consumes the unprocessed observations timestamped before it, and the last run consumes all that remain.
    Runs commit independently, so a restarted job resumes from the first incomplete run. Returns the final shortlist.
    """
    if interval <= 0 or end <= start:
        raise ValueError("end must lie after start, and interval must be positive")
    store = Store(spark, output, seed=source)

    def run_screening(now: int) -> None:
        batch = consume_new_rows(
            store,
            source,
            "pair_observations",
            before=("observed_ts", now) if now < end else None,
        )
        previous_shortlist = store.read("shortlist")
        screen(store, batch, now, rules)
        newly_promoted = store.read("shortlist").join(
            previous_shortlist, "id", "left_anti"
        )
        store.append(
            "promotions",
            newly_promoted.select("id", lit(now).cast("long").alias("promoted_at")),
        )

    for now in [*range(start + interval, end, interval), end]:
        store.apply_once("schedule:now", now, partial(run_screening, now))
    shortlist = with_membership(
        store.read("shortlist"), store.read("token_data"), "still_stored"
    )
    columns = (
        "id",
        "name",
        "fdv",
        AVERAGE_SCORE,
        SCORE_GROWTH,
        SHORTLIST_PRIORITY,
        "promoted_at",
        "still_stored",
    )
    return shortlist.join(store.read("promotions"), "id", "left").select(*columns)


def ingest_cycle(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    now: int = BACKLOG_END,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Apply one batch of observations to the store: validate, upsert, snapshot, purge and rescore.

    Purge rules are evaluated once, against the batch's final values. Returns the retained tokens.
    """
    store = Store(spark, output, seed=source)
    with store.transaction():
        tokens = materialize(
            ingest(
                store, consume_new_rows(store, source, "pair_observations"), now, rules
            )
        )
        store.replace("token_data", tokens)
    return tokens.select(
        "id",
        "name",
        "fdv",
        "cur_liq_usd",
        AVERAGE_SCORE,
        SCORE_GROWTH,
        PRIORITY,
        UPDATE_TIMESTAMP,
        "snapshot_count",
        "inserted",
        "rescored",
    )


def ingest_cycle_lite(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    now: int = BACKLOG_END,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Apply the batched lite feed to the store: LP burn check, partial upsert, snapshot and rescore.

    Columns missing from the feed keep their values. No tokens are purged and no update timestamps are set. A
    five-second batch may span several runs. Returns all tokens.
    """
    store = Store(spark, output, seed=source)
    with store.transaction():
        records = explode_arrivals(consume_new_rows(store, source, "pair_arrivals"))
        added, superseded = merge_into_batches(
            store, "ingested_records", records, ARRIVAL_ORDER, rules.feed
        )
        rejected = get_rejected_rows(added, lite_rejection_conditions(rules.gate))
        store.upsert("rejected_records", rejected, [*ARRIVAL_ORDER], superseded)
        snapshots = update_lite_snapshots(
            store, "score_snapshots", added, superseded, ARRIVAL_ORDER, rules
        )
        updates = _get_changed_latest_records(
            store, added, superseded, rules
        ).withColumnRenamed("market_cap", "fdv")
        upserted = upsert_tokens(store.read("token_data"), updates, now=None)
        tokens = materialize(
            rescore(upserted, snapshots, now, rules.history, stamp=False)
        )
        store.replace("token_data", tokens)
    detail_columns = (
        "id",
        "name",
        "token_address",
        "twitter",
        "volume",
        "fdv",
        "price_usd",
    )
    return tokens.select(
        *detail_columns,
        AVERAGE_SCORE,
        SCORE_GROWTH,
        PRIORITY,
        UPDATE_TIMESTAMP,
        "snapshot_count",
        "inserted",
    )


def _get_changed_latest_records(
    store: Store, added: DataFrame, superseded: DataFrame | None, rules: Rules
) -> DataFrame:
    """Return each token's latest admitted record, unless it is the same record that was last applied."""
    changed = (added if superseded is None else added.unionByName(superseded)).where(
        is_admitted_lite(rules.gate)
    )
    latest_changes = changed.groupBy("id").agg(
        F.max(struct(*ARRIVAL_ORDER)).alias("furthest")
    )
    admitted = store.read("ingested_records").where(is_admitted_lite(rules.gate))
    latest_records = get_latest_updates(
        SaltedJoin(admitted, ["id"], ARRIVAL_ORDER).join(latest_changes), ARRIVAL_ORDER
    )
    return latest_records.where(struct(*ARRIVAL_ORDER) <= col("furthest"))


def ingest_replay(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild tokens and snapshots from an observation log, as if the purge had run after every record.

    Subsequent runs process new files incrementally. Late-arriving data triggers a full rebuild.
    """
    store = Store(spark, output)
    with scratch_scope(), store.transaction():
        observations = consume_new_rows(store, source, "pair_observations")
        if needs_rebuild := track_progress_and_detect_late_data(
            store, "replay", observations
        ):
            observations = materialize(read_consumed_rows(store, "pair_observations"))
        replay_into(store, observations, rules, needs_rebuild)
    return get_replayed_tokens(store)


def store_changes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    now: int = BACKLOG_END,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run one ingest cycle and publish its inserts, updates and deletes as a change feed for downstream replicas.

    Only pair columns are compared. Each change is appended to ``token_changes`` with the token's full new row.
    """
    store = Store(spark, output, seed=source)
    previous_tokens = store.read("token_data")
    with store.transaction():
        tokens = ingest(
            store, consume_new_rows(store, source, "pair_observations"), now, rules
        )
        changes = materialize(
            _diff_tokens(previous_tokens, store.replace("token_data", tokens))
        )
        store.append(
            "token_changes", changes.withColumn("changed_at", lit(now).cast("long"))
        )
    return changes.select(
        "id", "change", "changed_columns", "old_fdv", col("fdv").alias("new_fdv")
    )


def _diff_tokens(previous_tokens: DataFrame, current_tokens: DataFrame) -> DataFrame:
    is_inserted = isnull("old")
    is_deleted = isnull("is_kept")
    changed_columns = matched_conditions_csv(
        {name: ~col(f"old.{name}").eqNullSafe(col(name)) for name in PAIR_COLUMNS}
    )
    return (
        current_tokens.withColumn("is_kept", lit(True))
        .join(
            previous_tokens.select("id", struct(*PAIR_COLUMNS).alias("old")),
            "id",
            "full",
        )
        .select(
            when(is_inserted, "insert")
            .when(is_deleted, "delete")
            .otherwise("update")
            .alias("change"),
            when(~is_inserted & ~is_deleted, changed_columns).alias("changed_columns"),
            col("old.fdv").alias("old_fdv"),
            *current_tokens.columns,
        )
        .where("change != 'update' OR changed_columns != ''")
    )


def screening_funnel(
    spark: SparkSession,
    source: str,
    *,
    now: int = BACKLOG_END,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the observed tokens that pass each stage of a dry-run screening."""
    observations = read_table(spark, source, "pair_observations")
    dry_run_store = Store(spark, seed=source)
    with dry_run_store.transaction():
        ranked = rank(ingest(dry_run_store, observations, now, rules), now, rules)
    token_outcomes = (
        observations.where("id IS NOT NULL")
        .groupBy("id")
        .agg(bool_or(is_admitted(rules.gate)).alias("is_admitted"))
        .join(ranked.withColumn("is_retained", lit(True)), "id", "left")
        .transform(with_membership, dry_run_store.read("shortlist"), "was_listed")
    )
    stage_conditions = {
        "observed": lit(True),
        "admitted": col("is_admitted"),
        "retained": col("is_retained"),
        "scored": is_scored(),
        "qualified": is_promotable(),
        "promoted": ~col("was_listed"),
    }
    stages = []
    passed = lit(True)
    previous_count = lit(None)
    for stage_number, (stage, condition) in enumerate(
        stage_conditions.items(), start=1
    ):
        passed &= is_true(condition)
        token_count = count_if(passed)
        labels = lit(stage_number).alias("stage_number"), lit(stage).alias("stage")
        stages.append(
            struct(
                *labels,
                token_count.alias("tokens"),
                try_divide(token_count, previous_count).alias("pass_rate"),
            )
        )
        previous_count = token_count
    return token_outcomes.agg(array(*stages).alias("stages")).select(inline("stages"))
