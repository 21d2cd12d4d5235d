"""Apply a log batch to a store that is purged and rescored after every record and ranked at fixed intervals.

The computation does not loop over records or rankings. A token's *state* is its row between two consecutive writes,
and a stored row is its initial state. A state's scores, purge time and the rankings it spans are all derived from the
token's own writes and the clock. Only the trending boost depends on other tokens, and one join computes it for all
rankings.

There is one state per write, so states carry only the numeric columns needed to purge, score and rank them. Names,
addresses and other columns are joined back on ``seq`` at the step that needs them, for the remaining states only.

The store must have been fully screened beforehand, so that no stored token has a pending rescore.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tokensieve.functions.conditions import any_true, first_matched_condition, is_true
from tokensieve.functions.gate import is_admitted
from tokensieve.functions.retention import (
    has_reached_age,
    is_purgeable,
    purge_causes,
    purge_deadline,
)
from tokensieve.functions.scores import snapshot_metrics
from tokensieve.functions.tiers import in_top_tier, is_promotable, is_scored, tier
from tokensieve.functions.times import floor_to
from tokensieve.operators import history
from tokensieve.operators.lookups import with_membership
from tokensieve.operators.picks import first_per_key, last_per_key
from tokensieve.operators.replay import (
    PURGE_INPUTS,
    ChangeSet,
    Progress,
    as_snapshots,
    build_clock_timeline,
)
from tokensieve.operators.sequences import as_of_join
from tokensieve.operators.skew import SaltedJoin
from tokensieve.operators.timeline import (
    Timeline,
    last_non_null,
    adjacent_row,
    running_count,
    running_sum,
)
from tokensieve.operators.trends import find_recurring_words, match_words_in_names
from tokensieve.rules import Rules
from tokensieve.schemas import (
    AVERAGE_SCORE,
    SCORE_GROWTH,
    METRICS,
    PAIR_COLUMNS,
    PRIORITY,
    PROMOTED,
    SHORTLIST_PRIORITY,
    UPDATE_TIMESTAMP,
    TRENDING,
    UNRANKED,
)
from tokensieve.sources.scratch import materialize

WRITE_INPUTS = (
    "seq",
    *PURGE_INPUTS,
    "composite_score",
    "clock_before",
    "clock",
    "snapshot_id",
    "ranking",
)
DERIVED_COLUMNS = (AVERAGE_SCORE, SCORE_GROWTH, PRIORITY, UPDATE_TIMESTAMP)


@dataclass(frozen=True)
class Screening:
    """The changes to tokens and snapshots, each token's first promotion, and each pool's last deletion."""

    changes: ChangeSet
    promotions: DataFrame
    deletions: DataFrame


def screen_log(
    tokens: DataFrame,
    snapshots: DataFrame,
    blocked_mints: DataFrame,
    progress: Progress,
    observations: DataFrame,
    interval: int,
    rules: Rules,
) -> Screening:
    """Apply observations in ``seq`` order, ranking after each one that advances the clock into a new ``interval``."""
    end_progress = progress.after(observations, rules)
    triggers_ranking = floor_to("clock", interval) != floor_to("clock_before", interval)
    timeline = build_clock_timeline(observations, progress, rules).with_columns(
        ranks=triggers_ranking
    )
    log = materialize(
        timeline.forward(
            ranking=running_sum(triggers_ranking.cast("int")).excluding_own_row()
        )
        .rows.fillna({"ranking": 0})
        .select(*WRITE_INPUTS, "admitted", "ranks")
    )
    # ``ranking`` is the index of the next ranking, and a tick is an observation that advances the clock.
    writes = log.where("admitted").select(*WRITE_INPUTS)
    ticks = materialize(
        log.where("clock > clock_before").select("clock", "seq", "ranking")
    )
    rankings = log.where("ranks").select("ranking", col("clock").alias("ranked_at"))
    ranking_count = rankings.count()

    stored = _find_affected_tokens(
        tokens,
        snapshots,
        writes,
        progress.clock,
        end_progress.clock,
        ranking_count > 0,
        rules,
    )
    score_history = materialize(
        history.get_score_history(
            snapshots, stored.select("id").union(writes.select("id")).distinct()
        )
    )
    states = _build_lifecycle_states(
        stored, writes, score_history, end_progress.clock, ranking_count, rules
    )
    unpurged = states.where("NOT purged")
    purged = _with_purge_times(states.where("purged"), ticks, rules)
    scored_states = _score_required_states(
        purged.unionByName(unpurged, allowMissingColumns=True), score_history, rules
    )
    admitted = observations.where(is_admitted(rules.gate))
    classified = _classify_states(scored_states, rules)
    enriched = _with_pair_columns(
        classified,
        _get_source_rows(classified, stored, admitted, ["id", "name", "token_address"]),
    )
    with_blocked_flag = SaltedJoin(
        materialize(enriched), ["token_address"], ["id", "seq"]
    ).join(blocked_mints, "left")
    ranked = _expand_state_rankings(with_blocked_flag, rankings, rules)

    final_states = _get_final_states(scored_states, ranked, ticks, rules)
    promoted = first_per_key(ranked.where("promoted"), ["id"], ["ranking"])
    promoted = promoted.withColumn(
        UPDATE_TIMESTAMP, coalesce("stamped", UPDATE_TIMESTAMP)
    )
    source_rows = materialize(
        _get_source_rows(
            final_states.select("seq").union(promoted.select("seq")),
            stored,
            admitted,
            PAIR_COLUMNS,
        )
    )
    promotions = _with_pair_columns(
        promoted.select("id", "seq", *DERIVED_COLUMNS, "ranked_at"), source_rows
    )
    retained = SaltedJoin(unpurged, ["id", "life"], ["seq"]).join(
        final_states.select("id", "life"), "left_semi"
    )
    metrics = admitted.withColumns(snapshot_metrics(rules.score)).select(
        "seq", *METRICS
    )
    changes = ChangeSet(
        erased=purged.where("life = 0").select("id"),
        written=_with_pair_columns(
            final_states.select("id", "seq", *DERIVED_COLUMNS), source_rows
        ),
        snapshots=as_snapshots(
            retained.select("id", "seq", "snapshot_id", "clock").join(
                metrics.hint("merge"), "seq"
            )
        ),
        progress=end_progress,
    )
    shortlist_rows = promotions.withColumnsRenamed(
        {PRIORITY: SHORTLIST_PRIORITY, "ranked_at": "promoted_at"}
    )
    return Screening(
        changes, shortlist_rows, _build_deletions(purged, stored, admitted, rules)
    )


def _find_affected_tokens(
    tokens: DataFrame,
    snapshots: DataFrame,
    writes: DataFrame,
    start_ts: int,
    end_ts: int,
    has_rankings: bool,
    rules: Rules,
) -> DataFrame:
    """Return the stored tokens that can change: written, still fresh, purgeable, or eligible for ranking."""
    fresh_ids = snapshots.where(
        col("created_timestamp") > start_ts - rules.history.fresh_seconds
    ).select("token_id")
    flagged = with_membership(
        tokens, writes.select("id").union(fresh_ids).distinct(), "is_active"
    )
    is_rankable = (
        lit(has_rankings)
        & (col(PRIORITY) != PROMOTED)
        & (is_scored() | is_promotable())
    )
    return materialize(
        flagged.where(
            col("is_active") | is_purgeable(rules.retention, end_ts) | is_rankable
        ).drop("is_active")
    )


def _build_lifecycle_states(
    stored: DataFrame,
    writes: DataFrame,
    score_history: DataFrame,
    end_ts: int,
    ranking_count: int,
    rules: Rules,
) -> DataFrame:
    """Build one row per state, with a ``purged`` flag and a lifecycle index ``life`` that counts earlier purges."""
    events = writes.unionByName(
        stored.select(*PURGE_INPUTS, *DERIVED_COLUMNS), allowMissingColumns=True
    ).fillna({"ranking": 0})
    with_counts = materialize(
        SaltedJoin(events, ["id"], ["seq"]).join(
            history.count_snapshots_per_token(score_history), "left"
        )
    )
    causes = purge_causes(rules.retention, coalesce("next.clock_before", lit(end_ts)))

    # An insert has no update timestamp, unless it survives its first purge and inherits enough snapshots to be
    # rescored immediately.
    inherited_count = zeroifnull(when(col("number") == 1, col("snapshot_count")))
    is_within_age_limit = ~has_reached_age(
        rules.retention.never_updated_age, col("clock")
    )
    is_rescored = (
        isnotnull("seq")
        & is_within_age_limit
        & (inherited_count + 1 >= rules.history.min_snapshots)
    )
    is_purged_if_inserted = causes.pop("never_updated") & ~is_rescored
    purge_flag = when(any_true(causes), True).when(~is_purged_if_inserted, False)
    is_update = col("previous.purged").eqNullSafe(False)
    states = (
        Timeline.of(with_counts, ["id"], ["seq"])
        .backward(next=adjacent_row("clock_before", "ranking"))
        .forward(number=running_count())
        # Forward-fill the flag: a write that is purged only as an insert has the same outcome as the previous state.
        .forward(purged=last_non_null(purge_flag))
        .with_columns(purged=coalesce("purged", lit(True)))
        .forward(
            life=running_sum(col("purged").cast("int")).excluding_own_row(),
            previous=adjacent_row("purged"),
            origin=last_non_null(
                when(isnull("seq"), struct(AVERAGE_SCORE, SCORE_GROWTH, PRIORITY))
            ),
        )
        .with_columns(life=zeroifnull("life"), is_last=isnull("next"))
        .with_columns(origin=when(col("life") == 0, col("origin")))
        .rows.withColumns(
            {
                AVERAGE_SCORE: col("origin")[AVERAGE_SCORE],
                SCORE_GROWTH: col("origin")[SCORE_GROWTH],
                PRIORITY: when(isnull("origin"), UNRANKED).otherwise(
                    col("origin")[PRIORITY]
                ),
                UPDATE_TIMESTAMP: when(is_update | is_rescored, col("clock")).otherwise(
                    col(UPDATE_TIMESTAMP)
                ),
                "ranked_until": coalesce("next.ranking", lit(ranking_count)),
            }
        )
        .drop("next", "previous", "origin", "number", "clock_before")
    )
    return materialize(states)


def _score_required_states(
    states: DataFrame, score_history: DataFrame, rules: Rules
) -> DataFrame:
    """Score the states that span a ranking or remain at the end of the batch. No other state's scores are read.

    A write is rescored over the new snapshots up to that point, plus the stored ones in the token's first lifecycle.
    """
    needs_score = _spans_ranking() | (col("is_last") & ~col("purged"))
    state_columns = states.drop(
        "created_timestamp",
        "cur_liq_usd",
        "composite_score",
        "clock",
        "snapshot_id",
        "purge",
    ).columns
    snapshot_exprs = (
        "id AS token_id",
        "clock AS created_timestamp",
        "snapshot_id AS id",
        "composite_score",
    )
    # A purged state is the last in its lifecycle, so its snapshot does not affect any other state.
    new_snapshots = (
        states.where(isnotnull("seq") & (needs_score | ~col("purged")))
        .withColumn("state", when(needs_score, struct(*state_columns)))
        .selectExpr(*snapshot_exprs, "life", "seq", "state")
    )
    snapshots = new_snapshots.unionByName(
        score_history.withColumn("life", lit(0)), allowMissingColumns=True
    )
    timeline = history.accumulate(
        history.build_snapshot_timeline(snapshots, ["token_id", "life"]), rules.history
    )
    summaries = history.include_future_snapshots(
        timeline, isnull("seq"), rules.history
    ).rows.where("state IS NOT NULL")
    scores = (
        value.alias(name)
        for name, value in history.summary_scores(rules.history).items()
    )
    with_scores = summaries.select(
        "state.*", struct(*scores, "snapshot_count", "latest_timestamp").alias("new")
    )
    history_stats = {
        name: col("new")[name] for name in ("snapshot_count", "latest_timestamp")
    }
    can_rescore = history.has_enough_history(rules.history)
    updates = {
        name: when(can_rescore, col("new")[name]).otherwise(col(name))
        for name in (AVERAGE_SCORE, SCORE_GROWTH)
    }
    rescored = with_scores.withColumns(history_stats).withColumns(updates).drop("new")
    return materialize(
        rescored.unionByName(
            states.where(isnull("seq") & needs_score).select(*state_columns)
        )
    )


def _spans_ranking() -> Column:
    return col("ranking") < col("ranked_until")


def _as_of_join_ticks(
    states: DataFrame, ticks: DataFrame, time: Column, after: bool
) -> DataFrame:
    """Add ``match``: the last tick at or before ``time``, or the first at or after it if ``after`` is set."""
    probes = states.withColumns({"line": lit(0), "probe": xxhash64("id", "seq")})
    events = ticks.withColumn("line", lit(0))
    order_by = ("clock", "seq")
    joined = as_of_join(
        probes,
        events,
        key="line",
        probe_id="probe",
        time=time,
        event_order=order_by,
        after=after,
    )
    return joined.drop("line", "probe")


def _with_purge_times(purged: DataFrame, ticks: DataFrame, rules: Rules) -> DataFrame:
    """Add each state's ``purge`` event: its own write if already due, else the first tick at or after its deadline."""
    deadline = purge_deadline(rules.retention)
    is_due = is_true(deadline <= col("clock"))
    immediate = purged.where(is_due).withColumn("purge", struct(*ticks.columns))
    deferred = _as_of_join_ticks(
        purged.where(~is_due), ticks, deadline, after=True
    ).withColumnRenamed("match", "purge")
    return immediate.unionByName(materialize(deferred)).withColumn(
        "ranked_until", col("purge.ranking")
    )


def _build_deletions(
    purged: DataFrame, stored: DataFrame, admitted: DataFrame, rules: Rules
) -> DataFrame:
    cause = first_matched_condition(
        purge_causes(rules.retention, col("purge.clock"))
    ).alias("cause")
    purges = purged.select(
        "id",
        "seq",
        cause,
        col("purge.clock").alias("delete_timestamp"),
        bitwise_not("purge.seq").alias("age"),
    )
    stored_purges = purges.where("seq IS NULL").join(
        stored.select("id", "address"), "id"
    )
    written_purges = purges.join(admitted.select("seq", "address").hint("merge"), "seq")
    pool_deletions = (
        stored_purges.unionByName(written_purges)
        .where("address IS NOT NULL")
        .drop("seq")
    )
    return first_per_key(pool_deletions, ["address"], ["age", "id"])


def _classify_states(states: DataFrame, rules: Rules) -> DataFrame:
    """Return the states that a ranking can change, setting the priority of scored states to their tier."""
    return (
        states.where((col(PRIORITY) != PROMOTED) & _spans_ranking())
        .withColumn(
            PRIORITY, when(is_scored(), tier(rules.tiers)).otherwise(col(PRIORITY))
        )
        .where(is_scored() | is_promotable())
        .select("id", "life", "seq", *DERIVED_COLUMNS, "ranking", "ranked_until")
    )


def _expand_state_rankings(
    states: DataFrame, rankings: DataFrame, rules: Rules
) -> DataFrame:
    """Explode states into one row per relevant ranking until ``promoted``, with the new priority and update timestamp."""
    classified = states.withColumn("promoted", is_promotable() & isnull("is_blocked"))
    # Only a blocked top-tier token affects other tokens at every ranking. For the rest, one ranking is enough.
    last_ranking = when(col("promoted"), col("ranking")).otherwise(
        col("ranked_until") - 1
    )
    ranking_indices = when(in_top_tier(), sequence("ranking", last_ranking)).otherwise(
        array(last_ranking)
    )
    entries = (
        Timeline.of(classified, ["id", "life"], ["seq"])
        .forward(earlier=running_sum(col("promoted").cast("int")).excluding_own_row())
        .rows.where(zeroifnull("earlier") == 0)
        .select(
            "id",
            "life",
            "seq",
            "name",
            *DERIVED_COLUMNS,
            "promoted",
            explode(ranking_indices).alias("ranking"),
        )
    )
    entries = _apply_trending_boost(
        materialize(
            SaltedJoin(materialize(entries), ["ranking"], ["id"]).join(rankings)
        ),
        rules,
    )
    return entries.withColumn(
        "stamped", when(is_scored() | col("boosted"), col("ranked_at"))
    )


def _apply_trending_boost(entries: DataFrame, rules: Rules) -> DataFrame:
    """Boost each ranking's top-tier tokens whose names contain one of its trending words.

    An unscored token is never reclassified, so once boosted it is excluded from later word counts. This only happens
    to blocked tokens. Each iteration resolves the earliest such case and then recomputes the counts.
    """
    while True:
        candidates = entries.where(in_top_tier()).select("ranking", "id", "name")
        word_matches = match_words_in_names(
            candidates,
            find_recurring_words(candidates, rules.trends, ["ranking"]),
            ["ranking"],
        )
        boost_flags = word_matches.select(
            "ranking", "id", lit(True).alias("boosted")
        ).distinct()
        with_boost_flag = materialize(
            entries.join(boost_flags, ["ranking", "id"], "left").fillna(
                {"boosted": False}
            )
        )
        first_boost = F.min(when(col("boosted"), col("ranking"))).alias("leaves")
        unscored = (
            with_boost_flag.where(~is_scored())
            .groupBy("id")
            .agg(first_boost, F.max("ranking").alias("last"))
        )
        ranked_after_boost = unscored.where("leaves < last")
        if (
            earliest_boost := ranked_after_boost.agg(F.min("leaves")).first()[0]
        ) is None:
            return with_boost_flag.withColumn(
                PRIORITY, when(col("boosted"), TRENDING).otherwise(col(PRIORITY))
            )
        flagged = with_membership(
            entries,
            ranked_after_boost.where(col("leaves") == earliest_boost),
            "has_left",
        )
        is_stale = col("has_left") & ~is_scored() & (col("ranking") > earliest_boost)
        entries = materialize(flagged.where(~is_stale).drop("has_left"))


def _get_final_states(
    states: DataFrame, ranked: DataFrame, ticks: DataFrame, rules: Rules
) -> DataFrame:
    """Return the last state of each remaining token, with its most recently set priority and update timestamp."""
    outcomes = ranked.select(
        "id",
        "life",
        "ranking",
        when(col("promoted"), PROMOTED).otherwise(col(PRIORITY)).alias("ranked_as"),
        when(col("promoted"), col("ranked_at"))
        .otherwise(col("stamped"))
        .alias("stamped"),
    )
    outcomes = last_per_key(
        outcomes, ["id", "life"], ["ranking"], stamped=F.max("stamped")
    ).drop("ranking")
    fresh_until = col("latest_timestamp") + (rules.history.fresh_seconds - 1)
    final_states = _as_of_join_ticks(
        states.where("is_last AND NOT purged"), ticks, fresh_until, after=False
    )
    rescored_at = when(history.has_enough_history(rules.history), col("match.clock"))
    written_at = when(isnotnull("seq"), col(UPDATE_TIMESTAMP))
    updated_at = coalesce(
        greatest(written_at, rescored_at, "stamped"), UPDATE_TIMESTAMP
    )
    updates = {PRIORITY: coalesce("ranked_as", PRIORITY), UPDATE_TIMESTAMP: updated_at}
    return materialize(
        final_states.join(outcomes, ["id", "life"], "left").withColumns(updates)
    )


def _get_source_rows(
    states: DataFrame, stored: DataFrame, admitted: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Select ``columns`` from the stored rows and, along with ``seq``, from the observations that wrote ``states``."""
    # The seq column alone is often small enough to broadcast, which avoids shuffling unmatched observations.
    written = admitted.select("seq", *columns).join(
        materialize(states.select("seq")), "seq", "left_semi"
    )
    return written.unionByName(stored.select(*columns), allowMissingColumns=True)


def _with_pair_columns(states: DataFrame, source_rows: DataFrame) -> DataFrame:
    """Join each state to the pair columns of its observation, or of its stored row if ``seq`` is null."""
    join_key = struct("id", "seq").alias("origin")
    return source_rows.select(join_key, "*").join(
        states.select(join_key, *states.drop("id", "seq").columns), "origin"
    )
