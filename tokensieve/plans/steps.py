"""Screening steps as standalone jobs, to run one at a time against the same output or to preview a step."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit, try_subtract

from tokensieve.clock import BACKLOG_END, EXPORT_TIME
from tokensieve.functions.conditions import matched_conditions_csv
from tokensieve.functions.gate import (
    is_admitted,
    is_admitted_lite,
    lite_rejection_conditions,
    rejection_conditions,
)
from tokensieve.functions.retention import is_purgeable
from tokensieve.functions.scores import snapshot_metrics
from tokensieve.operators.batching import ARRIVAL_ORDER, explode_arrivals
from tokensieve.operators.history import rescore
from tokensieve.operators.ingest import (
    select_token_ids,
    find_purgeable_tokens,
    get_latest_updates,
    build_observation_snapshots,
    upsert_tokens,
)
from tokensieve.operators.lookups import with_membership
from tokensieve.operators.ranking import boost_trending, assign_tiers
from tokensieve.operators.sequences import next_serial_id
from tokensieve.operators.skew import SaltedJoin
from tokensieve.plans.cycle import promote
from tokensieve.rules import DEFAULT_RULES, Rules
from tokensieve.schemas import (
    AVERAGE_SCORE,
    SCORE_GROWTH,
    METRICS,
    PRIORITY,
    SHORTLIST_PRIORITY,
    UPDATE_TIMESTAMP,
)
from tokensieve.sources.intake import consume_new_rows
from tokensieve.sources.scratch import materialize
from tokensieve.sources.store import Store, read_table


def admission_gate(
    spark: SparkSession, source: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Validate each observation against the safety rules and report any rejection reasons."""
    return read_table(spark, source, "pair_observations").select(
        "seq",
        "id",
        is_admitted(rules.gate).alias("admitted"),
        matched_conditions_csv(rejection_conditions(rules.gate)).alias("reasons"),
    )


def admission_gate_lite(
    spark: SparkSession, source: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Validate each lite feed record against the two safety rules that its schema supports."""
    return explode_arrivals(read_table(spark, source, "pair_arrivals")).select(
        *ARRIVAL_ORDER,
        "id",
        is_admitted_lite(rules.gate).alias("admitted"),
        matched_conditions_csv(lite_rejection_conditions(rules.gate)).alias("reasons"),
    )


def observation_scores(
    spark: SparkSession, source: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the five market ratios and the composite score of every observation, admitted or not."""
    observations = read_table(spark, source, "pair_observations")
    return observations.withColumns(snapshot_metrics(rules.score)).select(
        "seq", "id", *METRICS
    )


def token_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    now: int = BACKLOG_END,
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Upsert admitted observations into the token table (last write wins) and return the updated table."""
    store = Store(spark, output, seed=source)
    with store.transaction():
        admitted = consume_new_rows(
            store, source, "pair_observations", "token_upsert"
        ).where(is_admitted(rules.gate))
        return store.replace(
            "token_data",
            upsert_tokens(store.read("token_data"), get_latest_updates(admitted), now),
        )


def snapshot_append(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Append one scored snapshot per admitted observation, continuing the ID sequence, and return the full history."""
    store = Store(spark, output, seed=source)
    with store.transaction():
        admitted = consume_new_rows(
            store, source, "pair_observations", "snapshot_append"
        ).where(is_admitted(rules.gate))
        first_id = next_serial_id(store.read("score_snapshots"))
        return store.append(
            "score_snapshots",
            build_observation_snapshots(admitted, first_id, rules.score),
        )


def purge_candidates(
    spark: SparkSession,
    source: str,
    *,
    now: int = EXPORT_TIME,
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Preview the purge by listing the tokens due for deletion and the retention rules they violate."""
    purgeable_tokens = find_purgeable_tokens(
        read_table(spark, source, "token_data"), now, rules.retention
    )
    age = try_subtract(lit(now), "created_timestamp").alias("age_seconds")
    return purgeable_tokens.select(
        "id", "address", age, "low_cap", "never_updated", "illiquid", "expired", "cause"
    )


def purge_cascade(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    now: int = EXPORT_TIME,
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Delete low-quality and expired tokens with all their snapshots, and return the remaining rows of both tables.

    Promoted tokens are not exempt, but their shortlist rows are retained.
    """
    store = Store(spark, output, seed=source)
    with store.transaction():
        tokens = store.read("token_data")
        purge_condition = is_purgeable(rules.retention, now)
        salted_snapshots = SaltedJoin(
            store.read("score_snapshots"), ["token_id"], ["id"]
        )
        store.replace(
            "score_snapshots",
            salted_snapshots.join(
                select_token_ids(tokens.where(purge_condition)), "left_anti"
            ),
        )
        store.replace("token_data", tokens.where(~purge_condition))

    def read_remaining_rows(table_name: str, token_id_column: str) -> DataFrame:
        return store.read(table_name).select(
            lit(table_name).alias("table_name"),
            col("id").cast("string").alias("row_id"),
            col(token_id_column).alias("token_id"),
            "created_timestamp",
        )

    return read_remaining_rows("token_data", "id").unionByName(
        read_remaining_rows("score_snapshots", "token_id")
    )


def refresh_scores(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    now: int = EXPORT_TIME,
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Recompute the time-decayed average and cumulative growth of every token with enough fresh history."""
    store = Store(spark, output, seed=source)
    with store.transaction():
        tokens = materialize(
            rescore(
                store.read("token_data"),
                store.read("score_snapshots"),
                now,
                rules.history,
            )
        )
        store.replace("token_data", tokens)
    return tokens.select(
        "id", "rescored", AVERAGE_SCORE, SCORE_GROWTH, UPDATE_TIMESTAMP
    )


def classify_tokens(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    now: int = EXPORT_TIME,
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Assign each scored token a tier from 1 to 4 based on its average score, growth and market cap."""
    store = Store(spark, output, seed=source)
    with store.transaction():
        tokens = assign_tiers(store.read("token_data"), now, rules.tiers)
        store.replace("token_data", tokens)
    return tokens.select(
        "id",
        "score_class",
        "growth_class",
        "cap_class",
        "points",
        PRIORITY,
        UPDATE_TIMESTAMP,
    )


def trend_boost(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    now: int = EXPORT_TIME,
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Assign top priority to tier 1 and 2 tokens whose name contains a trending word as a literal substring."""
    store = Store(spark, output, seed=source)
    with store.transaction():
        tokens = boost_trending(store.read("token_data"), now, rules.trends)
        store.replace("token_data", tokens)
    return tokens.select(
        "id",
        (col("matched_words") > 0).alias("boosted"),
        "matched_words",
        PRIORITY,
        UPDATE_TIMESTAMP,
    )


def promote_shortlist(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    now: int = EXPORT_TIME
) -> DataFrame:
    """Copy top-ranked tokens to the shortlist, mark them as promoted, and return the shortlist in priority order."""
    store = Store(spark, output, seed=source)
    previous_shortlist = store.read("shortlist")
    with store.transaction():
        promote(store, store.read("token_data"), now)
    priorities = store.read("token_data").select(
        "id", col(PRIORITY).alias("token_priority")
    )
    return (
        with_membership(store.read("shortlist"), previous_shortlist, "was_listed")
        .select(
            "id",
            "name",
            "fdv",
            SHORTLIST_PRIORITY,
            UPDATE_TIMESTAMP,
            (~col("was_listed")).alias("newly_promoted"),
        )
        .join(priorities, "id", "left")
        .orderBy(asc_nulls_last(SHORTLIST_PRIORITY), "id")
    )
