"""Jobs that backtest the screening rules against subsequent token outcomes."""

from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    inline,
    isnotnull,
    lit,
    log1p,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
)

from tokensieve.clock import HOUR, MINUTE
from tokensieve.functions.conditions import any_true, is_true
from tokensieve.functions.gate import (
    is_admitted,
    low_burn,
    rejection_conditions,
    thin_launch,
)
from tokensieve.functions.retention import is_healthy, is_illiquid
from tokensieve.functions.scores import composite_score
from tokensieve.functions.text import dex_label
from tokensieve.functions.tiers import is_promotable
from tokensieve.functions.times import floor_div
from tokensieve.operators.history import with_running_tiers, single_snapshot_summary
from tokensieve.operators.picks import first_per_key
from tokensieve.operators.quotes import get_price_quotes
from tokensieve.operators.sequences import compute_exact_medians, group_consecutive_runs
from tokensieve.operators.skew import SaltedJoin
from tokensieve.operators.timeline import Timeline, running_max, running_sum
from tokensieve.rules import DEFAULT_RULES, Rules
from tokensieve.schemas import AVERAGE_SCORE, PRIORITY, PROMOTED, TIME_ORDER
from tokensieve.sources.scratch import materialize
from tokensieve.sources.store import read_table

BURN_THRESHOLDS = (0, 50, 90, 97, 99, 100)
QUOTE_THRESHOLDS = (0, 30, 60, 80)


def _get_tiered_observations(observations: DataFrame, rules: Rules) -> DataFrame:
    """Return admitted observations that have a tier, using only the observation log as history."""
    scored = observations.where(is_admitted(rules.gate)).withColumn(
        "composite_score", composite_score(rules.score)
    )
    scored = materialize(
        scored.select("id", *TIME_ORDER, "composite_score", "fdv", "price_usd")
    )
    timeline = Timeline.of(scored, ["id"], TIME_ORDER).with_columns(
        **single_snapshot_summary("observed_ts")
    )
    return (
        with_running_tiers(timeline, rules)
        .rows.where("tier IS NOT NULL")
        .select("id", "tier", *TIME_ORDER, "price_usd")
    )


def tier_timeline(
    spark: SparkSession, source: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconstruct when each token entered and left each tier, from the observation log alone."""
    tiered = _get_tiered_observations(
        read_table(spark, source, "pair_observations"), rules
    )
    return group_consecutive_runs(
        materialize(tiered), ["id"], TIME_ORDER, ["tier"]
    ).select(
        "id",
        col("seq").alias("first_seq"),
        "tier",
        col("previous.tier").alias("previous_tier"),
        col("observed_ts").alias("valid_from"),
        col("following.observed_ts").alias("valid_to"),
        col("run_length").alias("observations"),
    )


def tier_backtest(
    spark: SparkSession,
    source: str,
    *,
    horizon: int = HOUR,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compare price performance by tier over the ``horizon`` seconds after a token first enters that tier."""
    observations = read_table(spark, source, "pair_observations")
    tiered = _get_tiered_observations(observations, rules)
    entries = materialize(
        first_per_key(tiered, ["id", "tier"], TIME_ORDER).select(
            "id",
            "tier",
            col("observed_ts").alias("entry_ts"),
            col("price_usd").alias("entry_price"),
        )
    )
    price = col("price_usd")
    entry_price = col("entry_price")
    outcomes = materialize(
        SaltedJoin(get_price_quotes(observations, "id"), ["id"], ["seq"])
        .join(entries.where(entry_price > 0))
        .where((col("observed_ts") - col("entry_ts")).between(1, horizon))
        .groupBy("id", "tier")
        .agg(
            max_by(price / entry_price, struct(*TIME_ORDER)).alias("multiple"),
            bool_or(price >= 2 * entry_price).alias("doubled"),
            bool_or(2 * price <= entry_price).alias("halved"),
        )
    )
    return (
        entries.join(outcomes, ["id", "tier"], "left")
        .groupBy("tier")
        .agg(
            count("*").alias("entries"),
            count("multiple").alias("measured"),
            count_if("doubled").alias("doubled"),
            count_if("halved").alias("halved"),
            avg("multiple").alias("mean_multiple"),
        )
        .join(compute_exact_medians(outcomes, ["tier"], "multiple"), "tier", "left")
    )


def threshold_sweep(
    spark: SparkSession, source: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sweep the burn and launch liquidity thresholds, counting admitted tokens and how many become illiquid.

    All threshold combinations are evaluated in a single pass over the observation log.
    """
    fixed_rules = rejection_conditions(rules.gate)
    del fixed_rules["low_burn"], fixed_rules["thin_launch"]
    gate_configs = {
        f"admitted_{burn}_{quote}": replace(
            rules.gate, min_burn=burn, min_launch_quote=quote
        )
        for burn, quote in product(BURN_THRESHOLDS, QUOTE_THRESHOLDS)
    }

    def count_admitted(name: str) -> Column:
        return count_if(
            ~is_true(
                col("is_rejected")
                | low_burn(gate_configs[name])
                | thin_launch(gate_configs[name])
            )
        ).alias(name)

    def summarize_outcomes(name: str) -> Column:
        is_scorable = col(name) >= rules.history.min_snapshots
        return struct(
            lit(gate_configs[name].min_burn).alias("min_burn"),
            lit(gate_configs[name].min_launch_quote).alias("min_quote"),
            coalesce(F.sum(name), lit(0)).alias("admitted"),
            count_if(col(name) > 0).alias("tokens"),
            count_if(is_scorable).alias("scorable"),
            count_if(is_scorable & col("went_illiquid")).alias("illiquid"),
        )

    return (
        read_table(spark, source, "pair_observations")
        .withColumn("is_rejected", any_true(fixed_rules))
        .groupBy("id")
        .agg(
            bool_or(is_illiquid(rules.retention)).alias("went_illiquid"),
            *map(count_admitted, gate_configs),
        )
        .agg(array(*map(summarize_outcomes, gate_configs)).alias("outcomes"))
        .select(inline("outcomes"))
    )


def launch_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Summarize tokens by launchpad and exchange, with subtotals, including scored, top-tier and promoted counts."""
    cohort_cols = ["origin", "dex"]
    origin = (
        when(col("from_pump"), "pump")
        .when(col("from_moonshot"), "moonshot")
        .otherwise("other")
    )
    members = (
        read_table(spark, source, "token_data")
        .withColumn("origin", explode(array(origin, lit("all"))))
        .withColumn("dex", explode(array(dex_label(), lit("all"))))
    )
    metrics = members.groupBy(*cohort_cols).agg(
        count("*").alias("tokens"),
        count(AVERAGE_SCORE).alias("scored"),
        count_if(is_promotable()).alias("top_tier"),
        count_if(col(PRIORITY) == PROMOTED).alias("promoted"),
        avg(AVERAGE_SCORE).alias("mean_score"),
        F.sum("cur_liq_usd").alias("total_liquidity"),
    )
    return metrics.join(
        compute_exact_medians(members, cohort_cols, "fdv"), cohort_cols, "left"
    )


def survival_curve(
    spark: SparkSession, source: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate how long tokens stay liquid, to help decide when failed tokens can be purged.

    Computes the Kaplan-Meier curve by age in minutes. A token is at risk from its first observation until it becomes
    illiquid or is censored at its last observation.
    """
    observations = read_table(spark, source, "pair_observations").where(
        "id IS NOT NULL"
    )
    lifetimes = observations.groupBy("id").agg(
        min_by("created_timestamp", struct(*TIME_ORDER)).alias("launch"),
        F.min("observed_ts").alias("first_seen"),
        F.max("observed_ts").alias("last_seen"),
        F.min(when(is_illiquid(rules.retention), col("observed_ts"))).alias(
            "crashed_at"
        ),
    )
    events = lifetimes.where("launch <= first_seen").select(
        "launch",
        "crashed_at",
        posexplode(array("first_seen", coalesce("crashed_at", "last_seen"))).alias(
            "is_exit", "moment"
        ),
    )
    counts_by_age = events.groupBy(
        floor_div(col("moment") - col("launch"), MINUTE).alias("age_minutes")
    ).agg(
        count_if(col("is_exit") == 0).alias("entries"),
        count_if(col("is_exit") == 1).alias("exits"),
        count_if((col("is_exit") == 1) & isnotnull("crashed_at")).alias("crashes"),
    )
    hazard = col("crashes") / col("at_risk")
    curve = (
        Timeline.of(materialize(counts_by_age), [], ["age_minutes"])
        .forward(staying=running_sum(col("entries") - col("exits")))
        .where("crashes > 0")
        .with_columns(at_risk=col("staying") + col("exits"))
        .forward(
            log_survival=running_sum(log1p(-hazard)), wiped_out=running_max(hazard == 1)
        )
    )
    survival = when(col("wiped_out"), 0.0).otherwise(exp("log_survival"))
    return curve.rows.select(
        "age_minutes", "at_risk", "crashes", survival.alias("survival")
    )


def purge_regret(
    spark: SparkSession,
    source: str,
    *,
    recovered_fdv: float = 20_000.0,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Evaluate the retention rules by counting, per deletion cause, the pools that reappeared and that recovered."""
    deletions = read_table(spark, source, "deletion_log")
    reappeared_pools = (
        SaltedJoin(read_table(spark, source, "pair_observations"), ["address"], ["seq"])
        .join(deletions)
        .where("observed_ts > delete_timestamp")
        .groupBy("address")
        .agg(
            bool_or(is_healthy(rules.retention, recovered_fdv)).alias("was_healthy"),
            F.max("fdv").alias("peak"),
        )
    )
    deletions_by_cause = deletions.join(reappeared_pools, "address", "left").groupBy(
        "cause"
    )
    return deletions_by_cause.agg(
        count("*").alias("deleted"),
        count("was_healthy").alias("returned"),
        count_if("was_healthy").alias("recovered"),
        (count_if("was_healthy") / count("*")).alias("regret_share"),
        F.max("peak").alias("peak_fdv"),
    )
