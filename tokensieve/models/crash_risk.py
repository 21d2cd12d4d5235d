"""Predict whether a token will become illiquid, as of the time it first has enough history to be scored."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    isnotnull,
    log,
    log1p,
    max_by,
    regr_slope,
    stddev_pop,
    when,
)

from tokensieve.clock import BACKLOG_END, HOUR
from tokensieve.functions.retention import is_illiquid, liquidity_ratio
from tokensieve.functions.text import blank_to_null
from tokensieve.functions.trading import buy_share, turnover
from tokensieve.models.classifier import load_model, train_and_score, with_probability
from tokensieve.operators.holders import (
    DEVELOPER_SHARE,
    INSIDER_SHARE,
    REPORT_ORDER,
    SNIPERS,
    TOP_HOLDER_SHARE,
    valid_percentage,
)
from tokensieve.operators.sequences import as_of_join
from tokensieve.rules import DEFAULT_RULES, Rules
from tokensieve.schemas import TIME_ORDER
from tokensieve.sources.scratch import materialize
from tokensieve.sources.store import Store, read_table

MODEL_NAME = "crash_risk_models"


def crash_risk_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    held_out_from: int = BACKLOG_END - 2 * HOUR,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Train a classifier and score each token's ``risk`` of becoming illiquid after its first ten observations.

    Tokens whose tenth observation is at or after ``held_out_from`` are held out for evaluation.
    """
    observations = read_table(spark, source, "pair_observations")
    labels = (
        observations.groupBy("id")
        .agg(
            count("*").alias("observations"),
            bool_or(is_illiquid(rules.retention)).alias("crashed"),
        )
        .where(col("observations") > rules.history.min_snapshots)
    )
    examples = (
        build_early_features(
            observations, read_table(spark, source, "holder_reports"), rules
        )
        .join(labels, "id")
        .withColumn("held_out", col("cutoff_ts") >= held_out_from)
    )
    feature_cols = [*_market_features(), *_holder_features()]
    scored = train_and_score(
        Store(spark, output), MODEL_NAME, examples, "crashed", feature_cols
    )
    return scored.select(
        "id", "cutoff_ts", "crashed", "held_out", col("probability").alias("risk")
    )


def predict_crash_risk(
    store: Store, observations: DataFrame, reports: DataFrame, rules: Rules
) -> DataFrame:
    """Score new tokens with the latest model saved in ``store``."""
    scored = with_probability(
        load_model(store, MODEL_NAME),
        build_early_features(observations, reports, rules),
    )
    return scored.select("id", "cutoff_ts", col("probability").alias("risk"))


def build_early_features(
    observations: DataFrame, reports: DataFrame, rules: Rules
) -> DataFrame:
    """Build point-in-time features for tokens still liquid at ``cutoff_ts``, when they first have enough history."""
    min_snapshots = rules.history.min_snapshots
    # Spark also applies the row_number limit before the shuffle, so skewed keys shuffle only a few rows.
    row_number = F.row_number().over(Window.partitionBy("id").orderBy(*TIME_ORDER))
    early_observations = (
        observations.where("id IS NOT NULL")
        .withColumn("number", row_number)
        .where(col("number") <= min_snapshots)
    )
    tokens = early_observations.groupBy("id").agg(
        ((count("*") == min_snapshots) & ~bool_or(is_illiquid(rules.retention))).alias(
            "is_scorable"
        ),
        F.max("observed_ts").alias("cutoff_ts"),
        max_by("address", when(isnotnull("address"), col("number"))).alias("address"),
        *(expr.alias(name) for name, expr in _market_features().items()),
    )
    tokens_with_reports = as_of_join(
        materialize(tokens.where("is_scorable")),
        materialize(reports.distinct()),
        key="address",
        probe_id="id",
        time=col("cutoff_ts"),
        event_order=REPORT_ORDER,
    )
    return tokens_with_reports.withColumns(_holder_features()).drop(
        "is_scorable", "address", "match"
    )


def _market_features() -> dict[str, Column]:
    """Return aggregate feature expressions over a token's earliest observations."""
    log_price = log("price_usd")
    links = "twitter", "website", "telegram"
    return {
        "concentration": avg(valid_percentage("top_holders_perc")),
        "buy_share": avg(buy_share()),
        "turnover": avg(log(turnover())),
        "liquidity_cover": F.min(log(liquidity_ratio())),
        "valuation": avg(log("fdv")),
        "price_trend": regr_slope(log_price, "number"),
        "volatility": stddev_pop(log_price),
        "time_taken": log1p(F.max("observed_ts") - F.min("observed_ts")),
        **{f"has_{link}": count(blank_to_null(link)) / count("*") for link in links},
    }


def _holder_features() -> dict[str, Column]:
    """Return feature expressions for the pool's latest holder report as of the cutoff."""
    return {
        "top_holder_share": valid_percentage(f"match.{TOP_HOLDER_SHARE}"),
        "insider_share": valid_percentage(f"match.{INSIDER_SHARE}"),
        "developer_share": log1p(valid_percentage(f"match.{DEVELOPER_SHARE}")),
        "snipers": log1p(f"match.{SNIPERS}"),
        "holder_count": log1p("match.holders"),
    }
