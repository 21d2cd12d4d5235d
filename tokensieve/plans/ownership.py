"""Jobs that analyze token ownership: whale, developer and insider activity and its market impact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tokensieve.functions.retention import is_healthy, is_illiquid
from tokensieve.operators.holders import (
    INSIDER_SHARE,
    REPORT_ORDER,
    TOP_HOLDER_SHARE,
    filter_valid_shares,
    build_share_timeline,
)
from tokensieve.operators.picks import first_per_key
from tokensieve.operators.quotes import get_price_quotes
from tokensieve.operators.scams import detect_developer_dumps
from tokensieve.operators.sequences import as_of_join, compute_exact_medians
from tokensieve.operators.skew import SaltedJoin
from tokensieve.operators.timeline import running_max, adjacent_row
from tokensieve.rules import DEFAULT_RULES, Rules
from tokensieve.schemas import TIME_ORDER
from tokensieve.sources.scratch import materialize
from tokensieve.sources.store import read_table

# Round share changes to this precision so that floating-point error cannot exclude a change exactly at the threshold.
SHARE_DECIMALS = 6
BAND_WIDTH = 10
TOP_BAND = 50


def whale_moves(
    spark: SparkSession, source: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect large changes in the top ten holders' share between consecutive holder reports."""
    shares = build_share_timeline(
        read_table(spark, source, "holder_reports"), TOP_HOLDER_SHARE
    )
    previous_report = col("before")
    share_change = col("share") - previous_report["share"]
    return (
        shares.forward(before=adjacent_row("share", "reported_ts", "holders"))
        .rows.where(
            F.round(F.abs(share_change), SHARE_DECIMALS) >= rules.scams.whale_points
        )
        .select(
            "report_id",
            "address",
            "reported_ts",
            when(share_change > 0, "buy").otherwise("sell").alias("direction"),
            previous_report["share"].alias("share_before"),
            col("share").alias("share_after"),
            (col("reported_ts") - previous_report["reported_ts"]).alias(
                "seconds_between"
            ),
            (col("holders").cast("long") - previous_report["holders"]).alias(
                "holders_change"
            ),
        )
    )


def developer_dumps(
    spark: SparkSession, source: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect developers who held more than the allowed share and then sold, with the price before and after."""
    dumps = materialize(
        detect_developer_dumps(read_table(spark, source, "holder_reports"), rules)
    )
    salted_quotes = SaltedJoin(
        get_price_quotes(read_table(spark, source, "pair_observations"), "address"),
        ["address"],
        ["seq"],
    )
    quotes = materialize(
        salted_quotes.join(dumps.select("address").distinct(), "left_semi")
    )

    def get_price_as_of(output_col: str, time_col: str, after: bool) -> DataFrame:
        matched = as_of_join(
            dumps,
            quotes,
            key="address",
            probe_id="report_id",
            time=col(time_col),
            after=after,
        )
        return matched.select("report_id", col("match.price_usd").alias(output_col))

    share_cols = col("before.share").alias("dev_before"), col("share").alias(
        "dev_after"
    )
    return (
        dumps.select("report_id", "address", "reported_ts", *share_cols)
        .join(
            get_price_as_of("price_before", "before.reported_ts", after=False),
            "report_id",
        )
        .join(get_price_as_of("price_after", "reported_ts", after=True), "report_id")
    )


def _read_salted_valuations(spark: SparkSession, source: str) -> SaltedJoin:
    """Read observations with a positive market cap (``fdv``) for a salted join against one row per pool."""
    return SaltedJoin(
        read_table(spark, source, "pair_observations").where("fdv > 0"),
        ["address"],
        ["seq"],
    )


def insider_outcomes(
    spark: SparkSession, source: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare peak valuation multiples and crash counts across pools, grouped into bands by initial insider share."""
    shares = filter_valid_shares(
        read_table(spark, source, "holder_reports"), INSIDER_SHARE
    )
    band = least(floor(col("share") / BAND_WIDTH) * BAND_WIDTH, lit(TOP_BAND)).cast(
        "int"
    )
    pool_outcomes = materialize(
        _read_salted_valuations(spark, source)
        .join(first_per_key(shares, ["address"], REPORT_ORDER))
        .where("observed_ts >= reported_ts")
        .groupBy("address", band.alias("band"))
        .agg(
            (F.max("fdv") / min_by("fdv", struct(*TIME_ORDER))).alias("peak"),
            bool_or(is_illiquid(rules.retention)).alias("crashed"),
        )
    )
    band_stats = pool_outcomes.groupBy("band").agg(
        count("*").alias("pools"),
        count_if(col("peak") >= 2).alias("doubled"),
        count_if("crashed").alias("crashed"),
    )
    return band_stats.join(
        compute_exact_medians(pool_outcomes, ["band"], "peak"), "band"
    )


def insider_exit_recovery(
    spark: SparkSession, source: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find pools whose insiders have exited, and report whether each is healthy at its latest post-exit valuation."""
    exit_reports = (
        build_share_timeline(read_table(spark, source, "holder_reports"), INSIDER_SHARE)
        .forward(peak_insider_perc=running_max("share").excluding_own_row())
        .rows.where(col("share") <= rules.scams.insiders_gone)
        .where(col("peak_insider_perc") >= rules.scams.insiders_present)
    )
    first_exits = first_per_key(exit_reports, ["address"], REPORT_ORDER)
    exits = materialize(
        first_exits.select(
            "address", col("reported_ts").alias("exit_ts"), "peak_insider_perc"
        )
    )
    is_post_exit = col("observed_ts") > col("exit_ts")
    pre_exit_order = when(~is_post_exit, struct(*TIME_ORDER))
    post_exit_order = when(is_post_exit, struct(*TIME_ORDER))
    valuations_by_pool = (
        _read_salted_valuations(spark, source).join(exits).groupBy("address")
    )
    outcomes = valuations_by_pool.agg(
        max_by("fdv", pre_exit_order).alias("fdv_at_exit"),
        max_by("fdv", post_exit_order).alias("final_fdv"),
        max_by(
            is_healthy(rules.retention, rules.retention.min_fdv), post_exit_order
        ).alias("survived"),
    )
    return exits.join(outcomes, "address", "left")
