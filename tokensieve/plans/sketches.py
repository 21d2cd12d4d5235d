"""Approximate aggregations over the feed and score history, each using a single scan and fixed-size sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    col,
    count,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
)

from tokensieve.functions.text import dex_label
from tokensieve.functions.times import hour_start, utc_date, utc_hour
from tokensieve.operators.lookups import filter_by_batch_keys
from tokensieve.schemas import METRICS
from tokensieve.session import get_shuffle_partitions
from tokensieve.sources.intake import consume_new_rows
from tokensieve.sources.scratch import materialize, scratch_scope
from tokensieve.sources.store import Store, read_table

# 2**14 registers give a standard error of 0.8% on a distinct count.
HLL_REGISTER_BITS = 14

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
PERCENTILES = (5, 25, 50, 75, 95, 99)

# Counters per reportable token; keeps the count error below a tenth of the requested share.
COUNTERS_PER_HOT_TOKEN = 40


def _scan(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read a table with a capped partition count, since a single task must merge every partition's sketch."""
    return read_table(spark, source, table_name).coalesce(get_shuffle_partitions(spark))


def approx_active_tokens(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate the distinct token count per hour and exchange, with totals.

    One HyperLogLog sketch per hour and exchange is stored in ``activity_sketches`` and can be rolled up to any period.
    Subsequent runs merge new observations into the matching sketches.
    """
    period = format_string(
        "%sT%02d", utc_date("hour_start").cast("string"), utc_hour("hour_start")
    )
    store = Store(spark, output)
    with scratch_scope(), store.transaction():
        sketches = (
            consume_new_rows(store, source, "pair_observations", "activity_sketches")
            .coalesce(get_shuffle_partitions(spark))
            .where("id IS NOT NULL")
            .groupBy(hour_start("observed_ts"), "dex_i")
            .agg(
                count("*").alias("observations"),
                hll_sketch_agg("id", HLL_REGISTER_BITS).alias("sketch"),
            )
            .select(
                period.alias("period"),
                dex_label().alias("dex"),
                "observations",
                "sketch",
            )
        )
        if store.has("activity_sketches"):
            sketches = materialize(sketches)
            combined_sketches = sketches.unionByName(
                filter_by_batch_keys(
                    store.read("activity_sketches"), sketches, "period", "dex"
                )
            )
            sketches = combined_sketches.groupBy("period", "dex").agg(
                F.sum("observations").alias("observations"),
                hll_union_agg("sketch").alias("sketch"),
            )
        stored_sketches = store.upsert("activity_sketches", sketches, ["period", "dex"])
    merged_sketch = hll_union_agg("sketch")
    # Union the sketch with itself to discard the estimator that depends on row order.
    distinct_tokens = hll_sketch_estimate(
        hll_union(merged_sketch, merged_sketch)
    ).alias("tokens")
    return (
        stored_sketches.cube("period", "dex")
        .agg(F.sum("observations").alias("observations"), distinct_tokens)
        .fillna("all")
    )


def approx_ratio_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate percentiles of the five ratios and the score, to calibrate the score caps and tier thresholds."""

    def summarize_metric(metric: str) -> Column:
        estimates = percentile_approx(
            metric, [percent / 100 for percent in PERCENTILES], QUANTILE_ACCURACY
        )
        aggregates = count(metric).alias("value_count"), estimates.alias("estimate")
        return struct(lit(metric).alias("metric"), *aggregates)

    return (
        _scan(spark, source, "score_snapshots")
        .agg(array(*map(summarize_metric, METRICS)).alias("metrics"))
        .select(inline("metrics"), lit(list(PERCENTILES)).alias("percent"))
        .select("metric", "value_count", inline(arrays_zip("percent", "estimate")))
        .select("metric", "percent", "value_count", "estimate")
    )


def approx_hot_tokens(
    spark: SparkSession, source: str, *, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: all tokens with at least ``share`` of an hour's rows, and none with under half that."""
    share_threshold = 0.75 * share
    max_hot_tokens = int(1 / share_threshold) + 1
    max_items_tracked = COUNTERS_PER_HOT_TOKEN * max_hot_tokens
    top_k = call_function(
        "approx_top_k", "id", lit(2 * max_hot_tokens), lit(max_items_tracked)
    )
    return (
        _scan(spark, source, "pair_observations")
        .where("id IS NOT NULL")
        .groupBy(hour_start("observed_ts"))
        .agg(top_k.alias("frequent"), count("*").alias("hour_total"))
        .select("hour_start", inline("frequent").alias("id", "estimate"), "hour_total")
        .where(col("estimate") >= col("hour_total") * share_threshold)
    )
