"""Event-time streaming jobs in which late data updates the affected results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from tokensieve.clock import HOUR, MINUTE
from tokensieve.functions.times import floor_to
from tokensieve.operators.holders import REPORT_ORDER
from tokensieve.operators.lookups import filter_by_batch_keys
from tokensieve.operators.picks import last_per_key
from tokensieve.operators.quotes import get_price_quotes
from tokensieve.operators.sequences import as_of_join, sessionize
from tokensieve.operators.skew import SaltedJoin
from tokensieve.operators.trends import extract_candidate_words
from tokensieve.rules import DEFAULT_RULES, Rules
from tokensieve.schemas import TIME_ORDER
from tokensieve.sources.scratch import materialize
from tokensieve.sources.store import Store
from tokensieve.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream

TREND_WINDOW = HOUR
TREND_SLIDE = 15 * MINUTE

SESSIONS_SCHEMA = "id string, session_start long, session_end long, observations long, peak_fdv double"
WORD_COUNTS_SCHEMA = "window_start long, word string, tokens long, first_seen long"
REPORT_COLUMNS = ("report_id", "address", "reported_ts", "holders")
ENRICHED_REPORTS_SCHEMA = "report_id long, address string, reported_ts long, holders int, seq long, token_id string, market_cap double"


def stream_price_candles(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    seconds: int = 5 * MINUTE,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each token's OHLC price candles in ``live_candles``, including candles that are still open.

    ``opened`` and ``closed`` track a candle's first and last observation, so arbitrarily late rows merge correctly.
    """
    store = Store(spark, output)
    keys = ["id", "bucket_start"]
    quotes_df = get_price_quotes(
        read_stream(spark, source, "pair_observations", pace), "id", "volume"
    )
    single_quote_candles_df = quotes_df.select(
        "id",
        floor_to("observed_ts", seconds).alias("bucket_start"),
        *(
            col("price_usd").alias(f"{name}_price")
            for name in ("open", "high", "low", "close")
        ),
        "volume",
        lit(1).cast("long").alias("observations"),
        *(struct(*TIME_ORDER).alias(name) for name in ("opened", "closed")),
    )

    def merge_candles(candles_df: DataFrame) -> DataFrame:
        aggregations = {
            "open_price": min_by("open_price", "opened"),
            "high_price": F.max("high_price"),
            "low_price": F.min("low_price"),
            "close_price": max_by("close_price", "closed"),
            "volume": max_by("volume", "closed"),
            "observations": F.sum("observations"),
            "opened": F.min("opened"),
            "closed": F.max("closed"),
        }
        return candles_df.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in aggregations.items())
        )

    def process_batch(candles_df: DataFrame) -> None:
        if store.has("live_candles"):
            candles_df = materialize(merge_candles(candles_df))
            candles_df = candles_df.unionByName(
                filter_by_batch_keys(
                    store.read("live_candles"), candles_df, "bucket_start", "id"
                )
            )
        store.upsert("live_candles", merge_candles(candles_df), keys)

    run_stream(single_quote_candles_df, store, "price_candles", process_batch, pace)
    return store.read("live_candles", single_quote_candles_df.schema).drop(
        "opened", "closed"
    )


def stream_coverage_sessions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain ``coverage_sessions``: the periods during which each token's feed is fresh enough to be scored.

    Open sessions are included. Rows for the same token and minute always share a session, so they are pre-aggregated
    into one interval before each token's intervals are sorted.
    """
    store = Store(spark, output)
    gap_seconds = rules.history.fresh_seconds
    aggregations = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("observations").alias("observations"),
        F.max("peak_fdv").alias("peak_fdv"),
    ]

    def aggregate_by_minute(intervals_df: DataFrame) -> DataFrame:
        return (
            intervals_df.groupBy(
                "id", floor_to("session_start", gap_seconds).alias("minute")
            )
            .agg(*aggregations)
            .drop("minute")
        )

    def process_batch(batch_df: DataFrame) -> None:
        new_intervals_df = materialize(aggregate_by_minute(batch_df))
        cutoffs_df = new_intervals_df.groupBy("id").agg(
            (F.min("session_start") - gap_seconds).alias("since")
        )
        min_cutoff = cutoffs_df.agg(F.min("since")).first()[0]
        recent_df = store.read("coverage_sessions", SESSIONS_SCHEMA).where(
            col("session_end") > lit(min_cutoff)
        )
        reopened_df = materialize(
            recent_df.join(cutoffs_df, "id").where("session_end > since").drop("since")
        )
        intervals_df = materialize(
            aggregate_by_minute(reopened_df.unionByName(new_intervals_df))
        )
        session_groups = sessionize(
            intervals_df, ["id"], "session_start", "session_end", gap_seconds
        ).groupBy("id", "session")
        store.upsert(
            "coverage_sessions",
            session_groups.agg(*aggregations).drop("session"),
            ["id", "session_start"],
            reopened_df,
        )

    observations_df = read_stream(spark, source, "pair_observations", pace).where(
        "id IS NOT NULL"
    )
    stream_df = observations_df.selectExpr(
        "id",
        "observed_ts AS session_start",
        "observed_ts AS session_end",
        "1L AS observations",
        "fdv AS peak_fdv",
    )
    run_stream(stream_df, store, "coverage_sessions", process_batch, pace)
    return store.read("coverage_sessions", SESSIONS_SCHEMA)


def stream_trending_words(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain ``live_words``: words shared by several live tokens' names, per 1-hour window sliding every 15 minutes."""
    store = Store(spark, output)
    window_overlap = TREND_WINDOW - TREND_SLIDE
    first_seen = F.min("first_seen").alias("first_seen")

    def explode_quarter_hours(start: Column) -> Column:
        return explode(sequence(start, start + window_overlap, lit(TREND_SLIDE)))

    def process_batch(batch_df: DataFrame) -> None:
        names_df = materialize(
            batch_df.groupBy("id", "name", "quarter").agg(first_seen)
        )
        word_uses_df = store.append(
            "word_uses",
            extract_candidate_words(names_df, rules.trends).drop("name", "position"),
        )
        affected_windows_df = materialize(
            names_df.select(
                explode_quarter_hours(col("quarter") - window_overlap).alias(
                    "window_start"
                )
            ).distinct()
        )
        covered_quarters_df = affected_windows_df.select(
            explode_quarter_hours(col("window_start")).alias("quarter")
        )
        counts_df = (
            filter_by_batch_keys(word_uses_df, covered_quarters_df, "quarter")
            .withColumn(
                "window_start", explode_quarter_hours(col("quarter") - window_overlap)
            )
            .join(affected_windows_df, "window_start", "left_semi")
            .groupBy("window_start", "word")
            .agg(count_distinct("id").alias("tokens"), first_seen)
            .where(col("tokens") >= rules.trends.min_frequency)
        )
        store.upsert("live_words", counts_df, ["window_start", "word"])

    observations_df = read_stream(spark, source, "pair_observations", pace).dropna(
        subset=["id", "name"]
    )
    quarter_hour = floor_to("observed_ts", TREND_SLIDE).alias("quarter")
    stream_df = observations_df.select(
        "id", "name", quarter_hour, col("observed_ts").alias("first_seen")
    )
    run_stream(stream_df, store, "trending_words", process_batch, pace)
    return store.read("live_words", WORD_COUNTS_SCHEMA)


def stream_holder_join(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain ``enriched_reports``: holder reports joined to the market cap of their pool's latest fresh observation.

    A report is written as soon as it arrives, and rejoined when a late observation near its timestamp arrives.
    """
    store = Store(spark, output)
    fresh_seconds = rules.history.fresh_seconds
    reports_df = read_stream(spark, source, "holder_reports", pace).select(
        *REPORT_COLUMNS
    )
    observations_df = read_stream(spark, source, "pair_observations", pace).where(
        "address IS NOT NULL"
    )
    quotes_df = observations_df.selectExpr(
        "address", *TIME_ORDER, "id AS token_id", "fdv AS market_cap"
    )

    def process_batch(batch_df: DataFrame) -> None:
        batch_quotes_df = batch_df.where("seq IS NOT NULL").select(*quotes_df.columns)
        new_quotes_df = candidate_quotes_df = materialize(
            last_per_key(batch_quotes_df, ["address", "observed_ts"], ["seq"])
        )
        pending_reports_df = batch_df.where("report_id IS NOT NULL").select(
            *REPORT_COLUMNS
        )
        if store.has("enriched_reports"):
            existing_reports_df = store.read("enriched_reports").select(*REPORT_COLUMNS)
            pending_reports_df = pending_reports_df.union(
                _filter_by_time_proximity(
                    existing_reports_df,
                    REPORT_ORDER,
                    new_quotes_df,
                    "observed_ts",
                    fresh_seconds,
                )
            )
        pending_reports_df = materialize(pending_reports_df.distinct())
        if store.has("market_caps"):
            candidate_quotes_df = new_quotes_df.union(
                _filter_by_time_proximity(
                    store.read("market_caps"),
                    TIME_ORDER,
                    pending_reports_df,
                    "reported_ts",
                    fresh_seconds,
                )
            )
        store.append("market_caps", new_quotes_df)
        store.upsert(
            "enriched_reports",
            _with_market_cap(pending_reports_df, candidate_quotes_df, fresh_seconds),
            ["report_id"],
        )

    run_stream(
        reports_df.unionByName(quotes_df, allowMissingColumns=True),
        store,
        "holder_join",
        process_batch,
        pace,
    )
    return store.read("enriched_reports", ENRICHED_REPORTS_SCHEMA)


def _filter_by_time_proximity(
    df: DataFrame,
    order_cols: tuple[str, str],
    events_df: DataFrame,
    event_time_col: str,
    seconds: int,
) -> DataFrame:
    """Return rows that may be within ``seconds`` of an event in the same pool. ``order_cols`` is (time, row ID) in ``df``."""
    time_col, id_col = order_cols
    bucket = floor_to(event_time_col, seconds)
    nearby_buckets = explode(array(bucket - seconds, bucket, bucket + seconds)).alias(
        "slot"
    )
    buckets_df = materialize(events_df.select("address", nearby_buckets).distinct())
    # Filter on the overall time range so Parquet can skip files outside it.
    time_range = buckets_df.agg(F.min("slot"), F.max("slot") + seconds).first()
    bucketed_df = df.where(col(time_col).between(*time_range)).withColumn(
        "slot", floor_to(time_col, seconds)
    )
    return materialize(
        SaltedJoin(bucketed_df, buckets_df.columns, [id_col])
        .join(buckets_df, "left_semi")
        .select(*df.columns)
    )


def _with_market_cap(
    reports_df: DataFrame, quotes_df: DataFrame, fresh_seconds: int
) -> DataFrame:
    joined_df = as_of_join(
        reports_df,
        quotes_df,
        key="address",
        probe_id="report_id",
        time=col("reported_ts"),
    )
    is_fresh = col("match.observed_ts") > col("reported_ts") - fresh_seconds
    return joined_df.withColumn("match", when(is_fresh, col("match"))).select(
        *REPORT_COLUMNS, "match.seq", "match.token_id", "match.market_cap"
    )
