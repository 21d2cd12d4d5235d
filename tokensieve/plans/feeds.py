"""Jobs for the new-pairs feed: parse responses, flatten and batch records, and export the batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size, try_element_at, when

from tokensieve.functions.records import LITE_COLUMNS
from tokensieve.functions.times import received_second
from tokensieve.operators.batching import (
    ARRIVAL_ORDER,
    RESPONSE_ORDER,
    explode_arrivals,
    deduplicate_within_batches,
    render_payloads,
    extract_requested_records,
    with_batch_start,
)
from tokensieve.operators.lookups import filter_by_batch_keys
from tokensieve.plans.batcher import export_payloads
from tokensieve.rules import DEFAULT_RULES, Rules
from tokensieve.sources.responses import (
    deduplicate_responses,
    parse_responses,
    explode_response_records,
    cast_record,
    filter_malformed_responses,
)
from tokensieve.sources.scratch import scratch_scope
from tokensieve.sources.store import Store, read_table


def pair_feed_scan(spark: SparkSession, source: str) -> DataFrame:
    """Explode each valid response into one typed row per record, without applying request filters."""
    records = explode_response_records(
        parse_responses(read_table(spark, source, "feed_responses").distinct())
    )
    return records.select(
        *RESPONSE_ORDER, "received_ms", "record.*", "record.links.*"
    ).drop("links")


def new_pairs_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Load raw responses into the typed table ``new_pairs``, and malformed ones into ``quarantined_responses``.

    Only records that match the request in ``rules.feed`` are kept. Reloading a response is idempotent.
    """
    store = Store(spark, output)
    with scratch_scope(), store.transaction():
        parsed = parse_responses(
            deduplicate_responses(read_table(spark, source, "feed_responses"))
        )
        _quarantine(store, filter_malformed_responses(parsed))
        pairs = store.insert_missing(
            "new_pairs",
            extract_requested_records(parsed, rules).drop("volume"),
            [*RESPONSE_ORDER],
        )
    id_cols = *RESPONSE_ORDER, "received_ms", "id", "address", "name", "symbol"
    return pairs.select(*id_cols, *pairs.drop(*id_cols).columns)


def feed_quarantine(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Quarantine each malformed response once, with its failure reason, so that none is silently dropped."""
    store = Store(spark, output)
    malformed = filter_malformed_responses(
        parse_responses(read_table(spark, source, "feed_responses"))
    )
    with store.transaction():
        quarantined = _quarantine(store, deduplicate_responses(malformed))
    return quarantined.select(
        "response_id", "received_ms", "reason", "body", "deliveries"
    )


def _quarantine(store: Store, malformed: DataFrame) -> DataFrame:
    """Upsert responses that are new or whose delivery count has changed, and return the quarantine table."""
    existing = store.read("quarantined_responses", malformed.schema)
    changed = malformed.join(
        existing, ["response_id", "deliveries"], "left_anti"
    ).select(*malformed.columns)
    return store.upsert("quarantined_responses", changed, ["response_id"])


def last_pair(spark: SparkSession, source: str) -> DataFrame:
    """Return the pair count and last pair of each valid response, regardless of chain."""
    valid_responses = parse_responses(
        read_table(spark, source, "feed_responses")
    ).where("records IS NOT NULL")
    last_record = cast_record(try_element_at("records", lit(-1)))
    summaries = valid_responses.withColumn("last", last_record).select(
        "response_id",
        "received_ms",
        size("records").alias("pair_count"),
        "last.id",
        "last.name",
        col("last.market_cap_usd").alias("market_cap"),
        col("last.pool_creation_block_timestamp").alias("created_timestamp"),
    )
    return summaries.distinct()


def pair_normalize(spark: SparkSession, source: str) -> DataFrame:
    """Explode the incoming record arrays and flatten each record to the store's 14 lite columns."""
    return explode_arrivals(read_table(spark, source, "pair_arrivals"))


def batch_dedup_first(
    spark: SparkSession, source: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group incoming records into five-second batches and keep the first record per token in each batch."""
    deduplicated = deduplicate_within_batches(
        pair_normalize(spark, source), ARRIVAL_ORDER, rules.feed
    )
    return deduplicated.select("batch_start", *ARRIVAL_ORDER, *LITE_COLUMNS, "copies")


def batch_payload_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flatten and deduplicate incoming records, and write one JSON payload per batch.

    A payload contains only the batch's tokens. A batch is rewritten only if it has changed.
    """
    store = Store(spark, output)
    records = pair_normalize(spark, source)
    with scratch_scope(), store.transaction():
        export_payloads(store, records, rules.feed)
    batch_sizes = (
        with_batch_start(records, rules.feed)
        .groupBy("batch_start")
        .agg(count("*").alias("received"))
    )
    return batch_sizes.join(
        render_payloads(
            filter_by_batch_keys(
                store.read("batched_arrivals"), batch_sizes, "batch_start"
            )
        ),
        "batch_start",
    )


def feed_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the lite and full feeds, reporting which feeds cover each token and which saw it first."""
    lite = pair_normalize(spark, source).select("id", received_second().alias("lite"))
    full = read_table(spark, source, "pair_observations").select(
        "id", col("observed_ts").alias("full")
    )
    coverage = (
        when(count("lite") == 0, "full_only")
        .when(count("full") == 0, "lite_only")
        .otherwise("both")
    )
    return (
        lite.unionByName(full, allowMissingColumns=True)
        .where("id IS NOT NULL")
        .groupBy("id")
        .agg(
            coverage.alias("coverage"),
            count("lite").alias("lite_records"),
            count("full").alias("full_records"),
            F.min("lite").alias("lite_first_seen"),
            F.min("full").alias("full_first_seen"),
            (F.min("full") - F.min("lite")).alias("lite_lead_seconds"),
        )
    )
