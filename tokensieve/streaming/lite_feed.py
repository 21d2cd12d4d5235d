"""Streaming jobs for the new-pairs feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tokensieve.functions.gate import is_admitted_lite
from tokensieve.functions.records import LITE_COLUMNS
from tokensieve.operators.batching import (
    ARRIVAL_ORDER,
    RESPONSE_ORDER,
    explode_arrivals,
    extract_requested_records,
)
from tokensieve.operators.picks import last_per_key
from tokensieve.operators.skew import SaltedJoin
from tokensieve.plans.batcher import (
    export_payloads,
    merge_into_batches,
    update_lite_snapshots,
)
from tokensieve.rules import DEFAULT_RULES, Rules
from tokensieve.sources.responses import (
    deduplicate_responses,
    parse_responses,
    filter_malformed_responses,
)
from tokensieve.sources.scratch import materialize
from tokensieve.sources.store import Store
from tokensieve.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream

LITE_TOKENS_SCHEMA = (
    "id string, name string, market_cap double, cur_liq_usd double, twitter string, response_id long, "
    "snapshot_count long"
)


def stream_batch_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Group the stream into five-second batches, keep the first record per token, and export JSON payloads.

    Each batch is written immediately and rewritten if a late record is added to it. Returns the exported records.
    """
    store = Store(spark, output)
    records = explode_arrivals(read_stream(spark, source, "pair_arrivals", pace))
    run_stream(
        records,
        store,
        "batch_export",
        lambda batch_df: export_payloads(store, batch_df, rules.feed),
        pace,
    )
    exported_records = store.read(
        "batched_arrivals", f"batch_start long, {records.schema.toDDL()}"
    )
    return exported_records.select(
        "batch_start",
        *ARRIVAL_ORDER,
        "id",
        "name",
        "buys_count",
        "market_cap",
        "twitter",
    )


def stream_feed_to_store(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally update ``lite_tokens`` and ``lite_snapshots`` from raw responses.

    Each response is parsed, filtered, batched, deduplicated, checked against the admission rules and upserted.
    Malformed responses are quarantined.
    """
    store = Store(spark, output)

    def process_batch(responses: DataFrame) -> None:
        parsed = parse_responses(deduplicate_responses(responses))
        _quarantine(store, filter_malformed_responses(parsed))
        _apply_records(store, extract_requested_records(parsed, rules), rules)

    run_stream(
        read_stream(spark, source, "feed_responses", pace),
        store,
        "feed_to_store",
        process_batch,
        pace,
    )
    last_response_id = col("response_id").alias("last_response_id")
    tokens = store.read("lite_tokens", LITE_TOKENS_SCHEMA)
    return tokens.select(
        "id",
        "name",
        "market_cap",
        "cur_liq_usd",
        "twitter",
        last_response_id,
        "snapshot_count",
    )


def _quarantine(store: Store, malformed: DataFrame) -> None:
    """Upsert malformed responses. The stream reads each delivery once, so delivery counts are added to the stored ones."""
    existing = store.read("quarantined_responses", malformed.schema).join(
        malformed, "response_id", "left_semi"
    )
    grouped_responses = malformed.unionByName(existing).groupBy(
        *malformed.drop("deliveries").columns
    )
    store.upsert(
        "quarantined_responses",
        grouped_responses.agg(F.sum("deliveries").alias("deliveries")),
        ["response_id"],
    )


def _apply_records(store: Store, records: DataFrame, rules: Rules) -> None:
    admission_filter = is_admitted_lite(rules.gate)
    added, superseded = merge_into_batches(
        store, "batched_responses", records, RESPONSE_ORDER, rules.feed
    )
    update_lite_snapshots(
        store, "lite_snapshots", added, superseded, RESPONSE_ORDER, rules
    )
    updates = _as_tokens(added.where(admission_filter))
    invalidated_ids = None
    updated_ids = updates.select("id").distinct()
    updates = updates.unionByName(
        store.read("lite_tokens", updates.schema).join(updated_ids, "id", "left_semi")
    )
    if superseded is not None:
        # Responses within a batch arrived out of order, so rebuild the affected tokens from the retained records.
        invalidated_ids = materialize(
            superseded.where(admission_filter).select("id").distinct()
        )
        retained_records = SaltedJoin(
            store.read("batched_responses").where(admission_filter),
            ["id"],
            RESPONSE_ORDER,
        )
        updates = updates.join(invalidated_ids, "id", "left_anti").unionByName(
            _as_tokens(retained_records.join(invalidated_ids, "left_semi"))
        )
    tokens = last_per_key(
        updates, ["id"], RESPONSE_ORDER, snapshot_count=F.sum("snapshot_count")
    )
    store.upsert("lite_tokens", tokens, ["id"], invalidated_ids)


def _as_tokens(records: DataFrame) -> DataFrame:
    return records.select(
        *LITE_COLUMNS, *RESPONSE_ORDER, lit(1).cast("long").alias("snapshot_count")
    )
