"""Persist lite feed batches so that late-arriving records can be merged into the correct batch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from tokensieve.clock import MINUTE
from tokensieve.functions.gate import is_admitted_lite
from tokensieve.functions.times import floor_to, received_second
from tokensieve.operators.batching import (
    ARRIVAL_ORDER,
    deduplicate_within_batches,
    render_payloads,
)
from tokensieve.operators.ingest import build_lite_snapshots
from tokensieve.operators.lookups import filter_by_batch_keys
from tokensieve.operators.sequences import next_serial_id
from tokensieve.rules import FeedRules, Rules
from tokensieve.schemas import SNAPSHOTS
from tokensieve.sources.scratch import materialize
from tokensieve.sources.store import Store

PERIOD_SECONDS = 15 * MINUTE


def merge_into_batches(
    store: Store,
    table: str,
    records: DataFrame,
    order_cols: Sequence[str],
    rules: FeedRules,
) -> tuple[DataFrame, DataFrame | None]:
    """Merge ``records`` into ``table``, keeping the first record per id in each batch.

    Returns the inserted records and the stored records superseded by an earlier one (None if there are none).
    """
    inserted = materialize(
        deduplicate_within_batches(records, order_cols, rules).drop("copies")
    )
    superseded = None
    if store.has(table):
        existing = materialize(
            filter_by_batch_keys(store.read(table), inserted, "batch_start")
        )
        merged = materialize(
            deduplicate_within_batches(
                existing.unionByName(inserted), order_cols, rules
            ).drop("copies")
        )
        inserted = materialize(
            merged.join(existing, list(order_cols), "left_anti").select(*merged.columns)
        )
        removed = existing.join(merged, list(order_cols), "left_anti")
        superseded = None if removed.isEmpty() else removed
    if superseded is None:
        store.append(table, inserted)
    else:
        store.delete_and_append(table, superseded.select(*order_cols), inserted)
    return inserted, superseded


def update_lite_snapshots(
    store: Store,
    table: str,
    inserted: DataFrame,
    superseded: DataFrame | None,
    order_cols: Sequence[str],
    rules: Rules,
) -> DataFrame:
    """Append snapshots for admitted records, delete those of superseded records, and return the updated table."""
    existing = store.read(table, SNAPSHOTS.schema)
    admitted = is_admitted_lite(rules.gate)
    new_snapshots = build_lite_snapshots(
        inserted.where(admitted), order_cols, next_serial_id(existing), rules.score
    )
    if superseded is None:
        return store.append(table, new_snapshots)
    delete_keys = superseded.where(admitted).select(
        col("id").alias("token_id"), received_second().alias("second")
    )
    affected = existing.join(delete_keys, "token_id", "left_semi")
    # Full feed snapshots have a non-null seq and are retained even if their timestamp matches a superseded record.
    keyed = affected.withColumn("second", when(isnull("seq"), col("created_timestamp")))
    retained = keyed.join(delete_keys, delete_keys.columns, "left_anti").drop("second")
    return store.delete_and_append(
        table, delete_keys.select("token_id"), retained.unionByName(new_snapshots)
    )


def export_payloads(store: Store, records: DataFrame, rules: FeedRules) -> None:
    """Merge incoming records into their batches and write each new batch to ``payloads`` as a JSON line.

    Output is partitioned by period. A partition is overwritten only when a late record changes an exported batch.
    """
    existing = store.read("batched_arrivals") if store.has("batched_arrivals") else None
    inserted, _ = merge_into_batches(
        store, "batched_arrivals", records, ARRIVAL_ORDER, rules
    )
    inserted = inserted.withColumn("period_start", _period_start())
    if existing is not None:
        stale = materialize(
            filter_by_batch_keys(existing, inserted, "batch_start")
            .select(_period_start())
            .distinct()
        )
        start, end = stale.agg(
            F.min("period_start"), F.max("period_start") + PERIOD_SECONDS
        ).first()
        if start is not None:
            in_range = store.read("batched_arrivals").where(
                col("batch_start").between(start, end)
            )
            to_rewrite = in_range.withColumn("period_start", _period_start()).join(
                stale, "period_start", "left_semi"
            )
            store.replace(
                "payloads", _render_payload_lines(to_rewrite), ["period_start"], "text"
            )
            inserted = inserted.join(stale, "period_start", "left_anti")
    store.append("payloads", _render_payload_lines(inserted), ["period_start"], "text")


def _render_payload_lines(records: DataFrame) -> DataFrame:
    return (
        render_payloads(records)
        .select("payload", _period_start())
        .hint("rebalance", "period_start")
    )


def _period_start() -> Column:
    return floor_to("batch_start", PERIOD_SECONDS).alias("period_start")
