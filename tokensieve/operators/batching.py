"""Flatten the lite feed, split it into micro-batches and serialize them as JSON payloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    element_at,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
)

from tokensieve.functions.records import (
    LITE_COLUMNS,
    matches_request_filters,
    lite_columns,
)
from tokensieve.functions.times import floor_to, received_second
from tokensieve.operators.picks import first_per_key
from tokensieve.rules import FeedRules, Rules
from tokensieve.sources.responses import explode_response_records

ARRIVAL_ORDER = ("arrival_id", "position")
RESPONSE_ORDER = ("response_id", "position")

# Maps column names to JSON payload keys where the two differ.
PAYLOAD_KEYS = {"market_cap": "marketCap"}


def explode_arrivals(arrivals: DataFrame) -> DataFrame:
    """Explode arrivals into one row of lite columns per record, preserving duplicates and record positions."""
    exploded = arrivals.select(
        "arrival_id", "received_ms", posexplode("pairs").alias("index", "record")
    )
    return _flatten(
        exploded.where("record IS NOT NULL").withColumn("position", col("index") + 1),
        ARRIVAL_ORDER,
    )


def extract_requested_records(parsed_responses: DataFrame, rules: Rules) -> DataFrame:
    """Return the lite columns of each record that matches the request filters, skipping unparseable responses."""
    return _flatten(
        explode_response_records(parsed_responses).where(
            matches_request_filters(rules)
        ),
        RESPONSE_ORDER,
    )


def with_batch_start(records: DataFrame, rules: FeedRules) -> DataFrame:
    """Add ``batch_start``, aligned to the epoch so that late records are still assigned to the correct batch."""
    return records.withColumn(
        "batch_start", floor_to(received_second(), rules.batch_seconds)
    )


def deduplicate_within_batches(
    records: DataFrame, order_by: Sequence[str], rules: FeedRules
) -> DataFrame:
    """Keep the first record per id and batch, with the occurrence count in ``copies``. Null ids count as one id."""
    return first_per_key(
        with_batch_start(records, rules),
        ["batch_start", "id"],
        order_by,
        copies=count("*"),
    )


def render_payloads(records: DataFrame) -> DataFrame:
    """Build one JSON ``payload`` per batch, in arrival order. Records are serialized before aggregation."""
    fields = [
        col(column).alias(PAYLOAD_KEYS.get(column, column)) for column in LITE_COLUMNS
    ]
    entry = struct(
        *ARRIVAL_ORDER,
        "id",
        to_json(struct(*fields), {"ignoreNullFields": "false"}).alias("json")
    )
    batches = records.groupBy("batch_start").agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    return batches.select(
        "batch_start",
        size("entries").cast("long").alias("sent"),
        element_at("entries", 1)["id"].alias("first_id"),
        element_at("entries", -1)["id"].alias("last_id"),
        concat(lit('{"tokens":['), array_join("entries.json", ","), lit("]}")).alias(
            "payload"
        ),
    )


def _flatten(records: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return records.withColumns(lite_columns()).select(
        *order_by, "received_ms", *LITE_COLUMNS
    )
