"""Filter lite feed records and map them to the store schema."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from tokensieve.functions.text import blank_to_null
from tokensieve.rules import Rules

# Maps the store's 14 lite columns to their source fields. The feed has no five-minute volume.
LITE_COLUMNS = {
    "id": "id",
    "volume": None,
    "buys_count": "buys",
    "sells_count": "sells",
    "address": "address",
    "market_cap": "market_cap_usd",
    "name": "name",
    "symbol": "symbol",
    "cur_liq_usd": "liquidity_usd",
    "lp_burned_perc": "liquidity_pool_burn_percentage",
    "top_holders_perc": "top10_holders_supply_perc",
    "twitter": "links.twitter",
    "website": "links.website",
    "created_timestamp": "pool_creation_block_timestamp",
}


def lite_columns() -> dict[str, Column]:
    """Return expressions that flatten the ``record`` struct, converting blank links to null."""
    columns = {
        name: col(f"record.{field}") if field else lit(None).cast("double")
        for name, field in LITE_COLUMNS.items()
    }
    return columns | {
        link: blank_to_null(columns[link]) for link in ("twitter", "website")
    }


def matches_request_filters(rules: Rules) -> Column:
    """Return whether the ``record`` struct passes all configured flag and range filters. Null values never match."""
    record, feed_rules = col("record"), rules.feed
    conditions = [record["chain_id"].isin(*feed_rules.chain_ids)]
    if feed_rules.require_mint_disabled:
        conditions.append(~record["mint_authority"])
    if feed_rules.require_freeze_disabled:
        conditions.append(~record["freeze_authority"])
    bounds = {
        "liquidity_pool_burn_percentage": (
            rules.gate.min_burn if feed_rules.require_lp_burned else None,
            None,
        ),
        "liquidity_usd": (feed_rules.min_liquidity, feed_rules.max_liquidity),
        "market_cap_usd": (feed_rules.min_market_cap, feed_rules.max_market_cap),
        "pool_creation_block_timestamp": (
            feed_rules.created_from,
            feed_rules.created_until,
        ),
    }
    conditions += [
        record[field] >= lower
        for field, (lower, _) in bounds.items()
        if lower is not None
    ]
    conditions += [
        record[field] <= upper
        for field, (_, upper) in bounds.items()
        if upper is not None
    ]
    return reduce(operator.and_, conditions)
