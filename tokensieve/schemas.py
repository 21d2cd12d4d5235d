"""Schemas, keys and constraints for the feeds and stored tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
FLAG = BooleanType()

MAX_TEXT_LENGTH = 255
FIRST_SERIAL_ID = 1000

# Derived token columns.
AVERAGE_SCORE = "weighted_avg_composite_score"
SCORE_GROWTH = "cumulative_composite_growth"
PRIORITY = "priority_level"
UPDATE_TIMESTAMP = "internal_update_timestamp"
SHORTLIST_PRIORITY = "vip_priority_level"

# Priority lifecycle: unranked, assigned a tier, optionally boosted for a trending name, then promoted.
UNRANKED = 0.0
TRENDING = 0.5
TIERS = (1.0, 2.0, 3.0, 4.0)
PROMOTED = 5.0
TOP_TIERS = TIERS[:2]
PROMOTABLE = (TRENDING, *TOP_TIERS)

# Blacklist statuses.
PENDING = "pending"
CONFIRMED = "confirmed"


def struct_of(columns: Mapping[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class TableSchema:
    """A table's columns and constraints.

    The first column is the primary key. ``required`` columns must not be null. ``lineage`` columns trace a row back
    to its source feed and may be missing from an export.
    """

    columns: Mapping[str, DataType]
    required: tuple[str, ...] = ()
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    defaults: Mapping[str, float] = field(default_factory=dict)
    lineage: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def schema(self) -> StructType:
        return struct_of(self.columns)


# Token and pool columns provided by the full feed.
PAIR_COLUMNS = {
    "id": TEXT,
    "pair_type": TEXT,
    "volume": DOUBLE,
    "buys_count": INT,
    "sells_count": INT,
    "address": TEXT,
    "token_address": TEXT,
    "fdv": DOUBLE,
    "price_usd": DOUBLE,
    "name": TEXT,
    "symbol": TEXT,
    "created_timestamp": LONG,
    "open_timestamp": LONG,
    "init_liq_usd": DOUBLE,
    "init_liq_quote": DOUBLE,
    "init_liq_token": DOUBLE,
    "init_liq_timestamp": LONG,
    "cur_liq_quote": DOUBLE,
    "cur_liq_usd": DOUBLE,
    "mint_authority": FLAG,
    "freeze_authority": FLAG,
    "lp_burned_perc": DOUBLE,
    "top_holders_perc": DOUBLE,
    "twitter": TEXT,
    "website": TEXT,
    "telegram": TEXT,
    "medium": TEXT,
    "reddit": TEXT,
    "dex_i": INT,
    "ignored": FLAG,
    "from_pump": FLAG,
    "from_moonshot": FLAG,
    "from_meme_dex": TEXT,
    "img_url": TEXT,
}

# Record fields of the new-pairs feed, also called the lite feed.
RECORD_FIELDS = {
    "id": TEXT,
    "buys": INT,
    "sells": INT,
    "address": TEXT,
    "market_cap_usd": DOUBLE,
    "name": TEXT,
    "symbol": TEXT,
    "liquidity_usd": DOUBLE,
    "liquidity_pool_burn_percentage": DOUBLE,
    "top10_holders_supply_perc": DOUBLE,
    "pool_creation_block_timestamp": LONG,
    "links": struct_of({"twitter": TEXT, "website": TEXT}),
}

# Schema of a record in the feed's JSON response, and the JSON keys that differ from their field names.
RESPONSE_RECORD = struct_of(
    {
        **RECORD_FIELDS,
        "chain_id": LONG,
        "mint_authority": FLAG,
        "freeze_authority": FLAG,
    }
)
RESPONSE_KEYS = {
    "market_cap_usd": "marketCapUSD",
    "liquidity_usd": "liquidityUSD",
    "liquidity_pool_burn_percentage": "liquidityPoolBurnPercentage",
    "top10_holders_supply_perc": "top10HoldersSupplyPerc",
    "pool_creation_block_timestamp": "poolCreationBlockTimestamp",
}

HOLDER_METRICS = {
    "holders": INT,
    "top10_holders_supply_perc": DOUBLE,
    "insider_wallets_supply_perc": DOUBLE,
    "dev_holding_supply_perc": DOUBLE,
    "sniper_wallets_count": INT,
}

RATIOS = (
    "liquidity_growth",
    "volume_to_fdv_ratio",
    "buy_sell_ratio",
    "fdv_growth",
    "price_momentum",
)
METRICS = (*RATIOS, "composite_score")

# Event-time order of observations; ``seq`` alone gives arrival order.
TIME_ORDER = ("observed_ts", "seq")

OBSERVATIONS = TableSchema(
    {"seq": LONG, "observed_ts": LONG, **PAIR_COLUMNS}, required=("id",)
)
FEED_RESPONSES = TableSchema({"response_id": LONG, "received_ms": LONG, "body": TEXT})
PAIR_ARRIVALS = TableSchema(
    {
        "arrival_id": LONG,
        "received_ms": LONG,
        "pairs": ArrayType(struct_of(RECORD_FIELDS)),
    }
)
HOLDER_REPORTS = TableSchema(
    {"report_id": LONG, "address": TEXT, "reported_ts": LONG, **HOLDER_METRICS}
)
POOL_LAUNCHES = TableSchema(
    {
        "launch_id": LONG,
        "address": TEXT,
        "launch_ts": LONG,
        **dict.fromkeys(("dev_wallet", "dev_funding_wallet"), TEXT),
        "supply": LONG,
    }
)
TRADES = TableSchema(
    {
        "trade_id": LONG,
        "address": TEXT,
        "traded_ts": LONG,
        **dict.fromkeys(("wallet", "funding_wallet", "side"), TEXT),
        "token_amount": LONG,
        "amount_usd": DOUBLE,
    }
)

TOKENS = TableSchema(
    {
        **PAIR_COLUMNS,
        AVERAGE_SCORE: DOUBLE,
        SCORE_GROWTH: DOUBLE,
        PRIORITY: DOUBLE,
        UPDATE_TIMESTAMP: LONG,
    },
    required=("id",),
    defaults={PRIORITY: UNRANKED},
)
SNAPSHOTS = TableSchema(
    {
        "id": LONG,
        "token_id": TEXT,
        **dict.fromkeys(METRICS, DOUBLE),
        "created_timestamp": LONG,
        "seq": LONG,
    },
    required=("id", "created_timestamp"),
    defaults=dict.fromkeys(METRICS, 0),
    lineage=("seq",),
)
SHORTLIST = TableSchema(
    {
        **PAIR_COLUMNS,
        AVERAGE_SCORE: DOUBLE,
        SCORE_GROWTH: DOUBLE,
        SHORTLIST_PRIORITY: DOUBLE,
        UPDATE_TIMESTAMP: LONG,
    },
    required=("id",),
    defaults={
        **dict.fromkeys(("volume", "buys_count", "sells_count", "fdv", "price_usd"), 1),
        **dict.fromkeys(
            (
                "init_liq_usd",
                "init_liq_quote",
                "init_liq_token",
                "cur_liq_quote",
                "cur_liq_usd",
            ),
            1,
        ),
        SHORTLIST_PRIORITY: UNRANKED,
    },
)
BLACKLIST = TableSchema(
    {"id": LONG, "status": TEXT, "address": TEXT, "token_address": TEXT},
    required=("id", "status", "address", "token_address"),
    allowed={"status": (PENDING, CONFIRMED)},
)
DELETION_LOG = TableSchema(
    {"address": TEXT, "cause": TEXT, "delete_timestamp": LONG},
    required=("address", "cause", "delete_timestamp"),
)
GOLDEN_LIST = TableSchema(
    {
        "id": LONG,
        "token_id": TEXT,
        "address": TEXT,
        **HOLDER_METRICS,
        "market_cap": DOUBLE,
        **dict.fromkeys(("name", "symbol", "twitter", "website", "img_url"), TEXT),
        PRIORITY: DOUBLE,
        "migrated_timestamp": LONG,
    },
    required=("id", "migrated_timestamp"),
    defaults={PRIORITY: UNRANKED},
)
SILVER_LIST = TableSchema(
    {**GOLDEN_LIST.columns, "risks": TEXT},
    required=(*GOLDEN_LIST.required, "risks"),
    defaults=GOLDEN_LIST.defaults,
)

FEEDS = {
    "pair_observations": OBSERVATIONS,
    "feed_responses": FEED_RESPONSES,
    "pair_arrivals": PAIR_ARRIVALS,
    "holder_reports": HOLDER_REPORTS,
    "pool_launches": POOL_LAUNCHES,
    "trades": TRADES,
}
EXPORTED_TABLES = {
    "token_data": TOKENS,
    "score_snapshots": SNAPSHOTS,
    "shortlist": SHORTLIST,
    "blacklist": BLACKLIST,
    "deletion_log": DELETION_LOG,
}
VETTED_LISTS = {"golden_list": GOLDEN_LIST, "silver_list": SILVER_LIST}
TABLES = {**FEEDS, **EXPORTED_TABLES, **VETTED_LISTS}
