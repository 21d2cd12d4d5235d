"""Detect tokens that reuse another token's name or links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, min_by, struct, try_subtract

from tokensieve.functions.conditions import is_true
from tokensieve.functions.text import canonical_link, canonical_name
from tokensieve.operators.skew import SaltedJoin
from tokensieve.sources.scratch import materialize

LINK_KINDS = ("twitter", "website", "img_url")
LINK_KEY = ("kind", "link")


def find_copycats(tokens: DataFrame) -> DataFrame:
    """Return tokens that reuse an earlier token's name and symbol, excluding other pools of the same mint."""
    brand_key = ["brand_name", "brand_symbol"]
    normalized = tokens.withColumns(
        {"brand_name": canonical_name("name"), "brand_symbol": canonical_name("symbol")}
    )
    tokens = normalized.where("brand_name != '' AND brand_symbol != ''")
    creation_order = struct(isnull("created_timestamp"), "created_timestamp", "id")
    groups = tokens.groupBy(*brand_key).agg(
        min_by(
            struct("id", "token_address", "created_timestamp"), creation_order
        ).alias("original"),
        count("*").alias("group_size"),
    )
    original = col("original")
    return (
        SaltedJoin(tokens, brand_key, ["id"])
        .join(groups.where("group_size > 1"))
        .where(
            (col("id") != original["id"])
            & ~is_true(col("token_address") == original["token_address"])
        )
        .select(
            "id",
            "name",
            original["id"].alias("original_id"),
            try_subtract("created_timestamp", original["created_timestamp"]).alias(
                "seconds_later"
            ),
            "group_size",
        )
    )


def extract_token_links(observations: DataFrame) -> DataFrame:
    """Return one row per token and normalized link. Deduplicate first so each raw link is normalized once per token."""
    raw_links = (
        observations.select("id", *LINK_KINDS)
        .distinct()
        .unpivot("id", list(LINK_KINDS), *LINK_KEY)
    )
    return materialize(
        raw_links.withColumn("link", canonical_link("link")).dropna().distinct()
    )


def find_reused_links(observations: DataFrame) -> DataFrame:
    """Return each use of a shared link, with its ``tokens`` count and the earliest-launched token as ``first_user``."""
    token_links = extract_token_links(observations)
    timestamped = observations.where("created_timestamp > 0")
    launch_order = struct(isnull("launch"), "launch", "id")
    link_stats = (
        SaltedJoin(token_links, ["id"], LINK_KEY)
        .join(
            timestamped.groupBy("id").agg(F.min("created_timestamp").alias("launch")),
            "left",
        )
        .groupBy(*LINK_KEY)
        .agg(count("*").alias("tokens"), min_by("id", launch_order).alias("first_user"))
    )
    return SaltedJoin(token_links, LINK_KEY, ["id"]).join(
        link_stats.where("tokens > 1")
    )
