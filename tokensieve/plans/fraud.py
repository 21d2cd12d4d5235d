"""Fraud detection jobs for rug pulls, bundled trading and links reused across launches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tokensieve.operators.copies import (
    LINK_KEY,
    LINK_KINDS,
    extract_token_links,
    find_reused_links,
)
from tokensieve.operators.graph import connected_components, find_nearest_sources
from tokensieve.operators.scams import (
    get_confirmed_mints,
    detect_rug_pulls,
    compute_trading_regularity,
)
from tokensieve.operators.skew import SaltedJoin
from tokensieve.rules import DEFAULT_RULES, Rules
from tokensieve.sources.scratch import materialize
from tokensieve.sources.store import read_table


def rug_pull_events(
    spark: SparkSession, source: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect rug pulls: the first time a token's liquidity drops 90% from its peak over the preceding hour."""
    return detect_rug_pulls(read_table(spark, source, "pair_observations"), rules.scams)


def bundler_signals(
    spark: SparkSession, source: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag tokens with signs of bundled trading: uniform trade sizes at a steady rate."""
    return compute_trading_regularity(
        read_table(spark, source, "pair_observations"), rules
    )


def _read_token_attributes(
    spark: SparkSession, source: str, *columns: str
) -> DataFrame:
    """Union ``id`` and ``columns`` from stored tokens and feed observations, dropping rows with a null id."""
    tokens, observations = (
        read_table(spark, source, name) for name in ("token_data", "pair_observations")
    )
    return (
        tokens.select("id", *columns)
        .union(observations.select("id", *columns))
        .where("id IS NOT NULL")
    )


def _find_shared_links(token_links: DataFrame) -> DataFrame:
    """Return links shared by multiple tokens, with the minimum token id as ``low``."""
    link_stats = token_links.groupBy(*LINK_KEY).agg(
        F.min("id").alias("low"), count("*").alias("tokens")
    )
    return link_stats.where("tokens > 1").drop("tokens")


def recycled_links(spark: SparkSession, source: str) -> DataFrame:
    """Find social accounts, websites and images used by multiple tokens, and which token launched first."""
    return find_reused_links(
        _read_token_attributes(spark, source, "created_timestamp", *LINK_KINDS)
    )


def link_families(spark: SparkSession, source: str) -> DataFrame:
    """Group tokens into families (connected components of the shared-link graph) to identify serial launchers."""
    token_links = extract_token_links(
        _read_token_attributes(spark, source, *LINK_KINDS)
    )
    shared_links = materialize(_find_shared_links(token_links))
    edges = (
        SaltedJoin(token_links, LINK_KEY, ["id"])
        .join(shared_links)
        .withColumnRenamed("id", "high")
        .where("low < high")
    )
    members = materialize(
        connected_components(edges).withColumnRenamed("component", "family_id")
    )
    families = (
        members.join(shared_links.groupBy(col("low").alias("id")).count(), "id", "left")
        .groupBy("family_id")
        .agg(count("*").alias("family_size"), F.sum("count").alias("shared_links"))
    )
    return (
        SaltedJoin(members, ["family_id"], ["id"])
        .join(families)
        .select("id", *families.columns)
    )


def blacklist_proximity(spark: SparkSession, source: str) -> DataFrame:
    """Compute each token's distance to the nearest confirmed scam, in shared-link hops."""
    mints = materialize(
        _read_token_attributes(spark, source, "token_address").distinct()
    )
    confirmed_mints = get_confirmed_mints(read_table(spark, source, "blacklist"))
    scams = SaltedJoin(mints, ["token_address"], ["id"]).join(
        confirmed_mints, "left_semi"
    )
    token_links = extract_token_links(
        _read_token_attributes(spark, source, *LINK_KINDS)
    )
    memberships = materialize(
        SaltedJoin(token_links, LINK_KEY, ["id"]).join(
            _find_shared_links(token_links), "left_semi"
        )
    )
    return find_nearest_sources(memberships, LINK_KEY, scams)
