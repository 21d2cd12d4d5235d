"""Jobs that analyze token names: word extraction, naming trends, and copycat detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from tokensieve.clock import HOUR
from tokensieve.functions.text import canonical_name
from tokensieve.functions.tiers import in_top_tier
from tokensieve.functions.times import floor_to
from tokensieve.operators.copies import find_copycats
from tokensieve.operators.lookups import shift_to_next_hour
from tokensieve.operators.similarity import find_similar_pairs
from tokensieve.operators.skew import SaltedJoin
from tokensieve.operators.trends import (
    extract_candidate_words,
    find_recurring_words,
    split_names,
)
from tokensieve.rules import DEFAULT_RULES, Rules
from tokensieve.sources.scratch import materialize
from tokensieve.sources.store import read_table


def name_words(
    spark: SparkSession, source: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Split each token name into lowercase words and keep the first five."""
    return split_names(read_table(spark, source, "token_data"), rules.trends).select(
        "id", "position", "word"
    )


def stopword_filter(
    spark: SparkSession, source: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extract candidate trend words from token names, filtering out short words and stop words."""
    return extract_candidate_words(
        read_table(spark, source, "token_data"), rules.trends
    ).select("id", "position", "word")


def trending_words(
    spark: SparkSession, source: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the words that recur in the names of tier 1 and 2 tokens."""
    return find_recurring_words(
        read_table(spark, source, "token_data").where(in_top_tier()), rules.trends
    )


def rising_words(
    spark: SparkSession, source: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect emerging naming trends: words used by more token launches than in the previous hour."""
    timestamped_tokens = read_table(spark, source, "token_data").where(
        "created_timestamp IS NOT NULL"
    )
    launches = timestamped_tokens.select(
        "id", "name", floor_to("created_timestamp", HOUR).alias("launch_hour")
    )
    words = extract_candidate_words(launches, rules.trends)
    counts = materialize(
        words.groupBy("launch_hour", "word").agg(count_distinct("id").alias("tokens"))
    )
    frequent_words = counts.where(col("tokens") >= rules.trends.min_frequency)
    return (
        SaltedJoin(frequent_words, ["launch_hour"], ["word"])
        .join(launches.groupBy("launch_hour").count())
        .join(
            shift_to_next_hour(counts, "launch_hour", "word", tokens_before="tokens"),
            ["launch_hour", "word"],
            "left",
        )
        .fillna({"tokens_before": 0})
        .where("tokens > tokens_before")
        .withColumn("hour_share", col("tokens") / col("count"))
        .drop("count")
    )


def copycat_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Find tokens that copy an earlier token's name and symbol, excluding additional pools of the same mint."""
    return find_copycats(read_table(spark, source, "token_data"))


def similar_names(
    spark: SparkSession, source: str, *, threshold: float = 0.7
) -> DataFrame:
    """Find near-duplicate names that exact matching misses, such as those with added letters or suffixes."""
    tokens = read_table(spark, source, "token_data")
    name_counts = tokens.groupBy(canonical_name("name").alias("name")).agg(
        count("*").alias("tokens")
    )
    return find_similar_pairs(name_counts, threshold).select(
        col("a.name").alias("name_a"),
        col("b.name").alias("name_b"),
        "similarity",
        col("a.tokens").alias("tokens_a"),
        col("b.tokens").alias("tokens_b"),
    )
