"""Find recurring words in token names and match them to the names that contain them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    length,
    lit,
    posexplode,
    sequence,
    substring,
)

from tokensieve.functions.text import is_trend_candidate, lowercase, leading_name_words
from tokensieve.operators.skew import SaltedJoin
from tokensieve.rules import TrendRules
from tokensieve.sources.scratch import materialize


def split_names(df: DataFrame, rules: TrendRules) -> DataFrame:
    """Explode the leading words of ``name`` into rows with a 1-based ``position`` and the lowercase ``word``."""
    words = df.select(
        "*", posexplode(leading_name_words(rules)).alias("position", "word")
    )
    return words.withColumn("position", col("position") + 1)


def extract_candidate_words(df: DataFrame, rules: TrendRules) -> DataFrame:
    """Return the leading words of each name that meet the minimum length and are not stop words."""
    return split_names(df, rules).where(is_trend_candidate(col("word"), rules))


def find_recurring_words(
    tokens: DataFrame, rules: TrendRules, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return words that meet the minimum ``frequency``, with their count of distinct ``tokens``.

    Frequency counts every occurrence, so a single name can make a word trend.
    """
    return (
        extract_candidate_words(tokens, rules)
        .groupBy(*group_cols, "word")
        .agg(count("*").alias("frequency"), count_distinct("id").alias("tokens"))
        .where(col("frequency") >= rules.min_frequency)
    )


def match_words_in_names(
    tokens: DataFrame, words: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per token ``id`` and ``word`` contained in its lowercase name, also matching on ``group_cols``.

    Comparing every word with every name would be quadratic. Instead, a short byte prefix at each offset in a name is
    used to look up the lengths of words with that prefix, and only substrings of those lengths are equi-joined with
    the words. Neither side needs to be small enough to broadcast.
    """
    # Binary values can be sliced without scanning the name, and UTF-8 byte matches align with character boundaries.
    words = materialize(
        words.select(*group_cols, col("word").cast("binary").alias("piece"))
    )
    prefix_length = words.agg(F.min(length("piece"))).first()[0] or 1
    words_by_prefix = words.groupBy(substring("piece", 1, prefix_length).alias("head"))
    last_start = length("text") - (prefix_length - 1)
    ngrams = (
        tokens.select(*group_cols, "id", lowercase("name").cast("binary").alias("text"))
        .where(last_start >= 1)
        .withColumn("start", explode(sequence(lit(1), last_start)))
        .withColumn("head", substring("text", "start", lit(prefix_length)))
    )
    substrings = (
        SaltedJoin(ngrams, ["head"], ["id"])
        .join(words_by_prefix.agg(collect_set(length("piece")).alias("lengths")))
        .withColumn("length", explode("lengths"))
        .select(*group_cols, "id", substring("text", "start", "length").alias("piece"))
    )
    matches = SaltedJoin(substrings, [*group_cols, "piece"], ["id"]).join(
        words, "left_semi"
    )
    return matches.select(
        *group_cols, "id", col("piece").cast("string").alias("word")
    ).distinct()
