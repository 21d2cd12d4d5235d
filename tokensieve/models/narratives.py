"""Discover narratives (themes such as animals or space) in token names.

Names are too short for a topic model to infer topic mixtures, so narratives are found by community detection on the
word co-occurrence graph.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    flatten,
    inline,
    octet_length,
    row_number,
    sort_array,
    struct,
    transform,
)

from tokensieve.functions.text import is_trend_candidate, distinct_words
from tokensieve.operators.communities import detect_communities
from tokensieve.operators.picks import last_per_key
from tokensieve.operators.sequences import with_serial_ids
from tokensieve.operators.skew import SaltedJoin
from tokensieve.operators.trends import match_words_in_names
from tokensieve.rules import DEFAULT_RULES, Rules
from tokensieve.sources.scratch import materialize
from tokensieve.sources.store import Store, read_table

LABEL_WORDS = 3
# Co-occurrence window: two words in a name are paired if they are at most this many positions apart.
NEIGHBOURS = 4
NO_NARRATIVE = {"narrative": 0, "label": "none", "evidence": "", "confidence": 0.0}


def name_narratives(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    min_names: int = 3,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Learn narratives from word co-occurrence and assign each token to one based on its name and symbol.

    Narratives are numbered from 1 and labelled with their most frequent words; 0 means no match. ``evidence`` lists
    the matched words of the assigned narrative, and ``confidence`` is their length-weighted share of all matched
    words. The lexicon is written to the ``narrative_words`` table.
    """
    tokens = read_table(spark, source, "token_data").select("id", "name", "symbol")
    words = F.filter(
        distinct_words("name"), lambda word: is_trend_candidate(word, rules.trends)
    )
    # Deduplicate names so that a frequently copied token does not form its own narrative.
    names = materialize(tokens.select(words.alias("words")).distinct())
    store = Store(spark, output)
    with store.transaction():
        lexicon = store.replace("narrative_words", _learn_lexicon(names, min_names))

    # Substrings also match, e.g. "cat" in "Hypercat". Weight by length, as longer matches are less often accidental.
    matches = match_words_in_names(
        tokens.select("id", concat_ws(" ", "name", "symbol").alias("name")), lexicon
    )
    narrative_scores = (
        SaltedJoin(materialize(matches), ["word"], ["id"])
        .join(lexicon)
        .groupBy("id", "narrative", "label")
        .agg(
            array_join(sort_array(collect_list("word")), " ").alias("evidence"),
            F.sum(octet_length("word")).alias("weight"),
        )
    )
    assignments = last_per_key(
        narrative_scores,
        ["id"],
        ["weight", "narrative"],
        confidence=F.max("weight") / F.sum("weight"),
    )
    return tokens.join(assignments.drop("weight"), "id", "left").fillna(NO_NARRATIVE)


def _learn_lexicon(names: DataFrame, min_names: int) -> DataFrame:
    """Map each frequent ``word`` that co-occurs with another to its ``narrative`` id and ``label``."""
    word_counts = (
        names.select(explode("words").alias("word"))
        .groupBy("word")
        .agg(count("*").alias("names"))
    )
    frequent_words = materialize(word_counts.where(col("names") >= min_names))

    def build_word_pairs(word: Column, index: Column) -> Column:
        return transform(
            F.slice("words", index + 2, NEIGHBOURS), lambda other: struct(word, other)
        )

    pairs = names.select(
        inline(flatten(transform("words", build_word_pairs))).alias("one", "other")
    )
    edges = materialize(pairs.groupBy("one", "other").agg(count("*").alias("weight")))
    for join_key, salt_col in (("one", "other"), ("other", "one")):
        edges = SaltedJoin(edges, [join_key], [salt_col]).join(
            frequent_words.withColumnRenamed("word", join_key), "left_semi"
        )
    symmetric_edges = edges.selectExpr(
        "other AS one", "one AS other", "weight"
    ).unionByName(edges)
    communities = detect_communities(
        symmetric_edges.groupBy("one", "other").agg(F.sum("weight").alias("weight"))
    )
    members = materialize(
        communities.withColumnRenamed("node", "word").join(frequent_words, "word")
    )

    word_rank = row_number().over(
        Window.partitionBy("community").orderBy(desc("names"), "word")
    )
    top_words = (
        members.withColumn("place", word_rank)
        .where(col("place") <= LABEL_WORDS)
        .groupBy("community")
    )
    label = array_join(sort_array(collect_list(struct("place", "word")))["word"], " ")
    labels = materialize(
        top_words.agg(label.alias("label"), (-F.max("names")).alias("rarity"))
    )
    narratives = with_serial_ids(labels, ["rarity", "label"], 1).withColumn(
        "narrative", col("id").cast("int")
    )
    return (
        SaltedJoin(members, ["community"], ["word"])
        .join(narratives)
        .select("word", "narrative", "label")
    )
