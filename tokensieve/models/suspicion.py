"""Train a classifier on confirmed scams to detect suspicious token names and links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    when,
    zeroifnull,
)

from tokensieve.clock import EXPORT_TIME, HOUR
from tokensieve.functions.conditions import is_true
from tokensieve.functions.text import (
    blank_to_null,
    canonical_link,
    canonical_name,
    distinct_words,
)
from tokensieve.models.classifier import load_model, train_and_score, with_probability
from tokensieve.operators.scams import get_confirmed_mints
from tokensieve.operators.skew import SaltedJoin
from tokensieve.sources.scratch import materialize
from tokensieve.sources.store import Store, read_table

MODEL_NAME = "blacklist_models"
NAME_FIELDS = ("name", "symbol")
LINK_FIELDS = ("twitter", "website", "telegram", "medium", "reddit", "img_url")
FIELDS = (*NAME_FIELDS, *LINK_FIELDS)
FEATURE_COLUMNS = (
    *(
        f"{prefix}_{field}"
        for field in FIELDS
        for prefix in ("lacks", "shares", "crowd")
    ),
    "shares_any_link",
)


def blacklist_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    held_out_from: int = EXPORT_TIME - 4 * HOUR,
) -> DataFrame:
    """Train a scam classifier on token metadata and give every stored token a ``suspicion`` score for review.

    Tokens created at or after ``held_out_from`` are held out for evaluation.
    """
    tokens = read_table(spark, source, "token_data")
    scams = get_confirmed_mints(read_table(spark, source, "blacklist")).withColumn(
        "is_scam", lit(True)
    )
    labeled_tokens = SaltedJoin(tokens, ["token_address"], ["id"]).join(scams, "left")
    labels = labeled_tokens.select(
        "id",
        isnotnull("is_scam").alias("blacklisted"),
        is_true(col("created_timestamp") >= held_out_from).alias("held_out"),
    )
    examples = build_metadata_features(tokens).join(labels, "id")
    scored = train_and_score(
        Store(spark, output),
        MODEL_NAME,
        examples,
        "blacklisted",
        FEATURE_COLUMNS,
        "words",
    )
    return scored.select(
        "id", "blacklisted", "held_out", col("probability").alias("suspicion")
    )


def predict_suspicion(store: Store, tokens: DataFrame) -> DataFrame:
    """Score a token table with the latest model saved in ``store``."""
    scored = with_probability(
        load_model(store, MODEL_NAME), build_metadata_features(tokens)
    )
    return scored.select("id", col("probability").alias("suspicion"))


def build_metadata_features(tokens: DataFrame) -> DataFrame:
    """Return each token's name ``words``, plus a missing flag, duplicate flag and log count per name or link field."""
    normalized = tokens.select(
        "id",
        *(blank_to_null(canonical_name(field)).alias(field) for field in NAME_FIELDS),
        *(canonical_link(field).alias(field) for field in LINK_FIELDS),
    )
    join_keys = ["field", "value"]
    field_values = materialize(
        normalized.unpivot("id", list(FIELDS), *join_keys).dropna()
    )
    value_counts = (
        SaltedJoin(field_values, join_keys, ["id"])
        .join(field_values.groupBy(*join_keys).count())
        .groupBy("id")
        .agg(
            *(
                F.max(when(col("field") == field, col("count"))).alias(field)
                for field in FIELDS
            )
        )
    )
    features = {"shares_any_link": is_true(greatest(*LINK_FIELDS) > 1)}
    for field in FIELDS:
        features[f"lacks_{field}"] = isnull(field)
        features[f"shares_{field}"] = is_true(col(field) > 1)
        features[f"crowd_{field}"] = zeroifnull(log(field))
    with_counts = tokens.select("id", distinct_words("name").alias("words")).join(
        value_counts, "id", "left"
    )
    return with_counts.select(
        "id",
        "words",
        *(features[name].cast("double").alias(name) for name in FEATURE_COLUMNS),
    )
