"""Pipeline that turns raw documents into a shuffled, tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the input directory. All stages except the last
preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from tokensieve.llm import mixing, pii, quality_rules, simhash
from tokensieve.llm.bpe import Codec
from tokensieve.llm.queries import (
    MIX_TEMPERATURE,
    WORD_TOKENIZER,
    read_documents,
    tokenizer_path,
)
from tokensieve.sources.scratch import materialize


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule, including those with null or empty text."""
    return quality_rules.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each group of SimHash near-duplicates. Also removes exact duplicates."""
    return simhash.drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null text stays null."""
    return pii.redact_personal_data(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources and shuffle, treating null as its own source. Copies of a document share its ID."""
    return mixing.mix_sources(
        docs, mixing.tempered_weights(MIX_TEMPERATURE), numbered=False
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its token ``ids``, the token count ``n_tokens``, and the ``decoded`` text."""
    codec = Codec(spark, tokenizer_path(WORD_TOKENIZER))
    return codec.decode(codec.encode(docs).drop("text")).withColumn(
        "n_tokens", size("ids").cast("long")
    )


STAGES = [
    ("quality_rules", drop_junk),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii_redaction", redact),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents.parquet`` in a folder. Each is written to the shared folder and read back."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
