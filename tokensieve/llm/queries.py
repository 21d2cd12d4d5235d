"""Jobs that run each operator with its production settings on the tables in a folder.

The folder contains ``documents.parquet``, plus ``labels.parquet`` or ``embeddings.parquet`` for jobs that need them.
Jobs whose full output would be as large as the corpus return digests instead, so that runs can be compared.
"""

import os
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from tokensieve.llm import (
    mixing,
    pii,
    quality_classifier,
    quality_rules,
    repeats,
    search,
    simhash,
    token_shards,
    toxicity,
)
from tokensieve.llm.arrays import pack_records
from tokensieve.llm.bpe import Codec
from tokensieve.llm.rows import text_or_empty
from tokensieve.sources.folders import Folder, TemporaryFolder, literally
from tokensieve.sources.scratch import get_shared_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
MIX_TEMPERATURE = 2.0
VECTOR_SCALE = 64
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20
FOLDS, HELD_OUT_FOLD = 4, 2
TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.5

# Parquet files above this size have multiple row groups, which Spark already reads in parallel.
SPLIT_BYTES = 128 << 20


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(literally(f"{folder}/{name}.parquet"))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents. Text processing is CPU-bound, so a few small files are repartitioned across all cores."""
    docs = read_corpus_table(spark, folder, "documents")
    cores = spark.sparkContext.defaultParallelism
    if (
        len(docs.inputFiles()) < cores
        and Folder(spark, folder).size("documents.parquet") < cores * SPLIT_BYTES
    ):
        return docs.repartition(cores)
    return docs


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The folder defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(
    spark: SparkSession, folder: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded text."""

    @arrow_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def digest_udf(round_trips: pa.Array) -> pa.Array:
        ids = round_trips.field("ids")
        texts = round_trips.field("decoded").cast(pa.binary())
        fields = {
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "ids_sha256": pa.array(
                [
                    sha256(np.asarray(tokens.values, "<u4")).hexdigest()
                    for tokens in ids
                ],
                "string",
            ),
            "decoded_sha256": pa.array(
                [sha256(text).hexdigest() for text in texts.to_pylist()], "string"
            ),
        }
        return pack_records(**fields)

    codec = Codec(spark, tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    encoded = codec.encode(read_documents(spark, folder).select("doc_id", "text"))
    return encoded.select(
        "doc_id", digest_udf(codec.decoded(col("ids"))).alias("trip")
    ).select("doc_id", "trip.*")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_documents(spark, folder))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return one shuffled epoch of documents, sampling each source in proportion to the square root of its size."""
    return mixing.mix_sources(
        read_documents(spark, folder), mixing.tempered_weights(MIX_TEMPERATURE)
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth embedding, find the top 20 neighbours by inner product after quantization."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantize(col("embedding"), VECTOR_SCALE).alias("vector")
    )
    return search.top_k(
        search.build_index(vectors),
        vectors.where(col("vec_id") % QUERY_STRIDE == 0),
        NUM_NEIGHBOURS,
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every 400-byte substring that occurs more than once in the corpus.

    Return each document's removal statistics and a digest of its remaining bytes.
    """
    n_bytes = octet_length(text_or_empty()).cast("long")
    return repeats.remove_repeats(
        read_documents(spark, folder).select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's emails, IP addresses, card numbers and phone numbers, and list all of its PII spans."""
    base_kinds = [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii.find_personal_data(read_documents(spark, folder)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality counts and whether it passes the quality rules."""
    return quality_rules.assess_quality(
        read_documents(spark, folder).select("doc_id", "text")
    ).drop("text")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a toxicity model on three quarters of the labels, score every document, and flag offending sentences."""
    held_out = (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)
    docs = read_documents(spark, folder)
    model = toxicity.train_toxicity(
        docs, read_corpus_table(spark, folder, "labels").where(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "offending",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a weakly supervised quality model and return each document's score and whether it meets the threshold."""
    docs = read_documents(spark, folder)
    scored = quality_classifier.score_quality(
        docs, quality_classifier.train_quality(docs)
    )
    return scored.select(
        "doc_id", "score", (col("score") >= QUALITY_THRESHOLD).alias("kept")
    )


def token_file_index(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    *,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as compressed token shards, read them back, and return each document's location and checksum.

    Without ``output``, the shards go to a temporary folder under ``spark.checkpoint.dir`` that is deleted when the
    application exits.
    """
    output = output or TemporaryFolder(spark, get_shared_folder(spark)).path
    tokenizer = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    token_shards.write_token_shards(
        read_documents(spark, folder), output, tokenizer, END_OF_DOCUMENT
    )
    return (
        token_shards.read_documents(spark, output)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
