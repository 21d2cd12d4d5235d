"""Store a tokenized corpus as grammar-compressed shards, and read back documents or arbitrary ranges of token ids.

The output folder holds two Parquet tables, so Spark's commit protocol handles executor loss on any file system:

``shards``
    One row per shard of complete, consecutive documents: its ``part``, its token ``offset`` within that part,
    ``n_tokens``, ``doc_ids`` and ``doc_lengths``, and its Re-Pair grammar as ``first_rule``, ``rules``,
    ``expansion_lengths`` and ``sequence``. The last three store 32-bit integers as four byte planes, least
    significant first.
``parts``
    The ``start`` offset of each ``part`` in the global token stream. Written last, so it acts as the completion marker.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tokensieve.llm.arrays import (
    list_offsets,
    lengths_to_offsets,
    pack_lists,
    pack_strings,
    chunk_slices,
)
from tokensieve.llm.bpe import Codec
from tokensieve.llm.repair import Grammar, compress
from tokensieve.llm.rows import document_key, text_or_empty
from tokensieve.llm.word_cache import cached_tokenizer
from tokensieve.llm.workers import prepare_workers
from tokensieve.sources.folders import literally

SHARD_TOKENS = 1 << 19

_SHARD = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "first_rule": pa.int32(),
        "rules": pa.binary(),
        "expansion_lengths": pa.binary(),
        "sequence": pa.binary(),
    }
)

# Rows are large, so keep row groups small and check their size after every row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    A null or empty text produces only ``end_id``. Null ids sort last, and rows with duplicate ids are all written,
    ordered by text hash. Each shard holds about ``shard_tokens`` tokens, or more to avoid splitting a long document.
    The write fails if ``folder`` already contains shards.
    """
    spark = docs.sparkSession
    definition = Codec(spark, tokenizer_path).definition

    def encode_and_compress(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = cached_tokenizer(definition.value)
        offset = 0
        encoded = (
            _append_end_token(batch["doc_id"], tokenizer.encode(batch["text"]), end_id)
            for batch in batches
        )
        for documents in _rebatch_into_shards(encoded, shard_tokens):
            shard = {
                "part": TaskContext.get().partitionId(),
                "offset": offset,
                **_compress_shard(documents),
            }
            offset += shard["n_tokens"]
            yield pa.RecordBatch.from_pylist([shard], _SHARD)

    # The source partition id only breaks ties, so that even identical rows can be spread across partitions.
    keyed_docs = docs.select(
        document_key().alias("key"),
        spark_partition_id().alias("origin"),
        text_or_empty().alias("text"),
    )
    sorted_docs = keyed_docs.repartitionByRange("key", "origin").sortWithinPartitions(
        "key"
    )
    texts = sorted_docs.select(col("key.doc_id").cast("long").alias("doc_id"), "text")
    shards = texts.mapInArrow(encode_and_compress, from_arrow_schema(_SHARD))
    shards.write.options(**_PARQUET_OPTIONS).parquet(f"{folder}/shards")

    part_sizes = (
        _read_shards(spark, folder).groupBy("part").agg(F.sum("n_tokens").alias("size"))
    )
    start = F.sum("size").over(Window.orderBy("part")) - col("size")
    part_sizes.withColumn("start", start).write.parquet(f"{folder}/parts")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start``, ``n_tokens``, and ``ids`` as little-endian uint32 bytes."""

    def decompress_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch.to_pylist()):
            ids = _load_grammar(shard).extract(0, shard["n_tokens"])
            offsets = lengths_to_offsets(shard["doc_lengths"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pack_strings(ids.astype("<u4"), 4 * offsets).cast(
                        pa.binary()
                    ),
                }
            )

    shards = _read_shards_with_offsets(spark, folder, _read_parts(spark, folder))
    return shards.mapInArrow(
        decompress_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_range(spark: SparkSession, folder: str, start: int, stop: int) -> DataFrame:
    """Read ``[start, stop)`` of the token stream, returning one row of ``start`` and ``ids`` per overlapping shard.

    Only the shards and grammar rules that overlap the range are expanded.
    """

    def extract_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch.to_pylist()):
            local_start = max(start - shard["start"], 0)
            local_stop = min(stop - shard["start"], shard["n_tokens"])
            yield pa.record_batch(
                {
                    "start": [shard["start"] + local_start],
                    "ids": [_load_grammar(shard).extract(local_start, local_stop)],
                }
            )

    def filter_overlapping(df: DataFrame, size_col: str) -> DataFrame:
        return df.where(
            greatest("start", lit(start))
            < least(col("start") + col(size_col), lit(stop))
        )

    parts = filter_overlapping(_read_parts(spark, folder), "size")
    first_part, last_part = parts.agg(F.min("part"), F.max("part")).first()
    shards = _read_shards_with_offsets(spark, folder, parts).where(
        col("part").between(first_part, last_part)
    )
    return filter_overlapping(shards, "n_tokens").mapInArrow(
        extract_range, "start long, ids array<int>"
    )


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SHARD)).parquet(
        literally(f"{folder}/shards")
    )


def _read_parts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(literally(f"{folder}/parts"))


def _read_shards_with_offsets(
    spark: SparkSession, folder: str, parts: DataFrame
) -> DataFrame:
    """Read shards with their global ``start`` offsets.

    ``parts`` is safe to broadcast because it has at most one row per shuffle partition.
    """
    prepare_workers(spark)
    shards = _read_shards(spark, folder).join(broadcast(parts), "part")
    return shards.withColumn("start", col("start") + col("offset"))


def _append_end_token(
    doc_ids: pa.Array, ids: pa.ListArray, end_id: int
) -> pa.RecordBatch:
    offsets = list_offsets(ids)
    terminated_ids = np.insert(ids.flatten().to_numpy(), offsets[1:], end_id)
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "ids": pack_lists(terminated_ids, offsets + np.arange(len(offsets))),
        }
    )


def _rebatch_into_shards(
    batches: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch a stream of encoded documents into shards of about ``shard_tokens`` tokens."""
    remainder = []
    for batch in batches:
        documents = pa.concat_batches([*remainder, batch])
        shards = [
            documents[chunk_slice]
            for chunk_slice in chunk_slices(
                list_offsets(documents["ids"]), shard_tokens
            )
        ]
        yield from shards[:-1]
        remainder = shards[-1:]
    yield from remainder


def _compress_shard(documents: pa.RecordBatch) -> dict:
    ids = documents["ids"].flatten().to_numpy()
    grammar = compress(ids)
    return {
        "n_tokens": len(ids),
        "doc_ids": documents["doc_id"].to_pylist(),
        "doc_lengths": np.diff(list_offsets(documents["ids"])),
        "first_rule": grammar.first_rule,
        "rules": _to_byte_planes(grammar.rules),
        "expansion_lengths": _to_byte_planes(grammar.expansion_lengths),
        "sequence": _to_byte_planes(grammar.sequence),
    }


def _load_grammar(shard: dict) -> Grammar:
    rules, lengths, sequence = (
        _from_byte_planes(shard[name])
        for name in ("rules", "expansion_lengths", "sequence")
    )
    return Grammar(shard["first_rule"], rules.reshape(-1, 2), lengths, sequence)


def _to_byte_planes(values: np.ndarray) -> bytes:
    return values.astype("<i4").ravel().view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_byte_planes(planes: bytes) -> np.ndarray:
    return (
        np.column_stack(np.frombuffer(planes, np.uint8).reshape(4, -1))
        .ravel()
        .view("<i4")
    )
