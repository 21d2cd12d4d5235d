"""Divide-and-conquer BPE encoding, and decoding.

Long texts are bisected into short chunks without regard to token boundaries. The chunks are encoded in parallel tasks
and then merged pairwise up the tree. A split only affects nearby tokens, so each merge re-encodes a window around the
chunk boundary, doubling the window until its token IDs match those on both sides.
"""

import unicodedata
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    ceil,
    col,
    collect_list,
    format_string,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from tokensieve.llm.rows import row_struct, text_or_empty, with_struct_fields
from tokensieve.llm.word_cache import cached_tokenizer
from tokensieve.llm.workers import prepare_workers

LEAF_CHARS = 32_768
FIRST_WINDOW_CHARS = 128
# BPE merges never propagate past one matching token. The rest is margin for the pre-tokenizer's short lookaround.
MIN_MATCHING_TOKENS = 32

Encode = Callable[[str], Sequence[int]]


class Codec:
    """Encoder and decoder that matches the ``tokenizers`` library for the tokenizer JSON file at ``path``.

    No special tokens are added, and truncation and padding are disabled. The file is read once, on the driver.
    """

    def __init__(self, spark: SparkSession, path: str):
        prepare_workers(spark)
        self.definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )

    def encode(self, docs: DataFrame, leaf_chars: int = LEAF_CHARS) -> DataFrame:
        """Add an ``ids`` column with the token IDs of each full text. Null or empty text gives an empty array.

        ``leaf_chars`` is the maximum chunk length. It does not affect the result.
        """
        is_long = octet_length(text_or_empty()) > leaf_chars
        short_docs = docs.where(~is_long).withColumn(
            "ids", self._encoded(text_or_empty())
        )
        return short_docs.unionByName(
            self._encode_in_halves(docs.where(is_long), leaf_chars)
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``ids`` into a ``decoded`` column, keeping special tokens. Null and unknown IDs produce no text."""
        return with_struct_fields(df, self.decoded(col("ids")))

    def decoded(self, ids: Column) -> Column:
        """Return a struct of ``ids`` and ``decoded``. Passing the IDs through lets one worker encode and decode."""
        definition = self.definition

        @arrow_udf("struct<ids: array<int>, decoded: string>")
        def decode(id_lists: pa.Array) -> pa.Array:
            texts = cached_tokenizer(definition.value).decode(id_lists)
            return pa.StructArray.from_arrays([id_lists, texts], ["ids", "decoded"])

        return decode(ids)

    def _encoded(self, text: Column) -> Column:
        definition = self.definition

        @arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return cached_tokenizer(definition.value).encode(texts)

        return encode(text)

    def _concatenated(self, leaves: Column) -> Column:
        definition = self.definition

        @arrow_udf("array<int>")
        def merge_leaves(trees: pa.Array) -> pa.Array:
            encode = cached_tokenizer(definition.value).encode_one
            doc_pieces = (
                [
                    Piece(leaf["text"].as_py(), leaf["ids"].values.to_numpy())
                    for leaf in tree
                ]
                for tree in trees
            )
            return pa.array(
                [concatenate(pieces, encode).ids for pieces in doc_pieces],
                pa.list_(pa.int32()),
            )

        return merge_leaves(leaves)

    def _encode_in_halves(self, docs: DataFrame, leaf_chars: int) -> DataFrame:
        # Sort by a content hash so that a retried task assigns the same row IDs.
        sorted_df = docs.select(row_struct()).sortWithinPartitions(
            xxhash64(to_json("row"))
        )
        numbered_df = sorted_df.select(
            monotonically_increasing_id().alias("number"),
            col("row").withField("text", lit("")).alias("row"),
            _bisect_text(col("row.text"), leaf_chars).alias("texts"),
        )
        leaves_df = numbered_df.select(
            "number", "row", posexplode("texts").alias("leaf", "text")
        )
        repartitioned_df = leaves_df.withColumn(
            "row", when(col("leaf") == 0, col("row"))
        ).repartition("number", "leaf")
        encoded_df = repartitioned_df.withColumn("ids", self._encoded(col("text")))
        grouped_df = encoded_df.groupBy("number").agg(
            F.first("row", ignorenulls=True).alias("row"),
            sort_array(collect_list(struct("leaf", "text", "ids"))).alias("leaves"),
        )
        row = col("row").withField("text", array_join("leaves.text", ""))
        return grouped_df.select(
            row.withField("ids", self._concatenated(col("leaves"))).alias("row")
        ).select("row.*")


def _bisect_text(text: Column, leaf_chars: int) -> Column:
    """Bisect a text into chunks of at most ``leaf_chars`` characters."""
    depth = ceil(log2(ceil(F.length(text) / leaf_chars)))
    return regexp_extract_all(
        text, format_string("(?s).{1,%d}+", ceil(F.length(text) / F.pow(2, depth))), 0
    )


class Piece(NamedTuple):
    """A chunk of text and its token IDs when encoded in isolation."""

    text: str
    ids: np.ndarray


def concatenate(pieces: Sequence[Piece], encode: Encode) -> Piece:
    """Merge consecutive pieces pairwise into a single piece covering the full text."""
    if len(pieces) == 1:
        return pieces[0]
    mid = len(pieces) // 2
    return _merge_pieces(
        concatenate(pieces[:mid], encode), concatenate(pieces[mid:], encode), encode
    )


def _merge_pieces(left: Piece, right: Piece, encode: Encode) -> Piece:
    width = FIRST_WINDOW_CHARS
    while True:
        tail, head = left.text[-width:], right.text[:width]
        tail_ids, head_ids, window_ids = (
            np.array(encode(text), np.int32) for text in (tail, head, tail + head)
        )
        left_overlap = _find_overlap(left, Piece(tail, tail_ids), window_ids)
        right_overlap = _find_overlap(
            Piece(right.text, right.ids[::-1]),
            Piece(head, head_ids[::-1]),
            window_ids[::-1],
        )
        if left_overlap is not None and right_overlap is not None:
            boundary_ids = window_ids[
                len(tail_ids)
                - left_overlap : len(window_ids)
                - (len(head_ids) - right_overlap)
            ]
            ids = np.concatenate(
                [
                    left.ids[: len(left.ids) - left_overlap],
                    boundary_ids,
                    right.ids[right_overlap:],
                ]
            )
            return Piece(left.text + right.text, ids)
        width *= 2


def _find_overlap(piece: Piece, edge: Piece, window_ids: np.ndarray) -> int | None:
    """Return how many token IDs of ``piece`` the window replaces, or None if their encodings do not align yet.

    IDs are ordered toward the chunk boundary. ``edge`` is the part of ``piece`` inside the window, encoded in
    isolation. It shares a suffix with ``piece`` and a prefix with the window. Where these overlap, ``piece`` and the
    window have the same tokens at the same text position.
    """
    if len(edge.text) == len(piece.text):
        return len(piece.ids)
    # Unicode normalization can compose a letter with a combining mark across any number of other marks.
    if all(unicodedata.category(char).startswith("M") for char in edge.text):
        return None
    suffix_len = _common_prefix_length(edge.ids[::-1], piece.ids[::-1])
    prefix_len = _common_prefix_length(edge.ids, window_ids)
    return (
        suffix_len
        if suffix_len + prefix_len - len(edge.ids) >= MIN_MATCHING_TOKENS
        else None
    )


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    return int(np.argmax(np.append(first[:length] != second[:length], True)))
