"""Near-duplicate document detection with SimHash.

Fingerprints within Hamming distance ``radius`` match on at least one of ``radius + 1`` disjoint sets of bits, so they
are bucketed by each set and compared only within buckets. Skewed buckets are split recursively on their remaining bits
without losing any matches. Within a bucket, fingerprints are compared using bit slicing.
"""

from functools import reduce
from itertools import batched, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    inline,
    isnull,
    lit,
    map_from_arrays,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    zip_with,
)
from pyspark.sql.types import ArrayType, IntegerType, LongType
from xxhash import xxh64_intdigest

from tokensieve.llm.arrays import list_offsets, parent_indices, pack_lists
from tokensieve.llm.bit_slices import BITS, find_close_pairs, unpack_bits
from tokensieve.llm.rows import (
    document_key,
    split_skewed_groups,
    row_struct,
    text_or_empty,
)
from tokensieve.llm.workers import prepare_workers
from tokensieve.operators.graph import connected_components
from tokensieve.operators.skew import SaltedJoin
from tokensieve.sources.scratch import materialize

SHINGLE_WORDS = 3
RADIUS = 2
BUCKET_LIMIT = 4096
HASH_SEED = 42


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Texts with no words have a fingerprint of zero and are matched like any other. Rows are matched on text, never on a
    duplicate id. ``component_id`` is null only if every id in the component is null. ``bucket_limit`` limits how many
    fingerprints are compared per bucket and does not affect the result.
    """
    fingerprints = _fingerprints(docs, shingle_words)
    nodes = _deduplicate_fingerprints(fingerprints)
    components = nodes.join(
        connected_components(_build_edges(nodes, radius, bucket_limit)), "id", "left"
    )
    labels = components.select(
        "id.fingerprint",
        coalesce("component", "id")["key"]["doc_id"].alias("component_id"),
    )
    return (
        SaltedJoin(fingerprints, ["fingerprint"], ["key"])
        .join(labels)
        .select("key.doc_id", "fingerprint", "component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group, choosing one with the smallest ``doc_id``."""
    nodes = _deduplicate_fingerprints(_fingerprints(docs, shingle_words))
    duplicates = connected_components(_build_edges(nodes, radius, bucket_limit)).where(
        col("id") != col("component")
    )
    representatives = nodes.join(duplicates, "id", "left_anti").select("id.key")

    dedup_window = Window.partitionBy("key").orderBy(
        to_json(col("row").withField("text", isnull("row.text")))
    )
    # Cast to the exact type of the join key so that the window and the join share one shuffle of the documents.
    keyed_docs = docs.select(
        document_key().cast(representatives.schema["key"].dataType).alias("key"),
        row_struct(),
    )
    deduplicated = keyed_docs.withColumn(
        "repeat", row_number().over(dedup_window)
    ).where("repeat = 1")
    return deduplicated.join(representatives, "key", "left_semi").select("row.*")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of ASCII-lowercased text: the bits set in the XXH64 of over half of its word shingles."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(words[shift:] for shift in range(width)), strict=False)
    )
    votes = np.zeros(BITS, np.int64)
    for hashes in batched(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), 8192):
        votes += 2 * unpack_bits(np.array(hashes, np.uint64)).sum(
            axis=0, dtype=np.int16
        ) - len(hashes)
    return int.from_bytes(np.packbits(votes > 0, bitorder="little"), "little")


def _fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    @arrow_udf(LongType())
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = [fingerprint(text, shingle_words) for text in texts.to_pylist()]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    prepare_workers(docs.sparkSession)
    fingerprint_col = compute_fingerprints(text_or_empty().cast("binary"))
    return materialize(
        docs.select(document_key().alias("key"), fingerprint_col.alias("fingerprint"))
    )


def _deduplicate_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Return one node per distinct fingerprint to avoid reprocessing duplicates. ``id`` sorts by its smallest key."""
    min_keys = fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    return materialize(min_keys.select(struct("key", "fingerprint").alias("id")))


def _build_edges(nodes: DataFrame, radius: int, bucket_limit: int) -> DataFrame:
    """Build ``(high, low)`` edges that give the same connected components as all pairs within ``radius``.

    Each component within a bucket is emitted as a star graph.
    """
    if not 0 <= radius < bucket_limit.bit_length():
        raise ValueError(
            "The radius must be at least 0, and bucket_limit at least 2 ** radius"
        )
    masks, skewed, bounded_dfs = {0}, nodes.withColumn("mask", lit(0).cast("long")), []
    while skewed is not None:
        refined_masks = {mask: _refine_masks(mask, radius) for mask in masks}
        masks = {mask for child_masks in refined_masks.values() for mask in child_masks}
        mask_lookup = map_from_arrays(
            lit(list(refined_masks)).cast("array<long>"),
            lit(list(refined_masks.values())),
        )
        members = skewed.select(
            "id", explode(mask_lookup[col("mask")].cast("array<long>")).alias("mask")
        )
        members = members.withColumn(
            "bits", col("id.fingerprint").bitwiseAND(col("mask"))
        )
        bounded, skewed = split_skewed_groups(
            members, ["mask", "bits"], lit(1), bucket_limit
        )
        skewed = None if skewed is None else materialize(skewed.distinct())
        bounded_dfs.append(bounded)

    members = reduce(DataFrame.unionByName, bounded_dfs).repartition("mask", "bits")
    buckets = members.groupBy("mask", "bits").agg(
        sort_array(collect_list("id")).alias("ids")
    )
    grouped = buckets.where(size("ids") > 1).withColumn(
        "firsts", _make_representative_finder(radius)("ids.fingerprint")
    )
    star_edges = zip_with(
        "ids", "firsts", lambda node, root_idx: struct(node, get("ids", root_idx))
    )
    return grouped.select(inline(star_edges).alias("high", "low")).where(
        col("high") != col("low")
    )


def _refine_masks(mask: int, radius: int) -> list[int]:
    """Split the unset bits of a signed 64-bit mask into ``radius + 1`` sets and return the mask extended by each."""
    unset_bits = [
        value
        for value in [*(1 << bit for bit in range(BITS - 1)), -(1 << BITS - 1)]
        if not mask & value
    ]
    return [mask + sum(unset_bits[part :: radius + 1]) for part in range(radius + 1)]


def _make_representative_finder(radius: int):
    @arrow_udf(ArrayType(IntegerType()))
    def find_representatives(buckets: pa.Array) -> pa.Array:
        """Return, for each fingerprint, the smallest index in its connected component within the bucket."""
        offsets = list_offsets(buckets)
        src, dst = find_close_pairs(
            buckets.flatten().to_numpy().view(np.uint64), offsets, radius
        )
        roots = np.arange(offsets[-1])
        while (roots[src] != roots[dst]).any():
            edge_roots = roots[src], roots[dst]
            np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
            while (roots[roots] != roots).any():
                roots = roots[roots]
        return pack_lists(
            (roots - offsets[parent_indices(offsets)]).astype(np.int32), offsets
        )

    return find_representatives
