"""An exact similarity join on name trigrams, using prefix filtering.

With every name's trigrams sorted rarest first, the first trigram that two similar names share lies in a short prefix of
both (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). So do the second and the third.
Names are therefore joined on a blocking *signature* of leading trigrams. It starts as one trigram and is extended by
the next wherever its bucket holds too many names, which splits the bucket without losing any matching pair.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    ceil,
    col,
    collect_list,
    count_if,
    element_at,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    log,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tokensieve.functions.text import trigrams
from tokensieve.operators.skew import SaltedJoin
from tokensieve.sources.scratch import materialize

# Approximate number of candidate pairs that can be pruned in the time it takes to shuffle one more signature.
PAIRS_PER_SIGNATURE = 100
# Trigrams from the same word co-occur, so a bucket may fail to halve this many times and still be split further.
# It may also consist entirely of similar names, where each extension would only repeat the comparisons. Stalled rounds
# are therefore allowed only for large buckets with a low branching factor, such as those of short names.
MAX_STALLED_ROUNDS = 3
MAX_STALLED_BRANCHING = 6
# Minimum number of names for a trigram to count as common and a bucket as large.
LARGE_BUCKET_SIZE = 256


def find_similar_pairs(names: DataFrame, threshold: float) -> DataFrame:
    """Return all row pairs whose distinct ``name`` values have a trigram Jaccard ``similarity`` of at least ``threshold``.

    The rows are returned as structs ``a`` and ``b``, with the name of ``a`` sorting first.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    trigram_sets = materialize(_build_sorted_trigram_sets(materialize(names)))
    pairs_by_length = (
        _verified_pairs(entries, threshold)
        for entries in _generate_blocking_signatures(trigram_sets, threshold)
    )
    return reduce(DataFrame.union, pairs_by_length).distinct()


def _build_sorted_trigram_sets(names: DataFrame) -> DataFrame:
    """Return each ``row`` with its ``trigrams`` sorted from rare to common, and a 64-bit ``sketch``.

    Common trigrams of similar frequency are ordered by hash, so that adjacent trigrams come from different words.
    """
    exploded = names.select(
        struct("*").alias("row"), explode(trigrams("name")).alias("trigram")
    )
    with_counts = SaltedJoin(exploded, ["trigram"], ["row"]).join(
        materialize(exploded.groupBy("trigram").count()), "left"
    )
    sort_key = struct(
        least("count", lit(LARGE_BUCKET_SIZE)),
        floor(log(8.0, "count")),
        xxhash64("trigram"),
        "trigram",
    )
    return with_counts.groupBy("row").agg(
        sort_array(collect_list(sort_key))["trigram"].alias("trigrams"),
        F.count("*").cast("int").alias("size"),
        expr("bit_or(shiftleft(1L, pmod(hash(trigram), 64)))").alias("sketch"),
    )


def _generate_blocking_signatures(
    trigram_sets: DataFrame, threshold: float
) -> Iterator[DataFrame]:
    """Yield the entries to compare at each successive signature length.

    Every set appears twice, as the smaller and as the larger side of a pair, with the minimum ``overlap`` for that side.
    """
    overlap_ratio = when(col("is_smaller"), 2 * threshold / (1 + threshold)).otherwise(
        threshold
    )
    pending = trigram_sets.withColumn(
        "is_smaller", explode(lit([True, False]))
    ).withColumns(
        {
            "overlap": _ceil_with_tolerance(col("size") * overlap_ratio),
            "signature": lit(0),
            "last": lit(0),
            "crowd_size": lit(float("inf")),
            "stalls": lit(0),
        }
    )
    for length in count(1):
        entries = pending.withColumn(
            "last", explode(sequence(col("last") + 1, _max_prefix_position(length)))
        ).withColumns(
            {
                "signature": xxhash64("signature", element_at("trigrams", col("last"))),
                "most_shared": length + col("size") - col("last"),
            }
        )
        oversized_buckets = materialize(_find_oversized_buckets(entries, length))
        if oversized_buckets.isEmpty():
            yield entries
            return
        flagged = SaltedJoin(
            entries.drop("crowd_size", "stalls"), ["signature"], ["row"]
        ).join(oversized_buckets, "left")
        # A set whose required overlap is at most the signature length is not guaranteed to share a longer signature.
        yield flagged.where(isnull("crowd_size") | (col("overlap") <= length))
        pending = flagged.where("crowd_size IS NOT NULL AND last < size")


def _max_prefix_position(length: int) -> Column:
    """Return the last possible position of the ``length``-th trigram that a set shares with a similar set."""
    return least(col("size") - col("overlap") + length, "size")


def _find_oversized_buckets(entries: DataFrame, length: int) -> DataFrame:
    """Return the signatures that are cheaper to extend than to compare, provided extending still splits their buckets."""
    pair_count = count_if("is_smaller") * count_if(~col("is_smaller")).cast("double")
    extension_count = F.sum(_max_prefix_position(length + 1) - col("last"))
    size = F.count("*")
    has_halved = 2 * size <= F.max("crowd_size")
    stalls = F.max("stalls") + (~has_halved).cast("int")
    may_stall = (
        (stalls <= MAX_STALLED_ROUNDS)
        & (size >= LARGE_BUCKET_SIZE)
        & (extension_count <= MAX_STALLED_BRANCHING * size)
    )
    is_oversized = (pair_count > PAIRS_PER_SIGNATURE * extension_count) & (
        has_halved | may_stall
    )
    bucket_stats = entries.groupBy("signature").agg(
        size.alias("crowd_size"),
        stalls.alias("stalls"),
        is_oversized.alias("is_crowded"),
    )
    return bucket_stats.where("is_crowded").drop("is_crowded")


def _verified_pairs(entries: DataFrame, threshold: float) -> DataFrame:
    larger_side = SaltedJoin(
        entries.where("NOT is_smaller").alias("large"), ["signature"], ["row"]
    )
    # The planner cannot estimate the row count after exploding signatures, so force a sort-merge join over a broadcast.
    candidate_pairs = larger_side.join(
        entries.where("is_smaller").alias("small").hint("merge")
    )

    total_size = col("small.size") + col("large.size")
    min_overlap = _ceil_with_tolerance(total_size * (threshold / (1 + threshold)))
    # Each bit in which the sketches differ implies a trigram that only one of the names has.
    diff_bits = bit_count(col("small.sketch").bitwiseXOR(col("large.sketch")))
    can_match = (diff_bits <= total_size - 2 * min_overlap) & (
        least("small.most_shared", "large.most_shared") >= min_overlap
    )
    is_canonical_pair = struct("small.size", "small.row.name") < struct(
        "large.size", "large.row.name"
    )
    overlap = F.size(array_intersect("small.trigrams", "large.trigrams"))
    # With separate filters, the optimizer could evaluate the expensive intersection before the cheap checks.
    similarity = when(can_match & is_canonical_pair, overlap / (total_size - overlap))
    in_name_order = col("small.row.name") < col("large.row.name")
    return candidate_pairs.where(similarity >= threshold).select(
        when(in_name_order, col("small.row")).otherwise(col("large.row")).alias("a"),
        when(in_name_order, col("large.row")).otherwise(col("small.row")).alias("b"),
        similarity.alias("similarity"),
    )


def _ceil_with_tolerance(bound: Column) -> Column:
    """Round ``bound`` up to an integer, with a small tolerance so that floating-point error cannot inflate the result."""
    return ceil(bound - 1e-9).cast("int")
