"""Mix sources to target weights using Poisson resampling.

A source's repetition rate is its target size divided by its actual size. Each document's copy count is drawn from a
Poisson distribution with that mean, using inverse transform sampling on a hash of the document. Documents are sampled
independently, and the result is deterministic for a given seed.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    floor,
    least,
    lit,
    log,
    octet_length,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tokensieve.llm.rows import document_key, row_struct, text_or_empty
from tokensieve.operators.skew import SaltedJoin
from tokensieve.session import get_shuffle_partitions
from tokensieve.sources.scratch import materialize

BROADCAST_BYTES = 8 << 20
COPIES_PER_TASK = 1024

# Maps a source's name and size to its weight. Weights are relative and need not sum to 1.
Weights = Callable[[Column, Column], Column]


def fixed_weights(weights: Mapping[str | None, float], others: float = 0.0) -> Weights:
    """Assign a fixed weight to each source, defaulting to ``others``. A None key matches the null source."""
    if min([others, *weights.values()]) < 0:
        raise ValueError("A weight cannot be negative")
    return lambda source, _: coalesce(
        *(
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ),
        lit(float(others))
    )


def tempered_weights(temperature: float) -> Weights:
    """Weight sources by size ** (1 / temperature): 1 preserves the proportions, and higher values flatten them."""
    return lambda _, size: F.pow(size, 1 / temperature)


def repetition_rates(
    docs: DataFrame, weights: Weights, epochs: float = 1.0, size: Column | None = None
) -> DataFrame:
    """Return each ``source`` with its ``size``, its ``target_share`` of the mix and the required repetition ``rate``.

    The ``size`` argument measures one document and defaults to its text bytes plus one for the end of the document.
    The mix is ``epochs`` times the size of the input. Sources without a positive size get a share of 0.
    """
    size = octet_length(text_or_empty()) + 1 if size is None else size
    sizes_df = materialize(
        docs.groupBy("source").agg(F.sum(size).cast("double").alias("size"))
    )
    weight = when(col("size") > 0, weights(col("source"), col("size")))
    total_size, total_weight = sizes_df.agg(F.sum("size"), F.sum(weight)).first()
    share = coalesce(try_divide(weight, lit(total_weight or 0.0)), lit(0.0))
    rate = when(
        share > 0, share * epochs * (total_size or 0.0) / col("size")
    ).otherwise(0.0)
    return sizes_df.withColumns({"target_share": share, "rate": rate})


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
    numbered: bool = True,
) -> DataFrame:
    """Resample and shuffle documents so that each ``source`` matches its target share in expectation.

    If ``numbered``, adds ``copy``, the 1-based index of each document copy, and ``position``, the sort key in [0, 1)
    that orders the result within and across partitions. Null is treated as a separate source. Rows with the same ID,
    text and source get the same number of copies. If no source has a positive weight, the result is empty.
    """
    rates_df = repetition_rates(docs, weights, epochs, size).select(
        struct("source").alias("source"), "rate"
    )
    row_bytes = coalesce(octet_length("source.source"), lit(0)) + 64
    table_bytes, max_rate = (
        value or 0 for value in rates_df.agg(F.sum(row_bytes), F.max("rate")).first()
    )

    doc_hash = xxhash64(lit(seed), document_key()).alias("draw")
    hashed_df = docs.select(struct("source").alias("source"), doc_hash, row_struct())
    if table_bytes <= BROADCAST_BYTES:
        joined_df = hashed_df.join(broadcast(rates_df), "source")
    else:
        joined_df = SaltedJoin(hashed_df, ["source"], ["draw"]).join(rates_df)

    counts_df = joined_df.select(
        "row",
        "draw",
        poisson_quantile(col("rate"), _hash_to_uniform(col("draw"))).alias("copies"),
    )
    copies_df = _explode_copies(counts_df, spread=max_rate > COPIES_PER_TASK)
    positioned_df = copies_df.select(
        "row", "copy", _hash_to_uniform(xxhash64("draw", "copy")).alias("position")
    )

    # Positions are uniform, so equal-width ranges give balanced partitions without a global sort's sampling pass.
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    shuffled_df = positioned_df.repartitionById(
        num_partitions, floor(col("position") * num_partitions).cast("int")
    )
    row = col("row")
    if numbered:
        row = row.withField("copy", col("copy")).withField("position", col("position"))
    return (
        shuffled_df.sortWithinPartitions("position")
        .select(row.alias("row"))
        .select("row.*")
    )


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds ``probability``.

    The PMF is computed in log space to avoid underflow for large means.
    """

    def make_state(count: Column, log_pmf: Column, prev_cdf: Column) -> Column:
        return struct(
            count.alias("count"),
            log_pmf.alias("log_mass"),
            (prev_cdf + exp(log_pmf)).alias("total"),
        )

    def update_state(acc: Column, count: Column) -> Column:
        next_state = make_state(
            count, acc["log_mass"] + log(mean / count), acc["total"]
        )
        return when(acc["total"] > probability, acc).otherwise(next_state)

    # The tail probability beyond this upper bound is below double precision.
    counts = sequence(lit(1), ceil(mean + 9 * sqrt(mean) + 12).cast("int"))
    return aggregate(counts, make_state(lit(0), -mean, lit(0.0)), update_state)["count"]


def _explode_copies(counts_df: DataFrame, spread: bool) -> DataFrame:
    """Explode to one row per ``copy``. If ``spread``, repartition to split heavily repeated documents across tasks."""
    batch_starts = when(
        col("copies") > 0, sequence(lit(1), "copies", lit(COPIES_PER_TASK))
    )
    batches_df = counts_df.withColumn("first", explode(batch_starts))
    if spread:
        batches_df = batches_df.repartition(
            get_shuffle_partitions(counts_df.sparkSession), "draw", "first"
        )
    batch_end = least("copies", col("first") + (COPIES_PER_TASK - 1))
    return batches_df.withColumn("copy", explode(sequence("first", batch_end)))


def _hash_to_uniform(hash_value: Column) -> Column:
    """Map the top 53 bits of a hash to a uniform value in [0, 1)."""
    return shiftrightunsigned(hash_value, 11) / float(1 << 53)
