"""Detect skewed keys and distribute their rows across multiple tasks.

Sampling only determines the split points for hot keys. Every row is still processed, and the result does not depend
on which split points are chosen.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    collect_list,
    explode,
    from_json,
    get,
    lit,
    map_from_arrays,
    pmod,
    rand,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from tokensieve.session import fits_broadcast, get_shuffle_partitions

MIN_SLICE_ROWS_SETTING = "spark.tokensieve.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 10_000
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class Cuts:
    """Split points that divide hot keys into slices of about a quarter of a shuffle partition.

    There are at most four per shuffle partition regardless of table size, so they can be inlined in the query plan.
    ``points`` holds them in ascending order as JSON, and ``per_key_hash`` counts them for each hot key.
    """

    key_hash: Column
    point_type: StructType
    points: list[str]
    per_key_hash: Counter

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], order_cols: Sequence[str] = ()
    ) -> "Cuts":
        """Sample split points in one pass over the key and order columns. Broadcastable tables are not split."""
        num_partitions = get_shuffle_partitions(df.sparkSession)
        min_slice_rows = int(
            df.sparkSession.conf.get(
                MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)
            )
        )
        stride = min(SAMPLES_PER_SLICE, min_slice_rows)
        sort_keys = df.select(*keys, *order_cols)
        key_hash = xxhash64(struct(*keys))
        if fits_broadcast(df):
            return cls(key_hash, sort_keys.schema, [], Counter())

        # The first sample is dense enough for the minimum slice size; the second caps the sample size.
        fraction = stride / min_slice_rows
        dense_sample = sort_keys.sample(fraction, seed=0).repartition(
            math.ceil(fraction * num_partitions)
        )
        bounded_sample = dense_sample.orderBy(rand(seed=1)).limit(
            num_partitions * SLICES_PER_PARTITION * stride
        )
        sorted_samples = sort_array(collect_list(struct(*sort_keys.columns)))
        splits = (
            bounded_sample.groupBy(key_hash.alias("hash"))
            .agg(
                explode(
                    F.filter(
                        sorted_samples, lambda _, index: index % stride == stride - 1
                    )
                ).alias("point")
            )
            .orderBy("point")
            .select("hash", to_json("point").alias("point"))
            .collect()
        )
        return cls(
            key_hash,
            sort_keys.schema,
            [row.point for row in splits],
            Counter(row.hash for row in splits),
        )

    def is_hot(self) -> Column:
        return self.key_hash.isin(*self.per_key_hash)

    def slice_count(self) -> Column:
        """Return the number of slices for each row's key."""
        hashes, counts = map(list, zip(*self.per_key_hash.most_common(), strict=True))
        return when(
            self.is_hot(), map_from_arrays(lit(hashes), lit(counts))[self.key_hash] + 1
        ).otherwise(1)

    def slice_number(self) -> Column:
        """Return the number of split points at or before each row, using binary search."""
        points = from_json(
            lit(f"[{','.join(self.points)}]"), ArrayType(self.point_type)
        )
        strides = lit(
            [2**bit for bit in reversed(range(len(self.points).bit_length() or 1))]
        )

        def binary_search(sort_key: Column) -> Column:
            def advance(index: Column, stride: Column) -> Column:
                return call_function(
                    "if", get(points, index + stride) <= sort_key, index + stride, index
                )

            return aggregate(strides, lit(-1), advance) + 1

        # Passing the sort key as a lambda argument evaluates it once per row instead of once per search step.
        return transform(array(struct(*self.point_type.names)), binary_search)[0]


class SaltedJoin:
    """The skewed side of one or more equi-joins, with hot keys salted by a hash of ``salt_cols``.

    AQE skew join optimization skips joins whose other side is an aggregate, as is the case for most joins here. With
    ``may_broadcast=False``, both sides are shuffled regardless of size, so neither is collected on a single node.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        salt_cols: Sequence[str],
        may_broadcast: bool = True,
    ):
        self._rows = df
        self._keys = list(keys)
        self._spread_by = salt_cols
        self._may_broadcast = may_broadcast

    @cached_property
    def _cuts(self) -> Cuts:
        return Cuts.find(self._rows, self._keys)

    def join(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Perform an inner, left, semi or anti join, replicating rows of ``other`` for hot keys only."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"A {how} join would return repeated rows of the other side"
            )
        if not self._may_broadcast:
            other = other.hint("merge")
        if (self._may_broadcast and fits_broadcast(other)) or not self._cuts.points:
            return self._rows.join(other, self._keys, how)
        num_slices = self._cuts.slice_count()
        salted = self._rows.withColumn(
            "_salt", pmod(F.hash(*self._spread_by), num_slices)
        )
        replicated = other.withColumn(
            "_salt", explode(sequence(lit(0), num_slices - 1))
        )
        return salted.join(replicated, [*self._keys, "_salt"], how).drop("_salt")
