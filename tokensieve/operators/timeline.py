"""Skew-tolerant ordered window aggregations.

A standard window sends all rows for a key to one task. A timeline splits hot keys into consecutive slices, evaluates
the window within each, and merges in the partial aggregates of the preceding slices. Other keys cost the same as in a
standard window, and chained steps share one shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tokensieve.operators.skew import Cuts
from tokensieve.sources.scratch import materialize

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class Fold:
    """A cumulative aggregation over a timeline."""

    value: Column
    accumulate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    includes_own_row: bool = True
    depends_on_order: bool = False

    def excluding_own_row(self) -> "Fold":
        return replace(self, includes_own_row=False)


def running_sum(value: str | Column) -> Fold:
    """Return a cumulative sum that is null until the first non-null value."""
    return Fold(
        _to_column(value),
        F.sum,
        lambda acc, current: coalesce(acc + current, acc, current),
    )


def running_count() -> Fold:
    return running_sum(lit(1))


def running_max(value: str | Column) -> Fold:
    return Fold(_to_column(value), F.max, greatest)


def running_min(value: str | Column) -> Fold:
    return Fold(_to_column(value), F.min, least)


def last_non_null(value: str | Column) -> Fold:
    """Return the last non-null value in scan order."""
    return Fold(
        _to_column(value),
        lambda column: last(column, ignorenulls=True),
        lambda acc, current: coalesce(current, acc),
        depends_on_order=True,
    )


def adjacent_row(*columns: str) -> Fold:
    """Return a struct of ``columns`` from the previous row in scan order, or null if there is none."""
    return last_non_null(struct(*columns)).excluding_own_row()


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` in ascending ``order``. With no keys, the whole table is one sequence."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: Cuts

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
    ) -> "Timeline":
        """Build a timeline from ``df``.

        ``order_cols`` must be unique within a key. ``df`` is read more than once, so materialize expensive inputs.
        """
        cuts = Cuts.find(df, keys, order_cols)
        slice_number = (
            when(cuts.is_hot(), cuts.slice_number()) if keys else cuts.slice_number()
        )
        return cls(
            df.withColumn(SLICE_COLUMN, slice_number),
            tuple(keys),
            tuple(order_cols),
            cuts,
        )

    @property
    def is_cut(self) -> bool:
        return bool(self.cuts.points)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(SLICE_COLUMN)

    def with_columns(self, **columns: Column) -> "Timeline":
        return replace(self, sliced=self.sliced.withColumns(columns))

    def where(self, condition: str | Column) -> "Timeline":
        return replace(self, sliced=self.sliced.where(condition))

    def forward(self, *extra_keys: str, **folds: Fold) -> "Timeline":
        """Add a column per fold, accumulated in ascending order and partitioned by ``keys`` and ``extra_keys``."""
        return self._scan(folds, extra_keys, asc, max_by)

    def backward(self, *extra_keys: str, **folds: Fold) -> "Timeline":
        """Like ``forward``, but accumulate in descending order."""
        return self._scan(folds, extra_keys, desc, min_by)

    def _scan(
        self,
        folds: Mapping[str, Fold],
        extra_keys: Sequence[str],
        direction: Callable,
        last_by: Callable,
    ) -> "Timeline":
        group_cols = [*self.keys, *extra_keys]
        slice_window = Window.partitionBy(*group_cols, SLICE_COLUMN).orderBy(
            *map(direction, self.order)
        )
        local_aggs = {
            name: fold.accumulate(fold.value).over(
                _cumulative_window(slice_window, fold.includes_own_row)
            )
            for name, fold in folds.items()
        }
        if not self.is_cut:
            return self.with_columns(**local_aggs)

        def aggregate_slice(fold: Fold) -> Column:
            if fold.depends_on_order:
                return last_by(
                    fold.value, when(fold.value.isNotNull(), struct(*self.order))
                )
            return fold.accumulate(fold.value)

        # Aggregate the preceding slices, producing one row per slice of a hot key.
        slice_key = struct(*group_cols, SLICE_COLUMN)
        prefix_window = _cumulative_window(
            Window.partitionBy(*group_cols).orderBy(direction(SLICE_COLUMN)),
            includes_own_row=False,
        )
        prefix_aggs = [
            fold.accumulate(col(name)).over(prefix_window).alias(name)
            for name, fold in folds.items()
        ]
        slice_prefixes = materialize(
            self.sliced.where(self.cuts.is_hot())
            .groupBy(*group_cols, SLICE_COLUMN)
            .agg(*(aggregate_slice(fold).alias(name) for name, fold in folds.items()))
            .select(slice_key.alias("_into"), struct(*prefix_aggs).alias("_carried"))
        )
        combined = {
            name: fold.combine(col("_carried")[name], local_aggs[name])
            for name, fold in folds.items()
        }
        joined = self.sliced.join(slice_prefixes, slice_key == col("_into"), "left")
        return replace(
            self, sliced=joined.withColumns(combined).drop("_into", "_carried")
        )


def _cumulative_window(window: WindowSpec, includes_own_row: bool) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, 0 if includes_own_row else -1)


def _to_column(value: str | Column) -> Column:
    return col(value) if isinstance(value, str) else value
