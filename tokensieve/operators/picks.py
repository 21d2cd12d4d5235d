"""Deduplicate to one full row per key. Uses aggregates, so hot keys are partially aggregated before the shuffle."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's first row by ``order_by``, nulls included, plus any named aggregates over all its rows."""
    return _pick_per_key(df, keys, order_by, min_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's last row by ``order_by``, nulls included, plus any named aggregates over all its rows."""
    return _pick_per_key(df, keys, order_by, max_by, aggregates)


def _pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    pick_by: Callable,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    value_columns = [
        column
        for column in df.columns
        if column not in keys and column not in aggregates
    ]
    selected_row = pick_by(struct(*value_columns), struct(*order_by)).alias("_picked")
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        df.groupBy(*keys)
        .agg(selected_row, *agg_exprs)
        .select(*keys, "_picked.*", *aggregates)
    )
