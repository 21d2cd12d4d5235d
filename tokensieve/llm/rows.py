"""Helpers for preserving input rows through joins and shuffles.

Operators pack all input columns into a ``row`` struct to avoid name collisions with their intermediate columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, xxhash64

from tokensieve.sources.scratch import materialize


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def row_struct() -> Column:
    return struct("*").alias("row")


def document_key() -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids, and sorts by id with nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once per row."""
    packed = docs.select(row_struct(), struct_col.alias("record"))
    new_names = {name.lower() for name in packed.schema["record"].dataType.names}
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in new_names
    ]
    return packed.select(*passthrough_cols, "record.*")


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str], row_size: Column, limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into ``(bounded, skewed)`` by whether their group's total ``row_size`` exceeds ``limit``.

    ``skewed`` is None if no group exceeds the limit.
    """
    group_sizes = df.groupBy(*keys).agg(F.sum(row_size).alias("load"))
    skewed_keys = materialize(group_sizes.where(col("load") > limit).select(*keys))
    if skewed_keys.isEmpty():
        return df, None
    return df.join(skewed_keys, list(keys), "left_anti"), df.join(
        skewed_keys, list(keys), "left_semi"
    )
