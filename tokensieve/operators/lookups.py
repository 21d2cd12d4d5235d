"""Join helpers for key-based lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tokensieve.clock import HOUR


def with_membership(
    rows: DataFrame, members: DataFrame, name: str, key: str = "id"
) -> DataFrame:
    """Add a boolean column ``name`` indicating whether the row's ``key`` is in ``members``, whose keys must be unique."""
    return rows.join(members.select(key, lit(True).alias(name)), key, "left").fillna(
        {name: False}
    )


def filter_by_batch_keys(
    stored: DataFrame, batch: DataFrame, time_col: str, *keys: str
) -> DataFrame:
    """Return the stored rows that match a batch row on ``time_col`` and ``keys``.

    The batch's time range is pushed down to the scan, so that Parquet files outside it are skipped.
    """
    in_range = stored.where(
        col(time_col).between(*batch.agg(F.min(time_col), F.max(time_col)).first())
    )
    return in_range.join(
        batch.select(time_col, *keys).distinct(), [time_col, *keys], "left_semi"
    ).select(*stored.columns)


def shift_to_next_hour(
    rows: DataFrame, hour_col: str, key: str, **aliases: str
) -> DataFrame:
    """Shift the aliased columns forward one hour, so that a join on hour and key returns the previous hour's values."""
    return rows.select(
        (col(hour_col) + HOUR).alias(hour_col),
        key,
        *(col(old).alias(new) for new, old in aliases.items())
    )
