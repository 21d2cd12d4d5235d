"""General operations on ordered rows, all safe for hot keys: serial ids, runs, medians and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from tokensieve.functions.times import floor_to
from tokensieve.operators.timeline import (
    Timeline,
    running_max,
    last_non_null,
    adjacent_row,
    running_count,
    running_sum,
)
from tokensieve.schemas import FIRST_SERIAL_ID, TIME_ORDER
from tokensieve.sources.scratch import materialize


def next_serial_id(stored: DataFrame) -> int:
    """Return the maximum stored id plus one, or ``FIRST_SERIAL_ID`` if that is greater."""
    return max((stored.agg(F.max("id")).first()[0] or 0) + 1, FIRST_SERIAL_ID)


def with_serial_ids(df: DataFrame, order_by: Sequence[str], first_id: int) -> DataFrame:
    """Add a gapless sequential ``id`` column, ordered by ``order_by`` and starting at ``first_id``."""
    numbered = Timeline.of(df, [], order_by).forward(id=running_count()).rows
    return numbered.withColumn("id", col("id") + (first_id - 1))


def group_consecutive_runs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``columns`` into one row per run (gaps and islands).

    Each run has the ``order_by`` values of its first row, a 1-based ``run_number``, ``run_length``, and two structs:
    ``previous`` with the previous run's values, and ``following`` with the ``order_by`` values of the next run's first row.
    """
    run_starts = (
        Timeline.of(df, keys, order_by)
        .forward(previous=adjacent_row(*columns))
        .backward(remaining=running_count())
        .rows.where(~struct(*columns).eqNullSafe(col("previous")))
        .select(*keys, *order_by, *columns, "previous", "remaining")
    )
    return (
        Timeline.of(materialize(run_starts), keys, order_by)
        .backward(following=adjacent_row(*order_by, "remaining"))
        .forward(run_number=running_count())
        .rows.withColumn(
            "run_length", col("remaining") - zeroifnull("following.remaining")
        )
    )


def sessionize(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str, gap: int
) -> DataFrame:
    """Add a ``session`` number that increments when an interval starts at least ``gap`` after all earlier ones end."""
    is_new_session = coalesce(col(start_col) - col("covered_until") >= gap, lit(True))
    timeline = Timeline.of(intervals, keys, [start_col, end_col]).forward(
        covered_until=running_max(end_col).excluding_own_row()
    )
    return timeline.forward(session=running_sum(is_new_session.cast("int"))).rows.drop(
        "covered_until"
    )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact ``median_<value_col>`` per key. Spark's built-in holds a key's values in one task's memory."""
    counts = materialize(
        df.where(isnotnull(value_col)).groupBy(*keys, value_col).count()
    )
    cumulative = (
        Timeline.of(counts, keys, [value_col])
        .forward(up_to=running_sum("count"))
        .backward(from_on=running_sum("count"))
    )
    total_count = col("up_to") + col("from_on") - col("count")
    middle_values = cumulative.rows.where(2 * least("up_to", "from_on") >= total_count)
    return middle_values.groupBy(*keys).agg(avg(value_col).alias(f"median_{value_col}"))


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    *,
    key: str,
    probe_id: str,
    time: Column,
    event_order: tuple[str, str] = TIME_ORDER,
    after: bool = False,
) -> DataFrame:
    """Join each probe to its key's last event at or before ``time``, returned as the struct ``match``.

    If ``after`` is set, match the first event at or after that time. ``event_order`` names the events' time and unique
    id columns, and null keys never match. Both sides are unioned into one timeline to avoid a many-to-many join.
    """
    event_time, event_id = map(col, event_order)
    probe_rows = probes.select(
        key,
        time.alias("time"),
        lit(-1 if after else 1).alias("side"),
        col(probe_id).alias("probe_id"),
        struct("*").alias("probe"),
    )
    event_rows = events.where(isnotnull(key)).select(
        key,
        event_time.alias("time"),
        lit(0).alias("side"),
        event_id.alias("event_id"),
        struct(*events.drop(key).columns).alias("event"),
    )
    combined = probe_rows.unionByName(event_rows, allowMissingColumns=True)
    timeline = Timeline.of(combined, [key], ["time", "side", "probe_id", "event_id"])
    scan = timeline.backward if after else timeline.forward
    return (
        scan(match=last_non_null("event"))
        .rows.where("side != 0")
        .select("probe.*", "match")
    )


def with_trailing_max(
    df: DataFrame, key: str, time: str, value_col: str, lookback: int
) -> DataFrame:
    """Add ``trailing_max``, the key's maximum ``value_col`` from 1 to ``lookback`` seconds earlier.

    ``df`` must have at most one row per key and second. Time is bucketed into blocks of ``lookback`` seconds, so a
    row's range is a suffix of the previous block plus a prefix of its own. Two running maxima compute those in linear
    time, and no window partition holds more than two blocks.
    """
    is_previous = col("from_previous_block")
    replicated = df.withColumn("from_previous_block", explode(lit([False, True])))
    shifted = replicated.withColumn(
        "moment", col(time) + is_previous.cast("long") * lookback
    )
    window = Window.partitionBy(key, floor_to("moment", lookback)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_max = F.max(when(~is_previous, col(value_col))).over(
        window.orderBy("moment", is_previous)
    )
    suffix_max = F.max(when(is_previous, col(value_col))).over(
        window.orderBy(desc("moment"), is_previous.desc())
    )
    with_max = shifted.withColumn("trailing_max", greatest(prefix_max, suffix_max))
    return with_max.where(~is_previous).select(*df.columns, "trailing_max")
