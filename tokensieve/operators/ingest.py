"""Transform observations into token rows and score snapshots, and purge tokens according to the retention rules."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, when

from tokensieve.functions.conditions import (
    any_true,
    first_matched_condition,
    matched_conditions_csv,
)
from tokensieve.functions.retention import purge_causes
from tokensieve.functions.scores import snapshot_metrics, metric_defaults
from tokensieve.functions.times import received_second
from tokensieve.operators.picks import first_per_key, last_per_key
from tokensieve.operators.sequences import with_serial_ids
from tokensieve.rules import RetentionRules, ScoreRules
from tokensieve.schemas import (
    METRICS,
    PAIR_COLUMNS,
    PRIORITY,
    UPDATE_TIMESTAMP,
    UNRANKED,
)
from tokensieve.session import fits_broadcast
from tokensieve.sources.scratch import materialize


def get_rejected_rows(
    df: DataFrame, reject_conditions: Mapping[str, Column]
) -> DataFrame:
    """Return rows that match any rejection condition, listing the matched conditions in ``reasons``."""
    return df.where(any_true(reject_conditions)).withColumn(
        "reasons", matched_conditions_csv(reject_conditions)
    )


def get_latest_updates(
    accepted: DataFrame, order_by: Sequence[str] = ("seq",)
) -> DataFrame:
    """Deduplicate a batch to the latest row per token, with the token's original row count in ``writes``."""
    return last_per_key(accepted, ["id"], order_by, writes=count("*"))


def get_latest_observations(accepted: DataFrame) -> DataFrame:
    """Deduplicate a large batch like ``get_latest_updates``, filtering by latest ``seq`` before sorting full rows.

    If the sequence numbers do not fit in a broadcast, sorting all rows within partitions is cheaper than a shuffle.
    """
    seq_stats = accepted.groupBy("id").agg(
        F.max("seq").alias("seq"), count("*").alias("writes")
    )
    if fits_broadcast(accepted) or not fits_broadcast(
        (latest_seqs := materialize(seq_stats)).select("seq")
    ):
        return get_latest_updates(accepted)
    latest_rows = last_per_key(
        accepted.join(latest_seqs, "seq", "left_semi"), ["id"], ["seq"]
    )
    return latest_rows.join(latest_seqs.drop("seq"), "id")


def upsert_tokens(
    tokens: DataFrame, updates: DataFrame, now: int | Column | None
) -> DataFrame:
    """Upsert the output of ``get_latest_updates`` into ``tokens``, flagging new tokens as ``inserted``.

    An update overwrites every pair column it contains, even with nulls, and preserves scores and priority. Every write
    except the initial insert sets the update timestamp to ``now``, unless ``now`` is ``None``.
    """
    update_cols = [
        column
        for column in PAIR_COLUMNS
        if column in updates.columns and column != "id"
    ]
    update_timestamp = lit(now).cast("long").alias("stamp")
    incoming = updates.select(
        "id", struct(*update_cols, "writes", update_timestamp).alias("new")
    )
    new = col("new")
    is_insert = isnull("was_stored")
    has_update = new.isNotNull()
    columns = {
        name: when(has_update, col(f"new.{name}")).otherwise(col(name))
        for name in update_cols
    }
    columns[PRIORITY] = when(is_insert, UNRANKED).otherwise(col(PRIORITY))
    columns[UPDATE_TIMESTAMP] = coalesce(
        when(~is_insert | (new["writes"] > 1), new["stamp"]), UPDATE_TIMESTAMP
    )
    merged = tokens.withColumn("was_stored", lit(True)).join(incoming, "id", "full")
    return merged.withColumns({**columns, "inserted": is_insert}).drop(
        "new", "was_stored"
    )


def build_observation_snapshots(
    accepted: DataFrame, first_id: int, rules: ScoreRules
) -> DataFrame:
    """Build one scored snapshot per accepted observation, with sequential ids from ``first_id`` in arrival order."""
    scored = accepted.withColumns(snapshot_metrics(rules)).select(
        col("id").alias("token_id"),
        *METRICS,
        col("observed_ts").alias("created_timestamp"),
        "seq",
    )
    return with_serial_ids(scored, ["seq"], first_id)


def build_lite_snapshots(
    accepted: DataFrame, order_by: Sequence[str], first_id: int, rules: ScoreRules
) -> DataFrame:
    """Build one snapshot per accepted lite record.

    The lite feed lacks the scoring inputs, so only the buy/sell ratio is computed and other metrics use their defaults.
    """
    metrics = metric_defaults(rules) | {
        "buy_sell_ratio": snapshot_metrics(rules)["buy_sell_ratio"]
    }
    scored = accepted.withColumns(metrics).select(
        col("id").alias("token_id"),
        *METRICS,
        received_second().alias("created_timestamp"),
        *order_by,
    )
    return (
        with_serial_ids(scored, order_by, first_id)
        .drop(*order_by)
        .withColumn("seq", lit(None).cast("long"))
    )


def find_purgeable_tokens(
    tokens: DataFrame, now: int, rules: RetentionRules
) -> DataFrame:
    """Return the tokens to purge, with a flag per retention rule and the first violated rule as ``cause``."""
    conditions = purge_causes(rules, now)
    return tokens.where(any_true(conditions)).withColumns(
        {**conditions, "cause": first_matched_condition(conditions)}
    )


def select_token_ids(tokens: DataFrame) -> DataFrame:
    """Select ``id`` as ``token_id``, the join key used by snapshots."""
    return tokens.select(col("id").alias("token_id"))


def get_deletion_log_updates(
    deletion_log: DataFrame, deletions: DataFrame
) -> DataFrame:
    """Return the ``deletions`` (one per address) whose address has no newer entry in the log."""
    existing = deletion_log.select("address", col("delete_timestamp").alias("logged"))
    is_latest = isnull("logged") | (col("logged") <= col("delete_timestamp"))
    return (
        deletions.join(existing, "address", "left")
        .where(is_latest)
        .select(*deletion_log.columns)
    )


def build_pool_deletions(purgeable: DataFrame, now: int) -> DataFrame:
    """Build one deletion log entry per pool from ``find_purgeable_tokens``, using the smallest token id's cause."""
    pools = first_per_key(
        purgeable.where("address IS NOT NULL").select("address", "id", "cause"),
        ["address"],
        ["id"],
    )
    return pools.select(
        "address", "cause", lit(now).cast("long").alias("delete_timestamp")
    )
