"""Jobs that archive the observation log and monitor its data quality."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    inline,
    isnull,
    lit,
    size,
    struct,
)

from tokensieve.functions.conditions import any_true, matched_condition_names
from tokensieve.functions.gate import is_admitted, rejection_conditions
from tokensieve.functions.text import blank_to_null
from tokensieve.functions.times import hour_start, utc_date, utc_hour
from tokensieve.operators.lookups import shift_to_next_hour, filter_by_batch_keys
from tokensieve.operators.sequences import group_consecutive_runs
from tokensieve.operators.timeline import Timeline, running_max, adjacent_row
from tokensieve.rules import DEFAULT_RULES, Rules
from tokensieve.schemas import FLAG, PAIR_COLUMNS, TEXT, TIME_ORDER
from tokensieve.sources.scratch import materialize, scratch_scope
from tokensieve.sources.store import Store, read_table


def observation_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count nulls and blanks per column and hour, since missing fields silently reject records or flatten scores."""

    def profile_column(name: str) -> Column:
        data_type = PAIR_COLUMNS[name]
        is_blank = (
            lit(False)
            if data_type == FLAG
            else col(name) == ("" if data_type == TEXT else 0)
        )
        counts = count_if(isnull(name)).alias("nulls"), count_if(is_blank).alias(
            "blanks"
        )
        return struct(
            lit(name).alias("column_name"), count("*").alias("observations"), *counts
        )

    column_stats = materialize(
        read_table(spark, source, "pair_observations")
        .groupBy(hour_start("observed_ts"))
        .agg(array(*map(profile_column, PAIR_COLUMNS)).alias("columns"))
        .select("hour_start", inline("columns"))
        .withColumn("null_share", col("nulls") / col("observations"))
    )
    previous_stats = shift_to_next_hour(
        column_stats, "hour_start", "column_name", null_share_before="null_share"
    )
    return column_stats.join(previous_stats, ["hour_start", "column_name"], "left")


def observation_archive(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Archive the deduplicated log partitioned by UTC date and hour, and return statistics for the input's partitions.

    A run replaces only the partitions present in its input. It overwrites those containing records absent from the
    input, and appends only the missing records to the rest.
    """
    partition_cols = ["obs_date", "obs_hour"]
    observations = read_table(spark, source, "pair_observations").withColumns(
        {"obs_date": utc_date("observed_ts"), "obs_hour": utc_hour("observed_ts")}
    )
    input_counts = materialize(observations.groupBy(*partition_cols).count())
    records = observations.groupBy(*observations.drop("seq").columns).agg(
        F.min("seq").alias("seq")
    )
    store = Store(spark, output)

    def prepare_for_write(df: DataFrame) -> DataFrame:
        return df.select(*observations.columns).hint("rebalance", *partition_cols)

    with scratch_scope(), store.transaction():
        if store.has("observation_archive"):
            records = materialize(records)
            existing = filter_by_batch_keys(
                store.read("observation_archive"), input_counts, *partition_cols
            ).select(*records.columns)
            stale_partitions = materialize(
                existing.exceptAll(records).select(*partition_cols).distinct()
            )
            store.replace(
                "observation_archive",
                prepare_for_write(
                    records.join(stale_partitions, partition_cols, "left_semi")
                ),
                partition_cols,
            )
            records = records.exceptAll(existing).join(
                stale_partitions, partition_cols, "left_anti"
            )
        archived = filter_by_batch_keys(
            store.append(
                "observation_archive", prepare_for_write(records), partition_cols
            ),
            input_counts,
            *partition_cols,
        )
    partition_stats = archived.groupBy(*partition_cols).agg(
        count("*").alias("records"),
        count_distinct("id").alias("tokens"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    return partition_stats.join(input_counts, partition_cols).select(
        *partition_cols,
        "records",
        (col("count") - col("records")).alias("resends"),
        "tokens",
        "first_seq",
        "last_seq",
    )


def late_overwrites(
    spark: SparkSession, source: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find late-arriving records that overwrite newer values under the store's last-write-wins semantics."""
    admitted = read_table(spark, source, "pair_observations").where(
        is_admitted(rules.gate)
    )
    return (
        Timeline.of(admitted, ["id"], ["seq"])
        .forward(freshest=running_max("observed_ts"))
        .backward(next_write=adjacent_row("seq"))
        .rows.where("observed_ts < freshest")
        .select(
            "seq",
            "id",
            "observed_ts",
            (col("freshest") - col("observed_ts")).alias("seconds_behind"),
            isnull("next_write").alias("is_final"),
        )
    )


def token_identity_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild ``identity_history``, an SCD Type 2 table of token names and links, to expose rebrands and removed links."""
    identity_cols = "name", "symbol", "twitter", "website"
    observations = read_table(spark, source, "pair_observations").where(
        "id IS NOT NULL"
    )
    cleaned = observations.withColumns(
        {link_col: blank_to_null(link_col) for link_col in ("twitter", "website")}
    )
    versions = group_consecutive_runs(
        cleaned, ["id"], TIME_ORDER, identity_cols
    ).select(
        "id",
        col("run_number").alias("version"),
        *identity_cols,
        col("observed_ts").alias("valid_from"),
        col("following.observed_ts").alias("valid_to"),
        col("run_length").alias("observations"),
    )
    store = Store(spark, output)
    with store.transaction():
        return store.replace("identity_history", versions)


def gate_rejection_report(
    spark: SparkSession, source: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count rejections per hour and safety rule, including how often each rule was the only rejection reason."""
    observations = read_table(spark, source, "pair_observations").select(
        "*", hour_start("observed_ts")
    )
    conditions = rejection_conditions(rules.gate)
    counts = (
        observations.where(any_true(conditions))
        .withColumn("reasons", matched_condition_names(conditions))
        .withColumn("reason", explode_outer("reasons"))
        .groupBy("hour_start", "reason")
        .agg(
            count("*").alias("rejected"),
            count_distinct("id").alias("tokens"),
            count_if(size("reasons") == 1).alias("only_reason"),
        )
    )
    with_totals = counts.join(observations.groupBy("hour_start").count(), "hour_start")
    return with_totals.select(
        *counts.columns, (col("rejected") / col("count")).alias("hour_share")
    )
