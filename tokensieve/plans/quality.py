"""Jobs that load the store and validate table constraints and cross-table consistency."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from tokensieve.functions.conditions import (
    matched_conditions_csv,
    matched_condition_names,
)
from tokensieve.functions.tiers import is_promotable, is_scored
from tokensieve.operators import constraints
from tokensieve.operators.batching import ARRIVAL_ORDER, explode_arrivals
from tokensieve.operators.history import has_enough_history, count_snapshots_per_token
from tokensieve.operators.lookups import with_membership
from tokensieve.operators.skew import SaltedJoin
from tokensieve.rules import DEFAULT_RULES, Rules
from tokensieve.schemas import (
    AVERAGE_SCORE,
    EXPORTED_TABLES,
    SCORE_GROWTH,
    PRIORITY,
    PROMOTED,
    SHORTLIST,
    TABLES,
    TIERS,
    TRENDING,
    UNRANKED,
    VETTED_LISTS,
)
from tokensieve.sources.scratch import materialize
from tokensieve.sources.store import Store, export_path, read_table

ORPHANED_REASON = "token_id:orphaned"


def store_import(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Initialize the store from an export, and return loaded and rejected row counts per table.

    A schema mismatch or duplicate key fails the whole import. Rows that violate a column constraint, and snapshots of
    tokens that were not loaded, are quarantined in ``refused_<table>`` with their reasons. A rerun overwrites the tables.
    """
    store = Store(spark, output)
    with store.transaction():
        for name, table in EXPORTED_TABLES.items():
            violations = {
                f"{column}:{rule}": condition
                for (column, rule), condition in constraints.violation_conditions(
                    table
                ).items()
            }
            validated = _read_validated_export(spark, source, name).withColumn(
                "reasons", matched_conditions_csv(violations)
            )
            if name == "score_snapshots":
                validated = materialize(
                    _flag_orphaned_snapshots(validated, store.read("token_data"))
                )
            store.replace(name, validated.where("reasons = ''"))
            store.replace(f"refused_{name}", validated.where("reasons != ''"))
        for name in VETTED_LISTS:
            if not store.has(name):
                store.replace(name, store.read(name))
    return _union_table_results(
        "table_name",
        {name: _count_import_results(store, name) for name in EXPORTED_TABLES},
    )


def _read_validated_export(spark: SparkSession, source: str, name: str) -> DataFrame:
    table = EXPORTED_TABLES[name]
    path = export_path(source, name)
    mismatches = constraints.find_schema_mismatches(
        spark.read.parquet(path).schema, table
    )
    if mismatches:
        raise ValueError(
            f"{path} does not have the declared columns: {'; '.join(mismatches)}"
        )
    df = spark.read.schema(table.schema).parquet(path)
    duplicate = (
        df.where(isnotnull(table.key))
        .groupBy(table.key)
        .count()
        .where("count > 1")
        .first()
    )
    if duplicate:
        raise ValueError(
            f"{path} repeats its key, for example {table.key} = {duplicate[0]!r}"
        )
    return df


def _flag_orphaned_snapshots(snapshots: DataFrame, tokens: DataFrame) -> DataFrame:
    known_ids = tokens.select(col("id").alias("token_id"), lit(True).alias("is_known"))
    is_orphan = (col("reasons") == "") & isnotnull("token_id") & isnull("is_known")
    return (
        SaltedJoin(snapshots, ["token_id"], ["id"])
        .join(known_ids, "left")
        .withColumn(
            "reasons", when(is_orphan, ORPHANED_REASON).otherwise(col("reasons"))
        )
        .select(*snapshots.columns)
    )


def _count_import_results(store: Store, name: str) -> DataFrame:
    reasons = col("reasons")
    written = (
        store.read(f"refused_{name}")
        .select(reasons)
        .union(store.read(name).select(lit("")))
    )
    return written.agg(
        count("*").alias("rows_read"),
        count_if(~reasons.isin("", ORPHANED_REASON)).alias("invalid"),
        count_if(reasons == ORPHANED_REASON).alias("orphaned"),
        count_if(reasons == "").alias("rows_loaded"),
    )


def conform_defaults(spark: SparkSession, source: str) -> DataFrame:
    """Conform the lite feed's records to the shortlist schema, filling missing columns with their declared defaults."""
    records = explode_arrivals(read_table(spark, source, "pair_arrivals"))
    return constraints.conform_to_schema(
        records.withColumnRenamed("market_cap", "fdv"), SHORTLIST, *ARRIVAL_ORDER
    )


def primary_key_check(spark: SparkSession, source: str) -> DataFrame:
    """Find null and duplicate primary keys that would make a plain insert into the store's keyed tables fail."""
    tokens = read_table(spark, source, "token_data")
    inserts = {
        "token_data": read_table(spark, source, "pair_observations"),
        "shortlist": tokens.where(is_promotable()),
        "deletion_log": tokens,
    }
    violations = {
        name: constraints.find_key_violations(
            read_table(spark, source, name), df, TABLES[name].key
        )
        for name, df in inserts.items()
    }
    return _union_table_results("target", violations)


def domain_check(spark: SparkSession, source: str) -> DataFrame:
    """List domain constraint violations: missing required values, values over the length limit, and invalid statuses."""
    violations = {
        name: constraints.find_domain_violations(
            read_table(spark, source, name), TABLES[name]
        )
        for name in ("pair_observations", "blacklist")
    }
    return _union_table_results("table_name", violations)


def foreign_key_check(spark: SparkSession, source: str) -> DataFrame:
    """Find orphaned snapshots, aggregated per missing token."""
    return (
        read_table(spark, source, "score_snapshots")
        .where("token_id IS NOT NULL")
        .groupBy("token_id")
        .agg(
            count("*").alias("orphans"),
            F.min("id").alias("first_snapshot_id"),
            F.max("created_timestamp").alias("latest_timestamp"),
        )
        .join(
            read_table(spark, source, "token_data").select(col("id").alias("token_id")),
            "token_id",
            "left_anti",
        )
    )


def store_audit(
    spark: SparkSession, source: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Check that priorities, scores, history and the shortlist are consistent, e.g. after an interrupted export."""
    snapshot_counts = count_snapshots_per_token(
        read_table(spark, source, "score_snapshots")
    )
    tokens = (
        read_table(spark, source, "token_data")
        .join(snapshot_counts, "id", "left")
        .fillna({"snapshot_count": 0})
    )
    tokens = with_membership(
        tokens, read_table(spark, source, "shortlist"), "is_listed"
    )
    priority = col(PRIORITY)
    is_listed = col("is_listed")
    checks = {
        "bad_priority": priority.isNull()
        | ~priority.isin(UNRANKED, TRENDING, *TIERS, PROMOTED),
        "promoted_not_listed": (priority == PROMOTED) & ~is_listed,
        "listed_not_promoted": is_listed & ~priority.eqNullSafe(PROMOTED),
        "half_scored": isnull(AVERAGE_SCORE) != isnull(SCORE_GROWTH),
        "ranked_unscored": (priority > UNRANKED) & ~is_scored(),
        "score_missing": isnull(AVERAGE_SCORE)
        & isnull(SCORE_GROWTH)
        & has_enough_history(rules.history),
        "no_history": col("snapshot_count") == 0,
    }
    return tokens.select(
        "id",
        explode(matched_condition_names(checks)).alias("finding"),
        PRIORITY,
        "snapshot_count",
    )


def _union_table_results(label_col: str, results: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table results, prepending a ``label_col`` column that holds the table name."""
    return reduce(
        DataFrame.union,
        (df.select(lit(name).alias(label_col), "*") for name, df in results.items()),
    )
