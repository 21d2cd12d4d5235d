"""Jobs for the auxiliary tables: the blacklist, the deletion log, and the golden and silver lists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from tokensieve.clock import BACKLOG_END, EXPORT_TIME
from tokensieve.functions.conditions import is_true
from tokensieve.operators.holders import (
    DEVELOPER_SHARE,
    get_latest_reports,
    assess_holder_risks,
)
from tokensieve.operators.ingest import (
    find_purgeable_tokens,
    get_deletion_log_updates,
    build_pool_deletions,
)
from tokensieve.operators.lookups import with_membership
from tokensieve.operators.picks import first_per_key, last_per_key
from tokensieve.operators.scams import get_blacklisted_mints, detect_rug_pulls
from tokensieve.operators.sequences import next_serial_id, with_serial_ids
from tokensieve.operators.skew import SaltedJoin
from tokensieve.rules import DEFAULT_RULES, Rules
from tokensieve.schemas import CONFIRMED, HOLDER_METRICS, PENDING, PRIORITY, TIME_ORDER
from tokensieve.sources.scratch import materialize
from tokensieve.sources.store import Store, read_table


def blacklist_screen(
    spark: SparkSession, source: str, *, blocking: Sequence[str] = (CONFIRMED,)
) -> DataFrame:
    """Filter out tokens whose mint is blacklisted with a ``blocking`` status, and count pending entries per token."""
    entries_by_mint = read_table(spark, source, "blacklist").groupBy("token_address")
    mint_statuses = entries_by_mint.agg(
        bool_or(col("status").isin(*blocking)).alias("is_blocked"),
        count_if(col("status") == PENDING).alias("pending_entries"),
    )
    return (
        SaltedJoin(read_table(spark, source, "token_data"), ["token_address"], ["id"])
        .join(mint_statuses, "left")
        .where(~is_true(col("is_blocked")))
        .select("id", "token_address", "name", PRIORITY, "pending_entries")
        .fillna({"pending_entries": 0})
    )


def blacklist_merge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Append the mints of newly detected rug pulls to the blacklist as pending entries, and return the full table."""
    store = Store(spark, output, seed=source)
    blacklist = store.read("blacklist")
    rug_pulls = detect_rug_pulls(
        read_table(spark, source, "pair_observations"), rules.scams
    )
    mints = first_per_key(
        rug_pulls.select("seq", "address", "token_address").dropna(),
        ["token_address"],
        ["seq"],
    )
    new_mints = materialize(
        mints.join(
            blacklist.select("token_address").distinct(), "token_address", "left_anti"
        )
    )
    first_id = next_serial_id(blacklist)
    new_entries = with_serial_ids(new_mints, ["seq"], first_id).withColumn(
        "status", lit(PENDING)
    )
    with store.transaction():
        return store.append("blacklist", new_entries).withColumn(
            "added", col("id") >= first_id
        )


def deletion_log_merge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    now: int = EXPORT_TIME,
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Upsert purgeable pools into the deletion log, keeping the latest deletion for each address."""
    store = Store(spark, output, seed=source)
    existing_log = store.read("deletion_log")
    deletions = build_pool_deletions(
        find_purgeable_tokens(store.read("token_data"), now, rules.retention), now
    )
    updates = materialize(get_deletion_log_updates(existing_log, deletions))
    with store.transaction():
        log = store.upsert("deletion_log", updates, ["address"])
    flagged = with_membership(
        with_membership(log, existing_log, "was_logged", "address"),
        updates,
        "entered",
        "address",
    )
    change_type = (
        when(~col("entered"), "kept")
        .when(col("was_logged"), "replaced")
        .otherwise("inserted")
    )
    return flagged.select(*log.columns, change_type.alias("change"))


def golden_silver_lists(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    now: int = BACKLOG_END,
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Classify shortlisted tokens by latest holder report: golden if no risks are found, else silver with their risks.

    Each token is vetted once and is not reclassified on later runs. Returns both lists.
    """
    store = Store(spark, output, seed=source)
    vetted_ids = _read_vetted_tokens(store).select(col("token_id").alias("id"))
    unvetted = store.read("shortlist").join(vetted_ids, "id", "left_anti")
    vetted = materialize(
        assess_holder_risks(
            unvetted, read_table(spark, source, "holder_reports"), now, rules.holders
        )
    )
    with store.transaction():
        for name, condition in {
            "golden_list": isnull("risks"),
            "silver_list": isnotnull("risks"),
        }.items():
            store.append(
                name,
                with_serial_ids(
                    vetted.where(condition),
                    ["token_id"],
                    next_serial_id(store.read(name)),
                ),
            )
    return _read_vetted_tokens(store)


def _read_vetted_tokens(store: Store) -> DataFrame:
    golden = store.read("golden_list").withColumn("list_name", lit("golden"))
    silver = store.read("silver_list").withColumn("list_name", lit("silver"))
    detail_cols = (
        "address",
        "name",
        *HOLDER_METRICS,
        "market_cap",
        PRIORITY,
        "migrated_timestamp",
    )
    return silver.unionByName(golden, allowMissingColumns=True).select(
        "token_id", "list_name", "risks", *detail_cols
    )


def shortlist_dossier(spark: SparkSession, source: str) -> DataFrame:
    """Build one summary row per shortlisted token from the store, the feeds and the auxiliary tables."""
    shortlist = read_table(spark, source, "shortlist").select(
        "id", "name", "address", "token_address"
    )
    quotes = read_table(spark, source, "pair_observations").select(
        "id", *TIME_ORDER, "fdv", "cur_liq_usd"
    )
    reports = read_table(spark, source, "holder_reports")
    pools = get_latest_reports(reports).join(
        read_table(spark, source, "deletion_log"), "address", "full"
    )
    with_pool_details = SaltedJoin(shortlist, ["address"], ["id"]).join(pools, "left")
    blacklisted = SaltedJoin(shortlist, ["token_address"], ["id"]).join(
        get_blacklisted_mints(read_table(spark, source, "blacklist"))
    )
    return (
        with_membership(
            with_pool_details, read_table(spark, source, "token_data"), "still_stored"
        )
        .join(last_per_key(quotes, ["id"], TIME_ORDER), "id", "left")
        .join(blacklisted.select("id", "status"), "id", "left")
        .select(
            "id",
            "name",
            "still_stored",
            col("observed_ts").alias("last_seen"),
            "fdv",
            "cur_liq_usd",
            "holders",
            DEVELOPER_SHARE,
            coalesce("status", lit("clear")).alias("blacklist_status"),
            col("cause").alias("deletion_cause"),
        )
    )
