"""Final safety screening that runs all scam checks before a token is acted on."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, collect_set, isnull, lit

from tokensieve.functions.conditions import matched_conditions_csv
from tokensieve.operators.copies import find_copycats, find_reused_links
from tokensieve.operators.scams import get_blacklisted_mints, detect_market_scams
from tokensieve.operators.skew import SaltedJoin
from tokensieve.rules import DEFAULT_RULES, Rules
from tokensieve.schemas import PAIR_COLUMNS, SHORTLIST_PRIORITY
from tokensieve.sources.scratch import scratch_scope
from tokensieve.sources.store import Store, read_table


def shortlist_safety(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run every scam check on the shortlist, and whitelist the tokens that pass all of them.

    ``warnings`` lists the failed checks. A token without a holder report cannot be whitelisted, and the first token to
    use a link is not flagged when others reuse it. Each run overwrites ``safety_verdicts`` and ``whitelist``.
    """
    store = Store(spark, output, seed=source)
    shortlist = store.read("shortlist")
    with scratch_scope(), store.transaction():
        results = store.replace(
            "safety_verdicts",
            _build_safety_results(
                shortlist, _find_check_failures(store, source, rules)
            ),
        )
        store.replace(
            "whitelist", shortlist.join(results.where("whitelisted"), "id", "left_semi")
        )
    return results


def _build_safety_results(
    shortlist: DataFrame, failures: dict[str, DataFrame]
) -> DataFrame:
    labeled_failures = (
        df.select("id", lit(check).alias("check")) for check, df in failures.items()
    )
    failed_checks = (
        reduce(DataFrame.union, labeled_failures)
        .groupBy("id")
        .agg(collect_set("check").alias("failed"))
    )
    warnings = matched_conditions_csv(
        {check: array_contains("failed", check) for check in failures}
    )
    return shortlist.join(failed_checks, "id", "left").select(
        "id",
        "name",
        SHORTLIST_PRIORITY,
        warnings.alias("warnings"),
        isnull("failed").alias("whitelisted"),
    )


def _find_check_failures(
    store: Store, source: str, rules: Rules
) -> dict[str, DataFrame]:
    """Map each check, in descending order of severity, to a DataFrame with the ``id`` of each failing token."""
    observations, reports = (
        read_table(store.spark, source, name)
        for name in ("pair_observations", "holder_reports")
    )
    shortlist, tokens = (
        store.read(name).select(*PAIR_COLUMNS) for name in ("shortlist", "token_data")
    )
    # Fall back to the shortlist row for purged tokens so that they are still checked.
    known_tokens = tokens.unionByName(shortlist.join(tokens, "id", "left_anti"))
    all_records = tokens.union(shortlist).union(observations.select(*PAIR_COLUMNS))
    market_scams = detect_market_scams(shortlist, observations, reports, rules)
    return {
        "blacklisted": SaltedJoin(shortlist, ["token_address"], ["id"]).join(
            get_blacklisted_mints(store.read("blacklist"))
        ),
        **{
            check: market_scams[check]
            for check in ("rug_pull", "developer_dump", "bundled")
        },
        "copycat": find_copycats(known_tokens),
        "recycled_link": find_reused_links(all_records).where("id != first_user"),
        "risky_holders": market_scams["risky_holders"],
        "no_report": SaltedJoin(shortlist, ["address"], ["id"]).join(
            reports.select("address").distinct(), "left_anti"
        ),
    }
