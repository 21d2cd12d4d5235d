"""Token holder reports: the latest report per pool, supply share history and risk assessment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from tokensieve.functions.conditions import matched_conditions_csv
from tokensieve.functions.text import blank_to_null
from tokensieve.operators.picks import last_per_key
from tokensieve.operators.skew import SaltedJoin
from tokensieve.operators.timeline import Timeline
from tokensieve.rules import HolderRules
from tokensieve.schemas import PRIORITY, SHORTLIST_PRIORITY
from tokensieve.sources.scratch import materialize

REPORT_ORDER = ("reported_ts", "report_id")
TOP_HOLDER_SHARE = "top10_holders_supply_perc"
INSIDER_SHARE = "insider_wallets_supply_perc"
DEVELOPER_SHARE = "dev_holding_supply_perc"
SNIPERS = "sniper_wallets_count"


def get_latest_reports(reports: DataFrame) -> DataFrame:
    return last_per_key(reports, ["address"], REPORT_ORDER)


def valid_percentage(share_col: str) -> Column:
    """Return the supply share, or null if the feed's value is outside the range 0 to 100."""
    return when(col(share_col).between(0, 100), col(share_col))


def filter_valid_shares(reports: DataFrame, share_col: str) -> DataFrame:
    """Keep reports with a pool address and a ``share_col`` between 0 and 100, renaming that column to ``share``."""
    valid_reports = reports.where(isnotnull("address") & col(share_col).between(0, 100))
    return valid_reports.select(
        "address", *REPORT_ORDER, "holders", col(share_col).alias("share")
    )


def build_share_timeline(reports: DataFrame, share_col: str) -> Timeline:
    """Build a timeline per pool from ``filter_valid_shares``, deduplicating redelivered reports."""
    return Timeline.of(
        materialize(filter_valid_shares(reports, share_col).distinct()),
        ["address"],
        REPORT_ORDER,
    )


def holder_risk_conditions(rules: HolderRules) -> dict[str, Column]:
    return {
        "developer": col(DEVELOPER_SHARE) > rules.max_developer_share,
        "insiders": col(INSIDER_SHARE) > rules.max_insider_share,
        "top_holders": col(TOP_HOLDER_SHARE) > rules.max_top_holder_share,
        "snipers": col(SNIPERS) > rules.max_snipers,
    }


def assess_holder_risks(
    shortlist: DataFrame, reports: DataFrame, now: int, rules: HolderRules
) -> DataFrame:
    """Join each shortlisted token to its latest holder report and add ``risks``, which is null if none apply."""
    risks = blank_to_null(
        matched_conditions_csv(
            {"no_report": isnull("report_id"), **holder_risk_conditions(rules)}
        )
    )
    tokens = shortlist.withColumnsRenamed(
        {"id": "token_id", "fdv": "market_cap", SHORTLIST_PRIORITY: PRIORITY}
    )
    joined = SaltedJoin(tokens, ["address"], ["token_id"]).join(
        get_latest_reports(reports), "left"
    )
    return joined.withColumns(
        {"risks": risks, "migrated_timestamp": lit(now).cast("long")}
    )
