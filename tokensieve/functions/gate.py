"""Admission checks that an observation must pass before it is written to the store."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, isnull, lower

from tokensieve.functions.conditions import any_true, is_true, none_true
from tokensieve.rules import AdmissionRules

LAUNCH_COLUMNS = (
    "init_liq_usd",
    "init_liq_quote",
    "init_liq_token",
    "init_liq_timestamp",
)


def rejection_conditions(rules: AdmissionRules) -> dict[str, Column]:
    """Return non-null rejection predicates keyed by reason. Only ``no_id`` and ``incomplete`` match null inputs."""
    is_launchpad_mint = lower("token_address").endswith(rules.launchpad_suffix.lower())
    is_on_launchpad = col("dex_i") == rules.launchpad_dex
    return {
        "no_id": isnull("id"),
        "incomplete": any_true({column: isnull(column) for column in LAUNCH_COLUMNS}),
        **{
            flag: isnotnull(flag) & col(flag)
            for flag in ("ignored", "mint_authority", "freeze_authority")
        },
        "low_burn": low_burn(rules),
        "foreign_pump": is_true(~is_on_launchpad & is_launchpad_mint),
        "thin_launch": thin_launch(rules),
    }


def low_burn(rules: AdmissionRules) -> Column:
    """Return whether the LP burn percentage is below the minimum, leaving the creator able to withdraw liquidity."""
    return isnotnull("lp_burned_perc") & (col("lp_burned_perc") < rules.min_burn)


def thin_launch(rules: AdmissionRules) -> Column:
    """Return whether the row is a launchpad pool with initial quote liquidity below the minimum."""
    has_inputs = isnotnull("dex_i") & isnotnull("init_liq_quote")
    return (
        has_inputs
        & (col("dex_i") == rules.launchpad_dex)
        & (col("init_liq_quote") < rules.min_launch_quote)
    )


def is_admitted(rules: AdmissionRules) -> Column:
    return none_true(rejection_conditions(rules))


def lite_rejection_conditions(rules: AdmissionRules) -> dict[str, Column]:
    """Return the two rejection predicates that can be evaluated on lite feed records."""
    return {"no_id": isnull("id"), "low_burn": low_burn(rules)}


def is_admitted_lite(rules: AdmissionRules) -> Column:
    return none_true(lite_rejection_conditions(rules))
