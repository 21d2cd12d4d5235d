"""Check that each job with a SQL definition returns the same result as that definition."""

import pytest

from tests.builders import write_source
from tests.comparison import assert_matches_definition
from tokensieve.definitions import QUERIES
from tokensieve.functions.gate import is_admitted
from tokensieve.jobs import JOBS
from tokensieve.rules import DEFAULT_RULES
from tokensieve.sources.store import read_table

DEFINED = [name for name in JOBS if name in QUERIES]
# Streaming jobs are run incrementally against the edge-case tables in the streaming tests.
DEFINED_BATCH = [name for name in DEFINED if not name.startswith("stream_")]
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
# Large-table plans are tested on every run for these jobs; the remaining jobs are marked slow.
MAIN_JOBS = (
    "screen_shortlist",
    "ingest_replay",
    "ingest_cycle_lite",
    "tier_timeline",
    "bundler_wallets",
)


@pytest.mark.usefixtures("explained_writes")
@pytest.mark.parametrize("name", DEFINED)
def test_job_matches_sql_definition(spark, medium, name, capsys):
    result = JOBS[name](spark, medium)
    assert_matches_definition(result, name, medium)
    result.explain()
    plans = capsys.readouterr().out
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plans]


def test_admission_filter_is_pushed_down_to_scan(spark, small, capsys):
    read_table(spark, small, "pair_observations").where(
        is_admitted(DEFAULT_RULES.gate)
    ).explain("formatted")
    [pushed_filters] = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    ]
    assert all(
        column in pushed_filters
        for column in ("init_liq_usd", "mint_authority", "lp_burned_perc", "dex_i")
    )


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize(
    "name",
    [
        name if name in MAIN_JOBS else pytest.param(name, marks=pytest.mark.slow)
        for name in DEFINED_BATCH
    ],
)
def test_job_matches_sql_definition_on_edge_cases_with_hot_key_splitting(
    spark, awkward, name
):
    assert_matches_definition(JOBS[name](spark, awkward), name, awkward)


@pytest.mark.slow
@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(spark, tmp_path, name):
    source = write_source(tmp_path)
    result = JOBS[name](spark, source)
    if name in QUERIES:
        assert_matches_definition(result, name, source)
    else:
        assert result.collect() == []
