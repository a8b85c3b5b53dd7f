"""Large inputs are dealt out before they are sorted, and no stage sorts or hashes for many steps at once."""

import re

import pytest

from cohortlens import queries
from cohortlens.operators import identity
from cohortlens.plans.report import prepare
from cohortlens.sources.tables import TableSource
from tests.compare import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["cohort_monthly_trx", "duplicate_store_days", "lasting_trade_drops"])
def test_recap_rows_are_dealt_out_before_they_are_sorted(spark, name):
    lines = _plan(getattr(queries, name)(spark, data_dir("sf0.001"))).splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "daily_sales" in line)
    exchange = max(i for i, line in enumerate(lines[:scan]) if "Exchange" in line)
    assert "hashpartitioning(store_id" in lines[exchange] and "REPARTITION_BY_NUM" in lines[exchange]
    assert not [line for line in lines[exchange:scan] if re.search("Sort|Aggregate", line)]


def test_stores_split_and_scored_by_one_shuffle_of_daily_totals(spark):
    plan = _plan(queries.lasting_trade_drops(spark, data_dir("sf0.001")))
    assert plan.count("REPARTITION_BY_NUM") == 2 and "ENSURE_REQUIREMENTS" not in plan


def test_identity_links_join_stored_groups_once(spark):
    source = TableSource(data_dir("sf0.001"))
    edges = identity.identity_edges(source.read(spark, "stores"), source.read(spark, "payments"), prepare(source.read(spark, "roster")))
    plan = _plan(edges)
    assert "FileScan" not in plan and len(re.findall(r"\w+Join", plan)) == 1
