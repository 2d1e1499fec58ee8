"""Physical-plan checks: pruned scans, pushed filters, no nested-loop joins, no row-at-a-time Python."""

from __future__ import annotations

import re

import pytest

from dealflow.plans import companies, deals, imputation, ledger, metrics, reconcile


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [
    deals.primary_round_investments,
    deals.secondary_round_firms,
    deals.china_round_flag,
    companies.primary_ai_companies,
    companies.linked_ai_companies,
    imputation.impute_undisclosed_rounds,
    metrics.investor_activity_summary,
    metrics.region_year_disclosed_totals,
    reconcile.company_year_comparison,
    ledger.build_deal_ledger,
]


@pytest.mark.parametrize("fn", QUERIES, ids=[f.__name__ for f in QUERIES])
def test_no_nested_loops_or_python_rows(spark, sf0001, fn):
    plan = _plan(fn(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, f"{fn.__name__} plans a {bad}"


def test_round_scan_is_pruned_and_filtered(spark, sf0001):
    plan = _plan(deals.primary_round_investments(spark, sf0001))
    scans = [s for s in re.findall(r"FileScan parquet \[([^\]]*)\][^\n]*", plan) if "investment_type" in s]
    assert scans, plan
    assert all("post_money_valuation_usd" not in s and "created_at" not in s for s in scans)
    assert re.search(r"PushedFilters: \[[^\]]*In\(investment_type", plan)


def test_secondary_year_filter_reaches_scan(spark, sf0001):
    plan = _plan(deals.secondary_round_firms(spark, sf0001))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(disb_year,2013\)", plan)


def test_ledger_computes_its_rounds_once(spark, data_dir):
    """Medians, cut and universe share one stored table of rounds, so the last step reads none of their inputs again."""
    from dealflow.plans.ledger import build_deal_ledger

    files = build_deal_ledger(spark, f"{data_dir}/sf0.001").inputFiles()
    read = {f.split("/sf0.001/")[-1].split("/")[0] for f in files}
    assert read == {"investments.parquet", "organizations.parquet"}


def test_selected_rounds_are_split_like_all_rounds(spark, data_dir):
    from dealflow.plans.ledger import primary_vc_rounds, split_selected_rounds, split_vc_rounds
    from dealflow.sources.tables import Tables

    t = Tables(spark, f"{data_dir}/sf0.001")
    rounds = primary_vc_rounds(t)
    some = split_selected_rounds(rounds.where("year = 2017"), t)
    same = split_vc_rounds(rounds, t.investments, t).where("year = 2017")
    assert some.count() > 0
    assert some.exceptAll(same).count() == same.exceptAll(some).count() == 0


def test_published_deals_are_computed_once(spark, data_dir, monkeypatch):
    from dealflow.plans import published

    given = []
    publish = published.publish_deals
    monkeypatch.setattr(published, "publish_deals", lambda deals, *rest: given.append(deals) or publish(deals, *rest))
    published.masked_ledger_reports(spark, f"{data_dir}/sf0.001")
    assert given[0].inputFiles() == []


def test_ledger_is_the_same_without_broadcasts(spark, sf0001):
    """Large tables are shuffled where small ones are broadcast."""
    from collections import Counter

    from dealflow.plans.ledger import build_deal_ledger

    want = Counter(build_deal_ledger(spark, sf0001).collect())
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = Counter(build_deal_ledger(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert want and got == want


def test_rows_outside_the_universe_are_dropped_before_the_exact_join(spark):
    """The exact join shuffles what the bitmaps leave, not the whole table."""
    from dealflow.operators.linking import restrict_to

    rows = spark.range(100_000).selectExpr("IF(id % 10 = 0, NULL, id) AS k", "id")
    universe = spark.createDataFrame([(7,), (7,), (99_999,), (None,), (-1,)], "u bigint")
    out = restrict_to(rows, universe, "k", "u")
    assert sorted(r.k for r in out.collect()) == [7, 99_999]
    joins = [line for line in out._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
    assert "_u_key" in joins[0] and "_bucket" in joins[1]


def test_targets_are_attached_in_one_join(spark, sf0001):
    """Rounds meet organisations that have their links already, so they are shuffled once."""
    from dealflow.plans.ledger import primary_vc_rounds
    from dealflow.sources.tables import Tables

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(primary_vc_rounds(Tables(spark, sf0001)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    shuffled = re.findall(r"Exchange hashpartitioning\((\w+)#", plan)
    assert "target_url" in shuffled and "deal_id" not in shuffled and "uuid" not in shuffled
