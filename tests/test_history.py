"""Company outcomes and link verdicts on rows made up here."""

from __future__ import annotations

from datetime import date

from dealflow.plans import entities, history


def test_only_exits_after_the_start_count(spark):
    start = date(2015, 6, 1)
    starts = spark.createDataFrame([(c, start) for c in "abcde"], "company string, start date")
    exits = [
        ("a", start, "acquired"),  # on the day of the start
        ("b", date(2015, 6, 11), "acquired"),
        ("b", date(2015, 6, 11), "acquired"),
        ("b", date(2015, 6, 5), "listed"),
        ("b", date(2010, 1, 1), "listed"),
        ("c", date(2016, 5, 31), "listed"),
        ("d", None, "listed"),
        ("x", date(2016, 1, 1), "listed"),
    ]
    got = history.outcomes(starts, spark.createDataFrame(exits, "company string, day date, kind string"))
    rows = sorted((r.company, r.acquired, r.listed, r.days) for r in got.collect())
    assert rows == [("b", 1, 1, 4), ("c", 0, 1, 365)]


def test_links_are_judged_only_where_both_sides_are_known(spark):
    links = [("u1", 1), ("u1", 2), ("u2", 3), ("u3", 4), ("none", 1), ("u1", 99)]
    organizations = [("u1", "acme", "USA"), ("u1", "other", None), ("u2", "beta", None), ("u3", "gamma", "ROW")]
    companies = [(1, "acme", "USA"), (2, "zeta", "ROW"), (3, "beta", "ROW"), (4, "delta", None)]
    got = entities.judge_links(
        spark.createDataFrame(links, "crunchbase_id string, company_id long"),
        spark.createDataFrame(organizations, "url string, name string, region string"),
        spark.createDataFrame(companies, "company_id long, company_name string, company_region string"),
    )
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got.collect()} == {
        ("u1", 1): (True, True, 3, 2),
        ("u1", 2): (False, False, 3, 1),
        ("u2", 3): (True, None, 1, 1),  # the organisation has no country
        ("u3", 4): (False, None, 1, 1),  # the company has none
        ("none", 1): (None, None, 1, 2),  # no organisation at the URL
        ("u1", 99): (None, None, 3, 1),  # no such company
    }
