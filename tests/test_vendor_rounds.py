"""Round matching between the vendors against comparing every pair, on rounds made up here."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest

from dealflow.plans import vendor_rounds

PRIMARY = "round_uuid string, company_id long, announced_on date, raised_amount_usd double"
SECONDARY = "round_no long, company_id long, closed_on date, total_usd double"


@pytest.fixture(scope="module")
def rounds():
    rng = random.Random(4)
    start = date(2015, 1, 1)

    def made(k, own):
        day = start + timedelta(rng.choice([0, 1, 365, 366, 730, 731, rng.randrange(2000)]))
        total = rng.choice([0.0, 5e5, 1e6, 1e6 + 1, 1.5e6, rng.randrange(40) * 1e5, None, None])
        return (own, rng.choice([1, 1, 1, 2, 3, None]), rng.choice([day, day, day, None]), total)

    primary = [made(k, f"r{k}") for k in range(150)]
    # The same round may belong to two linked companies.
    primary += [(r, 2 if c != 2 else 3, day, total) for r, c, day, total in primary[::7]]
    return primary, [made(k, k) for k in range(150)]


def near(p, s):
    return p[1] is not None and p[1] == s[1] and None not in (p[2], s[2]) and abs((s[2] - p[2]).days) <= 365


@pytest.mark.parametrize("tolerance", [0.0, 500_000.0, 3e6])
def test_matches_equal_all_pairs(spark, rounds, tolerance):
    primary, secondary = rounds
    want = {
        (p[0], s[0], (s[2] - p[2]).days, p[3] - s[3])
        for p in primary
        for s in secondary
        if near(p, s) and None not in (p[3], s[3]) and abs(p[3] - s[3]) <= tolerance
    }
    frames = spark.createDataFrame(primary, PRIMARY), spark.createDataFrame(secondary, SECONDARY)
    got = [tuple(r) for r in vendor_rounds.match_rounds(*frames, tolerance).collect()]
    assert want and sorted(got) == sorted(want)


def test_a_year_is_the_limit(spark):
    day = date(2016, 5, 1)
    primary = spark.createDataFrame([("a", 1, day, 1e6)], PRIMARY)
    others = [(k, 1, day + timedelta(k), 1e6) for k in (-366, -365, 0, 365, 366)]
    got = vendor_rounds.match_rounds(primary, spark.createDataFrame(others, SECONDARY)).collect()
    assert sorted(r.days_apart for r in got) == [-365, 0, 365]


def test_only_counterparts_equal_all_pairs(spark):
    rng, start = random.Random(5), date(2012, 1, 1)
    days = [start + timedelta(rng.randrange(3000)) for _ in range(160)]
    gaps = [(f"g{k}", k % 30, day, None) for k, day in enumerate(days[:80])]
    gaps += [(f"g{k}", k % 30 + 1, day, None) for k, day in enumerate(days[:80:5])]
    candidates = [(k, k % 30, day, 1.0) for k, day in enumerate(days[80:])]
    pairs = {(g[0], c[0]) for g in gaps for c in candidates if near(g, c)}
    want = {
        (g, c) for g, c in pairs if sum(x == g for x, _ in pairs) == 1 and sum(y == c for _, y in pairs) == 1
    }
    frame = spark.createDataFrame(gaps, PRIMARY).drop("raised_amount_usd")
    got = vendor_rounds.only_counterparts(frame, spark.createDataFrame(candidates, SECONDARY)).collect()
    assert want and sorted(map(tuple, got)) == sorted(want)


def test_a_gap_needs_a_single_candidate_without_another_gap(spark):
    day = date(2016, 5, 1)
    far = day + timedelta(1000)
    gaps = [("one", 1, day), ("two candidates", 2, day), ("shared a", 3, day), ("shared b", 3, day), ("late", 1, far)]
    candidates = [(10, 1, day, 1.0), (20, 2, day, 1.0), (21, 2, day, 2.0), (30, 3, day, 1.0)]
    got = vendor_rounds.only_counterparts(
        spark.createDataFrame(gaps, "round_uuid string, company_id long, announced_on date"),
        spark.createDataFrame(candidates, SECONDARY),
    )
    assert [tuple(r) for r in got.collect()] == [("one", 10)]
