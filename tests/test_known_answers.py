"""Known answers for the crosstab, the regions and the study's semantic rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dealflow.functions.columns import difference_bucket, region_of
from dealflow.operators.crosstab import crosstab
from dealflow.operators.medians import distinct_median, exact_quantiles, impute_hierarchical
from dealflow.operators.shares import participants_per_round, split_among


def _grid(df):
    return {(r["Target_Region"], r["CB"], r["year"]): r["value"] for r in df.collect()}


@pytest.fixture(scope="module")
def six(spark):
    rows = [("CHN", "1", 2013, 10), ("CHN", "2", 2013, 20), ("CHN", "2", 2014, 20), ("CHN", "2", 2014, 30),
            ("USA", "3", 2015, 30), ("USA", "4", 2015, 40)]
    return spark.createDataFrame(rows, "Target_Region string, CB string, year int, investment_value long")


def test_crosstab_sum(six):
    g = _grid(crosstab(six, "sum", ["Target_Region", "CB"], "investment_value"))
    assert g == {
        ("CHN", "1", 2013): 10, ("CHN", "1", 2014): 0, ("CHN", "1", 2015): 0,
        ("CHN", "2", 2013): 20, ("CHN", "2", 2014): 50, ("CHN", "2", 2015): 0,
        ("USA", "3", 2013): 0, ("USA", "3", 2014): 0, ("USA", "3", 2015): 30,
        ("USA", "4", 2013): 0, ("USA", "4", 2014): 0, ("USA", "4", 2015): 40,
    }


def test_crosstab_mean(six):
    g = _grid(crosstab(six, "mean", ["Target_Region", "CB"], "investment_value"))
    assert g[("CHN", "2", 2014)] == 25 and g[("CHN", "1", 2014)] == 0 and g[("USA", "4", 2015)] == 40
    assert len(g) == 12


def test_crosstab_count(six):
    g = _grid(crosstab(six, "count", ["Target_Region", "CB"], "investment_value"))
    assert g[("CHN", "2", 2014)] == 2 and g[("CHN", "1", 2013)] == 1 and g[("USA", "3", 2013)] == 0


def test_crosstab_count_is_distinct_and_nulls(spark):
    rows = [("A", 2015, "d1", None), ("A", 2015, "d1", None), ("A", 2016, "d2", 5.0), ("B", 2016, None, None),
            (None, 2016, "d3", 1.0)]
    df = spark.createDataFrame(rows, "r string, year int, deal string, v double")
    cnt = {(r["r"], r["year"]): r["value"] for r in crosstab(df, "count", ["r"], "deal").collect()}
    assert cnt == {("A", 2015): 1, ("A", 2016): 1, ("B", 2015): 0, ("B", 2016): 0}
    sums = {(r["r"], r["year"]): r["value"] for r in crosstab(df, "sum", ["r"], "v").collect()}
    assert sums == {("A", 2015): 0.0, ("A", 2016): 5.0, ("B", 2015): 0.0, ("B", 2016): 0.0}
    means = {(r["r"], r["year"]): r["value"] for r in crosstab(df, "mean", ["r"], "v").collect()}
    # An all-NULL cell is NULL, an absent one 0; no row or column is entirely NULL here.
    assert means == {("A", 2015): None, ("A", 2016): 5.0, ("B", 2015): 0.0, ("B", 2016): None}
    only_null = crosstab(df.where("r = 'B'"), "mean", ["r"], "v")
    assert only_null.count() == 0


def test_crosstab_rejects_unknown_statistic(six):
    with pytest.raises(ValueError):
        crosstab(six, "median", ["CB"], "investment_value")


@pytest.mark.parametrize(
    "investor,target,inv_region,tgt_region",
    [(None, None, "Unknown", "Unknown"), ("FRA", None, "ROW", "Unknown"), (None, "FRA", "Unknown", "ROW"),
     ("FRA", "FRA", "ROW", "ROW"), ("USA", "USA", "USA", "USA"), ("CHN", "HKG", "China", "China"),
     ("HKG", "CHN", "China", "China"), ("UN", "UN", "Unknown", "ROW")],
)
def test_regions(spark, investor, target, inv_region, tgt_region):
    df = spark.createDataFrame([(investor, target)], "investor_country string, target_country string")
    r = df.select(region_of("investor_country", ("UN",)).alias("i"), region_of("target_country").alias("t")).first()
    assert (r["i"], r["t"]) == (inv_region, tgt_region)


def test_distinct_median(spark):
    df = spark.createDataFrame([(2015, float(v)) for v in (1, 1, 1, 4, 10, 20)], "year int, amount double")
    r = distinct_median(df, ["year"], "amount").first()
    assert r["median"] == 7.0 and r["distinct_amounts"] == 4


def test_imputation_levels_and_null_keys(spark):
    src = [("r1", 2015, "USA", "seed", 8.0), ("r2", 2015, "USA", "seed", None), ("r3", 2015, None, "seed", None),
           ("r4", None, None, None, None), ("r5", 2016, "CHN", "series_a", None)]
    df = spark.createDataFrame(src, "id string, year int, target_country string, stage string, amount double")
    levels = [["year", "target_country", "stage"], ["year", "target_country"], ["year", "stage"],
              ["target_country", "stage"], ["year"]]
    got = {r["id"]: (r["imputed"], r["level"]) for r in impute_hierarchical(df, "amount", levels).collect()}
    assert got == {"r1": (8.0, 0), "r2": (8.0, 1), "r3": (8.0, 3), "r4": (None, None), "r5": (None, None)}


def test_split_among_participants(spark):
    rounds = spark.createDataFrame([("a", 90.0), ("b", 90.0), ("c", 90.0)], "round_uuid string, total double")
    inv = spark.createDataFrame(
        [("i1", "a", "A", "A"), ("i2", "a", "A", "A"), ("i3", "a", "B", "B"),
         ("i4", "b", None, None), ("i5", "b", None, None), ("i6", "b", "B", "B")],
        "uuid string, funding_round_uuid string, investor_uuid string, investor_name string",
    )
    out = split_among(rounds, participants_per_round(inv), "round_uuid", "funding_round_uuid", "total")
    shares = sorted((r["round_uuid"], r["share"]) for r in out.collect())
    assert shares == [("a", 30.0), ("a", 30.0), ("b", 30.0), ("b", 30.0), ("b", 30.0), ("c", 90.0)]
    keys = sorted(r["investor_key"] for r in out.where("round_uuid = 'b'").collect())
    assert keys == ["B", "NULL:b:i4:1", "NULL:b:i5:1"]


def test_difference_buckets(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (-0.6,)], "d double")
    assert [r[0] for r in df.select(difference_bucket("d")).collect()] == ["zero", "small", "large"]


def test_exact_quantiles_match_numpy(spark):
    import numpy as np

    vals = [float(v) for v in np.random.default_rng(3).integers(0, 50, 2001)] + [0.0] * 700
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = exact_quantiles(df, "x", [0.5, 0.25, 0.9], accuracy=100)
    want = [float(np.quantile(vals, q)) for q in (0.5, 0.25, 0.9)]
    assert got == pytest.approx(want)


def test_bracketed_group_median_matches_brute_force(spark):
    import numpy as np

    from dealflow.operators.medians import grouped_median

    rng = np.random.default_rng(11)
    rows = [("hot", float(v)) for v in set(rng.integers(0, 100_000, 30_000).tolist())]
    rows += [("small", float(v)) for v in (1, 4, 10, 20)] + [("one", 5.0)] + [(None, 2.0), (None, 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.distinct_amounts, r.median) for r in grouped_median(df, ["g"], "v", accuracy=1000).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        vals = [v for k, v in rows if k == g]
        want[g] = (len(vals), float(np.median(vals)))
    assert got == want


def test_frame_operators(spark):
    from dealflow.operators.frames import conform, dedupe, only_in, union_keys, year_window

    a = spark.createDataFrame([("x", 2014), ("y", 2015), ("y", 2015), (None, 2016), ("z", None)], "k string, year int")
    b = spark.createDataFrame([("y",), (None,)], "k string")
    assert sorted(r.k for r in only_in(a, b, "k").collect()) == ["x", "z"]
    assert dedupe(a).count() == 4
    assert sorted(r.year for r in year_window(a, "year", 2015, 2016).collect()) == [2015, 2015, 2016]
    assert union_keys([a, b.withColumn("year", F.lit(2015))], ["k"]).count() == 4
    c = conform(a, {"key": "k", "missing": "nope"}, keep=["year"])
    assert c.columns == ["year", "key", "missing"] and c.where("missing IS NOT NULL").count() == 0


def test_ordered_positions_on_a_hot_group(spark):
    import uuid as _uuid

    from dealflow.operators.shares import ordered_positions

    # Made-up keys: one group holds most rows, and some keys share long prefixes.
    keys = [str(_uuid.UUID(int=i * 7919 + 13)) for i in range(3000)] + ["aaa1", "aaa2", "aa", "b"]
    rows = [("hot", k) for k in keys] + [("cold", k) for k in keys[:5]] + [("hot", keys[0])]
    df = spark.createDataFrame(rows, "g string, k string")
    got = sorted((r.g, r.k, r.position) for r in ordered_positions(df, ["g"], "k", prefix=2).collect())
    want = []
    for g in ("cold", "hot"):
        ks = sorted(k for gg, k in rows if gg == g)
        want += [(g, k, i + 1) for i, k in enumerate(ks)]
    assert got == sorted(want)


def _ledger(spark, rows):
    """A ledger made up for a test: one row per (deal, investor, code)."""
    names = ("target_url string, target_region string, target_country string, deal_kind string, deal_id string, year int, "
             "china_inv int, application_code int, investor_uuid string, investor_name string, investor_country string, "
             "disclosed_value double, estimated_value double")
    return spark.createDataFrame(rows, names)


def test_components_of_a_long_chain(spark):
    from dealflow.operators.graph import connected_components

    chain = spark.range(2000).selectExpr("(id * 7919) % 2003 AS a", "((id + 1) * 7919) % 2003 AS b")
    got = connected_components(chain).collect()
    assert len(got) == 2001 and {r.cluster for r in got} == {0}


def test_hidden_values_are_estimated_from_all_others(spark):
    from dealflow.operators.medians import leave_one_out

    rows = [(2015, "A", v) for v in (1.0, 1.0, 4.0, 10.0, 20.0)] + [(2015, "B", 7.0), (2016, "B", 3.0), (None, "A", 5.0)]
    df = spark.createDataFrame([*rows, (2015, "A", None)], "year int, country string, amount double")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in leave_one_out(df, [["year", "country"], ["year"]], "amount").collect()}
    assert got == {
        (2015, "A", 1.0): (2, 1, 7.0),  # the other 1 stays: 1, 4, 10, 20
        (2015, "A", 4.0): (1, 1, 10.0),
        (2015, "A", 10.0): (1, 1, 4.0),
        (2015, "A", 20.0): (1, 1, 4.0),
        (2015, "B", 7.0): (1, 2, 7.0),  # alone in its country: 1, 4, 10, 20 of the year
        (2016, "B", 3.0): (1, 0, None),
        (None, "A", 5.0): (1, 0, None),
    }


def test_keyword_search_in_excerpts_equals_that_in_whole_texts(spark):
    """Made-up texts; some keywords begin in the short text and end in the long one."""
    from dealflow.functions.columns import full_description, keyword_excerpt, keyword_match

    parts = [
        None, "", "Uses Deep", "learning for ships", "Learning", "a machine LEARNING firm", "x" * 50 + " computer", "vision " + "y" * 50,
        "natural language", "processing", "language processing", "neural",
    ]
    df = spark.createDataFrame([(a, b) for a in parts for b in parts], "a string, b string")
    short = full_description(keyword_excerpt("a", end=True), keyword_excerpt("b"))
    rows = df.select(keyword_match(full_description("a", "b")).alias("whole"), keyword_match(short).alias("short")).collect()
    assert {r.whole for r in rows} == {None, True, False}
    assert all(r.whole == r.short for r in rows)
