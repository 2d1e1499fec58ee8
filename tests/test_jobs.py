"""Jobs without a SQL statement: round trips, laws and brute-force comparisons."""

from __future__ import annotations

import datetime as dt
import os
import unicodedata

import pytest
from pyspark.sql import functions as F

from dealflow.config import DEFAULT
from dealflow.operators.graph import connected_components, follow_parents
from dealflow.operators.masking import id_dictionary
from dealflow.operators.quality import duplicate_rows, possible_copies
from dealflow.plans.deals import equity_investments
from dealflow.sources.csv import read_csv, write_csv
from dealflow.sources.snapshots import read_snapshot, write_snapshot
from dealflow.sources.tables import Tables


def test_csv_round_trip_keeps_text_exactly(spark, scratch):
    # Made-up rows with awkward text: spaces, quotes, commas, line breaks, empty strings and NULLs.
    rows = [("a", None, True), ("", "x", None), ("  lead ", 'q"uo,te', False), ("line\nbreak", "ünï", True),
            (None, "", None), ("\\", 'a\\"b', None), ("NULL", "null", None), ("a", None, True)]
    df = spark.createDataFrame(rows, "s string, t string, b boolean")
    write_csv(df, f"{scratch}/csv", shards=3)
    back = read_csv(spark, f"{scratch}/csv", "s string, t string, b boolean")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_csv_extract_roundtrip_equals_input(spark, sf0001, scratch):
    from dealflow.plans.refresh import csv_extract_roundtrip

    back = csv_extract_roundtrip(spark, sf0001, out=f"{scratch}/inv")
    src = spark.read.parquet(f"{sf0001}/investments.parquet")
    assert back.count() == src.count()
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_snapshots_replace_same_day_and_latest_is_newest(spark, scratch):
    a = spark.createDataFrame([(1,), (2,)], "x int")
    b = spark.createDataFrame([(3,)], "x int")
    root = f"{scratch}/snap"
    assert write_snapshot(a, root, "t", dt.date(2020, 1, 2)) == 2
    assert write_snapshot(a, root, "t", dt.date(2020, 1, 2)) == 2
    assert write_snapshot(b, root, "t", dt.date(2020, 1, 1)) == 1
    assert sorted(r.x for r in read_snapshot(spark, root, "t").collect()) == [1, 2]
    assert [r.x for r in read_snapshot(spark, root, "t", dt.date(2020, 1, 1)).collect()] == [3]
    write_snapshot(b, root, "t", dt.date(2020, 1, 3))
    assert [r.x for r in read_snapshot(spark, root, "t").collect()] == [3]


def test_freeze_adds_uuid_to_crosswalk(spark, sf0001, scratch):
    from dealflow.plans.refresh import freeze_raw_snapshots

    out = freeze_raw_snapshots(spark, sf0001, out=f"{scratch}/frozen", as_of=dt.date(2021, 5, 1))
    counts = {r.table_name: r.row_count for r in out.collect()}
    for name, n in counts.items():
        if name != "id_crosswalk":
            assert n == spark.read.parquet(f"{sf0001}/{name}.parquet").count()
    xw = read_snapshot(spark, f"{scratch}/frozen", "id_crosswalk")
    assert "cb_uuid" in xw.columns and xw.count() == counts["id_crosswalk"]


def test_dictionary_codes_are_dense_and_stable(spark):
    vals = spark.createDataFrame([("a", "x"), ("a", "y"), ("a", "x"), ("b", "x"), ("a", None)], "domain string, value string")
    d1 = {(r.domain, r.value): r.code for r in id_dictionary(vals, "s", buckets=4).collect()}
    d2 = {(r.domain, r.value): r.code for r in id_dictionary(vals, "s", buckets=4).collect()}
    assert d1 == d2
    assert sorted(v for (dom, _), v in d1.items() if dom == "a") == [0, 1]
    assert [v for (dom, _), v in d1.items() if dom == "b"] == [0]


def test_pseudonymized_investments_keep_counts(spark, sf0001):
    from dealflow.plans.masked import pseudonymize_investments

    coded = pseudonymize_investments(spark, sf0001)
    src = spark.read.parquet(f"{sf0001}/investments.parquet")
    assert coded.count() == src.count()
    a = src.agg(F.count_distinct("funding_round_uuid"), F.count_distinct("investor_uuid"), F.count("investor_name")).first()
    b = coded.agg(F.count_distinct("round_code"), F.count_distinct("investor_code"), F.count("name_code")).first()
    assert tuple(a) == tuple(b)


def test_masked_reports_equal_originals(spark, sf0001):
    from dealflow.plans.masked import replicate_reports_from_masked

    res = replicate_reports_from_masked(spark, sf0001).collect()
    assert res and all(r.equal for r in res), [r for r in res if not r.equal]


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_connected_components_match_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("g", "c"), ("x", "y"), ("y", "z"), ("z", "x")]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.node: r.cluster for r in connected_components(df).collect()}
    want = _union_find([e for e in edges if e[0] != e[1]])
    assert got == {k: v[0] for k, v in want.items()}


def test_entity_clusters_match_union_find(spark, sf0001):
    from dealflow.plans.entities import company_entity_clusters, identifier_edges
    from dealflow.sources.tables import Tables

    got = {r.node: (r.cluster, r.cluster_size) for r in company_entity_clusters(spark, sf0001).collect()}
    edges = [(r.a, r.b) for r in identifier_edges(Tables(spark, sf0001)).collect() if r.a and r.b]
    want = _union_find(edges)
    for node, v in want.items():
        assert got[node] == v


def test_follow_parents_with_cycles(spark):
    rows = [("a", "b"), ("b", "c"), ("c", None), ("d", "e"), ("e", "d"), ("f", "d"), ("g", "g"), ("h", "zz"),
            ("i", "f")]
    df = spark.createDataFrame(rows, "uuid string, parent_uuid string")
    got = {r.id: (r.ultimate, r.hops, r.in_cycle) for r in follow_parents(df).collect()}
    assert got == {
        "a": ("c", 2, False), "b": ("c", 1, False), "c": ("c", 0, False), "h": ("h", 0, False),
        "d": ("e", 1, True), "e": ("d", 1, True), "f": ("e", 2, True), "i": ("e", 3, True), "g": ("g", 0, True),
    }


def test_name_match_candidates_brute_force(spark, sf0001):
    from dealflow.plans.companies import name_match_candidates

    def norm(v):
        if v is None:
            return None
        n = " ".join(unicodedata.normalize("NFKC", v).casefold().split())
        return n or None

    xw = spark.read.parquet(f"{sf0001}/id_crosswalk.parquet").collect()
    cids = {r.company_id for r in xw if r.company_id is not None}
    pids = {r.perm_id for r in xw if r.perm_id is not None}
    comps = [r for r in spark.read.parquet(f"{sf0001}/ref_companies.parquet").collect()
             if r.company_id not in cids and r.organization_id not in pids]
    orgs = [r for r in spark.read.parquet(f"{sf0001}/organizations.parquet").collect() if r.primary_role == "company"]
    by_name = {}
    for o in orgs:
        n = norm(o.name)
        if n:
            by_name.setdefault(n, set()).add(o.uuid)
    want = {(c.company_id, u, norm(c.company_name)) for c in comps if norm(c.company_name) for u in
            by_name.get(norm(c.company_name), ())}
    got = {tuple(r) for r in name_match_candidates(spark, sf0001).collect()}
    assert got == want


def test_approx_distinct_investors_within_bound(spark, sf001, duck001):
    from dealflow.plans.metrics import approx_distinct_investors_by_year

    got = {r.year: r.approx_investors for r in approx_distinct_investors_by_year(spark, sf001).collect()}
    exact = dict(duck001.execute(
        "SELECT year(r.announced_on), count(DISTINCT i.investor_uuid) FROM investments i JOIN funding_rounds r "
        "ON r.uuid = i.funding_round_uuid WHERE r.announced_on IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    ok = [abs(got[y] - exact[y]) <= 0.05 * max(exact[y], 1) for y in exact]
    assert sum(ok) >= 0.95 * len(ok)


def test_approx_quantiles_within_rank_error(spark, sf001, duck001):
    import math

    from dealflow.plans.metrics import approx_round_size_quantiles

    vals = {}
    for t, a in duck001.execute(
        "SELECT investment_type, raised_amount_usd / 1e6 FROM (SELECT DISTINCT * FROM funding_rounds) "
        "WHERE raised_amount_usd IS NOT NULL").fetchall():
        vals.setdefault(t, []).append(a)
    for r in approx_round_size_quantiles(spark, sf001).collect():
        v = sorted(vals[r.investment_type])
        n = len(v)
        assert r.n_disclosed == n and r.p25_musd <= r.p50_musd <= r.p75_musd
        for q, got in ((0.25, r.p25_musd), (0.5, r.p50_musd), (0.75, r.p75_musd)):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            target = math.ceil(q * n)
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_stream_upsert_survives_restart(spark, sf0001, scratch):
    from dealflow.streaming.rounds import read_upserted, stream_source, upsert_rounds

    src = spark.read.parquet(f"{sf0001}/funding_rounds.parquet")
    inbox = f"{scratch}/inbox"
    first, second = src.randomSplit([0.5, 0.5], seed=3)
    first.repartition(3).write.parquet(inbox)

    def run():
        upsert_rounds(stream_source(spark, inbox, "funding_rounds", max_files_per_trigger=1), f"{scratch}/t",
                      f"{scratch}/ck").awaitTermination()

    run()
    second.repartition(2).write.mode("append").parquet(inbox)
    run()  # restarts from the checkpoint and reads only the new files
    run()  # nothing new: must change nothing
    got = read_upserted(spark, f"{scratch}/t")
    assert got.count() == src.select("uuid").distinct().count()
    assert got.exceptAll(src.distinct()).count() == 0


def test_upserted_table_is_rewritten_by_bucket(spark, sf0001, scratch):
    from dealflow.streaming import rounds

    src = spark.read.parquet(f"{sf0001}/funding_rounds.parquet").dropDuplicates(["uuid"]).limit(40)
    table = f"{scratch}/t"

    def arrive(rows, run):
        rows.coalesce(1).write.parquet(f"{scratch}/in{run}")
        stream = rounds.stream_source(spark, f"{scratch}/in*", "funding_rounds")
        rounds.upsert_rounds(stream, table, f"{scratch}/ck", buckets=8).awaitTermination()

    arrive(src, 0)
    later = src.limit(1).withColumn("created_at", F.expr("created_at + INTERVAL 1 DAY")).withColumn("org_name", F.lit("new"))
    for k in range(1, 4):
        arrive(later.withColumn("raised_amount_usd", F.lit(float(k))), k)
    got = rounds.read_upserted(spark, table)
    assert got.count() == 40
    assert [r.raised_amount_usd for r in got.where("org_name = 'new'").collect()] == [3.0]
    # Seven buckets are as the first batch left them; the files read do not grow with the batches.
    batches = [f.split("/batch=")[1].split("/")[0] for f in got.inputFiles()]
    assert len(batches) <= 8 and batches.count("3") == 1 and set(batches) == {"0", "3"}


def test_stream_dedup_exactly_once(spark, sf0001, scratch):
    from dealflow.streaming.rounds import dedup_investments, read_deduplicated, stream_source

    src = spark.read.parquet(f"{sf0001}/investments.parquet")
    folder = f"{scratch}/inv"
    src.repartition(4).write.parquet(folder)
    for _ in range(2):  # the second run restarts from the checkpoint and must add nothing
        dedup_investments(stream_source(spark, folder, "investments", max_files_per_trigger=1), f"{scratch}/t",
                          f"{scratch}/ck").awaitTermination()
    got = read_deduplicated(spark, f"{scratch}/t")
    assert got.count() == src.distinct().count()


def test_ledger_laws(spark, sf0001):
    from dealflow.plans.ledger import build_deal_ledger

    led = build_deal_ledger(spark, sf0001)
    lo, hi = led.agg(F.min("year"), F.max("year")).first()
    assert 2015 <= lo <= hi <= 2019
    assert led.where(F.col("disclosed_value").isNotNull() & (F.col("estimated_value") != F.col("disclosed_value"))).count() == 0
    assert led.where(F.col("china_inv").isNull() | F.col("target_region").isNull()).count() == 0


def test_overlap_reports_show_both_vendors_unless_reproducing(spark, sf001):
    from dealflow.plans.reconcile import overlap_deals, overlap_reports

    fixed = {r.source for r in overlap_reports(spark, sf001).collect()}
    as_before = {r.source for r in overlap_reports(spark, sf001, legacy=True).collect()}
    assert fixed == {"primary", "secondary"}
    assert as_before == {"primary"}
    deals = overlap_deals(spark, sf001, legacy=True)
    assert deals.where((F.col("source") == "primary") & (F.col("deal_kind") == "MA")).count() == 0


def test_shared_ledger_follows_input_changes(spark, sf0001, scratch):
    from dealflow.plans.ledger import LEDGER_INPUTS, persisted_ledger, release_ledgers

    folder = f"{scratch}/tables"
    for name in LEDGER_INPUTS:
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    first = persisted_ledger(spark, folder)
    assert persisted_ledger(spark, folder) is first
    release_ledgers(spark)
    assert persisted_ledger(spark, folder) is not first
    rounds = spark.read.parquet(f"{folder}/funding_rounds.parquet").where("investment_type <> 'seed'")
    rounds.write.mode("overwrite").parquet(f"{folder}/funding_rounds.parquet.new")
    spark.read.parquet(f"{folder}/funding_rounds.parquet.new").write.mode("overwrite").parquet(
        f"{folder}/funding_rounds.parquet"
    )
    second = persisted_ledger(spark, folder)
    assert second is not first
    assert second.where("stage = 'seed'").count() == 0


@pytest.mark.parametrize("job, table, key", [
    ("round_stream_upsert", "funding_rounds", ["uuid"]),
    ("streaming_region_year_totals", "funding_rounds", ["target_region", "year"]),
    ("investments_stream_dedup", "investments", ["uuid"]),
])
def test_streams_read_tables_of_one_file_and_of_many(spark, sf0001, scratch, job, table, key):
    from dealflow.streaming import rounds

    spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    one = getattr(rounds, job)(spark, sf0001).orderBy(*key).collect()
    many = getattr(rounds, job)(spark, scratch).orderBy(*key).collect()
    assert one
    assert [[r[k] for k in key] for r in one] == [[r[k] for k in key] for r in many]


def test_only_rows_with_copies_are_compared_whole(spark):
    rows = [(i, None if i % 2 else f"n{i}") for i in range(5_000)] + [(7, None), (8, "n8"), (8, "n8"), (None, None), (None, None)]
    df = spark.createDataFrame(rows, "id bigint, `a.name` string")
    assert 7 <= possible_copies(df).count() < 30
    got = {(r.row_uuid, r.copies) for r in duplicate_rows(df, "made_up", "id").collect()}
    assert got == {(7, 2), (8, 3), (None, 2)}


def test_investments_in_other_rounds_are_left_out_early(spark, sf0001):
    t = Tables(spark, sf0001)
    equity = {r.uuid for r in t.funding_rounds.where(F.col("investment_type").isin(list(DEFAULT.equity_types))).collect()}
    wanted = sorted(r.uuid for r in t.investments.collect() if r.funding_round_uuid in equity)
    kept = [(r.uuid, r.funding_round_uuid) for r in equity_investments(t).collect()]
    assert sorted(i for i, found in kept if found in equity) == wanted
    assert len(kept) < len(wanted) + 10 < t.investments.count()
