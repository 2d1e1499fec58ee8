"""Reports over a small ledger made up here, against plain loops over its rows."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from dealflow.plans import masked, reconcile
from dealflow.sources.reports import write_reports

SCHEMA = masked.MASKED_LEDGER_SCHEMA.replace("bigint", "string")
COLUMNS = [c.split()[0] for c in SCHEMA.split(", ")]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    out = []
    for k in range(160):
        row = dict.fromkeys(COLUMNS)
        row["year"] = rng.choice([2015, 2016, 2017, 2018])
        row["deal_kind"] = rng.choice(["VC", "VC", "MA"])
        row["deal_id"] = f"d{k // 2}"
        row["stage"] = rng.choice(["seed", "series_a", None])
        row["target_url"] = f"u{k % 23}"
        row["target_country"] = rng.choice(["USA", "USA", "CHN", "GBR", "IS", "CHE", "FRA"])
        row["target_region"] = {"USA": "USA", "CHN": "China"}.get(row["target_country"], "ROW")
        row["investor_country"] = rng.choice(["USA", "CHN", None])
        row["china_inv"] = int(row["investor_country"] == "CHN")
        row["disclosed_value"] = rng.choice([None, 1.0, 2.5, 40.0])
        row["estimated_value"] = row["disclosed_value"] or 3.0
        row["application_code"] = rng.choice([3, 8, 10, 17, None])
        out.append(row)
    return out


@pytest.fixture(scope="module")
def ledger(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in COLUMNS) for r in rows], SCHEMA)


def table(rows, how, factors, measure, column="year"):
    """A crosstab over all observed factors and all observed columns; empty cells are 0."""
    rows = [r for r in rows if None not in [r[f] for f in factors]]
    cells = defaultdict(list)
    for r in rows:
        cells[(*[r[f] for f in factors], r[column])].append(r[measure])
    out = {}
    for key in {tuple(r[f] for f in factors) for r in rows}:
        for c in {r[column] for r in rows}:
            values = [v for v in cells.get((*key, c), []) if v is not None]
            out[(*key, c)] = float(len(set(values)) if how == "count" else sum(values))
    return out


def found(df, report, factors, column="year"):
    rows = df.where(df["report"] == report).collect()
    return {(*[r[f] for f in factors], r[column]): r["value"] for r in rows}


def companies(rows):
    out = defaultdict(lambda: [0, 0, 0.0])
    for r in rows:
        if r["target_region"] == "USA":
            own = out[r["target_url"]]
            own[0] |= r["china_inv"]
            own[1] |= int(r["investor_country"] is None)
            own[2] += r["disclosed_value"] or 0.0
    return out


def test_summary_of_the_reconciliation(spark):
    joint = [
        ("a", 2015, 5.0, 5.0, 0.0, "zero"), ("a", 2016, 5.0, 4.8, 0.2, "small"), ("b", 2015, 9.0, 2.0, 7.0, "large"),
        ("b", 2016, 1.0, 3.0, -2.0, "large"), ("c", 2015, 4.0, None, 4.0, "large"), ("d", 2015, None, 6.0, -6.0, "large"),
    ]
    schema = "cb_url string, year int, primary_total_musd double, secondary_total_musd double, difference_musd double, bucket string"
    got = {r.metric: r.value for r in reconcile.reconciliation_summary_frame(spark.createDataFrame(joint, schema)).collect()}
    assert got == pytest.approx({
        "matched_company_years": 4, "primary_only_company_years": 1, "secondary_only_company_years": 1,
        "primary_company_years": 5, "primary_companies": 3, "secondary_companies": 3, "matched_companies": 2,
        "mean_difference_musd": 3.2 / 6, "median_difference_musd": 0.1, "bucket_zero": 1, "bucket_small": 1,
        "bucket_large": 4, "primary_higher": 1, "secondary_higher": 1,
    })


def test_reports_are_written_under_their_names(spark, ledger, scratch):
    small = ledger.select("year", "stage")
    for kind in ("parquet", "csv"):
        paths = write_reports({"one": small, "two": small.limit(3)}, f"{scratch}/{kind}", kind)
        back = {name: spark.read.option("header", True).format(kind).load(path) for name, path in paths.items()}
        assert back["one"].columns == ["year", "stage"]
        assert (back["one"].count(), back["two"].count()) == (160, 3)


def test_stage_metrics_add_up(spark, sf0001):
    from dealflow.plans.checks import stage_metrics
    from dealflow.plans.ledger import build_deal_ledger

    got = {(r.stage, r.metric): r.value for r in stage_metrics(spark, sf0001).collect()}
    for name in ("primary", "secondary"):
        parts = got["cut", f"{name}_round_rows_kept"] + got["cut", f"{name}_round_rows_cut"]
        assert parts == got["extract", f"{name}_round_rows"]
    assert got["ledger", "rows"] == build_deal_ledger(spark, sf0001).count()
    assert got["imputation", "round_rows_unestimated_after"] <= got["imputation", "round_rows_undisclosed_before"]
