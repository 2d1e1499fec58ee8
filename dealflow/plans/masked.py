"""Pseudonymised exports and the reports rebuilt from them.

Identifiers, URLs, deal keys and names are replaced by dense integer codes
(see ``dealflow.operators.masking``). Amounts, years and places stay, so the
masked ledger is pseudonymised, not anonymised. Every count and distinct
count over a coded column equals the one over the original, so all reports
rebuilt from the masked ledger must equal the originals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.config import DEFAULT, StudyConfig
from dealflow.operators.masking import DEFAULT_SALT, apply_codes, domain_values, id_dictionary as build_dictionary
from dealflow.operators.linking import stack
from dealflow.operators.masking import save_dictionaries
from dealflow.plans import reports as R
from dealflow.plans.ledger import persisted_ledger
from dealflow.session import cut_lineage, work_dir
from dealflow.sources.csv import read_csv, write_csv
from dealflow.sources.tables import Tables

SAVED_DOMAINS = ("uuid", "url", "deal")


def raw_dictionary(t: Tables, salt: str = DEFAULT_SALT) -> DataFrame:
    """Dictionaries of the raw tables' identifiers, URLs, deals and names."""
    org, fr, inv = t.organizations, t.funding_rounds, t.investments
    values = domain_values({
        "uuid": [(org, "uuid"), (fr, "org_uuid"), (inv, "investor_uuid")],
        "url": [(org, "cb_url")],
        "deal": [(fr, "uuid"), (inv, "funding_round_uuid")],
        "name": [(org, "name"), (inv, "investor_name")],
    })
    return build_dictionary(values, salt)


def id_dictionary(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT, out: str | None = None) -> DataFrame:
    """Dense integer pseudonym dictionaries; the uuid, url and deal ones are saved, the name one is not."""
    d = cut_lineage(raw_dictionary(Tables(spark, root)))
    save_dictionaries(d, out or work_dir(spark, "id_dictionary"), SAVED_DOMAINS)
    return d


def pseudonymize_investments(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Investments with round, investor and name replaced by dictionary codes, every row kept."""
    t = Tables(spark, root)
    d = cut_lineage(raw_dictionary(t))
    inv = t.investments.select("funding_round_uuid", "investor_uuid", "investor_name", "is_lead_investor")
    coded = apply_codes(inv, d, {"funding_round_uuid": "deal", "investor_uuid": "uuid", "investor_name": "name"})
    return coded.select(
        F.col("funding_round_uuid").alias("round_code"),
        F.col("investor_uuid").alias("investor_code"),
        F.col("investor_name").alias("name_code"),
        "is_lead_investor",
    )


LEDGER_DOMAINS = {
    "target_url": "url", "investor_uuid": "uuid", "target_uuid": "uuid", "investor_name": "name",
    "target_name": "name", "deal_id": "deal",
}


def mask_ledger(ledger: DataFrame, salt: str = DEFAULT_SALT) -> tuple[DataFrame, DataFrame]:
    """The ledger with identifiers, URLs, names and deals replaced by codes, and the dictionary."""
    values = domain_values({
        "url": [(ledger, "target_url")],
        "uuid": [(ledger, "investor_uuid"), (ledger, "target_uuid")],
        "name": [(ledger, "investor_name"), (ledger, "target_name")],
        "deal": [(ledger, "deal_id")],
    })
    d = cut_lineage(build_dictionary(values, salt))
    masked = apply_codes(ledger, d, LEDGER_DOMAINS)
    return masked.select(*ledger.columns), d


MASKED_LEDGER_SCHEMA = (
    "year int, deal_kind string, deal_id bigint, stage string, target_url bigint, target_uuid bigint, "
    "target_name bigint, target_country string, target_province string, investor_uuid bigint, investor_name bigint, "
    "investor_country string, investor_province string, target_region string, investor_region string, "
    "china_inv int, disclosed_value double, estimated_value double, target_valuation double, application_code int"
)


def _report_families(ledger: DataFrame, cfg: StudyConfig) -> dict[str, DataFrame]:
    return {
        "main": R.main_reports(ledger),
        "large": R.large_deal_reports_frame(ledger, cfg),
        "application": R.application_reports_frame(ledger, cfg),
        "deal_size": R.deal_size_reports_frame(ledger),
        "stage_flow": R.stage_flow_reports_frame(ledger),
        "country": R.country_reports_frame(ledger),
        "disclosure": R.disclosure_reports_frame(ledger),
        "missing_values": R.missing_value_summary_frame(ledger),
    }


def reports_from_masked(spark: SparkSession, path: str, cfg: StudyConfig = DEFAULT) -> dict[str, DataFrame]:
    """Every family of reports for someone who holds only the masked ledger's CSV files."""
    return _report_families(cut_lineage(read_csv(spark, path, MASKED_LEDGER_SCHEMA)), cfg)


def compare_reports(a: DataFrame, b: DataFrame, rel: float = 1e-9) -> DataFrame:
    """Per report: rows on each side and rows without an equal partner (labels exact, values within ``rel``)."""
    labels = [c for c in a.columns if c != "value"]
    report = "report" if "report" in a.columns else None
    x = a.withColumnRenamed("value", "_va")
    y = b.withColumnRenamed("value", "_vb")
    cond = [x[c].eqNullSafe(y[c]) for c in labels]
    j = x.join(y, cond, "full_outer")
    key = F.coalesce(x[report], y[report]) if report else F.lit("all")
    ok = (
        (x["_va"].isNull() & y["_vb"].isNull())
        | (F.abs(x["_va"] - y["_vb"]) <= F.lit(rel) * F.greatest(F.lit(1.0), F.abs(x["_va"])))
    )
    return j.groupBy(key.alias("report")).agg(
        F.count(x[labels[0]] if labels else F.lit(1)).alias("rows_original"),
        F.count(y[labels[0]] if labels else F.lit(1)).alias("rows_masked"),
        F.count(F.when(~F.coalesce(ok, F.lit(False)), 1)).alias("mismatches"),
    )


def compare_rows(a: DataFrame, b: DataFrame, by: str) -> DataFrame:
    """Per value of ``by``: rows on each side and rows without an equal partner, repetitions counted.

    The result has the columns of ``compare_reports``.
    """
    sides = a.withColumn("_a", F.lit(1)).unionByName(b.withColumn("_a", F.lit(0)))
    rows = sides.groupBy(*a.columns).agg(F.sum("_a").alias("a"), F.sum(1 - F.col("_a")).alias("b"))
    return rows.groupBy(F.col(by).alias("report")).agg(
        F.sum("a").alias("rows_original"), F.sum("b").alias("rows_masked"), F.sum(F.abs(F.col("a") - F.col("b"))).alias("mismatches")
    )


def replicate_reports_from_masked(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Rebuild the reports from the masked ledger, exported and re-read as CSV, and compare with the originals.

    The drill-down slices are compared row by row, with the originals' identifiers
    translated by the dictionary.
    """
    ledger = persisted_ledger(spark, root, cfg)
    masked, codes = mask_ledger(ledger)
    path = work_dir(spark, "masked_ledger")
    write_csv(masked, path)
    orig = _report_families(ledger, cfg)
    again = reports_from_masked(spark, path, cfg)
    frames = []
    for fam in orig:
        o, m = orig[fam], again[fam]
        if "report" not in o.columns:
            o = o.withColumn("report", F.lit(fam))
            m = m.withColumn("report", F.lit(fam))
        cmp = compare_reports(o, m).withColumn("family", F.lit(fam))
        frames.append(cmp)
    slices = apply_codes(R.drilldowns(ledger), codes, LEDGER_DOMAINS)
    found = R.drilldowns(read_csv(spark, path, MASKED_LEDGER_SCHEMA))
    frames.append(compare_rows(slices, found, "slice").withColumn("family", F.lit("drilldown")))
    return stack(frames).select(
        "family", "report", "rows_original", "rows_masked", (F.col("mismatches") == 0).alias("equal")
    )
