"""Reconciliation of the two vendors.

* ``overlap_deals``: both vendors' deals from 2013 for the secondary vendor's
  AI companies, in millions, tagged by source, before any imputation.
* ``overlap_reports``: value, distinct companies and distinct deals by target
  region, source and year over those deals.
* ``company_year_comparison``: each company's yearly totals from both
  vendors side by side, with the difference bucketed.
* ``reconciliation_summary``: matched and unmatched company-years, company
  counts, mean and median difference, buckets and which vendor is higher.

Secondary acquisitions carry their company ID and URL, and secondary rows get
regions from their recoded nations, so both vendors appear in every report.
``legacy=True`` reproduces the figures of the study's first published
method: the overlap holds no primary acquisitions, secondary rows have no
regions and secondary acquisitions no company ID, and the "which vendor is
higher" counts compare the primary total with the presence flag of the
secondary one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow import config
from dealflow.config import DEFAULT, StudyConfig
from dealflow.functions.columns import composite_key, difference_bucket, recode, region_of
from dealflow.operators.crosstab import crosstab
from dealflow.operators.linking import crosswalk_urls_by_company, restrict_to, stack
from dealflow.operators.medians import exact_quantiles
from dealflow.plans.companies import secondary_selection
from dealflow.plans.deals import EQUITY_SQL_LIST, equity_rounds, secondary_acquisitions, secondary_rounds
from dealflow.plans.ledger import clean_acquisitions, primary_vc_rounds, split_selected_rounds
from dealflow.session import cut_lineage
from dealflow.sources.tables import Tables

OVERLAP_COLUMNS = (
    "source", "deal_kind", "year", "deal_id", "target_url", "company_id", "organization_id", "target_name",
    "target_country", "target_region", "investor_name", "investor_country", "investor_region",
    "disclosed_value", "round_total",
)


def _select(df: DataFrame, cols=OVERLAP_COLUMNS) -> DataFrame:
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in cols])


def overlap_deals_frame(t: Tables, cfg: StudyConfig = DEFAULT, legacy: bool = False) -> DataFrame:
    """Both vendors' deals from the extract year for the secondary AI companies, deduplicated."""
    ref_ai = cut_lineage(secondary_selection(t, cfg).select("company_id", "url"))

    def selected(deals: DataFrame) -> DataFrame:
        return restrict_to(deals.where(F.col("year") >= cfg.extract_from_year), ref_ai, "target_url", "url")

    prim = split_selected_rounds(selected(primary_vc_rounds(t, cfg)), t)
    if not legacy:
        prim = prim.unionByName(selected(clean_acquisitions(t, cfg)), allowMissingColumns=True)
    prim = prim.withColumn("source", F.lit("primary")).withColumn("organization_id", F.lit(None).cast("bigint"))

    # Secondary rounds of the selected companies, one row per URL found for them.
    links = ref_ai.select(F.col("company_id").alias("_sel_cid"), "url").distinct()
    rounds = secondary_rounds(t, cfg)
    rounds = rounds.join(links, rounds["company_id"] == links["_sel_cid"]).drop("_sel_cid")
    nation = recode("target_nation", cfg.secondary_recode)
    firm_nation = recode("firm_nation", cfg.secondary_recode)
    sec_vc = rounds.select(
        F.lit("secondary").alias("source"),
        F.lit("VC").alias("deal_kind"),
        F.col("disb_year").alias("year"),
        composite_key("deal_no", "round_num").alias("deal_id"),
        F.col("url").alias("target_url"),
        "company_id",
        "organization_id",
        F.col("company_name").alias("target_name"),
        nation.alias("target_country"),
        F.col("firm_id").cast("string").alias("investor_key"),
        F.col("firm_name").alias("investor_name"),
        firm_nation.alias("investor_country"),
        F.col("investment_value_musd").alias("disclosed_value"),
        (F.col("round_total") / F.lit(1000.0)).alias("round_total"),
    )

    # Secondary acquisitions of keyword-matched companies, any public status.
    matched = secondary_selection(t, cfg, private_only=False).select(
        F.col("organization_id").alias("_m_org"), F.col("url").alias("_m_url"), F.col("company_id").alias("_m_cid"),
        F.col("company_name").alias("_m_name"),
    ).distinct()
    macq = secondary_acquisitions(t, cfg)
    macq = macq.join(matched, macq["organization_id"] == matched["_m_org"], "inner")
    sec_ma = macq.select(
        F.lit("secondary").alias("source"),
        F.lit("MA").alias("deal_kind"),
        "year",
        F.col("master_deal_no").cast("string").alias("deal_id"),
        F.col("_m_url").alias("target_url"),
        (F.lit(None).cast("bigint") if legacy else F.col("_m_cid")).alias("company_id"),
        "organization_id",
        F.col("_m_name").alias("target_name"),
        recode("nation", cfg.secondary_recode).alias("target_country"),
        F.col("value_musd").alias("disclosed_value"),
        F.col("value_musd").alias("round_total"),
    )
    sec = stack([sec_vc, sec_ma])
    if legacy:
        sec = sec.withColumn("target_region", F.lit(None).cast("string")).withColumn(
            "investor_region", F.lit(None).cast("string")
        )
    else:
        sec = sec.withColumn("target_region", region_of("target_country")).withColumn(
            "investor_region", region_of("investor_country", config.INVESTOR_UNKNOWN_CODES)
        )
    # Two investors of one name and share are told apart by their own keys.
    prim, keyed = prim.withColumn("investor_key", F.col("investor_uuid")), (*OVERLAP_COLUMNS, "investor_key")
    return _select(prim, keyed).unionByName(_select(sec, keyed)).distinct().drop("investor_key")


def overlap_deals(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT, legacy: bool = False) -> DataFrame:
    """Both vendors' deals from 2013 for the secondary vendor's AI companies, tagged by source."""
    return overlap_deals_frame(Tables(spark, root), cfg, legacy)


def overlap_reports_frame(overlap: DataFrame) -> DataFrame:
    """Value, distinct companies and distinct deals by target region, source and year."""
    o = overlap.withColumn(
        "company_key", F.coalesce(F.col("target_url"), F.col("organization_id").cast("string"))
    )
    fac = ("target_region", "source")
    frames = []
    for name, how, measure in (
        ("value", "sum", "disclosed_value"),
        ("companies", "count", "company_key"),
        ("deals", "count", "deal_id"),
    ):
        ct = crosstab(o, how, fac, measure)
        frames.append(ct.select(F.lit(name).alias("report"), *fac, "year", F.col("value").cast("double").alias("value")))
    return stack(frames)


def overlap_reports(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT, legacy: bool = False) -> DataFrame:
    """Value, distinct companies and distinct deals by target region, source vendor and year."""
    return overlap_reports_frame(cut_lineage(overlap_deals_frame(Tables(spark, root), cfg, legacy)))


# ---------------------------------------------------------- company-year totals


def company_year_comparison_frame(t: Tables, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Each (URL, year)'s primary and secondary totals side by side, kept when either is positive.

    Written as a tagged union and one aggregation by (URL, year) instead of a
    full outer join of two aggregates.
    """
    orgs = t.organizations.select(F.col("uuid").alias("_o_uuid"), F.col("cb_url"))
    rounds = equity_rounds(t.funding_rounds, cfg).where(F.year("announced_on") >= cfg.extract_from_year)
    rounds = rounds.join(orgs, rounds["org_uuid"] == orgs["_o_uuid"], "inner").where(F.col("cb_url").isNotNull())
    prim = rounds.groupBy("cb_url", F.year("announced_on").alias("year")).agg(
        F.sum_distinct(F.coalesce(F.col("raised_amount_usd") / F.lit(1e6), F.lit(0.0))).alias("p")
    ).withColumn("s", F.lit(None).cast("double"))

    firms = t.ref_round_firms.where(F.col("disb_year") >= cfg.extract_from_year).distinct()
    links = crosswalk_urls_by_company(t.id_crosswalk).select(F.col("company_id").alias("_x_cid"), F.col("url").alias("cb_url"))
    firms = firms.join(links, firms["company_id"] == links["_x_cid"], "inner")
    sec = firms.groupBy("cb_url", F.col("disb_year").alias("year")).agg(
        F.sum_distinct(F.coalesce(F.col("round_total") / F.lit(1000.0), F.lit(0.0))).alias("s")
    ).withColumn("p", F.lit(None).cast("double"))

    both = prim.unionByName(sec).groupBy("cb_url", "year").agg(
        F.max("p").alias("primary_total_musd"), F.max("s").alias("secondary_total_musd")
    )
    both = both.where((F.col("primary_total_musd") > 0) | (F.col("secondary_total_musd") > 0))
    diff = F.coalesce(F.col("primary_total_musd"), F.lit(0.0)) - F.coalesce(F.col("secondary_total_musd"), F.lit(0.0))
    return both.withColumn("difference_musd", diff).withColumn(
        "bucket", difference_bucket("difference_musd", cfg.reconcile_tolerance_musd)
    ).select("cb_url", F.col("year").cast("int").alias("year"), "primary_total_musd", "secondary_total_musd",
             "difference_musd", "bucket")


def company_year_comparison(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Compare each company's yearly funding totals between the two vendors, with the difference bucketed."""
    return company_year_comparison_frame(Tables(spark, root), cfg)


COMPANY_YEAR_COMPARISON_SQL = f"""
WITH p AS (
  SELECT o.cb_url, CAST(year(r.announced_on) AS INTEGER) AS year,
         sum(DISTINCT coalesce(r.raised_amount_usd / 1e6, 0.0)) AS p
  FROM (SELECT DISTINCT * FROM funding_rounds WHERE investment_type IN ({EQUITY_SQL_LIST})) r
  JOIN organizations o ON o.uuid = r.org_uuid
  WHERE year(r.announced_on) >= 2013 AND o.cb_url IS NOT NULL GROUP BY ALL
), s AS (
  SELECT x.crunchbase_id AS cb_url, f.disb_year AS year, sum(DISTINCT coalesce(f.round_total / 1000.0, 0.0)) AS s
  FROM (SELECT DISTINCT * FROM ref_round_firms WHERE disb_year >= 2013) f
  JOIN (SELECT DISTINCT company_id, crunchbase_id FROM id_crosswalk WHERE company_id IS NOT NULL AND crunchbase_id IS NOT NULL) x
    ON x.company_id = f.company_id
  GROUP BY ALL
), j AS (
  SELECT coalesce(p.cb_url, s.cb_url) AS cb_url, coalesce(p.year, s.year) AS year, p.p AS primary_total_musd,
         s.s AS secondary_total_musd
  FROM p FULL OUTER JOIN s ON p.cb_url = s.cb_url AND p.year = s.year
)
SELECT cb_url, year, primary_total_musd, secondary_total_musd,
       coalesce(primary_total_musd, 0.0) - coalesce(secondary_total_musd, 0.0) AS difference_musd,
       CASE WHEN coalesce(primary_total_musd, 0.0) - coalesce(secondary_total_musd, 0.0) = 0 THEN 'zero'
            WHEN abs(coalesce(primary_total_musd, 0.0) - coalesce(secondary_total_musd, 0.0)) <= 0.5 THEN 'small'
            ELSE 'large' END AS bucket
FROM j WHERE primary_total_musd > 0 OR secondary_total_musd > 0
"""


def reconciliation_summary_frame(joint: DataFrame, cfg: StudyConfig = DEFAULT, legacy: bool = False) -> DataFrame:
    """Matched and unmatched company-years, company counts, differences, buckets and the higher vendor."""
    spark = joint.sparkSession
    p = F.col("primary_total_musd").isNotNull()
    s = F.col("secondary_total_musd").isNotNull()
    big = F.abs(F.col("difference_musd")) > cfg.reconcile_tolerance_musd
    # The first published method compared the primary total with the secondary
    # total's presence flag (1 or 0); the intent is the secondary total itself.
    other = s.cast("double") if legacy else F.coalesce(F.col("secondary_total_musd"), F.lit(0.0))
    agg = joint.agg(
        F.count(F.when(p & s, 1)).alias("matched_company_years"),
        F.count(F.when(p & ~s, 1)).alias("primary_only_company_years"),
        F.count(F.when(~p & s, 1)).alias("secondary_only_company_years"),
        F.count(F.when(p, 1)).alias("primary_company_years"),
        F.count_distinct(F.when(p, F.col("cb_url"))).alias("primary_companies"),
        F.count_distinct(F.when(s, F.col("cb_url"))).alias("secondary_companies"),
        F.count_distinct(F.when(p & s, F.col("cb_url"))).alias("matched_companies"),
        F.avg("difference_musd").alias("mean_difference_musd"),
        F.count(F.when(F.col("bucket") == "zero", 1)).alias("bucket_zero"),
        F.count(F.when(F.col("bucket") == "small", 1)).alias("bucket_small"),
        F.count(F.when(F.col("bucket") == "large", 1)).alias("bucket_large"),
        F.count(F.when(p & s & big & (F.coalesce(F.col("primary_total_musd"), F.lit(0.0)) > other), 1)).alias(
            "primary_higher"
        ),
        F.count(F.when(p & s & big & (F.coalesce(F.col("primary_total_musd"), F.lit(0.0)) < other), 1)).alias(
            "secondary_higher"
        ),
    )
    median = exact_quantiles(joint, "difference_musd", [0.5])[0]
    agg = agg.withColumn("median_difference_musd", F.lit(median).cast("double"))
    cells = [F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in agg.columns]
    return agg.select(F.explode(F.array(*cells)).alias("t")).select("t.metric", "t.value")


def reconciliation_summary(
    spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT, legacy: bool = False
) -> DataFrame:
    """Matched and unmatched company-years, company counts, mean and median difference and buckets."""
    joint = cut_lineage(company_year_comparison_frame(Tables(spark, root), cfg))
    return reconciliation_summary_frame(joint, cfg, legacy)
