"""Headline aggregates over rounds, investors and companies.

All of these are single aggregations (with map-side partial aggregation)
over the raw tables; the grid-shaped ones are densified with one pivot
instead of a cross join.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow import config
from dealflow.config import DEFAULT, StudyConfig
from dealflow.functions.columns import recode, region_of, to_millions
from dealflow.operators.crosstab import densify
from dealflow.plans.deals import (
    EQUITY_SQL_LIST,
    equity_rounds,
    investor_dimension,
    private_equity_rounds,
    round_investor_flags,
    split_primary_rounds,
)
from dealflow.sources.tables import Tables

_REGION_SQL = (
    "CASE WHEN {c} = 'USA' THEN 'USA' WHEN {c} IN ('CHN', 'HKG') THEN 'China' "
    "WHEN {c} IS NULL THEN 'Unknown' ELSE 'ROW' END"
)
_PRIVATE_ROUNDS_SQL = f"""
SELECT DISTINCT * FROM funding_rounds
WHERE investment_type IN ({EQUITY_SQL_LIST}) AND announced_on IS NOT NULL
  AND (org_uuid IS NULL OR org_uuid NOT IN (SELECT org_uuid FROM ipos WHERE org_uuid IS NOT NULL))
"""


def _dated_private_rounds(t: Tables, cfg: StudyConfig) -> DataFrame:
    return private_equity_rounds(t, cfg).where(F.col("announced_on").isNotNull()).select(
        "uuid",
        "org_uuid",
        F.year("announced_on").alias("year"),
        region_of("country_code").alias("target_region"),
        to_millions("raised_amount_usd", 1).alias("amount"),
    )


def region_year_disclosed_totals(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Disclosed venture investment, round counts and mean round size on a dense region x year grid."""
    r = _dated_private_rounds(Tables(spark, root), cfg)
    agg = r.groupBy("target_region", "year").agg(
        F.sum("amount").alias("_sum"),
        F.count_distinct("uuid").alias("rounds"),
        F.avg("amount").alias("mean_musd"),
        F.count("amount").alias("_nd"),
    )
    agg = agg.select(
        "target_region", "year",
        F.coalesce("_sum", F.lit(0.0)).alias("disclosed_musd"),
        "rounds",
        "mean_musd",
        F.when(F.col("_nd") > 0, F.col("_sum") / F.col("_nd")).otherwise(F.lit(0.0)).alias("avg_per_disclosed_round_musd"),
    )
    return densify(
        agg, ["target_region"], "year",
        {"disclosed_musd": 0.0, "rounds": 0, "mean_musd": 0.0, "avg_per_disclosed_round_musd": 0.0},
    )


REGION_YEAR_DISCLOSED_TOTALS_SQL = f"""
WITH r AS (SELECT uuid, CAST(year(announced_on) AS INTEGER) AS year, {_REGION_SQL.format(c='country_code')} AS target_region,
                  raised_amount_usd / 1e6 AS amount FROM ({_PRIVATE_ROUNDS_SQL})),
g AS (SELECT DISTINCT target_region FROM r), y AS (SELECT DISTINCT year FROM r),
a AS (SELECT target_region, year, coalesce(sum(amount), 0) AS s, count(DISTINCT uuid) AS n, avg(amount) AS m,
             count(amount) AS nd FROM r GROUP BY ALL)
SELECT g.target_region, y.year, coalesce(a.s, 0.0) AS disclosed_musd, coalesce(a.n, 0) AS rounds,
       CASE WHEN a.n IS NULL THEN 0.0 ELSE a.m END AS mean_musd,
       CASE WHEN coalesce(a.nd, 0) = 0 THEN 0.0 ELSE a.s / a.nd END AS avg_per_disclosed_round_musd
FROM g CROSS JOIN y LEFT JOIN a ON a.target_region = g.target_region AND a.year = y.year
"""


def undisclosed_share_by_region_year(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Number and share of rounds with no disclosed amount, per observed region and year."""
    r = _dated_private_rounds(Tables(spark, root), cfg)
    agg = r.groupBy("target_region", "year").agg(
        F.count_distinct("uuid").alias("rounds"),
        F.count_distinct(F.when(F.col("amount").isNull(), F.col("uuid"))).alias("undisclosed_rounds"),
    )
    share = F.when(F.col("undisclosed_rounds") > 0, F.col("undisclosed_rounds") / F.col("rounds"))
    return agg.withColumn("undisclosed_share", share)


UNDISCLOSED_SHARE_BY_REGION_YEAR_SQL = f"""
WITH r AS (SELECT uuid, CAST(year(announced_on) AS INTEGER) AS year, {_REGION_SQL.format(c='country_code')} AS target_region,
                  raised_amount_usd AS amount FROM ({_PRIVATE_ROUNDS_SQL}))
SELECT target_region, year, count(DISTINCT uuid) AS rounds,
       count(DISTINCT CASE WHEN amount IS NULL THEN uuid END) AS undisclosed_rounds,
       CASE WHEN count(DISTINCT CASE WHEN amount IS NULL THEN uuid END) = 0 THEN NULL
            ELSE count(DISTINCT CASE WHEN amount IS NULL THEN uuid END) / count(DISTINCT uuid) END AS undisclosed_share
FROM r GROUP BY ALL
"""


def company_year_totals(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Funding per company and year, with rounds of equal size counted once."""
    t = Tables(spark, root)
    r = equity_rounds(t.funding_rounds, cfg).select(
        "uuid", "org_uuid", F.year("announced_on").alias("year"), to_millions("raised_amount_usd", 1).alias("amount")
    ).where(F.col("org_uuid").isNotNull() & F.col("year").isNotNull())
    return r.groupBy("org_uuid", "year").agg(
        F.sum_distinct(F.coalesce("amount", F.lit(0.0))).alias("total_musd"),
        F.count_distinct("uuid").alias("rounds"),
    )


COMPANY_YEAR_TOTALS_SQL = f"""
SELECT org_uuid, CAST(year(announced_on) AS INTEGER) AS year,
       sum(DISTINCT coalesce(raised_amount_usd / 1e6, 0.0)) AS total_musd, count(DISTINCT uuid) AS rounds
FROM (SELECT DISTINCT * FROM funding_rounds WHERE investment_type IN ({EQUITY_SQL_LIST}))
WHERE org_uuid IS NOT NULL AND announced_on IS NOT NULL GROUP BY ALL
"""


def top_target_countries(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT, k: int = 10) -> DataFrame:
    """The k most frequent target countries of equity rounds, ties broken by code."""
    t = Tables(spark, root)
    counts = (
        equity_rounds(t.funding_rounds, cfg)
        .where(F.col("country_code").isNotNull())
        .groupBy("country_code")
        .agg(F.count(F.lit(1)).alias("rounds"))
    )
    top = counts.orderBy(F.desc("rounds"), F.asc("country_code")).limit(k)
    w = Window.orderBy(F.desc("rounds"), F.asc("country_code"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "country_code", "rounds")


TOP_TARGET_COUNTRIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, country_code) AS INTEGER) AS rank, country_code,
       count(*) AS rounds
FROM (SELECT DISTINCT * FROM funding_rounds WHERE investment_type IN ({EQUITY_SQL_LIST}))
WHERE country_code IS NOT NULL GROUP BY country_code ORDER BY rank LIMIT 10
"""


def investor_target_region_flows(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Venture flows from investor region to target region per year: deals and disclosed shares."""
    t = Tables(spark, root)
    rows = split_primary_rounds(t, cfg)
    dim = investor_dimension(t.organizations).select(
        "dim_uuid", F.coalesce("parent_country", "own_country").alias("investor_country")
    )
    rows = rows.join(dim, rows["investor_uuid"] == dim["dim_uuid"], "left")
    out = rows.select(
        region_of("investor_country", config.INVESTOR_UNKNOWN_CODES).alias("investor_region"),
        region_of("country_code").alias("target_region"),
        "year", "round_uuid", "share_musd",
    )
    return out.groupBy("investor_region", "target_region", "year").agg(
        F.count_distinct("round_uuid").alias("deals"),
        F.coalesce(F.sum("share_musd"), F.lit(0.0)).alias("disclosed_musd"),
    )


def _investor_flows_sql() -> str:
    from dealflow.plans.deals import PRIMARY_ROUND_INVESTMENTS_SQL

    return f"""
WITH p AS ({PRIMARY_ROUND_INVESTMENTS_SQL}),
x AS (
  SELECT p.*, coalesce(par.country_code, o.country_code) AS ic, rr.country_code AS tc
  FROM p JOIN (SELECT DISTINCT uuid, country_code FROM funding_rounds) rr ON rr.uuid = p.round_uuid
  LEFT JOIN organizations o ON o.uuid = p.investor_uuid LEFT JOIN organizations par ON par.uuid = o.parent_uuid
)
SELECT CASE WHEN ic = 'USA' THEN 'USA' WHEN ic IN ('CHN', 'HKG') THEN 'China'
            WHEN ic IS NULL OR ic = 'UN' THEN 'Unknown' ELSE 'ROW' END AS investor_region,
       {_REGION_SQL.format(c='tc')} AS target_region, year,
       count(DISTINCT round_uuid) AS deals, coalesce(sum(share_musd), 0.0) AS disclosed_musd
FROM x GROUP BY ALL
"""


INVESTOR_TARGET_REGION_FLOWS_SQL = _investor_flows_sql()


def investor_activity_summary(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per investor over the whole history: rounds, companies, active years and disclosed rounds."""
    t = Tables(spark, root)
    inv = t.investments.dropDuplicates(["uuid"]).where(F.col("investor_uuid").isNotNull()).select(
        "investor_uuid", "funding_round_uuid"
    )
    rounds = t.funding_rounds.dropDuplicates(["uuid"]).select(
        "uuid", "org_uuid", F.year("announced_on").alias("year"), "raised_amount_usd"
    )
    pairs = inv.join(rounds, inv["funding_round_uuid"] == rounds["uuid"], "inner")
    return pairs.groupBy("investor_uuid").agg(
        F.count_distinct("uuid").alias("rounds"),
        F.count_distinct("org_uuid").alias("companies"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct(F.when(F.col("raised_amount_usd").isNotNull(), F.col("uuid"))).alias("disclosed_rounds"),
    )


INVESTOR_ACTIVITY_SUMMARY_SQL = """
SELECT i.investor_uuid, count(DISTINCT r.uuid) AS rounds, count(DISTINCT r.org_uuid) AS companies,
       CAST(min(year(r.announced_on)) AS INTEGER) AS first_year, CAST(max(year(r.announced_on)) AS INTEGER) AS last_year,
       count(DISTINCT CASE WHEN r.raised_amount_usd IS NOT NULL THEN r.uuid END) AS disclosed_rounds
FROM (SELECT DISTINCT * FROM investments) i JOIN (SELECT DISTINCT * FROM funding_rounds) r ON r.uuid = i.funding_round_uuid
WHERE i.investor_uuid IS NOT NULL GROUP BY i.investor_uuid
"""


def company_exposure_flags(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """For each US company with venture rounds: Chinese or unknown-country participation and disclosed total."""
    t = Tables(spark, root)
    rounds = private_equity_rounds(t, cfg).where(F.col("announced_on").isNotNull()).select(
        "uuid", "org_uuid", to_millions("raised_amount_usd", 1).alias("amount")
    )
    flags = round_investor_flags(t.investments, t.organizations)
    r = rounds.join(flags, rounds["uuid"] == flags["funding_round_uuid"], "left")
    per_company = r.groupBy("org_uuid").agg(
        F.coalesce(F.max("china_inv"), F.lit(0)).alias("_c"),
        F.coalesce(F.max("unknown_inv"), F.lit(0)).alias("_u"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("disclosed_musd"),
    )
    us = t.organizations.where((F.col("primary_role") == "company") & (F.col("country_code") == "USA")).select("uuid")
    out = us.join(per_company, us["uuid"] == per_company["org_uuid"], "inner")
    c = F.col("_c") == 1
    u = F.col("_u") == 1
    exposure = (
        F.when(c & u, F.lit("both")).when(c, F.lit("china_only")).when(u, F.lit("unknown_only")).otherwise(F.lit("neither"))
    )
    return out.select("uuid", c.alias("china_backed"), u.alias("unknown_backed"), exposure.alias("exposure"), "disclosed_musd")


COMPANY_EXPOSURE_FLAGS_SQL = f"""
WITH r AS (SELECT uuid, org_uuid, raised_amount_usd / 1e6 AS amount FROM ({_PRIVATE_ROUNDS_SQL})),
c AS (
  SELECT i.funding_round_uuid,
         max(CASE WHEN coalesce(p.country_code, o.country_code) IN ('CHN', 'HKG') THEN 1 ELSE 0 END) AS ch,
         max(CASE WHEN coalesce(p.country_code, o.country_code) IS NULL OR coalesce(p.country_code, o.country_code) = 'UN'
                  THEN 1 ELSE 0 END) AS un
  FROM investments i LEFT JOIN organizations o ON o.uuid = i.investor_uuid
  LEFT JOIN organizations p ON p.uuid = o.parent_uuid GROUP BY i.funding_round_uuid
), pc AS (
  SELECT r.org_uuid, coalesce(max(c.ch), 0) = 1 AS cb, coalesce(max(c.un), 0) = 1 AS ub,
         coalesce(sum(r.amount), 0.0) AS disclosed_musd
  FROM r LEFT JOIN c ON c.funding_round_uuid = r.uuid GROUP BY r.org_uuid
)
SELECT o.uuid, pc.cb AS china_backed, pc.ub AS unknown_backed,
       CASE WHEN pc.cb AND pc.ub THEN 'both' WHEN pc.cb THEN 'china_only' WHEN pc.ub THEN 'unknown_only'
            ELSE 'neither' END AS exposure, pc.disclosed_musd
FROM organizations o JOIN pc ON pc.org_uuid = o.uuid WHERE o.primary_role = 'company' AND o.country_code = 'USA'
"""


def late_recorded_rounds(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per announcement year: rounds recorded more than a year after their announcement."""
    t = Tables(spark, root)
    r = t.funding_rounds.dropDuplicates(["uuid"]).where(F.col("announced_on").isNotNull())
    due = F.col("announced_on").cast("timestamp_ntz") + F.expr("INTERVAL 365 DAYS")
    created = F.col("created_at").cast("timestamp_ntz")
    late = F.when(created > due, 1).otherwise(0)
    delay = F.datediff(F.to_date(created), F.col("announced_on"))
    out = r.groupBy(F.year("announced_on").alias("year")).agg(
        F.count(F.lit(1)).alias("rounds"), F.sum(late).cast("long").alias("late_rounds"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )
    return out.select("year", "rounds", "late_rounds", (F.col("late_rounds") / F.col("rounds")).alias("late_share"), "max_delay_days")


LATE_RECORDED_ROUNDS_SQL = """
WITH r AS (SELECT DISTINCT * FROM funding_rounds WHERE announced_on IS NOT NULL)
SELECT CAST(year(announced_on) AS INTEGER) AS year, count(*) AS rounds,
       sum(CASE WHEN created_at > CAST(announced_on AS TIMESTAMP) + INTERVAL 365 DAY THEN 1 ELSE 0 END) AS late_rounds,
       sum(CASE WHEN created_at > CAST(announced_on AS TIMESTAMP) + INTERVAL 365 DAY THEN 1 ELSE 0 END) / count(*)
         AS late_share,
       CAST(max(datediff('day', announced_on, CAST(created_at AS DATE))) AS INTEGER) AS max_delay_days
FROM r GROUP BY ALL
"""

DEFAULT_AS_OF = _dt.datetime(2019, 12, 31, 23, 59, 59, 999999)


def rounds_known_as_of(
    spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT, as_of: _dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The distinct funding rounds the vendor had recorded at or before ``as_of``."""
    t = Tables(spark, root)
    # From text: a datetime literal would be shifted by the time zones of this machine and the session.
    cutoff = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    return t.funding_rounds.where(F.col("created_at").cast("timestamp_ntz") <= cutoff).distinct()


ROUNDS_KNOWN_AS_OF_SQL = """
SELECT DISTINCT * FROM funding_rounds WHERE created_at <= TIMESTAMP '2019-12-31 23:59:59.999999'
"""


def approx_distinct_investors_by_year(
    spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct active investors per year (relative s.d. ``rsd``)."""
    t = Tables(spark, root)
    inv = t.investments.select("funding_round_uuid", "investor_uuid")
    rounds = t.funding_rounds.where(F.col("announced_on").isNotNull()).select(
        F.col("uuid").alias("_r_uuid"), F.year("announced_on").alias("year")
    ).dropDuplicates(["_r_uuid"])
    pairs = inv.join(rounds, inv["funding_round_uuid"] == rounds["_r_uuid"], "inner")
    return pairs.groupBy("year").agg(F.approx_count_distinct("investor_uuid", rsd).cast("double").alias("approx_investors"))


def approx_round_size_quantiles(
    spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT, accuracy: int = 10_000
) -> DataFrame:
    """Quartiles of disclosed round sizes per round type from a mergeable quantile sketch.

    With ``accuracy`` A the returned amount's rank is within n / A of the
    exact one, so 10,000 keeps it well inside one per cent.
    """
    t = Tables(spark, root)
    r = t.funding_rounds.dropDuplicates(["uuid"]).where(F.col("raised_amount_usd").isNotNull())
    r = r.select("investment_type", to_millions("raised_amount_usd", 1).alias("amount"))
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75], accuracy)
    out = r.groupBy("investment_type").agg(F.count(F.lit(1)).alias("n_disclosed"), q.alias("_q"))
    return out.select(
        "investment_type", "n_disclosed",
        F.col("_q")[0].alias("p25_musd"), F.col("_q")[1].alias("p50_musd"), F.col("_q")[2].alias("p75_musd"),
    )


def secondary_place_frequencies(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Rank target countries, target regions and investor regions by their number of secondary venture investments.

    Exact repeats of an investment count once. The country of a public company,
    or of one of unknown status, counts as unknown.
    """
    t = Tables(spark, root)
    rounds = t.ref_round_firms.where(F.col("disb_year") >= cfg.extract_from_year).distinct()
    private = t.ref_companies.where("pubstatus != 'P'").select("company_id", recode("nation", cfg.secondary_recode).alias("target"))
    rows = rounds.join(private, "company_id", "left").withColumn("investor", recode("firm_nation", cfg.secondary_recode))
    places = F.array(
        F.struct(F.lit("target_country").alias("place_type"), F.col("target").alias("place")),
        F.struct(F.lit("target_region").alias("place_type"), region_of("target").alias("place")),
        F.struct(F.lit("investor_region").alias("place_type"), region_of("investor", config.INVESTOR_UNKNOWN_CODES).alias("place")),
    )
    counts = rows.select(F.explode(places).alias("p")).select("p.*").where("place IS NOT NULL")
    counts = counts.groupBy("place_type", "place").agg(F.count("*").alias("investments"))
    order = Window.partitionBy("place_type").orderBy(F.desc("investments"), "place")
    return counts.withColumn("rank", F.row_number().over(order))


SECONDARY_PLACE_FREQUENCIES_SQL = """
WITH r AS (SELECT DISTINCT * FROM ref_round_firms WHERE disb_year >= 2013),
i AS (
  SELECT CASE c.nation WHEN 'CH' THEN 'CHN' WHEN 'US' THEN 'USA' WHEN 'HK' THEN 'HKG' ELSE c.nation END AS target,
         CASE r.firm_nation WHEN 'CH' THEN 'CHN' WHEN 'US' THEN 'USA' WHEN 'HK' THEN 'HKG' ELSE r.firm_nation END AS investor
  FROM r LEFT JOIN ref_companies c ON c.company_id = r.company_id AND c.pubstatus <> 'P'
), p AS (
  SELECT 'target_country' AS place_type, target AS place FROM i WHERE target IS NOT NULL
  UNION ALL
  SELECT 'target_region', CASE WHEN target = 'USA' THEN 'USA' WHEN target IN ('CHN', 'HKG') THEN 'China'
                               WHEN target IS NULL THEN 'Unknown' ELSE 'ROW' END FROM i
  UNION ALL
  SELECT 'investor_region', CASE WHEN investor = 'USA' THEN 'USA' WHEN investor IN ('CHN', 'HKG') THEN 'China'
                                 WHEN investor IS NULL OR investor = 'UN' THEN 'Unknown' ELSE 'ROW' END FROM i
)
SELECT *, CAST(row_number() OVER (PARTITION BY place_type ORDER BY investments DESC, place) AS INTEGER) AS rank
FROM (SELECT place_type, place, count(*) AS investments FROM p GROUP BY ALL)
"""
