"""How records grow and what becomes of companies over time.

* totals of a year as they were known at the end of each later year;
* what companies reach after their first venture round;
* the selected AI companies' part of all venture funding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.config import DEFAULT, StudyConfig
from dealflow.functions.columns import region_of, to_millions
from dealflow.operators.medians import grouped_median
from dealflow.plans.companies import PRIMARY_AI_COMPANIES_SQL, SECONDARY_AI_COMPANIES_SQL, selected_urls
from dealflow.plans.deals import (
    EQUITY_SQL_LIST,
    PRIMARY_ROUND_INVESTMENTS_SQL,
    ROUNDS_BEFORE_FIRST_ACQUISITION_SQL,
    equity_rounds,
    private_equity_rounds,
    rounds_before_first_acquisition,
)
from dealflow.plans.imputation import IMPUTE_UNDISCLOSED_ROUNDS_SQL, impute_undisclosed_rounds
from dealflow.sources.tables import Tables

_REGION_SQL = (
    "CASE WHEN {c} = 'USA' THEN 'USA' WHEN {c} IN ('CHN', 'HKG') THEN 'China' "
    "WHEN {c} IS NULL THEN 'Unknown' ELSE 'ROW' END"
)


def disclosed_total_revisions(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Venture rounds and disclosed totals per region and year, as known at the end of that and every later year.

    Shows how much of the newest years is still to come. After the first
    aggregate only a few rows per region are left, one for every pair of years.
    """
    news = (
        equity_rounds(Tables(spark, root).funding_rounds, cfg)
        .where("announced_on IS NOT NULL")
        .groupBy(
            region_of("country_code").alias("target_region"),
            F.year("announced_on").alias("year"),
            F.year("created_at").alias("recorded"),
        )
        .agg(F.count(F.lit(1)).alias("n"), F.sum(to_millions("raised_amount_usd", 1)).alias("musd"))
        .withColumn("last", F.max("recorded").over(Window.partitionBy()))
    )
    years = (
        news.groupBy("target_region", "year", "last")
        .agg(F.collect_list(F.struct("recorded", "n", "musd")).alias("news"), F.sum("n").alias("final"))
        .where("year <= last")
        .select("*", F.explode(F.sequence("year", "last")).alias("known_by"))
    )

    def known(value: str, zero: Column) -> Column:
        heard = F.filter("news", lambda x: x["recorded"] <= F.col("known_by"))
        return F.aggregate(heard, zero, lambda a, x: a + F.coalesce(x[value], zero))

    rounds = known("n", F.lit(0).cast("long"))
    return years.select(
        "target_region",
        "year",
        "known_by",
        rounds.alias("rounds"),
        known("musd", F.lit(0.0)).alias("disclosed_musd"),
        (rounds / F.col("final")).alias("share_of_final"),
    )


DISCLOSED_TOTAL_REVISIONS_SQL = f"""
WITH r AS (
  SELECT {_REGION_SQL.format(c='country_code')} AS target_region, CAST(year(announced_on) AS INTEGER) AS year,
         year(created_at) AS recorded, raised_amount_usd / 1e6 AS musd
  FROM (SELECT DISTINCT * FROM funding_rounds)
  WHERE investment_type IN ({EQUITY_SQL_LIST}) AND announced_on IS NOT NULL
), k AS (SELECT CAST(unnest(range(min(year), max(recorded) + 1)) AS INTEGER) AS known_by FROM r),
a AS (
  SELECT r.target_region, r.year, k.known_by, count(*) FILTER (recorded <= known_by) AS rounds,
         coalesce(sum(musd) FILTER (recorded <= known_by), 0) AS disclosed_musd, count(*) AS final
  FROM r JOIN k ON k.known_by >= r.year GROUP BY ALL
)
SELECT target_region, year, known_by, rounds, disclosed_musd, rounds / final AS share_of_final FROM a
"""


def outcomes(starts: DataFrame, exits: DataFrame) -> DataFrame:
    """The first exits of each company after its start.

    ``starts`` has one row per company: ``company, start``. ``exits`` has
    ``company, day, kind`` with ``kind`` *acquired* or *listed*; a day up to the
    start does not count. Companies without an exit are left out.
    """
    later = exits.distinct().join(starts, "company").where("day > start")
    return later.groupBy("company", "start").agg(
        F.max((F.col("kind") == "acquired").cast("int")).alias("acquired"),
        F.max((F.col("kind") == "listed").cast("int")).alias("listed"),
        F.datediff(F.min("day"), "start").alias("days"),
    )


def funding_cohort_outcomes(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """What companies reach after their first venture round, by its year and the company's region."""
    t = Tables(spark, root)
    starts = (
        t.funding_rounds.where(F.col("investment_type").isin(list(cfg.equity_types)))
        .where("org_uuid IS NOT NULL AND announced_on IS NOT NULL")
        .groupBy(F.col("org_uuid").alias("company"))
        .agg(F.min("announced_on").alias("start"), F.max("announced_on").alias("latest"))
    )
    acquired = t.acquisitions.select(F.col("acquiree_uuid").alias("company"), F.col("acquired_on").alias("day"))
    listed = t.ipos.select(F.col("org_uuid").alias("company"), F.col("went_public_on").alias("day"))
    exits = acquired.withColumn("kind", F.lit("acquired")).unionByName(listed.withColumn("kind", F.lit("listed")))
    homes = t.organizations.select(F.col("uuid").alias("company"), "country_code")
    companies = (
        starts.join(outcomes(starts.select("company", "start"), exits).drop("start"), "company", "left")
        .join(homes, "company", "left")
        .select(
            F.year("start").alias("cohort"),
            region_of("country_code").alias("target_region"),
            (F.col("latest") > F.col("start")).cast("int").alias("again"),
            "acquired", "listed", "days",
        )
    )
    keys = ["cohort", "target_region"]
    median = grouped_median(companies.where("days IS NOT NULL").withColumn("days", F.col("days").cast("double")), keys, "days")
    counts = companies.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("companies"),
        F.sum("again").alias("raised_again"),
        F.coalesce(F.sum("acquired"), F.lit(0)).alias("acquired"),
        F.coalesce(F.sum("listed"), F.lit(0)).alias("listed"),
    )
    return counts.join(median.select(*keys, F.col("median").alias("median_days_to_exit")), keys, "left")


FUNDING_COHORT_OUTCOMES_SQL = f"""
WITH s AS (
  SELECT org_uuid, min(announced_on) AS start, max(announced_on) AS latest FROM funding_rounds
  WHERE investment_type IN ({EQUITY_SQL_LIST}) AND org_uuid IS NOT NULL AND announced_on IS NOT NULL GROUP BY org_uuid
), c AS (
  SELECT s.*, (SELECT min(acquired_on) FROM acquisitions WHERE acquiree_uuid = s.org_uuid AND acquired_on > s.start) AS a,
         (SELECT min(went_public_on) FROM ipos i WHERE i.org_uuid = s.org_uuid AND went_public_on > s.start) AS l,
         o.country_code
  FROM s LEFT JOIN organizations o ON o.uuid = s.org_uuid
)
SELECT CAST(year(start) AS INTEGER) AS cohort, {_REGION_SQL.format(c='country_code')} AS target_region,
       count(*) AS companies, count(*) FILTER (latest > start) AS raised_again, count(a) AS acquired, count(l) AS listed,
       median(least(a, l) - start) AS median_days_to_exit
FROM c GROUP BY ALL
"""


def ai_investment_share(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Venture funding of the selected AI companies beside that of all private companies, by region and year.

    A round counts once, whatever its number of investors, links or codes.
    """
    t = Tables(spark, root)
    rounds = private_equity_rounds(t, cfg).where("announced_on IS NOT NULL").select(
        F.col("uuid").alias("round_uuid"),
        "org_uuid",
        F.year("announced_on").alias("year"),
        region_of("country_code").alias("target_region"),
    )
    early = rounds_before_first_acquisition(spark, root, cfg).select("round_uuid")
    selected = t.organizations.select(F.col("uuid").alias("org_uuid"), F.col("cb_url").alias("url")).join(
        selected_urls(t, cfg), "url", "left_semi"
    )
    valued = (
        rounds.join(early, "round_uuid", "left_semi")
        .join(selected.select("org_uuid", F.lit(1).alias("ai")), "org_uuid", "left")
        .join(impute_undisclosed_rounds(spark, root, cfg), "round_uuid")
    )

    def total(value: str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0.0))

    sums = valued.groupBy("target_region", "year").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.count("ai").alias("ai_rounds"),
        total("disclosed_musd").alias("disclosed_musd"),
        F.coalesce(F.sum(F.when(F.col("ai") == 1, F.col("disclosed_musd"))), F.lit(0.0)).alias("ai_disclosed_musd"),
        total("estimated_musd").alias("estimated_musd"),
        F.coalesce(F.sum(F.when(F.col("ai") == 1, F.col("estimated_musd"))), F.lit(0.0)).alias("ai_estimated_musd"),
    )
    return sums.withColumn("ai_share", F.col("ai_estimated_musd") / F.nullif(F.col("estimated_musd"), F.lit(0.0)))


AI_INVESTMENT_SHARE_SQL = f"""
WITH e AS ({IMPUTE_UNDISCLOSED_ROUNDS_SQL}), r AS (
  SELECT DISTINCT round_uuid, org_uuid, year FROM ({PRIMARY_ROUND_INVESTMENTS_SQL})
  WHERE year IS NOT NULL AND round_uuid IN (SELECT round_uuid FROM ({ROUNDS_BEFORE_FIRST_ACQUISITION_SQL}))
), u AS (
  SELECT cb_url AS url FROM ({PRIMARY_AI_COMPANIES_SQL}) UNION SELECT crunchbase_id FROM ({SECONDARY_AI_COMPANIES_SQL})
), v AS (
  SELECT r.round_uuid, r.year, {_REGION_SQL.format(c='f.country_code')} AS target_region, e.disclosed_musd, e.estimated_musd,
         coalesce(r.org_uuid IN (SELECT uuid FROM organizations WHERE cb_url IN (SELECT url FROM u WHERE url IS NOT NULL)), false) AS ai
  FROM r JOIN (SELECT DISTINCT uuid, country_code FROM funding_rounds) f ON f.uuid = r.round_uuid JOIN e USING (round_uuid)
)
SELECT target_region, year, count(*) AS rounds, count(*) FILTER (ai) AS ai_rounds,
       coalesce(sum(disclosed_musd), 0) AS disclosed_musd, coalesce(sum(disclosed_musd) FILTER (ai), 0) AS ai_disclosed_musd,
       coalesce(sum(estimated_musd), 0) AS estimated_musd, coalesce(sum(estimated_musd) FILTER (ai), 0) AS ai_estimated_musd,
       coalesce(sum(estimated_musd) FILTER (ai), 0) / nullif(sum(estimated_musd), 0) AS ai_share
FROM v GROUP BY ALL
"""
