"""Deal extracts of both vendors.

* primary rounds split among investors, and primary acquisitions;
* secondary round-firm investments and secondary mergers;
* the investor and round attributes the ledger needs (parent roll-up,
  Chinese participation, placeholder investor keys);
* the acquisition cut-offs applied to rounds.

Each job taking ``(spark, root)`` reads the raw tables of a table folder and
returns the extract; the DuckDB statement beside it (``<NAME>_SQL``) states
the same result independently and is used by the tests.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow import config
from dealflow.config import DEFAULT, StudyConfig
from dealflow.functions.columns import is_china, recode, region_of, to_millions
from dealflow.operators.linking import exclude_listed, first_event_year, investor_dimension, roll_up_parent, sieve
from dealflow.operators.shares import participants_per_round, placeholder_keys, split_among, split_repeated_total
from dealflow.sources.tables import Tables

log = logging.getLogger(__name__)

EQUITY_SQL_LIST = ", ".join(f"'{t}'" for t in config.EQUITY_ROUND_TYPES)


def equity_rounds(funding_rounds: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Distinct equity funding rounds (rows with equal uuid are copies)."""
    return funding_rounds.where(F.col("investment_type").isin(list(cfg.equity_types))).dropDuplicates(["uuid"])


def private_equity_rounds(t: Tables, cfg: StudyConfig = DEFAULT, copies: bool = False) -> DataFrame:
    """Equity rounds of companies that never listed; rounds without a company stay.

    With ``copies``, repeated rows stay too, for a caller that drops them later.
    """
    rounds = t.funding_rounds.where(F.col("investment_type").isin(list(cfg.equity_types)))
    rounds = exclude_listed(rounds, t.ipos, "org_uuid")
    return rounds if copies else rounds.dropDuplicates(["uuid"])


# ---------------------------------------------------------------- primary rounds


def private_round_totals(t: Tables, cfg: StudyConfig = DEFAULT, copies: bool = False) -> DataFrame:
    """Equity rounds of private companies with year, total and valuation, one row per round (or per copy of it)."""
    return private_equity_rounds(t, cfg, copies).select(
        F.col("uuid").alias("round_uuid"),
        "org_uuid",
        "org_name",
        "country_code",
        F.year("announced_on").alias("year"),
        "announced_on",
        "investment_type",
        to_millions("raised_amount_usd", 1).alias("round_total_musd"),
        to_millions("post_money_valuation_usd", 1).alias("valuation_musd"),
    )


def equity_investments(t: Tables, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The investments in equity rounds, and a few others; most others are dropped without a shuffle."""
    equity = t.funding_rounds.where(F.col("investment_type").isin(list(cfg.equity_types)))
    return sieve(t.investments, "funding_round_uuid", equity, "uuid")


def split_primary_rounds(t: Tables, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Equity rounds of private companies, one row per round and investor.

    Keeps the round attributes next to the split:
    ``round_uuid, org_uuid, org_name, country_code, year, investment_type,
    announced_on, investor_uuid, investor_name, n, round_total_musd,
    share_musd, valuation_musd``.
    """
    parts = participants_per_round(equity_investments(t, cfg))
    out = split_among(private_round_totals(t, cfg), parts, "round_uuid", "funding_round_uuid", "round_total_musd")
    return out.withColumnRenamed("share", "share_musd").drop("funding_round_uuid")


def primary_round_investments(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Each private company's equity round split equally among its investors."""
    t = Tables(spark, root)
    return split_primary_rounds(t, cfg).select(
        "round_uuid", "org_uuid", "year", "investment_type", "investor_uuid", "investor_name",
        "round_total_musd", "share_musd",
    )


PRIMARY_ROUND_INVESTMENTS_SQL = f"""
WITH r AS (
  SELECT DISTINCT * FROM funding_rounds
  WHERE investment_type IN ({EQUITY_SQL_LIST})
    AND (org_uuid IS NULL OR org_uuid NOT IN (SELECT org_uuid FROM ipos WHERE org_uuid IS NOT NULL))
), n AS (
  SELECT funding_round_uuid, count(*) AS n FROM investments GROUP BY funding_round_uuid
), p AS (
  SELECT DISTINCT funding_round_uuid, investor_uuid, investor_name FROM investments WHERE investor_uuid IS NOT NULL
  UNION ALL
  SELECT funding_round_uuid, investor_uuid, investor_name FROM investments WHERE investor_uuid IS NULL
)
SELECT r.uuid AS round_uuid, r.org_uuid, CAST(year(r.announced_on) AS INTEGER) AS year, r.investment_type,
       p.investor_uuid, p.investor_name,
       r.raised_amount_usd / 1e6 AS round_total_musd,
       r.raised_amount_usd / 1e6 / coalesce(n.n, 1) AS share_musd
FROM r LEFT JOIN p ON p.funding_round_uuid = r.uuid LEFT JOIN n ON n.funding_round_uuid = r.uuid
"""


# ---------------------------------------------------------- primary acquisitions


def primary_acquisitions(t: Tables, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Acquisitions from the extract year on whose target never listed.

    The target URL falls back to the acquirer's URL when the target has none.
    """
    acq = t.acquisitions.where(F.year("acquired_on") >= cfg.extract_from_year).dropDuplicates(["uuid"])
    acq = exclude_listed(acq, t.ipos, "acquiree_uuid")
    orgs = t.organizations.select("uuid", "cb_url")
    tgt = orgs.select(F.col("uuid").alias("_t_uuid"), F.col("cb_url").alias("_t_url"))
    buyer = orgs.select(F.col("uuid").alias("_a_uuid"), F.col("cb_url").alias("_a_url"))
    out = acq.join(tgt, acq["acquiree_uuid"] == tgt["_t_uuid"], "left").join(
        buyer, acq["acquirer_uuid"] == buyer["_a_uuid"], "left"
    )
    return out.withColumn("target_url", F.coalesce("_t_url", "_a_url")).drop("_t_uuid", "_t_url", "_a_uuid", "_a_url")


def primary_acquisition_deals(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Acquisitions of never-listed targets from 2013 on, with target URL and price in millions."""
    t = Tables(spark, root)
    return primary_acquisitions(t, cfg).select(
        F.col("uuid").alias("acquisition_uuid"),
        F.year("acquired_on").alias("year"),
        F.col("acquiree_uuid").alias("target_uuid"),
        "target_url",
        F.col("acquirer_uuid").alias("investor_uuid"),
        F.col("acquirer_country_code").alias("investor_country"),
        to_millions("price_usd", 1).alias("value_musd"),
    )


PRIMARY_ACQUISITION_DEALS_SQL = """
WITH a AS (
  SELECT DISTINCT * FROM acquisitions
  WHERE year(acquired_on) >= 2013
    AND (acquiree_uuid IS NULL OR acquiree_uuid NOT IN (SELECT org_uuid FROM ipos WHERE org_uuid IS NOT NULL))
)
SELECT a.uuid AS acquisition_uuid, CAST(year(a.acquired_on) AS INTEGER) AS year, a.acquiree_uuid AS target_uuid,
       coalesce(t.cb_url, b.cb_url) AS target_url, a.acquirer_uuid AS investor_uuid,
       a.acquirer_country_code AS investor_country, a.price_usd / 1e6 AS value_musd
FROM a LEFT JOIN organizations t ON t.uuid = a.acquiree_uuid
       LEFT JOIN organizations b ON b.uuid = a.acquirer_uuid
"""


# ------------------------------------------------------------- secondary rounds


def secondary_rounds(t: Tables, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Secondary round-firm rows from the extract year on, with equal shares.

    The round total repeated on every firm row is divided by the rows that
    repeat it (repeats included), per company, year, deal, round and total.
    Company name and nation come from non-public companies only; rows of
    public companies stay with NULL attributes.
    """
    keys = ["company_id", "disb_year", "deal_no", "round_num", "round_total"]
    cols = ["company_id", "disb_year", "deal_no", "round_num", "firm_id", "firm_name", "firm_nation", "round_total"]
    rrf = t.ref_round_firms.where(F.col("disb_year") >= cfg.extract_from_year).select(*cols)
    # Count the rows repeating each total (repeats included), then drop exact repeats.
    out = split_repeated_total(rrf, keys, "round_total", "_share").distinct()
    out = out.withColumn("investment_value_musd", F.col("_share") / F.lit(1000.0)).drop("_share")
    comp = t.ref_companies.where(F.col("pubstatus").isNotNull() & (F.col("pubstatus") != "P")).select(
        F.col("company_id").alias("_c_id"), "company_name", F.col("nation").alias("target_nation"),
        F.col("organization_id"),
    )
    return out.join(comp, out["company_id"] == comp["_c_id"], "left").drop("_c_id")


def secondary_round_firms(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The secondary vendor's venture investments from 2013 on, one row per deal, round and firm."""
    t = Tables(spark, root)
    return secondary_rounds(t, cfg).select(
        "company_id", "disb_year", "deal_no", "round_num", "firm_id", "firm_name",
        "investment_value_musd", "company_name", "target_nation",
    )


SECONDARY_ROUND_FIRMS_SQL = """
WITH k AS (
  SELECT company_id, disb_year, deal_no, round_num, round_total, count(*) AS k
  FROM ref_round_firms GROUP BY ALL
), d AS (SELECT DISTINCT * FROM ref_round_firms WHERE disb_year >= 2013)
SELECT d.company_id, d.disb_year, d.deal_no, d.round_num, d.firm_id, d.firm_name,
       d.round_total / 1000.0 / k.k AS investment_value_musd,
       c.company_name, c.nation AS target_nation
FROM d
JOIN k ON k.company_id = d.company_id AND k.disb_year = d.disb_year AND k.deal_no = d.deal_no
      AND k.round_num = d.round_num AND k.round_total IS NOT DISTINCT FROM d.round_total
LEFT JOIN (SELECT * FROM ref_companies WHERE pubstatus IS NOT NULL AND pubstatus <> 'P') c
  ON c.company_id = d.company_id
"""


# ------------------------------------------------------------ secondary mergers


def completed_private_mergers(t: Tables, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Completed, dated mergers from the extract year on whose target is not public."""
    return t.ref_mergers.where(
        F.col("date_announced").isNotNull()
        & (F.col("status") == "Completed")
        & (F.year("date_announced") >= cfg.extract_from_year)
        & (F.col("target_public") != "Public")
    )


def secondary_acquisitions(t: Tables, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Completed mergers of non-public targets resolved to company records."""
    m = completed_private_mergers(t, cfg)
    comp = t.ref_companies.select("company_id", "permid", "organization_id", "nation")
    out = m.join(comp, m["target_org_id"] == comp["organization_id"], "inner")
    return out.select(
        "master_deal_no", "company_id", "permid", "organization_id", "nation",
        F.year("date_announced").alias("year"), (F.col("value") / F.lit(1000.0)).alias("value_musd"),
    ).distinct()


def secondary_acquisition_deals(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Completed secondary-vendor mergers of non-public targets from 2013 on."""
    t = Tables(spark, root)
    return secondary_acquisitions(t, cfg).select("master_deal_no", "company_id", "permid", "year", "value_musd").distinct()


SECONDARY_ACQUISITION_DEALS_SQL = """
SELECT DISTINCT m.master_deal_no, c.company_id, c.permid, CAST(year(m.date_announced) AS INTEGER) AS year,
       m.value / 1000.0 AS value_musd
FROM ref_mergers m JOIN ref_companies c ON c.organization_id = m.target_org_id
WHERE m.date_announced IS NOT NULL AND m.status = 'Completed' AND year(m.date_announced) >= 2013
  AND m.target_public <> 'Public'
"""


# ------------------------------------------------------------ investor attributes


def investor_parent_rollup(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Each investment's investor with its direct parent's name and country where present."""
    t = Tables(spark, root)
    inv = t.investments.dropDuplicates(["uuid"]).select("uuid", "investor_uuid", "investor_name")
    out = roll_up_parent(inv, t.organizations, "investor_uuid", "investor_name")
    return out.select(
        F.col("uuid").alias("investment_uuid"), "investor_uuid", "parent_uuid", "rolled_name", "rolled_country"
    )


INVESTOR_PARENT_ROLLUP_SQL = """
SELECT i.uuid AS investment_uuid, i.investor_uuid, o.parent_uuid,
       coalesce(p.name, i.investor_name) AS rolled_name,
       coalesce(p.country_code, o.country_code) AS rolled_country
FROM (SELECT DISTINCT * FROM investments) i
LEFT JOIN organizations o ON o.uuid = i.investor_uuid
LEFT JOIN organizations p ON p.uuid = o.parent_uuid
"""


def investor_countries(investments: DataFrame, organizations: DataFrame) -> DataFrame:
    """Investment rows (repeats kept) with the investor's country after the parent rule."""
    dim = investor_dimension(organizations).select(
        "dim_uuid", F.coalesce("parent_country", "own_country").alias("investor_country")
    )
    inv = investments.select("uuid", "funding_round_uuid", "investor_uuid")
    return inv.join(dim, inv["investor_uuid"] == dim["dim_uuid"], "left").drop("dim_uuid")


def round_investor_flags(investments: DataFrame, organizations: DataFrame) -> DataFrame:
    """Per round: Chinese participation, unknown-country participation and investor rows."""
    rows = investor_countries(investments, organizations)
    unknown = F.col("investor_country").isNull() | F.col("investor_country").isin(list(config.INVESTOR_UNKNOWN_CODES))
    return rows.groupBy("funding_round_uuid").agg(
        F.max(is_china("investor_country")).alias("china_inv"),
        F.max(unknown.cast("int")).alias("unknown_inv"),
        F.count(F.lit(1)).alias("n_investor_rows"),
    )


def china_round_flag(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Flag every equity round with at least one Chinese or Hong Kong investor."""
    t = Tables(spark, root)
    rounds = equity_rounds(t.funding_rounds, cfg).select(F.col("uuid").alias("round_uuid"))
    flags = round_investor_flags(t.investments, t.organizations)
    out = rounds.join(flags, rounds["round_uuid"] == flags["funding_round_uuid"], "left")
    return out.select(
        "round_uuid",
        F.coalesce("china_inv", F.lit(0)).cast("int").alias("china_inv"),
        F.coalesce("n_investor_rows", F.lit(0)).cast("long").alias("n_investor_rows"),
    )


CHINA_ROUND_FLAG_SQL = f"""
WITH c AS (
  SELECT i.funding_round_uuid, coalesce(p.country_code, o.country_code) AS country
  FROM investments i LEFT JOIN organizations o ON o.uuid = i.investor_uuid
  LEFT JOIN organizations p ON p.uuid = o.parent_uuid
)
SELECT r.uuid AS round_uuid,
       CAST(coalesce(max(CASE WHEN c.country IN ('CHN', 'HKG') THEN 1 ELSE 0 END), 0) AS INTEGER) AS china_inv,
       count(c.funding_round_uuid) AS n_investor_rows
FROM (SELECT DISTINCT uuid FROM funding_rounds WHERE investment_type IN ({EQUITY_SQL_LIST})) r
LEFT JOIN c ON c.funding_round_uuid = r.uuid
GROUP BY r.uuid
"""


def placeholder_investor_ids(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """A deterministic key for every investor row, so anonymous investors are not merged."""
    t = Tables(spark, root)
    return placeholder_keys(t.investments).select("investment_uuid", "funding_round_uuid", "investor_key")


PLACEHOLDER_INVESTOR_IDS_SQL = """
WITH d AS (SELECT DISTINCT * FROM investments)
SELECT uuid AS investment_uuid, funding_round_uuid,
       CASE WHEN investor_uuid IS NOT NULL THEN investor_uuid
            ELSE 'NULL:' || funding_round_uuid || ':' ||
                 CAST(row_number() OVER (PARTITION BY funding_round_uuid, investor_uuid IS NULL ORDER BY uuid) AS VARCHAR)
       END AS investor_key
FROM d
"""


# --------------------------------------------------------- acquisition cut-offs


def rounds_before_first_acquisition(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Each company's equity rounds up to and including the year of its first acquisition."""
    t = Tables(spark, root)
    acq = t.acquisitions.where(F.year("acquired_on") >= cfg.extract_from_year).select(
        "acquiree_uuid", F.year("acquired_on").alias("_y")
    )
    first = first_event_year(acq, "acquiree_uuid", "_y", "first_acquisition_year")
    rounds = equity_rounds(t.funding_rounds, cfg).select(
        F.col("uuid").alias("round_uuid"), "org_uuid", F.year("announced_on").alias("year")
    )
    out = rounds.join(first, rounds["org_uuid"] == first["acquiree_uuid"], "left").drop("acquiree_uuid")
    keep = F.col("first_acquisition_year").isNull() | (F.col("year") <= F.col("first_acquisition_year"))
    return out.where(keep).select("round_uuid", "org_uuid", "year", "first_acquisition_year")


ROUNDS_BEFORE_FIRST_ACQUISITION_SQL = f"""
WITH f AS (
  SELECT acquiree_uuid, CAST(min(year(acquired_on)) AS INTEGER) AS fy
  FROM acquisitions WHERE acquiree_uuid IS NOT NULL AND year(acquired_on) >= 2013 GROUP BY acquiree_uuid
), r AS (
  SELECT DISTINCT uuid, org_uuid, CAST(year(announced_on) AS INTEGER) AS year FROM funding_rounds
  WHERE investment_type IN ({EQUITY_SQL_LIST})
)
SELECT r.uuid AS round_uuid, r.org_uuid, r.year, f.fy AS first_acquisition_year
FROM r LEFT JOIN f ON f.acquiree_uuid = r.org_uuid
WHERE f.fy IS NULL OR r.year <= f.fy
"""


def merger_years(t: Tables, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """(company_id, year) of completed mergers of non-public targets."""
    m = completed_private_mergers(t, cfg).select("target_org_id", F.year("date_announced").alias("merger_year"))
    comp = t.ref_companies.select("company_id", "organization_id")
    return m.join(comp, m["target_org_id"] == comp["organization_id"], "inner").select("company_id", "merger_year")


def keep_before_last_merger(rows: DataFrame, years: DataFrame, year_col: str = "disb_year", flag: str | None = None) -> DataFrame:
    """Keep a row unless its company merged in or after that year and never later.

    With ``flag`` every row is kept and the named boolean column says whether
    the rule keeps it.
    """
    last = years.groupBy("company_id").agg(F.max("merger_year").alias("_last"))
    out = rows.join(last, "company_id", "left")
    keep = F.col("_last").isNull() | F.coalesce(F.col("_last") > F.col(year_col), F.lit(False))
    out = out.withColumn(flag, keep) if flag else out.where(keep)
    return out.drop("_last")


def secondary_rounds_before_last_merger(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Secondary round rows, dropping those in or after the year of the company's last merger."""
    t = Tables(spark, root)
    cols = ["company_id", "disb_year", "deal_no", "round_num", "firm_id", "firm_name", "firm_nation", "round_total"]
    rows = t.ref_round_firms.where(F.col("disb_year") >= cfg.extract_from_year).select(*cols).distinct()
    return keep_before_last_merger(rows, merger_years(t, cfg)).select(*cols)


SECONDARY_ROUNDS_BEFORE_LAST_MERGER_SQL = """
WITH y AS (
  SELECT c.company_id, max(year(m.date_announced)) AS last_year
  FROM ref_mergers m JOIN ref_companies c ON c.organization_id = m.target_org_id
  WHERE m.status = 'Completed' AND m.date_announced IS NOT NULL AND year(m.date_announced) >= 2013
    AND m.target_public <> 'Public'
  GROUP BY c.company_id
), d AS (
  SELECT DISTINCT company_id, disb_year, deal_no, round_num, firm_id, firm_name, firm_nation, round_total
  FROM ref_round_firms WHERE disb_year >= 2013
)
SELECT d.* FROM d LEFT JOIN y ON y.company_id = d.company_id
WHERE y.last_year IS NULL OR y.last_year > d.disb_year
"""


def first_acquisition_year(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """First and last acquisition year and number of acquisitions per acquired organisation."""
    t = Tables(spark, root)
    acq = t.acquisitions.where(F.col("acquiree_uuid").isNotNull())
    return acq.groupBy(F.col("acquiree_uuid").alias("target_uuid")).agg(
        F.min(F.year("acquired_on")).alias("first_year"),
        F.max(F.year("acquired_on")).alias("last_year"),
        F.count_distinct("uuid").alias("acquisitions"),
    )


FIRST_ACQUISITION_YEAR_SQL = """
SELECT acquiree_uuid AS target_uuid, CAST(min(year(acquired_on)) AS INTEGER) AS first_year,
       CAST(max(year(acquired_on)) AS INTEGER) AS last_year, count(DISTINCT uuid) AS acquisitions
FROM acquisitions WHERE acquiree_uuid IS NOT NULL GROUP BY acquiree_uuid
"""


# --------------------------------------------------------------------- regions


def acquisition_regions(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Target and acquirer regions of every acquisition, with the acquirer's UN code as unknown."""
    t = Tables(spark, root)
    acq = t.acquisitions.distinct()
    return acq.select(
        F.col("uuid").alias("acquisition_uuid"),
        region_of("acquiree_country_code").alias("target_region"),
        region_of("acquirer_country_code", config.INVESTOR_UNKNOWN_CODES).alias("investor_region"),
        is_china("acquirer_country_code").cast("int").alias("china_inv"),
    )


ACQUISITION_REGIONS_SQL = """
SELECT DISTINCT uuid AS acquisition_uuid,
  CASE WHEN acquiree_country_code = 'USA' THEN 'USA' WHEN acquiree_country_code IN ('CHN', 'HKG') THEN 'China'
       WHEN acquiree_country_code IS NULL THEN 'Unknown' ELSE 'ROW' END AS target_region,
  CASE WHEN acquirer_country_code = 'USA' THEN 'USA' WHEN acquirer_country_code IN ('CHN', 'HKG') THEN 'China'
       WHEN acquirer_country_code IS NULL OR acquirer_country_code = 'UN' THEN 'Unknown' ELSE 'ROW' END
    AS investor_region,
  CASE WHEN acquirer_country_code IN ('CHN', 'HKG') THEN 1 ELSE 0 END AS china_inv
FROM acquisitions
"""


def secondary_company_regions(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Secondary companies with China, USA and Hong Kong codes recoded and a region assigned."""
    t = Tables(spark, root)
    country = recode("nation", cfg.secondary_recode)
    return t.ref_companies.select("company_id", country.alias("country")).select(
        "company_id", "country", region_of("country").alias("region")
    )


SECONDARY_COMPANY_REGIONS_SQL = """
WITH c AS (
  SELECT company_id, CASE nation WHEN 'CH' THEN 'CHN' WHEN 'US' THEN 'USA' WHEN 'HK' THEN 'HKG' ELSE nation END
    AS country FROM ref_companies
)
SELECT company_id, country,
  CASE WHEN country = 'USA' THEN 'USA' WHEN country IN ('CHN', 'HKG') THEN 'China'
       WHEN country IS NULL THEN 'Unknown' ELSE 'ROW' END AS region
FROM c
"""


def ledger_round_shares(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Venture rounds of the selected AI companies that enter the study, with one investor's disclosed share.

    A round appears once, whatever its number of investors, links or codes. The
    number of distinct selected companies is logged.
    """
    from dealflow.plans.companies import primary_ai_companies, secondary_ai_companies

    urls = primary_ai_companies(spark, root, cfg).select(F.col("cb_url").alias("url"))
    urls = urls.unionByName(secondary_ai_companies(spark, root, cfg).select(F.col("crunchbase_id").alias("url")))
    urls = urls.where("url IS NOT NULL").distinct()
    log.warning("distinct AI companies selected: %d", urls.count())
    companies = Tables(spark, root).organizations.select(F.col("uuid").alias("org_uuid"), F.col("cb_url"))
    companies = companies.join(urls, F.col("cb_url") == F.col("url"), "left_semi")
    rounds = primary_round_investments(spark, root, cfg).where(F.col("year").between(*cfg.ledger_years))
    rounds = rounds.select("round_uuid", "org_uuid", "year", "share_musd").distinct()
    early = rounds_before_first_acquisition(spark, root, cfg).select("round_uuid")
    return rounds.join(early, "round_uuid", "left_semi").join(companies, "org_uuid").select(
        "round_uuid", "cb_url", "year", "share_musd"
    )
