"""The deal ledger: venture rounds and acquisitions of AI companies, 2015-2019.

Order of work, each step a DataFrame function:

1. ``primary_vc_rounds`` / ``clean_acquisitions``: the primary vendor's deals
   with target attributes (URL, province, secondary company ID and nation); the
   secondary nation, recoded, overrides the target country.
2. ``restrict_to`` and ``cut_after_first_acquisition``: keep rounds of the
   company universe in the ledger years, up to the year of the target's first
   acquisition.
3. ``impute_deals``: hierarchical medians of distinct round totals (and of
   distinct prices) over *all* companies and years, for the rounds kept.
4. ``split_vc_rounds``: one row per round and investor. Investor name and
   country roll up to the parent, and a Chinese investor marks the whole round.
   An undisclosed round's share is the median divided by its investor rows.
5. ``assemble_ledger``: restrict acquisitions likewise, union both deal kinds
   and attach application codes (a company with two codes gets two rows).

Medians are never computed from the restricted population.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow import config
from dealflow.config import DEFAULT, StudyConfig
from dealflow.functions.columns import composite_key, is_china, prefer, recode, region_of, to_millions
from dealflow.operators.linking import crosswalk_urls_by_company, first_event_year, investor_dimension, restrict_to
from dealflow.operators.frames import year_window
from dealflow.operators.medians import impute_hierarchical
from dealflow.operators.shares import participants_per_round, propagate_flag, split_among
from dealflow.plans.companies import company_universe_frame
from dealflow.plans.deals import equity_investments, primary_acquisitions, private_round_totals
from dealflow.session import cut_lineage
from dealflow.sources.tables import Tables, table_path

LEDGER_COLUMNS = (
    "year", "deal_kind", "deal_id", "stage", "target_url", "target_uuid", "target_name", "target_country",
    "target_province", "investor_uuid", "investor_name", "investor_country", "investor_province",
    "target_region", "investor_region", "china_inv", "disclosed_value", "estimated_value", "target_valuation",
    "application_code",
)


def _company_links(t: Tables) -> DataFrame:
    """URL -> (secondary company ID, secondary nation); a URL with two company IDs gets two rows."""
    links = crosswalk_urls_by_company(t.id_crosswalk)
    nation = t.ref_companies.select(F.col("company_id").alias("_n_cid"), F.col("nation").alias("country_ref"))
    return links.join(nation, links["company_id"] == nation["_n_cid"], "left").select(
        F.col("url").alias("_l_url"), "company_id", "country_ref"
    )


def _attach_links(df: DataFrame, t: Tables) -> DataFrame:
    links = _company_links(t)
    return df.join(links, df["target_url"] == links["_l_url"], "left").drop("_l_url")


def _attach_target(df: DataFrame, t: Tables) -> DataFrame:
    """Add URL, province and secondary companies of the organisation in ``target_uuid``.

    Organisations meet their links first, so that deals are shuffled once.
    """
    orgs = t.organizations.select(
        F.col("uuid").alias("_t_uuid"), F.col("cb_url").alias("target_url"), F.col("region").alias("target_province")
    )
    orgs = _attach_links(orgs, t)
    return df.join(orgs, df["target_uuid"] == orgs["_t_uuid"], "left").drop("_t_uuid")


def _attach_investor(df: DataFrame, t: Tables) -> DataFrame:
    """Add the parent of the organisation in ``investor_uuid``."""
    dim = investor_dimension(t.organizations)
    out = df.join(dim, df["investor_uuid"] == dim["dim_uuid"], "left")
    return out.drop("dim_uuid", "dim_parent_uuid", "own_country", "own_province")


def primary_vc_rounds(t: Tables, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Primary equity rounds of private companies with their cleaned targets, all years.

    A round has one row, or one for each secondary company at its target's URL.
    """
    rounds = private_round_totals(t, cfg, copies=True).select(
        "year",
        F.lit("VC").alias("deal_kind"),
        F.col("round_uuid").alias("deal_id"),
        F.col("investment_type").alias("stage"),
        F.col("org_uuid").alias("target_uuid"),
        F.col("org_name").alias("target_name"),
        F.col("country_code").alias("target_country"),
        F.col("round_total_musd").alias("round_total"),
        F.col("valuation_musd").alias("target_valuation"),
    )
    return clean_targets(_attach_target(rounds, t).distinct(), cfg)


def split_vc_rounds(rounds: DataFrame, investments: DataFrame, t: Tables) -> DataFrame:
    """One row per round and investor, with the investor's share, cleaned attributes and the round's China flag."""
    parts = participants_per_round(investments)
    # Repeated organisations are merged here, as there are far fewer of them than of investments.
    attributes = F.struct(
        F.col("own_country").alias("investor_country"), F.col("own_province").alias("investor_province"), "parent_name", "parent_country"
    )
    dim = investor_dimension(t.organizations).groupBy("dim_uuid").agg(F.collect_set(attributes).alias("_attributes"))
    parts = parts.join(dim, parts["investor_uuid"] == dim["dim_uuid"], "left").select(
        "funding_round_uuid", F.col("investor_key").alias("investor_uuid"), "investor_name", "n", F.inline_outer("_attributes")
    )
    parts = clean_investors(parts)
    # Every row of a round carries the round's flag.
    parts = propagate_flag(parts, "china_inv", "funding_round_uuid")
    out = split_among(rounds, parts, "deal_id", "funding_round_uuid", "round_total").drop("funding_round_uuid")
    # A round without investors has none from China, and their region is unknown.
    out = out.withColumn("china_inv", F.coalesce("china_inv", F.lit(0))).withColumn("investor_region", investor_region())
    return out.withColumnsRenamed({"share": "disclosed_value", "n": "inv_count"})


def split_selected_rounds(rounds: DataFrame, t: Tables) -> DataFrame:
    """``split_vc_rounds`` for a small part of all rounds: the other rounds' investments are left out first."""
    rounds = cut_lineage(rounds)
    return split_vc_rounds(rounds, restrict_to(t.investments, rounds, "funding_round_uuid", "deal_id"), t)


def primary_ma_rows(t: Tables, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Primary acquisitions from the extract year of never-listed targets, one row each."""
    a = primary_acquisitions(t, cfg).select(
        F.col("uuid").alias("acquisition_uuid"),
        F.year("acquired_on").alias("year"),
        F.lit("MA").alias("deal_kind"),
        F.lit(None).cast("string").alias("stage"),
        F.col("acquiree_uuid").alias("target_uuid"),
        F.col("acquiree_name").alias("target_name"),
        F.col("acquiree_country_code").alias("target_country"),
        F.col("acquiree_region").alias("target_province"),
        "target_url",
        F.col("acquirer_uuid").alias("investor_uuid"),
        F.col("acquirer_name").alias("investor_name"),
        F.col("acquirer_country_code").alias("investor_country"),
        F.col("acquirer_region").alias("investor_province"),
        to_millions("price_usd", 1).alias("disclosed_value"),
        to_millions("price_usd", 1).alias("target_valuation"),
    )
    a = a.withColumn("round_total", F.col("disclosed_value")).withColumn("inv_count", F.lit(1).cast("long"))
    # Two acquisitions of one target in one year are one deal; a target
    # without a UUID keeps its own acquisition as the deal.
    a = a.withColumn("deal_id", F.coalesce(composite_key("target_uuid", "year"), F.col("acquisition_uuid")))
    return _attach_investor(_attach_links(a, t), t).distinct()


def clean_targets(df: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The secondary vendor's recoded nation overrides the target country, which gives the region."""
    out = df.withColumn("country_ref", recode("country_ref", cfg.secondary_recode))
    out = out.withColumn("target_country", prefer("country_ref", "target_country"))
    return out.withColumn("target_region", region_of("target_country"))


def clean_investors(df: DataFrame) -> DataFrame:
    """Name and country of the parent where there is one, and whether the investor is Chinese."""
    out = df.withColumn("investor_name", prefer("parent_name", "investor_name")).withColumn(
        "investor_country", prefer("parent_country", "investor_country")
    )
    return out.withColumn("china_inv", is_china("investor_country").cast("int"))


def investor_region() -> Column:
    return region_of("investor_country", config.INVESTOR_UNKNOWN_CODES)


def clean_acquisitions(t: Tables, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Cleaned primary acquisitions. Each has one buyer, whose flag is the deal's."""
    return clean_investors(clean_targets(primary_ma_rows(t, cfg), cfg)).withColumn("investor_region", investor_region())


def clean_primary_deals_frame(t: Tables, cfg: StudyConfig = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Cleaned primary venture and acquisition rows."""
    return split_vc_rounds(primary_vc_rounds(t, cfg), equity_investments(t, cfg), t), clean_acquisitions(t, cfg)


def clean_primary_deals(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Primary venture and acquisition rows after scaling, recoding, country override, parent roll-up,
    Chinese-participation flags and regions."""
    vc, ma = clean_primary_deals_frame(Tables(spark, root), cfg)
    cols = [
        "deal_kind", "deal_id", "year", "stage", "target_uuid", "target_url", "target_name", "target_country",
        "target_province", "company_id", "investor_uuid", "investor_name", "investor_country", "investor_province",
        "target_region", "investor_region", "china_inv", "round_total", "disclosed_value", "inv_count",
        "target_valuation",
    ]
    return vc.select(*cols).unionByName(ma.select(*cols))


def impute_deals(
    vc: DataFrame, ma: DataFrame, cfg: StudyConfig = DEFAULT, all_rounds: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Add the disclosed amount, else the stratum median: ``estimated_total`` of rounds, ``estimated_value`` of acquisitions.

    Where ``vc`` is a selection, the medians come from ``all_rounds``.
    """
    vc_i = impute_hierarchical(vc, "round_total", cfg.vc_levels, all_rounds, out="estimated_total", level_col="impute_level")
    ma_i = impute_hierarchical(ma, "disclosed_value", cfg.ma_levels, out="estimated_value", level_col="impute_level")
    return vc_i, ma_i


def estimated_shares(vc: DataFrame) -> DataFrame:
    """Add ``estimated_value`` to a round's investor rows: the disclosed share, else an equal one of the estimate."""
    share = F.coalesce(F.col("disclosed_value"), F.col("estimated_total") / F.col("inv_count"))
    return vc.withColumn("estimated_value", share).drop("estimated_total")


def cut_after_first_acquisition(vc: DataFrame, ma: DataFrame, flag: str | None = None) -> DataFrame:
    """Keep rounds dated up to the year of the target's first acquisition (that year included).

    With ``flag`` every row is kept and the named boolean column says
    whether the rule keeps it.
    """
    first = first_event_year(ma, "target_uuid", "year", "_first_ma").withColumnRenamed("target_uuid", "_fm_uuid")
    out = vc.join(first, vc["target_uuid"] == first["_fm_uuid"], "left")
    keep = F.col("_first_ma").isNull() | F.coalesce(F.col("year") <= F.col("_first_ma"), F.lit(False))
    out = out.withColumn(flag, keep) if flag else out.where(keep)
    return out.drop("_fm_uuid", "_first_ma")


def assemble_ledger(vc: DataFrame, ma: DataFrame, universe: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Restrict both kinds to the universe, which gives the codes, union them and keep the ledger years."""
    codes = universe.select(F.col("url").alias("_u_url"), "application_code").where(F.col("_u_url").isNotNull()).distinct()

    def coded(deals: DataFrame) -> DataFrame:
        rows = deals.join(codes, deals["target_url"] == codes["_u_url"])
        return rows.select(*[F.col(c) if c in rows.columns else F.lit(None).alias(c) for c in LEDGER_COLUMNS])

    out = coded(vc).unionByName(coded(ma))
    lo, hi = cfg.ledger_years
    return year_window(out, "year", lo, hi)


def ledger_frame(t: Tables, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The whole ledger pipeline over one table folder.

    Medians, cut and universe need the rounds only, so just the rounds that
    are left are split among their investors.
    """
    universe = cut_lineage(company_universe_frame(t, cfg))
    rounds, ma = cut_lineage(primary_vc_rounds(t, cfg)), cut_lineage(clean_acquisitions(t, cfg))
    kept = restrict_to(year_window(rounds, "year", *cfg.ledger_years), universe, "target_url", "url")
    vc, ma = impute_deals(cut_after_first_acquisition(kept, ma), ma, cfg, rounds)
    vc = estimated_shares(split_selected_rounds(vc, t))
    return assemble_ledger(vc, ma, universe, cfg)


def build_deal_ledger(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """One deal ledger of AI companies' venture rounds and acquisitions, 2015-2019."""
    return ledger_frame(Tables(spark, root), cfg)


LEDGER_INPUTS = (
    "funding_rounds", "investments", "acquisitions", "organizations", "organization_descriptions", "ipos",
    "applications", "ref_companies", "id_crosswalk",
)

# Materialised ledgers of this process, keyed by session, folder, settings and input fingerprint.
_MATERIALISED: dict = {}


def input_fingerprint(spark: SparkSession, root: str, names=LEDGER_INPUTS) -> tuple:
    """A fingerprint of the input files (path, modification time, length), folded on the executors.

    Only file metadata is read; any rewritten, added or removed file changes it.
    """
    paths = [table_path(root, n) for n in names]
    files = spark.read.format("binaryFile").load(paths).select("path", "modificationTime", "length")
    row = files.agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("path", "modificationTime", "length")).alias("h"),
    ).first()
    return (row["n"], row["h"])


def persisted_ledger(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The ledger materialised in the shared checkpoint folder, for jobs that read it many times.

    Within one session, later calls over unchanged input files reuse the
    materialised ledger instead of building it again.
    """
    key = (id(spark), root, repr(cfg), input_fingerprint(spark, root))
    found = _MATERIALISED.get(key)
    if found is None:
        found = cut_lineage(ledger_frame(Tables(spark, root), cfg))
        _MATERIALISED[key] = found
    return found


def release_ledgers(spark: SparkSession) -> None:
    """Forget the materialised ledgers of this session; the next report builds its ledger anew."""
    for key in [k for k in _MATERIALISED if k[0] == id(spark)]:
        del _MATERIALISED[key]


def _ledger_sql() -> str:
    from dealflow.plans.companies import PRIMARY_AI_COMPANIES_SQL, SECONDARY_AI_COMPANIES_SQL
    from dealflow.plans.deals import EQUITY_SQL_LIST

    region = (
        "CASE WHEN {c} = 'USA' THEN 'USA' WHEN {c} IN ('CHN', 'HKG') THEN 'China' "
        "WHEN {c} IS NULL{u} THEN 'Unknown' ELSE 'ROW' END"
    )
    recode = "CASE {c} WHEN 'CH' THEN 'CHN' WHEN 'US' THEN 'USA' WHEN 'HK' THEN 'HKG' ELSE {c} END"

    def med(name, base, keys):
        nn = " AND ".join(f"{k} IS NOT NULL" for k in keys)
        k = ", ".join(keys)
        return (f"{name} AS (SELECT {k}, median(amount) AS m FROM (SELECT DISTINCT {k}, amount FROM {base} "
                f"WHERE amount IS NOT NULL AND {nn}) GROUP BY ALL)")

    def on(name, keys, alias="b"):
        return " AND ".join(f"{name}.{k} = {alias}.{k}" for k in keys)

    vc_levels = [["year", "tc", "stage"], ["year", "tc"], ["year", "stage"], ["tc", "stage"], ["year"]]
    ma_levels = [["year", "tc"], ["year"]]
    return f"""
WITH listed AS (SELECT DISTINCT org_uuid FROM ipos WHERE org_uuid IS NOT NULL),
eq AS (SELECT DISTINCT * FROM funding_rounds WHERE investment_type IN ({EQUITY_SQL_LIST})
       AND (org_uuid IS NULL OR org_uuid NOT IN (SELECT org_uuid FROM listed))),
n AS (SELECT funding_round_uuid, count(*) AS n FROM investments GROUP BY 1),
p AS (
  SELECT DISTINCT funding_round_uuid, investor_uuid, investor_name, investor_uuid AS ikey FROM investments
  WHERE investor_uuid IS NOT NULL
  UNION ALL
  SELECT funding_round_uuid, investor_uuid, investor_name,
         'NULL:' || funding_round_uuid || ':' || uuid || ':'
           || CAST(row_number() OVER (PARTITION BY funding_round_uuid, uuid) AS VARCHAR)
  FROM investments WHERE investor_uuid IS NULL
),
links AS (
  SELECT x.crunchbase_id AS url, x.company_id, c.nation AS country_ref
  FROM (SELECT DISTINCT crunchbase_id, company_id FROM id_crosswalk WHERE company_id IS NOT NULL AND crunchbase_id IS NOT NULL) x
  LEFT JOIN ref_companies c ON c.company_id = x.company_id
),
dim AS (
  SELECT o.uuid, o.country_code AS own_country, o.region AS own_province, par.name AS parent_name,
         par.country_code AS parent_country
  FROM organizations o LEFT JOIN organizations par ON par.uuid = o.parent_uuid
),
vc0 AS (
  SELECT DISTINCT CAST(year(r.announced_on) AS INTEGER) AS year, 'VC' AS deal_kind, r.uuid AS deal_id,
         r.investment_type AS stage, r.org_uuid AS target_uuid, r.org_name AS target_name, r.country_code AS tc0,
         p.ikey AS investor_uuid, p.investor_name AS name0, r.raised_amount_usd / 1e6 AS round_total,
         r.raised_amount_usd / 1e6 / coalesce(n.n, 1) AS disclosed_value, coalesce(n.n, 1) AS inv_count,
         r.post_money_valuation_usd / 1e6 AS target_valuation, t.cb_url AS target_url, t.region AS target_province,
         l.company_id, l.country_ref, d.parent_name, d.parent_country, d.own_country AS ic0,
         d.own_province AS investor_province
  FROM eq r LEFT JOIN p ON p.funding_round_uuid = r.uuid LEFT JOIN n ON n.funding_round_uuid = r.uuid
  LEFT JOIN organizations t ON t.uuid = r.org_uuid LEFT JOIN links l ON l.url = t.cb_url
  LEFT JOIN dim d ON d.uuid = p.investor_uuid
),
vc1 AS (
  SELECT *, coalesce({recode.format(c='country_ref')}, tc0) AS tc, coalesce(parent_name, name0) AS investor_name,
         coalesce(parent_country, ic0) AS investor_country FROM vc0
),
vc AS (
  SELECT *, max(CASE WHEN investor_country IN ('CHN', 'HKG') THEN 1 ELSE 0 END) OVER (PARTITION BY deal_id) AS china_inv,
         round_total AS amount FROM vc1
),
{", ".join(med(f"v{i}", "vc", lvl) for i, lvl in enumerate(vc_levels, 1))},
vci AS (
  SELECT b.*, coalesce(b.disclosed_value,
         coalesce({", ".join(f"v{i}.m" for i in range(1, 6))}) / b.inv_count) AS estimated_value
  FROM vc b {" ".join(f"LEFT JOIN v{i} ON {on(f'v{i}', lvl)}" for i, lvl in enumerate(vc_levels, 1))}
),
a AS (
  SELECT DISTINCT * FROM acquisitions WHERE year(acquired_on) >= 2013
    AND (acquiree_uuid IS NULL OR acquiree_uuid NOT IN (SELECT org_uuid FROM listed))
),
ma0 AS (
  SELECT DISTINCT CAST(year(a.acquired_on) AS INTEGER) AS year, 'MA' AS deal_kind,
         coalesce(a.acquiree_uuid || '|' || CAST(year(a.acquired_on) AS VARCHAR), a.uuid) AS deal_id,
         CAST(NULL AS VARCHAR) AS stage, a.acquiree_uuid AS target_uuid, a.acquiree_name AS target_name,
         a.acquiree_country_code AS tc0, a.acquirer_uuid AS investor_uuid, a.acquirer_name AS name0,
         a.price_usd / 1e6 AS disclosed_value, a.price_usd / 1e6 AS target_valuation,
         coalesce(t.cb_url, b.cb_url) AS target_url, a.acquiree_region AS target_province, l.company_id, l.country_ref,
         d.parent_name, d.parent_country, a.acquirer_country_code AS ic0, a.acquirer_region AS investor_province,
         a.uuid AS acq
  FROM a LEFT JOIN organizations t ON t.uuid = a.acquiree_uuid LEFT JOIN organizations b ON b.uuid = a.acquirer_uuid
  LEFT JOIN links l ON l.url = coalesce(t.cb_url, b.cb_url) LEFT JOIN dim d ON d.uuid = a.acquirer_uuid
),
ma AS (
  SELECT *, coalesce({recode.format(c='country_ref')}, tc0) AS tc, coalesce(parent_name, name0) AS investor_name,
         coalesce(parent_country, ic0) AS investor_country,
         CASE WHEN coalesce(parent_country, ic0) IN ('CHN', 'HKG') THEN 1 ELSE 0 END AS china_inv,
         disclosed_value AS amount
  FROM ma0
),
{", ".join(med(f"m{i}", "ma", lvl) for i, lvl in enumerate(ma_levels, 1))},
mai AS (
  SELECT b.*, coalesce(b.disclosed_value, m1.m, m2.m) AS estimated_value
  FROM ma b {" ".join(f"LEFT JOIN m{i} ON {on(f'm{i}', lvl)}" for i, lvl in enumerate(ma_levels, 1))}
),
first_ma AS (SELECT target_uuid, min(year) AS fy FROM ma WHERE target_uuid IS NOT NULL GROUP BY 1),
vcc AS (
  SELECT v.* FROM vci v LEFT JOIN first_ma f ON f.target_uuid = v.target_uuid
  WHERE f.fy IS NULL OR v.year <= f.fy
),
pai AS ({PRIMARY_AI_COMPANIES_SQL}),
sai AS ({SECONDARY_AI_COMPANIES_SQL}),
org_codes AS (
  SELECT DISTINCT o.cb_url, ap.application_code FROM organizations o
  JOIN applications ap ON ap.cb_uuid = o.uuid WHERE o.cb_url IS NOT NULL AND ap.application_code IS NOT NULL
),
universe AS (
  SELECT DISTINCT url, application_code FROM (
    SELECT cb_url AS url, application_code FROM pai
    UNION ALL
    SELECT s.crunchbase_id, oc.application_code FROM sai s LEFT JOIN org_codes oc ON oc.cb_url = s.crunchbase_id
  ) WHERE url IS NOT NULL
),
both_kinds AS (
  SELECT year, deal_kind, deal_id, stage, target_url, target_uuid, target_name, tc, target_province, investor_uuid,
         investor_name, investor_country, investor_province, china_inv, disclosed_value, estimated_value,
         target_valuation FROM vcc
  UNION ALL
  SELECT year, deal_kind, deal_id, stage, target_url, target_uuid, target_name, tc, target_province, investor_uuid,
         investor_name, investor_country, investor_province, china_inv, disclosed_value, estimated_value,
         target_valuation FROM mai
)
SELECT k.year, k.deal_kind, k.deal_id, k.stage, k.target_url, k.target_uuid, k.target_name, k.tc AS target_country,
       k.target_province, k.investor_uuid, k.investor_name, k.investor_country, k.investor_province,
       {region.format(c='k.tc', u='')} AS target_region,
       {region.format(c='k.investor_country', u=" OR k.investor_country = 'UN'")} AS investor_region,
       CAST(k.china_inv AS INTEGER) AS china_inv, k.disclosed_value, k.estimated_value, k.target_valuation,
       u.application_code
FROM both_kinds k JOIN universe u ON u.url = k.target_url
WHERE k.year BETWEEN 2015 AND 2019
"""


BUILD_DEAL_LEDGER_SQL = _ledger_sql()
