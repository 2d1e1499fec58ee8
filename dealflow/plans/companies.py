"""Company selection and linking across the two vendors.

A company is an AI company when its full description (short and long text
joined by a space) contains one of the study's keywords. The primary vendor
keeps never-listed, eligible companies; the secondary vendor keeps
non-public ones and finds their primary URLs through the crosswalk. The
union of both selections, with application codes, is the company universe
the deal ledger is restricted to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.config import DEFAULT, StudyConfig
from dealflow.functions.columns import full_description, keyword_excerpt, keyword_match, normalize_name
from dealflow.operators.frames import union_keys
from dealflow.operators.linking import exclude_listed, resolve_urls
from dealflow.sources.tables import Tables

_KEYWORD_TEMPLATE = (
    "(contains(lower({t}), 'artificial intelligence') OR contains(lower({t}), 'machine learning') OR "
    "contains(lower({t}), 'deep learning') OR contains(lower({t}), 'neural network') OR "
    "contains(lower({t}), 'computer vision') OR contains(lower({t}), 'natural language processing'))"
)


def _kw(text: str) -> str:
    return _KEYWORD_TEMPLATE.format(t=text)


def application_codes(applications: DataFrame) -> DataFrame:
    """Distinct (cb_uuid, application_code) with a code."""
    return applications.where(F.col("application_code").isNotNull()).select("cb_uuid", "application_code").distinct()


def primary_candidates(t: Tables, cfg: StudyConfig = DEFAULT, excerpts: bool = False) -> DataFrame:
    """Primary companies with a long description row and their full text.

    With ``excerpts`` the text is only good for a keyword search, and whole descriptions are not shuffled.
    """
    orgs = t.organizations.where(F.col("primary_role") == "company")
    desc = t.organization_descriptions.select(F.col("uuid").alias("_d_uuid"), "description")
    if excerpts:
        orgs = orgs.withColumn("short_description", keyword_excerpt("short_description", cfg.keywords, end=True))
        desc = desc.withColumn("description", keyword_excerpt("description", cfg.keywords))
    out = orgs.join(desc, orgs["uuid"] == desc["_d_uuid"], "inner").drop("_d_uuid")
    return out.withColumn("full_text", full_description("short_description", "description"))


def primary_selection(t: Tables, cfg: StudyConfig = DEFAULT, excerpts: bool = False) -> DataFrame:
    """Never-listed, eligible primary companies whose full description matches."""
    out = primary_candidates(t, cfg, excerpts)
    eligible = F.col("last_funding_on").isNotNull() | (F.col("status") == "acquired")
    out = out.where(eligible & keyword_match("full_text", cfg.keywords))
    return exclude_listed(out, t.ipos, "uuid")


def primary_ai_rows(t: Tables, cfg: StudyConfig = DEFAULT, excerpts: bool = False) -> DataFrame:
    """The primary selection, one row per company and application code."""
    sel = primary_selection(t, cfg, excerpts).select("uuid", "cb_url", "name", "country_code", "full_text")
    codes = application_codes(t.applications)
    return sel.join(codes, sel["uuid"] == codes["cb_uuid"], "left").drop("cb_uuid")


def primary_ai_companies(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The primary vendor's never-listed, eligible AI companies with application codes."""
    t = Tables(spark, root)
    return primary_ai_rows(t, cfg, excerpts=True).select("uuid", "cb_url", "name", "country_code", "application_code").distinct()


PRIMARY_AI_COMPANIES_SQL = f"""
WITH s AS (
  SELECT o.uuid, o.cb_url, o.name, o.country_code FROM organizations o JOIN organization_descriptions d ON d.uuid = o.uuid
  WHERE o.primary_role = 'company' AND (o.last_funding_on IS NOT NULL OR o.status = 'acquired')
    AND {_kw("(o.short_description || ' ' || d.description)")}
    AND o.uuid NOT IN (SELECT org_uuid FROM ipos WHERE org_uuid IS NOT NULL)
)
SELECT DISTINCT s.uuid, s.cb_url, s.name, s.country_code, a.application_code
FROM s LEFT JOIN (SELECT DISTINCT cb_uuid, application_code FROM applications WHERE application_code IS NOT NULL) a
  ON a.cb_uuid = s.uuid
"""


def uncoded_companies(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Selected primary companies without an application code, with their text, for manual coding."""
    t = Tables(spark, root)
    rows = primary_ai_rows(t, cfg)
    coded = rows.where(F.col("application_code").isNotNull()).select("uuid").distinct()
    return (
        rows.where(F.col("application_code").isNull())
        .join(coded, "uuid", "left_anti")
        .select("uuid", "cb_url", F.col("full_text").alias("description"))
        .distinct()
    )


UNCODED_COMPANIES_SQL = f"""
SELECT DISTINCT o.uuid, o.cb_url, o.short_description || ' ' || d.description AS description
FROM organizations o JOIN organization_descriptions d ON d.uuid = o.uuid
WHERE o.primary_role = 'company' AND (o.last_funding_on IS NOT NULL OR o.status = 'acquired')
  AND {_kw("(o.short_description || ' ' || d.description)")}
  AND o.uuid NOT IN (SELECT org_uuid FROM ipos WHERE org_uuid IS NOT NULL)
  AND o.uuid NOT IN (SELECT cb_uuid FROM applications WHERE application_code IS NOT NULL)
"""


# ------------------------------------------------------------------ secondary


def secondary_text(ref_companies: DataFrame) -> DataFrame:
    return ref_companies.withColumn("full_text", full_description("busdesc_short", "business_desc"))


def secondary_selection(t: Tables, cfg: StudyConfig = DEFAULT, private_only: bool = True) -> DataFrame:
    """Secondary companies whose full description matches, with their URLs.

    ``private_only`` keeps companies whose public status is known and not
    ``P``; the linking view keeps every status.
    """
    comp = secondary_text(t.ref_companies)
    cond = keyword_match("full_text", cfg.keywords)
    if private_only:
        cond = cond & (F.col("pubstatus") != "P")
    return resolve_urls(comp.where(cond), t.id_crosswalk)


def secondary_ai_companies(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The secondary vendor's non-public AI companies with their primary URLs."""
    t = Tables(spark, root)
    return (
        secondary_selection(t, cfg)
        .select("company_id", "company_name", "nation", F.col("url").alias("crunchbase_id"))
        .distinct()
    )


SECONDARY_AI_COMPANIES_SQL = f"""
WITH s AS (
  SELECT * FROM ref_companies WHERE pubstatus <> 'P' AND {_kw("(busdesc_short || ' ' || business_desc)")}
), bc AS (
  SELECT DISTINCT company_id, crunchbase_id FROM id_crosswalk WHERE company_id IS NOT NULL AND crunchbase_id IS NOT NULL
), bp AS (
  SELECT DISTINCT perm_id, crunchbase_id FROM id_crosswalk WHERE perm_id IS NOT NULL AND crunchbase_id IS NOT NULL
)
SELECT DISTINCT s.company_id, s.company_name, s.nation, bc.crunchbase_id FROM s JOIN bc ON bc.company_id = s.company_id
UNION
SELECT DISTINCT s.company_id, s.company_name, s.nation, bp.crunchbase_id FROM s LEFT JOIN bp ON bp.perm_id = s.organization_id
WHERE s.company_id NOT IN (SELECT company_id FROM bc)
"""


def secondary_ai_rows(t: Tables, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The secondary selection with application codes of the primary company at its URL.

    A URL with no coded primary company gives one row with a NULL code.
    """
    sel = secondary_selection(t, cfg)
    org_codes = (
        t.organizations.select(F.col("uuid").alias("_o_uuid"), F.col("cb_url").alias("_o_url"))
        .where(F.col("_o_url").isNotNull())
        .join(application_codes(t.applications), F.col("_o_uuid") == F.col("cb_uuid"), "inner")
        .select("_o_url", "application_code")
        .distinct()
    )
    return sel.join(org_codes, sel["url"] == org_codes["_o_url"], "left").drop("_o_url")


# ------------------------------------------------------------------- linking


def linked_ai_companies(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Both vendors' keyword-matched companies aligned on URL, flagged per vendor.

    Listed companies are kept on both sides. Written as a tagged union and one
    aggregation by URL rather than a full outer join.
    """
    return linked_frame(Tables(spark, root), cfg)


def linked_frame(t: Tables, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """URLs found by either vendor's keyword selection, flagged 1 or NULL per vendor."""
    prim = (
        primary_candidates(t, cfg, excerpts=True)
        .where(F.col("total_funding_usd").isNotNull() & keyword_match("full_text", cfg.keywords))
        .select(F.col("cb_url").alias("cb_url"), F.lit(1).alias("p"), F.lit(None).cast("int").alias("s"))
    )
    sec = secondary_selection(t, cfg, private_only=False).select(
        F.col("url").alias("cb_url"), F.lit(None).cast("int").alias("p"), F.lit(1).alias("s")
    )
    both = prim.unionByName(sec).where(F.col("cb_url").isNotNull())
    return both.groupBy("cb_url").agg(
        F.max("p").cast("int").alias("in_primary"), F.max("s").cast("int").alias("in_secondary")
    )


LINKED_AI_COMPANIES_SQL = f"""
WITH p AS (
  SELECT DISTINCT o.cb_url FROM organizations o JOIN organization_descriptions d ON d.uuid = o.uuid
  WHERE o.primary_role = 'company' AND o.total_funding_usd IS NOT NULL
    AND {_kw("(o.short_description || ' ' || d.description)")} AND o.cb_url IS NOT NULL
), s0 AS (
  SELECT * FROM ref_companies WHERE {_kw("(busdesc_short || ' ' || business_desc)")}
), bc AS (
  SELECT DISTINCT company_id, crunchbase_id FROM id_crosswalk WHERE company_id IS NOT NULL AND crunchbase_id IS NOT NULL
), bp AS (
  SELECT DISTINCT perm_id, crunchbase_id FROM id_crosswalk WHERE perm_id IS NOT NULL AND crunchbase_id IS NOT NULL
), s AS (
  SELECT bc.crunchbase_id AS cb_url FROM s0 JOIN bc ON bc.company_id = s0.company_id
  UNION
  SELECT bp.crunchbase_id FROM s0 JOIN bp ON bp.perm_id = s0.organization_id
  WHERE s0.company_id NOT IN (SELECT company_id FROM bc)
)
SELECT coalesce(p.cb_url, s.cb_url) AS cb_url,
       CASE WHEN p.cb_url IS NOT NULL THEN 1 END AS in_primary,
       CASE WHEN s.cb_url IS NOT NULL THEN 1 END AS in_secondary
FROM p FULL OUTER JOIN (SELECT DISTINCT cb_url FROM s) s ON s.cb_url = p.cb_url
"""


def vendor_only_companies(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """URLs found by exactly one vendor's keyword selection."""
    linked = linked_frame(Tables(spark, root), cfg)
    return linked.where(F.col("in_primary").isNull() | F.col("in_secondary").isNull()).select(
        "cb_url", F.when(F.col("in_primary") == 1, F.lit("primary")).otherwise(F.lit("secondary")).alias("vendor")
    )


VENDOR_ONLY_COMPANIES_SQL = f"""
WITH l AS ({LINKED_AI_COMPANIES_SQL})
SELECT cb_url, CASE WHEN in_primary = 1 THEN 'primary' ELSE 'secondary' END AS vendor
FROM l WHERE in_primary IS NULL OR in_secondary IS NULL
"""


def company_universe_frame(t: Tables, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Distinct (url, application_code) pairs of both selections; the ledger's company set."""
    prim = primary_ai_rows(t, cfg, excerpts=True).select(F.col("cb_url").alias("url"), "application_code")
    sec = secondary_ai_rows(t, cfg).where(F.col("url").isNotNull())
    return union_keys([prim, sec], ["url", "application_code"]).where(F.col("url").isNotNull())


def company_universe(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Union of distinct (URL, application code) pairs of both vendors' AI companies."""
    return company_universe_frame(Tables(spark, root), cfg)


def selected_urls(t: Tables, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Distinct non-NULL URLs of both selections."""
    prim = primary_selection(t, cfg).select(F.col("cb_url").alias("url"))
    sec = secondary_selection(t, cfg).select("url")
    return prim.unionByName(sec).where(F.col("url").isNotNull()).distinct()


def validation_recall(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Share of each expert list's rows that either vendor's selection finds (exact URL match)."""
    t = Tables(spark, root)
    urls = selected_urls(t, cfg).withColumn("_hit", F.lit(1))
    lists = t.expert_lists.select("list_name", "crunchbase_url")
    out = lists.join(urls, lists["crunchbase_url"] == urls["url"], "left")
    return (
        out.groupBy("list_name")
        .agg(F.count(F.lit(1)).alias("listed"), F.count("_hit").alias("found"))
        .withColumn("recall", F.col("found") / F.col("listed"))
    )


VALIDATION_RECALL_SQL = f"""
WITH p AS ({PRIMARY_AI_COMPANIES_SQL}), s AS ({SECONDARY_AI_COMPANIES_SQL}),
u AS (SELECT cb_url AS url FROM p WHERE cb_url IS NOT NULL UNION SELECT crunchbase_id FROM s WHERE crunchbase_id IS NOT NULL)
SELECT list_name, count(*) AS listed, count(u.url) AS found, count(u.url) / count(*) AS recall
FROM expert_lists e LEFT JOIN u ON u.url = e.crunchbase_url GROUP BY list_name
"""


# ------------------------------------------------------------------ keywords


def keyword_company_match(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Which organisations' short or long descriptions mention the keywords, and how many distinct ones."""
    t = Tables(spark, root)
    desc = t.organization_descriptions.select(F.col("uuid").alias("_d_uuid"), "description")
    orgs = t.organizations.select("uuid", "short_description")
    out = orgs.join(desc, orgs["uuid"] == desc["_d_uuid"], "left")
    short = F.lower("short_description")
    long = F.lower("description")
    hits = None
    for kw in cfg.keywords:
        k = kw.lower()
        h = F.when(F.coalesce(F.instr(short, k) > 0, F.lit(False)) | F.coalesce(F.instr(long, k) > 0, F.lit(False)), 1).otherwise(0)
        hits = h if hits is None else hits + h
    return out.select("uuid", (hits > 0).alias("matched"), hits.cast("int").alias("matched_phrases"))


_KW_LIST = ["artificial intelligence", "machine learning", "deep learning", "neural network", "computer vision",
            "natural language processing"]
KEYWORD_COMPANY_MATCH_SQL = (
    "WITH t AS (SELECT o.uuid, lower(o.short_description) AS s, lower(d.description) AS l FROM organizations o "
    "LEFT JOIN organization_descriptions d ON d.uuid = o.uuid), h AS (SELECT uuid, "
    + " + ".join(
        f"(CASE WHEN coalesce(contains(s, '{k}'), false) OR coalesce(contains(l, '{k}'), false) THEN 1 ELSE 0 END)"
        for k in _KW_LIST
    )
    + " AS n FROM t) SELECT uuid, n > 0 AS matched, CAST(n AS INTEGER) AS matched_phrases FROM h"
)


# -------------------------------------------------------------- name matching


def name_match_candidates(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Candidate links for secondary companies missing from the crosswalk, by equal normalised names."""
    t = Tables(spark, root)
    xw = t.id_crosswalk
    by_cid = xw.where(F.col("company_id").isNotNull()).select(F.col("company_id").alias("_cid")).distinct()
    by_perm = xw.where(F.col("perm_id").isNotNull()).select(F.col("perm_id").alias("_pid")).distinct()
    comp = t.ref_companies.select("company_id", "organization_id", "company_name")
    unlinked = comp.join(by_cid, comp["company_id"] == by_cid["_cid"], "left_anti").join(
        by_perm, comp["organization_id"] == by_perm["_pid"], "left_anti"
    )
    left = unlinked.select("company_id", normalize_name("company_name").alias("normalized_name")).where(
        F.col("normalized_name").isNotNull()
    )
    right = (
        t.organizations.where(F.col("primary_role") == "company")
        .select("uuid", normalize_name("name").alias("_n"))
        .where(F.col("_n").isNotNull())
    )
    return (
        left.join(right, left["normalized_name"] == right["_n"], "inner")
        .select("company_id", "uuid", "normalized_name")
        .distinct()
    )
