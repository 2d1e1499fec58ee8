"""Ownership chains and vendor-identifier entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.config import DEFAULT, StudyConfig
from dealflow.functions.columns import normalize_name, recode, region_of
from dealflow.operators.graph import connected_components, follow_parents
from dealflow.sources.tables import Tables


def ultimate_parent(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Each organisation's top of its ownership chain, the steps taken and whether a cycle stopped it."""
    t = Tables(spark, root)
    out = follow_parents(t.organizations.select("uuid", "parent_uuid"))
    return out.select(
        F.col("id").alias("uuid"), F.col("ultimate").alias("ultimate_uuid"), F.col("hops").cast("int").alias("hops"),
        "in_cycle",
    )


ULTIMATE_PARENT_SQL = """
WITH RECURSIVE o AS (SELECT DISTINCT uuid, parent_uuid FROM organizations),
nx AS (SELECT o.uuid, p.uuid AS nxt FROM o LEFT JOIN (SELECT DISTINCT uuid FROM o) p ON p.uuid = o.parent_uuid),
walk(start, cur, hops, path) AS (
  SELECT uuid, uuid, 0, [uuid] FROM o
  UNION ALL
  SELECT w.start, n.nxt, w.hops + 1, list_append(w.path, n.nxt)
  FROM walk w JOIN nx n ON n.uuid = w.cur
  WHERE n.nxt IS NOT NULL AND NOT list_contains(w.path, n.nxt)
),
last AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY start ORDER BY hops DESC) = 1)
SELECT l.start AS uuid, l.cur AS ultimate_uuid, CAST(l.hops AS INTEGER) AS hops,
       coalesce(n.nxt IS NOT NULL AND list_contains(l.path, n.nxt), false) AS in_cycle
FROM last l LEFT JOIN nx n ON n.uuid = l.cur
"""


def identifier_edges(t: Tables) -> DataFrame:
    """Undirected edges between the text labels of vendor identifiers that one record connects."""
    xw = t.id_crosswalk.select(
        F.concat(F.lit("u:"), F.col("crunchbase_id")).alias("u"),
        F.concat(F.lit("c:"), F.col("company_id").cast("string")).alias("c"),
        F.concat(F.lit("o:"), F.col("perm_id").cast("string")).alias("o"),
    )
    rc = t.ref_companies.select(
        F.concat(F.lit("c:"), F.col("company_id").cast("string")).alias("c"),
        F.concat(F.lit("o:"), F.col("organization_id").cast("string")).alias("o"),
    )
    return (
        xw.select(F.col("u").alias("a"), F.col("c").alias("b"))
        .unionByName(xw.select(F.col("u").alias("a"), F.col("o").alias("b")))
        .unionByName(xw.select(F.col("c").alias("a"), F.col("o").alias("b")))
        .unionByName(rc.select(F.col("c").alias("a"), F.col("o").alias("b")))
    )


def identifier_nodes(t: Tables) -> DataFrame:
    xw = t.id_crosswalk
    rc = t.ref_companies
    frames = [
        xw.select(F.concat(F.lit("u:"), F.col("crunchbase_id")).alias("node")),
        xw.select(F.concat(F.lit("c:"), F.col("company_id").cast("string")).alias("node")),
        xw.select(F.concat(F.lit("o:"), F.col("perm_id").cast("string")).alias("node")),
        rc.select(F.concat(F.lit("c:"), F.col("company_id").cast("string")).alias("node")),
        rc.select(F.concat(F.lit("o:"), F.col("organization_id").cast("string")).alias("node")),
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.where(F.col("node").isNotNull()).distinct()


def company_entity_clusters(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Group all vendor identifiers that the crosswalk and company records connect into entities."""
    t = Tables(spark, root)
    labels = connected_components(identifier_edges(t), identifier_nodes(t))
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster").select("node", "cluster", "cluster_size")


def judge_links(links: DataFrame, organizations: DataFrame, companies: DataFrame) -> DataFrame:
    """Whether the two sides of each link agree in name and region, and how many partners each has.

    ``links`` has distinct ``crunchbase_id, company_id``; ``organizations`` has
    ``url, name, region`` (several may share a URL) and ``companies`` has
    ``company_id, company_name, company_region``, names normalised. A link agrees
    if any organisation at the URL does. The verdict is NULL where nothing can be
    compared; an unknown region is NULL on either side.
    """
    compared = (
        links.where("crunchbase_id IS NOT NULL")
        .join(organizations.withColumnRenamed("url", "crunchbase_id"), "crunchbase_id")
        .join(companies, "company_id")
        .groupBy("crunchbase_id", "company_id")
        .agg(
            F.max(F.coalesce(F.col("name") == F.col("company_name"), F.lit(False))).alias("names_agree"),
            F.max(F.col("region") == F.col("company_region")).alias("regions_agree"),
        )
    )
    of_url = links.where("crunchbase_id IS NOT NULL").groupBy("crunchbase_id").agg(F.count(F.lit(1)).alias("companies_of_url"))
    of_company = links.groupBy("company_id").agg(F.count("crunchbase_id").alias("urls_of_company"))
    return (
        links.join(compared, ["crunchbase_id", "company_id"], "left")
        .join(of_url, "crunchbase_id", "left")
        .join(of_company, "company_id")
        .select("crunchbase_id", "company_id", "names_agree", "regions_agree", "companies_of_url", "urls_of_company")
    )


def crosswalk_link_audit(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Every company link between the vendors with what speaks for and against it."""
    t = Tables(spark, root)
    links = t.id_crosswalk.where("company_id IS NOT NULL").select("crunchbase_id", "company_id").distinct()
    organizations = t.organizations.where("cb_url IS NOT NULL").select(
        F.col("cb_url").alias("url"),
        normalize_name("name").alias("name"),
        F.when(F.col("country_code").isNotNull(), region_of("country_code")).alias("region"),
    )
    country = recode("nation", cfg.secondary_recode)
    companies = t.ref_companies.select(
        "company_id",
        normalize_name("company_name").alias("company_name"),
        F.when(country != "UN", region_of(country)).alias("company_region"),
    )
    return judge_links(links, organizations, companies)


_NAME_SQL = "trim(regexp_replace(lower({0}), '\\s+', ' ', 'g'))"
# Lower case stands for full case folding, which differs for a few letters only.
CROSSWALK_LINK_AUDIT_SQL = f"""
WITH l AS (SELECT DISTINCT crunchbase_id, company_id FROM id_crosswalk WHERE company_id IS NOT NULL),
c AS (
  SELECT company_id, {_NAME_SQL.format('company_name')} AS name,
         CASE WHEN nation IN ('US', 'USA') THEN 'USA' WHEN nation IN ('CH', 'CHN', 'HK', 'HKG') THEN 'China'
              WHEN nation <> 'UN' THEN 'ROW' END AS region
  FROM ref_companies
), o AS (
  SELECT cb_url, {_NAME_SQL.format('name')} AS name,
         CASE WHEN country_code = 'USA' THEN 'USA' WHEN country_code IN ('CHN', 'HKG') THEN 'China'
              WHEN country_code IS NOT NULL THEN 'ROW' END AS region
  FROM organizations
), j AS (
  SELECT l.crunchbase_id, l.company_id, bool_or(o.name = c.name) AS names_agree, bool_or(o.region = c.region) AS regions_agree
  FROM l LEFT JOIN c ON c.company_id = l.company_id LEFT JOIN o ON o.cb_url = l.crunchbase_id GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY crunchbase_id) AS companies_of_url, count(*) OVER (PARTITION BY company_id) AS urls_of_company
FROM j
"""
