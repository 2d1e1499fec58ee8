"""Region-by-year tables for readers who hold only a published, pseudonymised deal file.

The file has one row per deal and investor of all private companies. Identifiers
and names are integer codes; amounts, years and regions stay readable. The tables
have one row per combination of factors and one column per year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.config import DEFAULT, StudyConfig
from dealflow.functions.columns import region_of
from dealflow.operators.masking import apply_codes, domain_values
from dealflow.operators.masking import id_dictionary as build_dictionary
from dealflow.plans import deals, imputation
from dealflow.plans.companies import application_codes
from dealflow.plans.masked import compare_rows
from dealflow.plans.reports import SLICE_NAMES, drilldowns
from dealflow.session import cut_lineage, work_dir
from dealflow.sources.csv import read_csv, write_csv
from dealflow.sources.tables import read_table

# Disclosed millions of USD above which a row also counts as large.
LARGE_MUSD = 100
CODED = {"deal": "deal", "investor_uuid": "uuid", "target_uuid": "uuid", "investor_name": "name"}
FILE_SCHEMA = (
    "year int, kind string, target_region string, china_inv int, disclosed double, estimated double, "
    "deal bigint, investor_uuid bigint, target_uuid bigint, investor_name bigint"
)
FACTORS = ("scope", "statistic", "kind", "china_inv", "target_region")


SLICE_SCHEMA = (
    "year int, deal_kind string, target_country string, target_region string, application_code int, china_inv int, "
    "disclosed double, estimated double, deal bigint, investor_uuid bigint"
)


def all_deals(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Venture rounds per investor and acquisitions of the study years, with the columns of the published file."""
    places = read_table(spark, root, "funding_rounds").select(F.col("uuid").alias("round_uuid"), "country_code").distinct()
    flags = deals.china_round_flag(spark, root, cfg)
    totals = imputation.impute_undisclosed_rounds(spark, root, cfg).select("round_uuid", "estimated_musd")
    rounds = deals.primary_round_investments(spark, root, cfg)
    rounds = rounds.join(places.join(flags, "round_uuid").join(totals, "round_uuid"), "round_uuid", "left").select(
        "year", F.lit("VC").alias("kind"), region_of("country_code").alias("target_region"), "china_inv",
        F.col("country_code").alias("target_country"), F.col("share_musd").alias("disclosed"),
        (F.col("estimated_musd") / F.greatest(F.lit(1), "n_investor_rows")).alias("estimated"),
        F.col("round_uuid").alias("deal"), "investor_uuid", F.col("org_uuid").alias("target_uuid"), "investor_name",
    )
    regions = deals.acquisition_regions(spark, root, cfg).select("acquisition_uuid", "target_region", "china_inv")
    countries = read_table(spark, root, "acquisitions").select(
        F.col("uuid").alias("acquisition_uuid"), F.col("acquiree_country_code").alias("target_country")
    )
    regions = regions.join(countries.distinct(), "acquisition_uuid")
    prices = imputation.impute_acquisition_values(spark, root, cfg).select("acquisition_uuid", "estimated_musd")
    bought = deals.primary_acquisition_deals(spark, root, cfg)
    bought = bought.join(regions.join(prices, "acquisition_uuid"), "acquisition_uuid", "left").select(
        "year", F.lit("MA").alias("kind"), "target_region", "china_inv", "target_country",
        F.col("value_musd").alias("disclosed"),
        F.col("estimated_musd").alias("estimated"),
        F.concat("target_uuid", F.lit("|"), F.col("year").cast("string")).alias("deal"), "investor_uuid", "target_uuid",
        F.lit(None).cast("string").alias("investor_name"),
    )
    return rounds.unionByName(bought).where(F.col("year").between(*cfg.ledger_years))


def publish_deals(ledger: DataFrame, path: str, schema: str = FILE_SCHEMA) -> DataFrame:
    """Write the deals as CSV files in the folder ``path``, with codes for identifiers and names.

    Returns the dictionary of the codes, which is not for publication.
    """
    columns = [c.split()[0] for c in schema.split(", ")]
    coded = {column: domain for column, domain in CODED.items() if column in columns}
    domains: dict[str, list] = {}
    for column, domain in coded.items():
        domains.setdefault(domain, []).append((ledger, column))
    codes = cut_lineage(build_dictionary(domain_values(domains)))
    write_csv(apply_codes(ledger, codes, coded).select(*columns), path)
    return codes


def region_year_tables(spark: SparkSession, path: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The tables from the published files alone, sorted by their factors, with a column for each year.

    ``kind`` and ``china_inv`` are also given as "all". A year without deals
    counts 0; the mean of undisclosed deals only is NULL.
    """
    scopes = F.when(F.col("disclosed") > LARGE_MUSD, F.array(F.lit("all"), F.lit("large"))).otherwise(F.array(F.lit("all")))
    rows = read_csv(spark, path, FILE_SCHEMA).withColumn("scope", F.explode(scopes))
    rows = rows.withColumn("kind", F.explode(F.array("kind", F.lit("all"))))
    rows = rows.withColumn("china_inv", F.explode(F.array(F.col("china_inv").cast("string"), F.lit("all"))))
    cells = rows.groupBy("scope", "kind", "china_inv", "target_region", "year").agg(
        F.coalesce(F.sum("disclosed"), F.lit(0.0)).alias("disclosed"),
        F.coalesce(F.sum("estimated"), F.lit(0.0)).alias("estimated"),
        F.count_distinct("deal").cast("double").alias("deals"),
        F.avg("disclosed").alias("mean"),
    )
    cells = cells.unpivot(
        ["scope", "kind", "china_inv", "target_region", "year"], ["disclosed", "estimated", "deals", "mean"], "statistic", "value"
    ).where("statistic != 'mean' OR china_inv = 'all'")
    first, last = cfg.ledger_years
    years = {f"y{y}": F.col("year") == y for y in range(first, last + 1)}
    values = [F.when(F.count_if(own) == 0, 0.0).otherwise(F.max(F.when(own, F.col("value")))).alias(y) for y, own in years.items()]
    return cells.groupBy(*FACTORS).agg(*values).where(F.coalesce(*years).isNotNull()).orderBy(*FACTORS)


def masked_ledger_reports(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Publish the pseudonymised deals and build the region-by-year tables from the published files."""
    path = work_dir(spark, "published_deals")
    publish_deals(cut_lineage(all_deals(spark, root, cfg)), path)
    return region_year_tables(spark, path, cfg)


def numbered_slices(ledger: DataFrame) -> DataFrame:
    """The rows behind the twelve drill-down questions, with the question's number as ``slice``."""
    numbers = F.create_map(*[F.lit(x) for k, name in enumerate(SLICE_NAMES, 1) for x in (name, k)])
    return drilldowns(ledger).withColumn("slice", numbers[F.col("slice")])


def masked_drilldown_slices(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Rows behind the drill-down questions from the published files alone, proven equal to those of the original deals.

    Fails if a single row differs, repetitions included.
    """
    codes = application_codes(read_table(spark, root, "applications")).withColumnRenamed("cb_uuid", "target_uuid")
    ledger = all_deals(spark, root, cfg).withColumnRenamed("kind", "deal_kind").join(codes, "target_uuid", "left")
    ledger = cut_lineage(ledger)
    path = work_dir(spark, "published_slices")
    dictionary = publish_deals(ledger, path, SLICE_SCHEMA)
    found = cut_lineage(numbered_slices(read_csv(spark, path, SLICE_SCHEMA)))
    original = apply_codes(numbered_slices(ledger), dictionary, {"deal": "deal", "investor_uuid": "uuid"})
    wrong = compare_rows(original.select(*found.columns), found, "slice").where("mismatches > 0").collect()
    if wrong:
        raise ValueError(f"slices of the published deals differ from the originals: {wrong}")
    return found.select(
        "slice", F.col("deal").alias("deal_code"), F.col("investor_uuid").alias("investor_code"), "year",
        F.col("deal_kind").alias("kind"), "target_country", "target_region", "application_code", "china_inv",
        F.col("disclosed").alias("disclosed_musd"), F.col("estimated").alias("estimated_musd"),
    )


_REGION = """CASE WHEN country_code = 'USA' THEN 'USA' WHEN country_code IN ('CHN', 'HKG') THEN 'China'
             WHEN country_code IS NULL THEN 'Unknown' ELSE 'ROW' END"""
_YEARS = ", ".join(
    f"CASE WHEN count(*) FILTER (year = {y}) = 0 THEN 0 ELSE max(value) FILTER (year = {y}) END AS y{y}"
    for y in range(2015, 2020)
)

MASKED_LEDGER_REPORTS_SQL = f"""
WITH ledger AS (
  SELECT p.year, 'VC' AS kind, {_REGION} AS region, c.china_inv, p.share_musd AS disclosed,
         i.estimated_musd / greatest(1, c.n_investor_rows) AS estimated, p.round_uuid AS deal
  FROM ({deals.PRIMARY_ROUND_INVESTMENTS_SQL}) p
  LEFT JOIN (SELECT DISTINCT uuid, country_code FROM funding_rounds) f ON f.uuid = p.round_uuid
  LEFT JOIN ({deals.CHINA_ROUND_FLAG_SQL}) c ON c.round_uuid = p.round_uuid
  LEFT JOIN ({imputation.IMPUTE_UNDISCLOSED_ROUNDS_SQL}) i ON i.round_uuid = p.round_uuid
  UNION ALL
  SELECT a.year, 'MA', r.target_region, r.china_inv, a.value_musd, i.estimated_musd, a.target_uuid || ' in ' || a.year
  FROM ({deals.PRIMARY_ACQUISITION_DEALS_SQL}) a
  LEFT JOIN ({deals.ACQUISITION_REGIONS_SQL}) r ON r.acquisition_uuid = a.acquisition_uuid
  LEFT JOIN ({imputation.IMPUTE_ACQUISITION_VALUES_SQL}) i ON i.acquisition_uuid = a.acquisition_uuid
),
scoped AS (SELECT 'all' AS scope, * FROM ledger UNION ALL SELECT 'large', * FROM ledger WHERE disclosed > 100),
cells AS (
  SELECT scope, CASE grouping(kind) WHEN 1 THEN 'all' ELSE kind END AS kind,
         CASE grouping(china_inv) WHEN 1 THEN 'all' ELSE CAST(china_inv AS VARCHAR) END AS china_inv,
         region AS target_region, year, coalesce(sum(disclosed), 0) AS disclosed, coalesce(sum(estimated), 0) AS estimated,
         count(DISTINCT deal) AS deals, avg(disclosed) AS mean
  FROM scoped WHERE year BETWEEN 2015 AND 2019 GROUP BY scope, region, year, CUBE (kind, china_inv)
),
long AS (
  SELECT *, 'disclosed' AS statistic, disclosed AS value FROM cells
  UNION ALL SELECT *, 'estimated', estimated FROM cells
  UNION ALL SELECT *, 'deals', deals FROM cells
  UNION ALL SELECT *, 'mean', mean FROM cells WHERE china_inv = 'all'
),
wide AS (SELECT scope, statistic, kind, china_inv, target_region, {_YEARS} FROM long GROUP BY ALL)
SELECT * FROM wide WHERE coalesce(y2015, y2016, y2017, y2018, y2019) IS NOT NULL
"""
