"""Estimates for undisclosed deal amounts from hierarchical medians.

Undisclosed rounds take the median of the distinct disclosed round sizes of
the finest stratum that applies: (year, country, stage), then (year,
country), (year, stage), (country, stage) and (year). Undisclosed
acquisitions use (year, country) and then (year). Medians are computed over
all companies and years, and estimates never feed a median.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.config import DEFAULT, StudyConfig
from dealflow.functions.columns import to_millions
from dealflow.operators.linking import exclude_listed
from dealflow.operators.medians import distinct_median, grouped_median, impute_hierarchical, leave_one_out
from dealflow.plans.deals import EQUITY_SQL_LIST, equity_rounds
from dealflow.session import cut_lineage
from dealflow.sources.tables import Tables


def _round_frame(t: Tables, cfg: StudyConfig) -> DataFrame:
    return equity_rounds(t.funding_rounds, cfg).select(
        F.col("uuid").alias("round_uuid"),
        F.year("announced_on").alias("year"),
        F.col("country_code").alias("target_country"),
        F.col("investment_type").alias("stage"),
        to_millions("raised_amount_usd", 1).alias("amount"),
    )


def distinct_stratum_medians(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Median disclosed round size per (year, country, round type), over distinct amounts."""
    r = _round_frame(Tables(spark, root), cfg)
    m = distinct_median(r, ["year", "target_country", "stage"], "amount")
    return m.select(
        "year",
        F.col("target_country").alias("country_code"),
        F.col("stage").alias("investment_type"),
        F.col("distinct_amounts").cast("long").alias("distinct_amounts"),
        F.col("median").alias("median_musd"),
    )


DISTINCT_STRATUM_MEDIANS_SQL = f"""
WITH d AS (
  SELECT DISTINCT CAST(year(announced_on) AS INTEGER) AS year, country_code, investment_type,
         raised_amount_usd / 1e6 AS amount
  FROM (SELECT DISTINCT * FROM funding_rounds WHERE investment_type IN ({EQUITY_SQL_LIST}))
  WHERE raised_amount_usd IS NOT NULL AND announced_on IS NOT NULL AND country_code IS NOT NULL
)
SELECT year, country_code, investment_type, count(*) AS distinct_amounts, median(amount) AS median_musd
FROM d GROUP BY ALL
"""


def impute_undisclosed_rounds(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Every equity round with its disclosed size or a hierarchical-median estimate."""
    r = _round_frame(Tables(spark, root), cfg)
    out = impute_hierarchical(r, "amount", cfg.vc_levels, out="estimated_musd")
    return out.select(
        "round_uuid", F.col("amount").alias("disclosed_musd"), "estimated_musd", "level"
    )


def _impute_sql(base: str, levels: list[list[str]]) -> str:
    meds = []
    joins = []
    for i, lvl in enumerate(levels, 1):
        keys = ", ".join(lvl)
        nn = " AND ".join(f"{k} IS NOT NULL" for k in lvl)
        meds.append(
            f"m{i} AS (SELECT {keys}, median(amount) AS med FROM (SELECT DISTINCT {keys}, amount FROM b "
            f"WHERE amount IS NOT NULL AND {nn}) GROUP BY ALL)"
        )
        on = " AND ".join(f"m{i}.{k} = b.{k}" for k in lvl)
        joins.append(f"LEFT JOIN m{i} ON {on}")
    coalesce = ", ".join(f"m{i}.med" for i in range(1, len(levels) + 1))
    case = " ".join(f"WHEN m{i}.med IS NOT NULL THEN {i}" for i in range(1, len(levels) + 1))
    return (
        f"WITH b AS ({base}), " + ", ".join(meds)
        + f" SELECT b.id, b.amount AS disclosed_musd, coalesce(b.amount, {coalesce}) AS estimated_musd, "
        + f"CAST(CASE WHEN b.amount IS NOT NULL THEN 0 {case} END AS INTEGER) AS level FROM b "
        + " ".join(joins)
    )


IMPUTE_UNDISCLOSED_ROUNDS_SQL = _impute_sql(
    f"SELECT DISTINCT uuid AS id, CAST(year(announced_on) AS INTEGER) AS year, country_code AS c, "
    f"investment_type AS s, raised_amount_usd / 1e6 AS amount FROM funding_rounds "
    f"WHERE investment_type IN ({EQUITY_SQL_LIST})",
    [["year", "c", "s"], ["year", "c"], ["year", "s"], ["c", "s"], ["year"]],
).replace("SELECT b.id,", "SELECT b.id AS round_uuid,")


def imputation_backtest(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Error of the estimates for undisclosed rounds, measured on disclosed ones, per level that gave the estimate.

    Each known total is hidden in turn and estimated from all other rounds. Level
    0 counts the rounds that no level could have estimated.
    """
    guessed = cut_lineage(leave_one_out(_round_frame(Tables(spark, root), cfg), cfg.vc_levels, "amount"))
    error = guessed.where("level > 0").select(
        "level", F.abs(F.col("estimate") - F.col("amount")).alias("error"), F.explode(F.expr("sequence(1L, rows)"))
    )
    middle = grouped_median(error, ["level"], "error").select("level", F.col("median").alias("median_abs_error_musd"))
    return (
        guessed.groupBy("level")
        .agg(
            F.sum("rows").alias("rounds"),
            F.sum(F.col("rows") * F.col("amount")).alias("disclosed_musd"),
            F.sum(F.col("rows") * F.col("estimate")).alias("estimated_musd"),
        )
        .join(middle, "level", "left")
    )


_OTHERS_SQL = [
    f"e{i} AS (SELECT b.id, median(DISTINCT o.amount) AS est FROM b JOIN b o ON o.id <> b.id AND "
    + " AND ".join(f"o.{k} = b.{k}" for k in keys)
    + " GROUP BY b.id)"
    for i, keys in enumerate([["y", "c", "s"], ["y", "c"], ["y", "s"], ["c", "s"], ["y"]], 1)
]
IMPUTATION_BACKTEST_SQL = f"""
WITH b AS (
  SELECT DISTINCT uuid AS id, year(announced_on) AS y, country_code AS c, investment_type AS s,
         raised_amount_usd / 1e6 AS amount
  FROM funding_rounds WHERE investment_type IN ({EQUITY_SQL_LIST}) AND raised_amount_usd IS NOT NULL
), {", ".join(_OTHERS_SQL)}, g AS (
  SELECT b.amount, coalesce(e1.est, e2.est, e3.est, e4.est, e5.est) AS est,
         CAST(CASE WHEN e1.est IS NOT NULL THEN 1 WHEN e2.est IS NOT NULL THEN 2 WHEN e3.est IS NOT NULL THEN 3
              WHEN e4.est IS NOT NULL THEN 4 WHEN e5.est IS NOT NULL THEN 5 ELSE 0 END AS INTEGER) AS level
  FROM b LEFT JOIN e1 USING (id) LEFT JOIN e2 USING (id) LEFT JOIN e3 USING (id) LEFT JOIN e4 USING (id)
  LEFT JOIN e5 USING (id)
)
SELECT level, count(*) AS rounds, sum(amount) AS disclosed_musd, sum(est) AS estimated_musd,
       median(abs(est - amount)) AS median_abs_error_musd
FROM g GROUP BY level
"""


def impute_acquisition_values(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Acquisitions from 2013 of never-listed targets with disclosed or estimated prices."""
    t = Tables(spark, root)
    acq = t.acquisitions.where(F.year("acquired_on") >= cfg.extract_from_year).dropDuplicates(["uuid"])
    acq = exclude_listed(acq, t.ipos, "acquiree_uuid").select(
        F.col("uuid").alias("acquisition_uuid"),
        F.year("acquired_on").alias("year"),
        F.col("acquiree_country_code").alias("target_country"),
        to_millions("price_usd", 1).alias("amount"),
    )
    out = impute_hierarchical(acq, "amount", cfg.ma_levels, out="estimated_musd")
    return out.select("acquisition_uuid", F.col("amount").alias("disclosed_musd"), "estimated_musd", "level")


IMPUTE_ACQUISITION_VALUES_SQL = _impute_sql(
    "SELECT DISTINCT uuid AS id, CAST(year(acquired_on) AS INTEGER) AS year, acquiree_country_code AS c, "
    "price_usd / 1e6 AS amount FROM acquisitions WHERE year(acquired_on) >= 2013 AND (acquiree_uuid IS NULL OR "
    "acquiree_uuid NOT IN (SELECT org_uuid FROM ipos WHERE org_uuid IS NOT NULL))",
    [["year", "c"], ["year"]],
).replace("SELECT b.id,", "SELECT b.id AS acquisition_uuid,")
