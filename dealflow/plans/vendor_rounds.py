"""Both vendors' funding rounds compared one by one.

The vendors number their rounds independently and date them differently, so a
round of one vendor finds its counterpart in the other's list by company, date
and total. A company is the same when the crosswalk links it; a link may join
several companies on either side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.config import DEFAULT, StudyConfig
from dealflow.operators.linking import crosswalk_urls_by_company
from dealflow.plans.deals import EQUITY_SQL_LIST, equity_rounds
from dealflow.sources.tables import Tables

# Rounds further apart than this are never the same.
MAX_DAYS = 365
# Totals that differ by more (in USD) are taken for different ones.
TOLERANCE_USD = 500_000.0


def primary_rounds_by_company(t: Tables, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Equity rounds of the primary vendor, once for every secondary company that the crosswalk links."""
    links = t.organizations.select(F.col("uuid").alias("org_uuid"), F.col("cb_url").alias("url")).join(
        crosswalk_urls_by_company(t.id_crosswalk), "url"
    )
    rounds = equity_rounds(t.funding_rounds, cfg).select(
        F.col("uuid").alias("round_uuid"), "org_uuid", "announced_on", "raised_amount_usd"
    )
    return rounds.join(links.select("org_uuid", "company_id").distinct(), "org_uuid").drop("org_uuid")


def secondary_rounds(t: Tables) -> DataFrame:
    """Distinct rounds of the secondary vendor, with totals in USD."""
    return t.ref_rounds.dropDuplicates(["round_no"]).select(
        "round_no", "company_id", "closed_on", (F.col("round_total") * 1000).alias("total_usd")
    )


def _cell(value: Column, width: float) -> Column:
    return F.floor(value / width)


def match_rounds(
    primary: DataFrame, secondary: DataFrame, tolerance_usd: float = TOLERANCE_USD, max_days: int = MAX_DAYS
) -> DataFrame:
    """Pairs of rounds of one company that are near in date and total.

    Dates and totals are dealt into cells, so wide that a partner lies in the
    same or a neighbouring cell; the secondary rounds are copied into all nine.
    Only rounds that share a cell are compared, however many a company has.
    """
    days, usd = max_days + 1, max(2 * tolerance_usd, 1.0)
    left = primary.where("announced_on IS NOT NULL AND raised_amount_usd IS NOT NULL").select(
        "company_id",
        "round_uuid",
        "announced_on",
        "raised_amount_usd",
        _cell(F.unix_date("announced_on"), days).alias("date_cell"),
        _cell(F.col("raised_amount_usd"), usd).alias("total_cell"),
    )
    around = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    right = (
        secondary.where("closed_on IS NOT NULL AND total_usd IS NOT NULL")
        .withColumn("date_cell", F.explode(F.transform(around, lambda k: _cell(F.unix_date("closed_on"), days) + k)))
        .withColumn("total_cell", F.explode(F.transform(around, lambda k: _cell(F.col("total_usd"), usd) + k)))
    )
    apart = F.datediff("closed_on", "announced_on")
    difference = F.col("raised_amount_usd") - F.col("total_usd")
    return (
        left.join(right, ["company_id", "date_cell", "total_cell"])
        .select("round_uuid", "round_no", apart.alias("days_apart"), difference.alias("difference_usd"))
        .where((F.abs("days_apart") <= max_days) & (F.abs("difference_usd") <= tolerance_usd))
        .distinct()
    )


def vendor_round_matches(
    spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT, tolerance_usd: float = TOLERANCE_USD
) -> DataFrame:
    """Rounds of both vendors that are of one company, at most a year apart and about equal in total."""
    t = Tables(spark, root)
    return match_rounds(primary_rounds_by_company(t, cfg), secondary_rounds(t), tolerance_usd)


_ROUNDS_SQL = f"""
p AS (
  SELECT DISTINCT f.uuid AS round_uuid, x.company_id, f.announced_on, f.raised_amount_usd
  FROM funding_rounds f LEFT JOIN organizations o ON o.uuid = f.org_uuid
  LEFT JOIN id_crosswalk x ON x.crunchbase_id = o.cb_url
  WHERE f.investment_type IN ({EQUITY_SQL_LIST})
), s AS (SELECT DISTINCT round_no, company_id, closed_on, round_total FROM ref_rounds),
near AS (
  SELECT DISTINCT p.round_uuid, s.round_no, CAST(s.closed_on - p.announced_on AS INTEGER) AS days_apart,
         p.raised_amount_usd - s.round_total * 1000 AS difference_usd
  FROM p JOIN s ON s.company_id = p.company_id AND abs(s.closed_on - p.announced_on) <= 365
), matched AS (SELECT * FROM near WHERE abs(difference_usd) <= 500000)
"""
VENDOR_ROUND_MATCHES_SQL = f"WITH {_ROUNDS_SQL} SELECT * FROM matched"


def only_counterparts(gaps: DataFrame, candidates: DataFrame, max_days: int = MAX_DAYS) -> DataFrame:
    """Pairs ``round_uuid, round_no`` of one company and near in date where neither has another choice.

    Rounds are first counted by company and day. A window over the days then
    gives the number of partners within reach, so no round is ever compared with
    all others of its company, and a window holds one row a day at most.
    """
    gap_days = gaps.groupBy("company_id", F.col("announced_on").alias("day")).agg(F.count("*").alias("gaps"))
    candidate_days = candidates.groupBy("company_id", F.col("closed_on").alias("day")).agg(
        F.count("*").alias("candidates"), F.min("round_no").alias("round_no")
    )
    near = Window.partitionBy("company_id").orderBy(F.unix_date("day")).rangeBetween(-max_days, max_days)
    days = (
        gap_days.unionByName(candidate_days, allowMissingColumns=True)
        .where("day IS NOT NULL")
        .select(
            "company_id",
            "day",
            F.sum("gaps").over(near).alias("gaps"),
            F.sum("candidates").over(near).alias("candidates"),
            F.min("round_no").over(near).alias("round_no"),
        )
        .distinct()
    )
    # A gap may belong to several companies, a candidate belongs to one.
    single = (
        gaps.withColumnRenamed("announced_on", "day")
        .join(days, ["company_id", "day"])
        .groupBy("round_uuid")
        .agg(F.sum("candidates").alias("candidates"), F.min("round_no").alias("round_no"))
        .where("candidates = 1")
    )
    free = candidates.select("company_id", F.col("closed_on").alias("day"), F.col("round_no").alias("_no")).join(
        days.where("gaps = 1").select("company_id", "day"), ["company_id", "day"]
    )
    return single.join(free, F.col("round_no") == F.col("_no"), "left_semi").select("round_uuid", "round_no")


def vendor_filled_round_totals(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Every equity round's total, undisclosed ones filled from the secondary vendor where no doubt is possible.

    A secondary round that already agrees with a disclosed one is no candidate. A
    gap is filled when it has a single candidate and is that candidate's only gap.
    """
    t = Tables(spark, root)
    linked, secondary = primary_rounds_by_company(t, cfg), secondary_rounds(t)
    gaps = linked.where("raised_amount_usd IS NULL").select("round_uuid", "company_id", "announced_on")
    taken = match_rounds(linked, secondary).select("round_no")
    candidates = secondary.where("total_usd IS NOT NULL").join(taken, "round_no", "left_anti")
    filled = only_counterparts(gaps, candidates).join(candidates.select("round_no", "total_usd"), "round_no")
    own = F.col("raised_amount_usd")
    return (
        equity_rounds(t.funding_rounds, cfg)
        .select(F.col("uuid").alias("round_uuid"), "raised_amount_usd")
        .join(filled, "round_uuid", "left")
        .select(
            "round_uuid",
            (F.coalesce(own, "total_usd") / 1e6).alias("total_musd"),
            F.when(own.isNotNull(), "primary").when(F.col("round_no").isNotNull(), "secondary").otherwise("none").alias("source"),
            "round_no",
        )
    )


VENDOR_FILLED_ROUND_TOTALS_SQL = f"""
WITH {_ROUNDS_SQL},
c AS (
  SELECT DISTINCT n.round_uuid, n.round_no, s.round_total FROM near n JOIN s ON s.round_no = n.round_no
  WHERE s.round_total IS NOT NULL AND n.round_no NOT IN (SELECT round_no FROM matched)
    AND n.round_uuid IN (SELECT round_uuid FROM p WHERE raised_amount_usd IS NULL)
), u AS (
  SELECT * FROM c QUALIFY count(*) OVER (PARTITION BY round_uuid) = 1 AND count(*) OVER (PARTITION BY round_no) = 1
), r AS (SELECT DISTINCT round_uuid, raised_amount_usd FROM p)
SELECT r.round_uuid, coalesce(r.raised_amount_usd / 1e6, u.round_total / 1000) AS total_musd,
       CASE WHEN r.raised_amount_usd IS NOT NULL THEN 'primary' WHEN u.round_no IS NOT NULL THEN 'secondary' ELSE 'none' END
         AS source, u.round_no
FROM r LEFT JOIN u ON u.round_uuid = r.round_uuid
"""
