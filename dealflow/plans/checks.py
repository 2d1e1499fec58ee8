"""Run checks: identical report tables and per-stage run statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.config import DEFAULT, StudyConfig
from dealflow.operators.linking import stack
from dealflow.plans import companies as C
from dealflow.plans import deals as D
from dealflow.plans import reports as R
from dealflow.plans.ledger import (
    assemble_ledger,
    clean_acquisitions,
    cut_after_first_acquisition,
    estimated_shares,
    impute_deals,
    persisted_ledger,
    primary_vc_rounds,
    split_vc_rounds,
)
from dealflow.session import cut_lineage
from dealflow.sources.tables import Tables


def identical_pairs(reports: DataFrame, family: str, tolerance: float = 1e-9) -> DataFrame:
    """Pairs of tables in a long report frame with equal labels and values.

    Sums that were added in another order differ in their last digits, so values
    are equal when they differ by at most ``tolerance`` of their size. Only
    tables with the same labels and about the same total are compared row by row.
    """
    labels = [c for c in reports.columns if c not in ("report", "value")]
    prints = reports.groupBy("report").agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64(F.to_json(F.struct(*labels)))).alias("h"),
        F.coalesce(F.sum(F.abs("value")), F.lit(0.0)).alias("size"),
    )

    def close(x: str, y: str) -> Column:
        return F.abs(F.col(x) - F.col(y)) <= tolerance * F.greatest(F.abs(x), F.abs(y))

    a = prints.withColumnsRenamed({"report": "report_a", "size": "size_a"})
    b = prints.withColumnsRenamed({"report": "report_b", "size": "size_b"})
    pairs = a.join(b, ["n", "h"]).where((F.col("report_a") < F.col("report_b")) & close("size_a", "size_b"))
    left = reports.withColumnsRenamed({"report": "report_a", "value": "a"})
    right = reports.withColumnsRenamed({"report": "report_b", "value": "b"} | {c: f"b_{c}" for c in labels})
    same = [F.col(c).eqNullSafe(F.col(f"b_{c}")) for c in labels]
    rows = pairs.select("report_a", "report_b", "n").join(left, "report_a")
    rows = rows.join(right.withColumnRenamed("report_b", "_b"), [F.col("report_b") == F.col("_b"), *same])
    equal = F.count_if((F.col("a").isNull() & F.col("b").isNull()) | close("a", "b"))
    return (
        rows.groupBy("report_a", "report_b", "n")
        .agg(equal.alias("equal"))
        .where("equal = n")
        .select(F.lit(family).alias("family"), "report_a", "report_b", F.col("n").alias("rows"))
    )


def identical_reports(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Pairs of published report tables with equal labels and values, within each report family."""
    ledger = persisted_ledger(spark, root, cfg)
    fams = {
        "main": R.main_reports(ledger),
        "large": R.large_deal_reports_frame(ledger, cfg),
        "application": R.application_reports_frame(ledger, cfg),
    }
    return stack([identical_pairs(cut_lineage(df), name) for name, df in fams.items()])


def _measures(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """All ``measures`` of ``df`` in one aggregation, one row each; a key is stage and metric with a dot between."""
    names = [name.split(".") for name in measures]
    values = df.agg(*[value.cast("double").alias(f"v{i}") for i, value in enumerate(measures.values())])
    cells = [
        F.struct(F.lit(stage).alias("stage"), F.lit(metric).alias("metric"), F.col(f"v{i}").alias("value"))
        for i, (stage, metric) in enumerate(names)
    ]
    return values.select(F.inline(F.array(*cells)))


def stage_metrics(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per-stage run statistics: extract sizes, unmatched IDs, missing amounts and rows cut by each rule."""
    t = Tables(spark, root)
    vc, mai = impute_deals(cut_lineage(primary_vc_rounds(t, cfg)), cut_lineage(clean_acquisitions(t, cfg)), cfg)
    rows_by_investor = split_vc_rounds(cut_after_first_acquisition(vc, mai, flag="_kept"), D.equity_investments(t, cfg), t)
    measured = ["year", "target_url", "disclosed_value", "estimated_value", "_kept"]
    flagged = cut_lineage(estimated_shares(rows_by_investor).select(*measured))
    vc_cut = flagged.where("_kept").drop("_kept")
    sec_ai = C.secondary_selection(t, cfg)
    universe = cut_lineage(C.company_universe_frame(t, cfg))
    ledger = assemble_ledger(vc_cut, mai, universe, cfg)
    sec_rounds = D.secondary_rounds(t, cfg)
    sec_flagged = D.keep_before_last_merger(sec_rounds, D.merger_years(t, cfg), flag="_kept")
    und = F.col("disclosed_value").isNull()
    kept = F.col("_kept")
    no_estimate = F.col("estimated_value").isNull()
    no_url = F.when(F.col("url").isNull(), F.col("company_id"))
    rows = F.count(F.lit(1))
    parts = [
        _measures(C.primary_ai_rows(t, cfg, excerpts=True), {"extract.primary_ai_company_rows": rows}),
        _measures(sec_ai, {
            "extract.secondary_ai_company_rows": rows,
            "linking.secondary_companies_without_url": F.count_distinct(no_url),
            "linking.secondary_companies": F.count_distinct("company_id"),
        }),
        _measures(C.linked_frame(t, cfg), {"extract.linked_companies": rows}),
        _measures(flagged, {
            "extract.primary_round_rows": rows,
            "imputation.round_rows_undisclosed_before": F.count_if(und),
            "imputation.round_rows_unestimated_after": F.count_if(no_estimate),
            "cut.primary_round_rows_kept": F.count_if(kept),
            "cut.primary_round_rows_cut": F.count_if(~kept),
        }),
        _measures(mai, {
            "extract.primary_acquisition_rows": rows,
            "imputation.acquisitions_undisclosed_before": F.count_if(und),
            "imputation.acquisitions_unestimated_after": F.count_if(no_estimate),
        }),
        _measures(sec_flagged, {
            "extract.secondary_round_rows": rows,
            "cut.secondary_round_rows_kept": F.count_if(kept),
            "cut.secondary_round_rows_cut": F.count_if(~kept),
        }),
        _measures(D.secondary_acquisitions(t, cfg), {"extract.secondary_acquisition_rows": rows}),
        _measures(universe, {"universe.company_code_pairs": rows}),
        _measures(ledger, {"ledger.rows": rows}),
    ]
    return stack(parts)
