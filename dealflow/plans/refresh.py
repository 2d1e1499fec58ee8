"""Refresh jobs: freezing raw tables, running the extracts, exporting and the full analysis.

``freeze_sources`` snapshots the twelve raw tables (the crosswalk gains the
primary UUID of each URL). ``refresh_extracts`` runs the seven analysis
extracts against the latest snapshot, stores dated and latest copies, exports
them as CSV and profiles each. ``full_analysis`` runs the study end to end
and publishes every result table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.config import DEFAULT, StudyConfig
from dealflow.operators.quality import duplicate_rows, empty_columns, likely_key
from dealflow.plans import companies as C
from dealflow.plans import deals as D
from dealflow.plans import reconcile as REC
from dealflow.plans import reports as R
from dealflow.plans.ledger import ledger_frame
from dealflow.plans.masked import SAVED_DOMAINS, mask_ledger
from dealflow.operators.masking import save_dictionaries
from dealflow.session import work_dir
from dealflow.sources.csv import read_csv, write_csv
from dealflow.sources.reports import write_reports
from dealflow.sources.snapshots import SnapshotTables, write_snapshot
from dealflow.sources.tables import RAW_TABLES, Tables, ddl_schema


def _today() -> _dt.date:
    return _dt.datetime.now(_dt.timezone.utc).date()


def crosswalk_with_uuid(crosswalk: DataFrame, organizations: DataFrame) -> DataFrame:
    """Each crosswalk row paired with every organisation whose URL equals its ``crunchbase_id``.

    A row with no match is kept once with a NULL ``cb_uuid``.
    """
    orgs = organizations.select(F.col("cb_url").alias("_o_url"), F.col("uuid").alias("cb_uuid")).where(
        F.col("_o_url").isNotNull()
    )
    return crosswalk.join(orgs, crosswalk["crunchbase_id"] == orgs["_o_url"], "left").drop("_o_url")


def freeze_sources(t: Tables, out: str, as_of: _dt.date) -> DataFrame:
    """Snapshot every raw table under ``out``; one row per table with the rows written."""
    rows = []
    for name in RAW_TABLES:
        df = t[name]
        if name == "id_crosswalk":
            df = crosswalk_with_uuid(df, t.organizations)
        rows.append((name, as_of, write_snapshot(df, out, name, as_of)))
    return t.spark.createDataFrame(rows, "table_name string, snapshot_date date, row_count bigint")


def freeze_raw_snapshots(
    spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT, out: str | None = None, as_of: _dt.date | None = None
) -> DataFrame:
    """Freeze every raw table as a dated snapshot and as the latest copy."""
    return freeze_sources(Tables(spark, root), out or work_dir(spark, "snapshots"), as_of or _today())


INVESTMENTS_SCHEMA = ddl_schema("investments")


def csv_extract_roundtrip(
    spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT, out: str | None = None, shards: int = 4
) -> DataFrame:
    """Export the investments as sharded CSV with a header and read every shard back with the declared schema."""
    path = out or work_dir(spark, "investments_csv")
    write_csv(Tables(spark, root).investments, path, shards=shards)
    return read_csv(spark, path, INVESTMENTS_SCHEMA)


def extracts(t: Tables, cfg: StudyConfig = DEFAULT) -> dict[str, DataFrame]:
    """The seven analysis extracts over one set of raw tables."""
    return {
        "primary_ai_companies": C.primary_ai_rows(t, cfg, excerpts=True).drop("full_text"),
        "secondary_ai_companies": C.secondary_ai_rows(t, cfg).drop("full_text"),
        "linked_ai_companies": C.linked_frame(t, cfg),
        "primary_rounds": D.split_primary_rounds(t, cfg),
        "primary_acquisitions": D.primary_acquisitions(t, cfg),
        "secondary_rounds": D.secondary_rounds(t, cfg),
        "secondary_acquisitions": D.secondary_acquisitions(t, cfg),
    }


def refresh_extracts(t: Tables, out: str, as_of: _dt.date, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Run, store (dated and latest), export and profile each extract; one summary row per extract."""
    spark = t.spark
    summaries = []
    for name, df in extracts(t, cfg).items():
        n = write_snapshot(df, f"{out}/extracts", name, as_of)
        stored = SnapshotTables(spark, f"{out}/extracts")[name]
        write_csv(stored, f"{out}/csv/{name}")
        key_col = "uuid" if "uuid" in stored.columns else stored.columns[0]
        prof = likely_key(stored, name).join(
            empty_columns(stored, name).groupBy("table_name").agg(F.count(F.lit(1)).alias("empty_columns")),
            "table_name", "left",
        ).join(
            duplicate_rows(stored, name, key_col).groupBy("table_name").agg(
                F.sum(F.col("copies") - 1).alias("duplicate_rows")
            ),
            "table_name", "left",
        )
        summaries.append(
            prof.select(
                F.col("table_name").alias("extract"),
                F.lit(as_of).alias("snapshot_date"),
                F.lit(n).cast("long").alias("rows"),
                F.col("column_name").alias("likely_key"),
                F.col("is_unique").alias("key_unique"),
                F.coalesce(F.col("empty_columns"), F.lit(0)).cast("long").alias("empty_columns"),
                F.coalesce(F.col("duplicate_rows"), F.lit(0)).cast("long").alias("duplicate_rows"),
            )
        )
    out_df = summaries[0]
    for s in summaries[1:]:
        out_df = out_df.unionByName(s)
    return out_df


def refresh_analysis_extracts(
    spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT, out: str | None = None, as_of: _dt.date | None = None
) -> DataFrame:
    """Freeze the raw tables, then run, store, export and profile the seven extracts on the latest snapshot."""
    out = out or work_dir(spark, "refresh")
    as_of = as_of or _today()
    freeze_sources(Tables(spark, root), f"{out}/raw", as_of)
    return refresh_extracts(SnapshotTables(spark, f"{out}/raw"), out, as_of, cfg)


def full_analysis(t: Tables, out: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Build the ledger, publish every report, reconcile the vendors and export the masked ledger."""
    spark = t.spark
    ledger_path = f"{out}/ledger"
    ledger_frame(t, cfg).write.mode("overwrite").parquet(ledger_path)
    ledger = spark.read.parquet(ledger_path)
    overlap_path = f"{out}/overlap_deals"
    REC.overlap_deals_frame(t, cfg).write.mode("overwrite").parquet(overlap_path)
    overlap = spark.read.parquet(overlap_path)
    joint_path = f"{out}/company_year_comparison"
    REC.company_year_comparison_frame(t, cfg).write.mode("overwrite").parquet(joint_path)
    joint = spark.read.parquet(joint_path)
    reports = {
        "main_reports": R.main_reports(ledger),
        "large_deal_reports": R.large_deal_reports_frame(ledger, cfg),
        "application_reports": R.application_reports_frame(ledger, cfg),
        "deal_size_reports": R.deal_size_reports_frame(ledger),
        "stage_flow_reports": R.stage_flow_reports_frame(ledger),
        "country_reports": R.country_reports_frame(ledger),
        "exposure_reports": R.exposure_reports_frame(ledger),
        "disclosure_reports": R.disclosure_reports_frame(ledger),
        "imputed_means": R.imputed_means_frame(ledger),
        "missing_value_summary": R.missing_value_summary_frame(ledger),
        "drilldown_slices": R.drilldowns(ledger),
        "ledger_coverage": R.ledger_coverage_frame(ledger, C.secondary_selection(t, cfg)),
        "overlap_reports": REC.overlap_reports_frame(overlap),
        "reconciliation_summary": REC.reconciliation_summary_frame(joint, cfg),
    }
    paths = write_reports(reports, f"{out}/reports")
    masked, dictionary = mask_ledger(ledger)
    write_csv(masked, f"{out}/masked_ledger")
    save_dictionaries(dictionary, f"{out}/dictionaries", SAVED_DOMAINS)
    written = {"ledger": ledger_path, "overlap_deals": overlap_path, "company_year_comparison": joint_path, **paths}
    rows = [(name, path, spark.read.parquet(path).count()) for name, path in written.items()]
    rows.append(("masked_ledger", f"{out}/masked_ledger", masked.count()))
    return spark.createDataFrame(rows, "output string, path string, rows bigint")


def full_analysis_run(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT, out: str | None = None) -> DataFrame:
    """The whole study from raw tables to published reports and the masked ledger."""
    return full_analysis(Tables(spark, root), out or work_dir(spark, "analysis"), cfg)
