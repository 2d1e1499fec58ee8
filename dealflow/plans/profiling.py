"""Profiles of the raw tables: empty columns, candidate keys and duplicates.

These checks report on data quality without stopping a run; each returns a
small table that a refresh job stores next to its extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealflow.config import DEFAULT, StudyConfig
from dealflow.operators.quality import duplicate_keys, duplicate_rows, empty_columns as empty_columns_of, likely_key
from dealflow.operators.linking import stack
from dealflow.sources.tables import RAW_COLUMNS, RAW_TABLES, Tables


def empty_columns(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Columns of each raw table that hold no value at all."""
    t = Tables(spark, root)
    return stack([empty_columns_of(t[name], name) for name in RAW_TABLES])


EMPTY_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{tbl}' AS table_name, '{c}' AS column_name FROM {tbl} HAVING count({c}) = 0"
    for tbl in RAW_TABLES
    for c, _ in RAW_COLUMNS[tbl]
)


def likely_key_column(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """For each raw table, the column with the most distinct values and whether it is a unique key."""
    t = Tables(spark, root)
    return stack([likely_key(t[name], name) for name in RAW_TABLES])


LIKELY_KEY_COLUMN_SQL = (
    "WITH p AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{tbl}' AS table_name, {i} AS pos, '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values, "
        f"count(*) AS row_count, count({c}) AS non_null FROM {tbl}"
        for tbl in RAW_TABLES
        for i, (c, _) in enumerate(RAW_COLUMNS[tbl])
    )
    + "\n), r AS (SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY distinct_values DESC, pos) AS rn FROM p)\n"
    "SELECT table_name, column_name, distinct_values, row_count,\n"
    "       distinct_values = row_count AND non_null = row_count AS is_unique FROM r WHERE rn = 1"
)


def duplicate_rows_report(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Every row that occurs more than once in the raw funding rounds and investments tables."""
    t = Tables(spark, root)
    return duplicate_rows(t.funding_rounds, "funding_rounds").unionByName(duplicate_rows(t.investments, "investments"))


DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{tbl}' AS table_name, uuid AS row_uuid, count(*) AS copies FROM {tbl} "
    f"GROUP BY {', '.join(c for c, _ in RAW_COLUMNS[tbl])} HAVING count(*) >= 2"
    for tbl in ("funding_rounds", "investments")
)


def duplicate_keys_report(spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Crosswalk URLs that link to more than one distinct record once exact repeats are removed."""
    t = Tables(spark, root)
    return duplicate_keys(t.id_crosswalk.select("crunchbase_id", "perm_id", "company_id"), "crunchbase_id")


DUPLICATE_KEYS_REPORT_SQL = """
WITH d AS (SELECT DISTINCT crunchbase_id, perm_id, company_id FROM id_crosswalk),
n AS (SELECT crunchbase_id, count(*) AS n_records FROM d GROUP BY crunchbase_id HAVING count(*) >= 2)
SELECT d.crunchbase_id, d.perm_id, d.company_id, n.n_records FROM d JOIN n ON n.crunchbase_id = d.crunchbase_id
"""
