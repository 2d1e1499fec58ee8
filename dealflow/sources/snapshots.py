"""Dated snapshots of tables, with a latest copy.

Layout under a snapshot root::

    dated/<table>/snapshot_date=<yyyy-mm-dd>/part-*.parquet
    latest/<table>/part-*.parquet

Writing a snapshot replaces that day's folder only, so a rerun on the same
day does not add rows. The latest copy is rewritten whenever the snapshot
written is the newest one, so it always equals the snapshot with the greatest
date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.sources.tables import Tables


def _dated(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/dated/{name}"


def _latest(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/latest/{name}"


def snapshot_dates(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Distinct snapshot dates stored for ``name`` (reads only partition values)."""
    return spark.read.parquet(_dated(root, name)).select("snapshot_date").distinct()


def write_snapshot(df: DataFrame, root: str, name: str, as_of: _dt.date) -> int:
    """Store ``df`` as the ``as_of`` snapshot of ``name``; returns the rows stored."""
    spark = df.sparkSession
    day = as_of.isoformat()
    path = f"{_dated(root, name)}/snapshot_date={day}"
    df.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    newest = snapshot_dates(spark, root, name).agg(F.max("snapshot_date")).first()[0]
    if newest is None or str(newest) <= day:
        stored.write.mode("overwrite").parquet(_latest(root, name))
    return stored.count()


def read_snapshot(spark: SparkSession, root: str, name: str, as_of: _dt.date | None = None) -> DataFrame:
    """The latest snapshot of ``name``, or the newest one taken on or before ``as_of``."""
    if as_of is None:
        return spark.read.parquet(_latest(root, name))
    dated = spark.read.option("basePath", _dated(root, name)).parquet(_dated(root, name))
    day = F.lit(as_of.isoformat()).cast("date")
    newest = dated.where(F.col("snapshot_date") <= day).agg(F.max("snapshot_date")).first()[0]
    return dated.where(F.col("snapshot_date") == F.lit(newest)).drop("snapshot_date")


class SnapshotTables(Tables):
    """Raw tables read from a snapshot root instead of a table folder."""

    def __init__(self, spark: SparkSession, root: str, as_of: _dt.date | None = None):
        super().__init__(spark, root)
        self.as_of = as_of

    def __getitem__(self, name: str) -> DataFrame:
        return read_snapshot(self.spark, self.root, name, self.as_of)
