"""Publishing a named set of result tables together."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def write_reports(reports: Mapping[str, DataFrame], root: str, fmt: str = "parquet") -> dict[str, str]:
    """Write each table to ``<root>/<name>`` (Parquet or CSV); returns the paths written."""
    paths = {}
    for name, df in reports.items():
        path = f"{root.rstrip('/')}/{name}"
        w = df.write.mode("overwrite")
        if fmt == "csv":
            w.option("header", True).option("escape", '"').csv(path)
        else:
            w.parquet(path)
        paths[name] = path
    return paths
