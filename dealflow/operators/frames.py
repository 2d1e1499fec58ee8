"""Small frame-level operators: conforming schemas, deduplication, windows on years and set differences."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def conform(df: DataFrame, mapping: Mapping[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Select and rename columns to a common schema: ``mapping`` is target name -> source column.

    Columns listed in ``keep`` pass unchanged; a source column that is absent
    becomes a NULL of string type.
    """
    cols = [F.col(c) for c in keep]
    for target, source in mapping.items():
        cols.append((F.col(source) if source in df.columns else F.lit(None).cast("string")).alias(target))
    return df.select(*cols)


def dedupe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows over ``cols`` (all columns by default), NULL equal to NULL."""
    return (df if cols is None else df.select(*cols)).distinct()


def year_window(df: DataFrame, col: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Rows whose year lies in [lo, hi] (either end open when None); NULL years are dropped."""
    cond = F.col(col).isNotNull()
    if lo is not None:
        cond = cond & (F.col(col) >= lo)
    if hi is not None:
        cond = cond & (F.col(col) <= hi)
    return df.where(cond)


def only_in(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL keys of ``a`` that ``b`` lacks."""
    ka = a.select(F.col(key).alias("k")).where(F.col("k").isNotNull()).distinct()
    kb = b.select(F.col(key).alias("k")).where(F.col("k").isNotNull())
    return ka.join(kb, "k", "left_anti").withColumnRenamed("k", key)


def union_keys(frames: Sequence[DataFrame], cols: Sequence[str]) -> DataFrame:
    """Distinct union of the key columns of several frames."""
    out = None
    for f in frames:
        part = f.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out.distinct()
