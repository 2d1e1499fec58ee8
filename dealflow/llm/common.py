"""Helpers shared by the corpus operators: stored tables, gapless positions, bound expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.session import work_dir

# Rows that one bucket of ``with_positions`` holds on average.
BUCKET_ROWS = 20_000


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared working folder and read it back.

    Cuts the lineage: a lost executor rereads the files instead of repeating
    the work that made them.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def with_positions(df: DataFrame, rows: int, by: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Number the rows of each ``by`` group from 0 without gaps, as column ``name``.

    No group has to fit into one task: rows are dealt into hash buckets of
    about ``BUCKET_ROWS`` rows, numbered there, and moved up by the sizes of the
    earlier buckets. ``df`` is read twice and must give the same rows each time.
    ``rows`` is its number of rows.
    """
    buckets = rows // BUCKET_ROWS + 1
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    keys = [*by, "_bucket"]
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(*keys).agg(F.count("*").alias("_n"))
    offsets = sizes.select(*keys, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    numbered = dealt.withColumn("_place", place)
    return (
        numbered.join(offsets, keys)
        .withColumn(name, (F.col("_offset") + F.col("_place")).cast("long"))
        .drop("_bucket", "_offset", "_place")
    )
