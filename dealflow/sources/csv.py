"""CSV exchange that loses nothing.

Writing quotes a value only when it needs it, doubles embedded quotes,
keeps leading and trailing spaces and writes NULL as an empty unquoted field
and the empty string as ``""``. Reading uses a declared schema (never
inference), multi-line records, and a NUL-character null marker, so that the
empty unquoted field reads as NULL and ``""`` as the empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_NULL_MARKER = "\u0000"


def write_csv(df: DataFrame, path: str, shards: int | None = None, mode: str = "overwrite") -> None:
    """Export ``df`` as CSV files with a header row into the folder ``path``.

    ``shards`` fixes the number of files; by default each partition writes one.
    """
    out = df if shards is None else df.repartition(shards)
    (
        out.write.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read every CSV file under ``path`` (a folder, a file or a glob) with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", _NULL_MARKER)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_shards(spark: SparkSession, pattern: str, schema: str) -> DataFrame:
    """Combine the CSV shards of one export (a glob such as ``.../extract_*.csv``) into one table."""
    return read_csv(spark, pattern, schema)
