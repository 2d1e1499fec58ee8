"""Table profiling: empty columns, candidate keys and duplicates.

Each check is one or two aggregations; none collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.operators.linking import sieve


def empty_columns(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, column_name)`` for every column that is NULL in every row."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)])
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("n")) for i, c in enumerate(df.columns)]
    long = counts.select(F.explode(F.array(*cells)).alias("t"))
    return long.where(F.col("t.n") == 0).select(F.lit(table_name).alias("table_name"), F.col("t.column_name"))


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: position, distinct non-NULL values, non-NULL count and the table's row count.

    One aggregation: Spark expands the rows once per distinct aggregate and
    deduplicates (column, value) pairs map-side before the final count.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for i, c in enumerate(cols):
        aggs.append(F.count(F.col(f"`{c}`")).alias(f"nn{i}"))
        aggs.append(F.count_distinct(F.col(f"`{c}`")).alias(f"d{i}"))
    totals = df.agg(*aggs)
    cells = [
        F.struct(
            F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.col(f"d{i}").alias("distinct_values"),
            F.col("row_count"), F.col(f"nn{i}").alias("non_null"),
        )
        for i, c in enumerate(cols)
    ]
    return totals.select(F.explode(F.array(*cells)).alias("t")).select("t.*").withColumn("table_name", F.lit(table_name))


def likely_key(df: DataFrame, table_name: str) -> DataFrame:
    """The column with the most distinct values (leftmost on a tie) and whether it is a unique key."""
    prof = column_profile(df, table_name)
    best = prof.groupBy("table_name").agg(
        F.max_by(F.struct("position", "column_name", "distinct_values", "row_count", "non_null"),
                 F.struct("distinct_values", -F.col("position"))).alias("b")
    )
    b = F.col("b")
    return best.select(
        "table_name",
        b["column_name"].alias("column_name"),
        b["distinct_values"].alias("distinct_values"),
        b["row_count"].alias("row_count"),
        ((b["distinct_values"] == b["row_count"]) & (b["non_null"] == b["row_count"])).alias("is_unique"),
    )


def possible_copies(df: DataFrame) -> DataFrame:
    """All rows that occur more than once, and a few others.

    Only a hash of each row is shuffled to find them. ``df`` is read twice.
    """
    hashed = df.withColumn("_row", F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]))
    repeated = hashed.groupBy("_row").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    return sieve(hashed, "_row", repeated, "_row").drop("_row")


def duplicate_rows(df: DataFrame, table_name: str, id_col: str = "uuid") -> DataFrame:
    """Every row that occurs more than once (NULL equal to NULL), with its number of copies."""
    g = possible_copies(df).groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") >= 2).select(
        F.lit(table_name).alias("table_name"), F.col(id_col).alias("row_uuid"), "copies"
    )


def duplicate_keys(df: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """Rows, after removing exact repeats, whose key is shared with another row; with ``n_records``."""
    key = [key] if isinstance(key, str) else list(key)
    rows = df.distinct()
    counts = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") >= 2)
    cond = [rows[k].eqNullSafe(counts[k]) for k in key]
    return rows.join(counts, cond, "inner").select(rows["*"], counts["n_records"])
