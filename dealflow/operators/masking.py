"""Pseudonymisation with dense integer codes.

Codes are assigned in the order of a salted SHA-256 of (domain, value), so
they follow neither input order nor value order, and the same input and salt
always give the same codes. A global row number would run in one task;
instead the hash's leading bits pick one of ``buckets`` buckets, each bucket
is ranked on its own, and the bucket's offset is the running size of the
buckets before it (a table of at most domains x buckets rows).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALT = "dealflow-pseudonyms"


def domain_values(sources: Mapping[str, Sequence[tuple[DataFrame, str]]]) -> DataFrame:
    """``(domain, value)`` from the listed columns of each domain."""
    frames = []
    for domain, cols in sources.items():
        for df, c in cols:
            frames.append(df.select(F.lit(domain).alias("domain"), F.col(c).cast("string").alias("value")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def id_dictionary(values: DataFrame, salt: str = DEFAULT_SALT, buckets: int = 4096) -> DataFrame:
    """Dense 0-based codes per domain for the distinct non-NULL values: ``domain, value, code``."""
    if buckets < 1 or buckets > 65536:
        raise ValueError("buckets must be between 1 and 65536")
    v = values.where(F.col("value").isNotNull()).select("domain", "value").distinct()
    h = F.sha2(F.concat_ws("\u001f", F.lit(salt), F.col("domain"), F.col("value")), 256)
    v = v.withColumn("_h", h).withColumn(
        "_b", (F.conv(F.substring("_h", 1, 4), 16, 10).cast("int") % F.lit(buckets)).cast("int")
    )
    sizes = v.groupBy("domain", "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("domain").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    # At most domains x buckets rows, so the broadcast has a fixed bound.
    ranked = v.join(F.broadcast(offsets), ["domain", "_b"], "inner")
    rank = F.row_number().over(Window.partitionBy("domain", "_b").orderBy("_h", "value"))
    return ranked.select("domain", "value", (F.col("_off") + rank - 1).cast("long").alias("code"))


def apply_codes(df: DataFrame, dictionary: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Replace each listed column by its code in the given domain; NULL stays NULL."""
    out = df
    for c, domain in columns.items():
        d = dictionary.where(F.col("domain") == domain).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}")
        )
        out = out.join(d, out[c].cast("string") == d[f"_v_{c}"], "left").drop(c, f"_v_{c}").withColumnRenamed(
            f"_c_{c}", c
        )
    return out


def save_dictionaries(dictionary: DataFrame, path: str, domains: Sequence[str]) -> None:
    """Write the dictionaries of ``domains`` as JSON lines, one folder per domain."""
    dictionary.where(F.col("domain").isin(list(domains))).write.mode("overwrite").partitionBy("domain").json(path)
