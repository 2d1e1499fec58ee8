"""Splitting deal totals among participants, and round-level flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ordered_positions(
    df: DataFrame, group: Sequence[str], order: str, out: str = "position", prefix: int = 3
) -> DataFrame:
    """1-based position of each row within its group, ordered by the text column ``order``.

    No group is sorted in one task: rows are bucketed by the leading
    ``prefix`` characters of ``order`` (which preserves the order), each
    (group, bucket) is ranked on its own, and a bucket's offset is the running
    size of the group's earlier buckets. Ties (equal rows) are numbered in
    any order.
    """
    group = list(group)
    b = F.substring(F.col(order), 1, prefix)
    keyed = df.withColumn("_bucket", b)
    sizes = keyed.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    ranked = keyed.join(offsets, group + ["_bucket"], "inner")
    rank = F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(order))
    return ranked.withColumn(out, (F.col("_offset") + rank).cast("long")).drop("_bucket", "_offset")


def participants_per_round(investments: DataFrame, round_key: str = "funding_round_uuid") -> DataFrame:
    """Distinct participants of each round with the round's participant-row count.

    Returns ``round_key, investor_uuid, investor_name, investor_key, n`` where ``n`` counts
    every investment row of the round, repeats included. Identified investors
    appear once per distinct (uuid, name); a row with a NULL investor is never
    merged with another, so each such row (and each repeat of it) stays and
    gets the deterministic key ``NULL:<round>:<investment uuid>:<copy>``.

    Every step is a partial aggregation (by round, by round and investor), so a round holding a large share of all
    investments is never gathered in one task.
    """
    inv = investments.select(round_key, "uuid", "investor_uuid", "investor_name")
    n = inv.groupBy(round_key).agg(F.count(F.lit(1)).alias("n"))
    # One aggregation for both kinds: only anonymous investors are told apart by their investment.
    anonymous = F.col("investor_uuid").isNull()
    parts = inv.groupBy(round_key, "investor_uuid", "investor_name", F.when(anonymous, F.col("uuid")).alias("_investment")).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    parts = parts.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.when(anonymous, F.col("_copies").cast("int")).otherwise(1))))
    placeholder = F.concat(
        F.lit("NULL:"), F.col(round_key), F.lit(":"), F.col("_investment"), F.lit(":"), F.col("_copy").cast("string")
    )
    key = F.coalesce("investor_uuid", placeholder).alias("investor_key")
    return parts.select(round_key, "investor_uuid", "investor_name", key).join(n, round_key, "inner")


def split_among(deals: DataFrame, participants: DataFrame, deal_key: str, part_key: str, amount: str) -> DataFrame:
    """One row per deal and participant, each taking amount / n.

    A deal without participants keeps one row (NULL participant columns) and
    the whole amount; ``n`` is then 1.
    """
    out = deals.join(participants, deals[deal_key] == participants[part_key], "left")
    n = F.coalesce(F.col("n"), F.lit(1)).cast("long")
    return out.withColumn("n", n).withColumn("share", F.col(amount) / F.col("n"))


def placeholder_keys(investments: DataFrame, round_key: str = "funding_round_uuid") -> DataFrame:
    """Give each unidentified investor row a deterministic key.

    ``investor_key`` is the investor UUID when present, else
    ``NULL:<round>:<k>`` with k the 1-based position of the row among the
    round's distinct NULL-investor rows ordered by investment UUID.
    """
    rows = investments.dropDuplicates(["uuid"])
    named = rows.where(F.col("investor_uuid").isNotNull()).select(
        F.col("uuid").alias("investment_uuid"), round_key, F.col("investor_uuid").alias("investor_key")
    )
    anon = ordered_positions(rows.where(F.col("investor_uuid").isNull()), [round_key], "uuid", "_k").select(
        F.col("uuid").alias("investment_uuid"),
        round_key,
        F.concat(F.lit("NULL:"), F.col(round_key), F.lit(":"), F.col("_k").cast("string")).alias("investor_key"),
    )
    return named.unionByName(anon)


def split_repeated_total(df: DataFrame, keys: Sequence[str], amount: str, out: str) -> DataFrame:
    """Divide a total repeated on every detail row by the rows that repeat it.

    ``keys`` identify the total; every input row counts, repeats included.
    The count is a partial aggregation joined back on the keys (NULL keys
    match), so a large group is never gathered in one task.
    """
    keys = list(keys)
    k = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    k = k.select(*[F.col(c).alias(f"_k_{c}") for c in keys], "_rows")
    cond = [df[c].eqNullSafe(k[f"_k_{c}"]) for c in keys]
    joined = df.join(k, cond, "inner")
    return joined.withColumn(out, F.col(amount) / F.col("_rows")).drop("_rows", *[f"_k_{c}" for c in keys])


def propagate_flag(df: DataFrame, flag: str, key: str, out: str | None = None) -> DataFrame:
    """Mark every row of a group with the group's maximum flag (aggregated, then joined back)."""
    out = out or flag
    g = df.groupBy(F.col(key).alias("_pf_key")).agg(F.max(flag).alias("_pf"))
    joined = df.join(g, df[key].eqNullSafe(g["_pf_key"]), "left").drop("_pf_key")
    if out in df.columns:
        joined = joined.drop(out)
    return joined.withColumnRenamed("_pf", out)
