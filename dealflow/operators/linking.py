"""Joins that link deals, companies and investors.

Every join here is an equi-join; Spark chooses broadcast, shuffle-hash or
sort-merge at run time (adaptive execution converts a join to a broadcast only
when the measured side is under the broadcast threshold, and splits skewed
partitions of sort-merge joins).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.functions.columns import col

# Bitmaps of 4 KB in which wanted keys are marked.
SIEVE = 1024


def listed_companies(ipos: DataFrame) -> DataFrame:
    """Distinct non-NULL organisation UUIDs that ever had an IPO."""
    return ipos.select(F.col("org_uuid").alias("_listed_uuid")).where(F.col("_listed_uuid").isNotNull()).distinct()


def exclude_listed(df: DataFrame, ipos: DataFrame, key: str) -> DataFrame:
    """Remove rows whose company ever listed; rows with a NULL key stay.

    Written as a left anti join, so NULL IPO keys are ignored instead of
    voiding the whole test as ``NOT IN`` would.
    """
    listed = listed_companies(ipos)
    return df.join(listed, df[key] == listed["_listed_uuid"], "left_anti")


def sieve(df: DataFrame, key: str, wanted: DataFrame, wanted_key: str) -> DataFrame:
    """The rows of ``df`` whose key is in ``wanted``, and a few others.

    The keys are marked in ``SIEVE`` bitmaps of 4 KB each, chosen by hash, which
    are small enough to go to every task. So most rows that an exact join would
    drop after a shuffle are never shuffled. Beyond some ten million wanted keys
    the bitmaps fill up and hold back less.
    """

    def bit(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(SIEVE * 32_768))

    def bucket(name: str) -> Column:
        return F.floor(bit(name) / 32_768).cast("int")

    def place(name: str) -> Column:
        return F.pmod(bit(name), F.lit(32_768))

    maps = wanted.select(bucket(wanted_key).alias("_bucket"), place(wanted_key).alias("_place")).groupBy("_bucket")
    maps = maps.agg(F.bitmap_construct_agg("_place").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place(key) / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = df.join(F.broadcast(maps), bucket(key) == F.col("_bucket"))
    return marked.where(F.bit_get(byte, F.pmod(place(key), F.lit(8)).cast("int")) == 1).select(*[F.col(f"`{c}`") for c in df.columns])


def restrict_to(df: DataFrame, universe: DataFrame, key: str, universe_key: str) -> DataFrame:
    """Keep rows whose key is in the universe (NULL keys never match).

    The universe is read twice, so one that takes work should be stored. Most other rows are dropped before the shuffle.
    """
    u = universe.select(F.col(universe_key).alias("_u_key")).where(F.col("_u_key").isNotNull())
    near = sieve(df, key, u, "_u_key")
    # An inner join with distinct keys, as Spark would move a semi-join before the sieve.
    u = u.distinct()
    return near.join(u, near[key] == u["_u_key"]).select(*df.columns)


def investor_dimension(organizations: DataFrame) -> DataFrame:
    """Per organisation: its own country and province and its direct parent's name and country.

    One hop only: the parent's own parent is never followed. Built once at
    the size of the organisation table, so that the large fact tables join it
    a single time.
    """
    own = organizations.select(
        F.col("uuid").alias("dim_uuid"),
        F.col("country_code").alias("own_country"),
        F.col("region").alias("own_province"),
        F.col("parent_uuid").alias("dim_parent_uuid"),
    )
    parent = organizations.select(
        F.col("uuid").alias("_p_uuid"),
        F.col("name").alias("parent_name"),
        F.col("country_code").alias("parent_country"),
    )
    # Few organisations are parents.
    parent = sieve(parent, "_p_uuid", own.where(F.col("dim_parent_uuid").isNotNull()), "dim_parent_uuid")
    return own.join(parent, own["dim_parent_uuid"] == parent["_p_uuid"], "left").drop("_p_uuid")


def roll_up_parent(df: DataFrame, organizations: DataFrame, key: str, name_col: str) -> DataFrame:
    """Add ``parent_uuid``, ``rolled_name`` and ``rolled_country`` for the organisation in ``key``.

    The name falls back to ``name_col`` and the country to the organisation's
    own; the two fall back independently.
    """
    dim = investor_dimension(organizations)
    out = df.join(dim, df[key] == dim["dim_uuid"], "left")
    return (
        out.withColumn("parent_uuid", F.col("dim_parent_uuid"))
        .withColumn("rolled_name", F.coalesce(F.col("parent_name"), col(name_col)))
        .withColumn("rolled_country", F.coalesce(F.col("parent_country"), F.col("own_country")))
        .drop("dim_uuid", "dim_parent_uuid")
    )


def crosswalk_urls_by_company(crosswalk: DataFrame) -> DataFrame:
    """Distinct (company_id, url) links with both sides present."""
    return (
        crosswalk.where(F.col("company_id").isNotNull() & F.col("crunchbase_id").isNotNull())
        .select("company_id", F.col("crunchbase_id").alias("url"))
        .distinct()
    )


def crosswalk_urls_by_perm(crosswalk: DataFrame) -> DataFrame:
    """Distinct (perm_id, url) links with both sides present."""
    return (
        crosswalk.where(F.col("perm_id").isNotNull() & F.col("crunchbase_id").isNotNull())
        .select("perm_id", F.col("crunchbase_id").alias("url"))
        .distinct()
    )


def resolve_urls(companies: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Add ``url`` to secondary-vendor companies.

    The company-ID links win; only a company with none of them is resolved
    through its organisation ID. A company with several links gets one row per
    link, and one with none a single row with a NULL URL.
    """
    by_company = crosswalk_urls_by_company(crosswalk)
    by_perm = crosswalk_urls_by_perm(crosswalk)
    direct = companies.join(by_company, "company_id", "inner")
    rest = companies.join(by_company.select("company_id").distinct(), "company_id", "left_anti")
    via_perm = rest.join(by_perm, rest["organization_id"] == by_perm["perm_id"], "left").drop("perm_id")
    return direct.unionByName(via_perm)


def first_event_year(events: DataFrame, key: str, year: str, alias: str = "first_year") -> DataFrame:
    """The least event year per non-NULL key."""
    return events.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(year).alias(alias))


def attach_category(df: DataFrame, codes: DataFrame, key: str, code_key: str, code: str = "application_code") -> DataFrame:
    """Left join of category codes; a key with two codes gets two rows."""
    c = codes.select(F.col(code_key).alias("_code_key"), F.col(code)).distinct()
    return df.join(c, df[key] == c["_code_key"], "left").drop("_code_key")


def stack(frames: Sequence[DataFrame], tags: Sequence[str] | None = None, tag_col: str = "source") -> DataFrame:
    """Union by column name, NULL-filling missing columns and optionally tagging each source."""
    out = None
    for i, f in enumerate(frames):
        if tags is not None:
            f = f.withColumn(tag_col, F.lit(tags[i]))
        out = f if out is None else out.unionByName(f, allowMissingColumns=True)
    return out
