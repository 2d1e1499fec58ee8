"""Raw vendor tables.

A table folder holds one Parquet dataset per raw table, named
``<table>.parquet``. Reads are lazy: Catalyst prunes the columns and pushes
the filters of each job into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The twelve raw tables of the two vendors and the linking data, in the order
# in which they are frozen and profiled.
RAW_TABLES: tuple[str, ...] = (
    "organizations",
    "organization_descriptions",
    "funding_rounds",
    "investments",
    "ipos",
    "acquisitions",
    "applications",
    "ref_companies",
    "id_crosswalk",
    "ref_round_firms",
    "ref_mergers",
    "expert_lists",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw table of a table folder."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy access to the raw tables of one folder, by attribute or key."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]


# Stored column order and types of the raw tables.
RAW_COLUMNS: dict[str, tuple[tuple[str, str], ...]] = {
    "organizations": (
        ("uuid", "string"), ("name", "string"), ("cb_url", "string"), ("homepage_url", "string"),
        ("country_code", "string"), ("region", "string"), ("status", "string"), ("primary_role", "string"),
        ("short_description", "string"), ("total_funding_usd", "double"), ("last_funding_on", "date"),
        ("parent_uuid", "string"),
    ),
    "organization_descriptions": (("uuid", "string"), ("description", "string")),
    "funding_rounds": (
        ("uuid", "string"), ("org_uuid", "string"), ("org_name", "string"), ("country_code", "string"),
        ("investment_type", "string"), ("announced_on", "date"), ("raised_amount_usd", "double"),
        ("post_money_valuation_usd", "double"), ("created_at", "timestamp_ntz"),
    ),
    "investments": (
        ("uuid", "string"), ("funding_round_uuid", "string"), ("investor_uuid", "string"),
        ("investor_name", "string"), ("is_lead_investor", "boolean"),
    ),
    "ipos": (("uuid", "string"), ("org_uuid", "string"), ("went_public_on", "date"), ("stock_symbol", "string")),
    "acquisitions": (
        ("uuid", "string"), ("acquiree_uuid", "string"), ("acquiree_name", "string"),
        ("acquiree_country_code", "string"), ("acquiree_region", "string"), ("acquirer_uuid", "string"),
        ("acquirer_name", "string"), ("acquirer_country_code", "string"), ("acquirer_region", "string"),
        ("acquired_on", "date"), ("price_usd", "double"), ("created_at", "timestamp_ntz"),
    ),
    "applications": (("cb_uuid", "string"), ("application_code", "int")),
    "ref_companies": (
        ("company_id", "bigint"), ("permid", "string"), ("organization_id", "bigint"), ("company_name", "string"),
        ("legal_name", "string"), ("website", "string"), ("nation", "string"), ("pubstatus", "string"),
        ("busdesc_short", "string"), ("business_desc", "string"), ("anndate", "date"),
    ),
    "id_crosswalk": (("crunchbase_id", "string"), ("perm_id", "bigint"), ("company_id", "bigint")),
    "ref_round_firms": (
        ("company_id", "bigint"), ("disb_year", "int"), ("deal_no", "bigint"), ("round_num", "int"),
        ("firm_id", "bigint"), ("firm_name", "string"), ("firm_nation", "string"), ("round_total", "double"),
    ),
    "ref_mergers": (
        ("master_deal_no", "bigint"), ("date_announced", "date"), ("status", "string"),
        ("acquirer_public", "string"), ("target_public", "string"), ("target_up_public", "string"),
        ("value", "double"), ("target_org_id", "bigint"),
    ),
    "expert_lists": (("list_name", "string"), ("crunchbase_url", "string")),
}


def ddl_schema(name: str) -> str:
    """The declared schema of a raw table as a DDL string."""
    return ", ".join(f"`{c}` {t}" for c, t in RAW_COLUMNS[name])
