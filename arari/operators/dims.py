"""Dimension operators: listings, names, scope labels and the organisation grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arari.sources.ledger import Ledger

DIMENSIONS = ("companies", "warehouse_bases", "sales_account_titles", "cost_account_titles")

# Scope labels used when no company or no warehouse is given: "all companies" and
# "all warehouses".
ALL_COMPANIES = "全社"
ALL_WAREHOUSES = "全倉庫"


def list_dimension(ledger: Ledger, name: str) -> DataFrame:
    """id, code and name of every row of one dimension, unchanged, in id order."""
    if name not in DIMENSIONS:
        raise ValueError(f"unknown dimension {name!r}")
    return ledger[name].select("id", "code", "name").orderBy("id")


def company_names(ledger: Ledger) -> DataFrame:
    return ledger.companies.select(F.col("id").alias("company_id"), F.col("name").alias("company_name"))


def warehouse_names(ledger: Ledger) -> DataFrame:
    return ledger.warehouses.select(F.col("id").alias("warehouse_base_id"), F.col("name").alias("warehouse_name"))


def with_names(df: DataFrame, ledger: Ledger) -> DataFrame:
    """Attach company and warehouse names by inner equi-join; unknown ids drop out.

    Run it after aggregation: the dimensions meet one row per key, and Spark broadcasts
    them when their measured size is under the broadcast threshold.
    """
    return df.join(company_names(ledger), "company_id").join(warehouse_names(ledger), "warehouse_base_id")


def scope_labels(ledger: Ledger, company_id: int | None, warehouse_id: int | None) -> tuple[str, str]:
    """Resolve the scope of a report to display names; an unknown id is an error."""

    def lookup(df: DataFrame, ident: int, what: str) -> str:
        rows = df.where(F.col("id") == F.lit(ident)).select("name").limit(1).collect()
        if not rows:
            raise LookupError(f"{what} id {ident} does not exist")
        return rows[0]["name"]

    company = ALL_COMPANIES if company_id is None else lookup(ledger.companies, company_id, "company")
    warehouse = ALL_WAREHOUSES if warehouse_id is None else lookup(ledger.warehouses, warehouse_id, "warehouse")
    return company, warehouse


def org_grid(ledger: Ledger) -> DataFrame:
    """Every company x warehouse pair with names, ordered by names then ids."""
    return company_names(ledger).crossJoin(warehouse_names(ledger)).orderBy(
        "company_name", "warehouse_name", "company_id", "warehouse_base_id"
    )
