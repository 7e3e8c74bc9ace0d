"""Differences between two copies of the ledger, and companies that may be one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arari.functions.text import name_key
from arari.operators.lines import headers_with_totals, select_headers
from arari.sources.ledger import COST, SALES, Ledger
from arari.sources.schema import AMOUNT_SUM, LEDGER_TABLES


def compare_rows(first: DataFrame, second: DataFrame, key: str = "id") -> DataFrame:
    """Rows that differ between two tables of equal columns: row_id, change and changed_columns.

    Repeated rows count as one. Nulls are equal to each other, and text is compared exactly. Both tables are grouped by the
    key once, without a join.
    """
    others = sorted(c for c in first.columns if c != key)
    both = reduce(DataFrame.unionByName, [
        df.select(F.col(key).alias("row_id"), F.lit(n).alias("copy"), F.struct(*others).alias("row")) for n, df in enumerate((first, second))])
    rows = both.groupBy("row_id").agg(*[F.max(F.when(F.col("copy") == n, F.col("row"))).alias(f"row_{n}") for n in (0, 1)])
    a, b = F.col("row_0"), F.col("row_1")
    differ = F.array_compact(F.array(*[F.when(~a[c].eqNullSafe(b[c]), F.lit(c)) for c in others]))
    found = rows.withColumn("change", F.when(b.isNull(), "removed").when(a.isNull(), "added").otherwise("changed"))
    found = found.withColumn("changed_columns", F.when(F.col("change") == "changed", differ).otherwise(F.array().cast("array<string>")))
    return found.where((F.col("change") != "changed") | (F.size("changed_columns") > 0)).select("row_id", "change", "changed_columns")


def compare_snapshots(first: Ledger, second: Ledger) -> DataFrame:
    """Every row that was removed, added or changed between two copies of the eight ledger tables."""
    return reduce(DataFrame.unionByName, [
        compare_rows(first[t], second[t]).select(F.lit(t).alias("table_name"), "*") for t in LEDGER_TABLES])


def duplicate_companies(ledger: Ledger) -> DataFrame:
    """Companies whose names differ only in case, character width or white space, with what was reported under each."""
    alike = Window.partitionBy("name_key")
    companies = ledger.companies.select("id", "code", "name", name_key("name").alias("name_key")).where("name_key != ''")
    groups = companies.withColumns({"group_id": F.min("id").over(alike), "n": F.count(F.lit(1)).over(alike)}).where("n > 1")
    found = groups.select("group_id", F.col("id").alias("company_id"), "code", "name")
    sales = headers_with_totals(ledger, SALES, select_headers(ledger, SALES).join(found, "company_id", "left_semi"), with_quantity=False)
    reports = sales.select("company_id", "amount_total").unionByName(
        select_headers(ledger, COST).select("company_id", F.lit(0).cast(AMOUNT_SUM).alias("amount_total")))
    sums = reports.groupBy("company_id").agg(F.count(F.lit(1)).alias("report_count"), F.sum("amount_total").alias("sales_amount"))
    return found.join(sums, "company_id", "left").select(
        "group_id", "company_id", "code", "name", F.coalesce("report_count", F.lit(0)).cast("long").alias("report_count"),
        F.coalesce("sales_amount", F.lit(0)).cast(AMOUNT_SUM).alias("sales_amount"))
