"""Monthly billing statements per company, and the sales that no statement can hold."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arari.operators.lines import headers_with_totals, select_headers
from arari.plans.analysis import month_of
from arari.sources.ledger import SALES, Ledger
from arari.sources.schema import AMOUNT_SUM, TOTAL_SUM


@dataclass(frozen=True)
class Statements:
    """Statements, and the headers that aren't billable with reason and amount; together they hold all linked sales."""

    billed: DataFrame
    unbillable: DataFrame

    def write(self, folder: str) -> None:
        """Write every statement as one JSON document (a line of a part file), and the unbillable headers beside them."""
        self.billed.write.json(f"{folder}/statements")
        self.unbillable.write.json(f"{folder}/unbillable")


def monthly_statements(ledger: Ledger) -> Statements:
    """What each company was billed per month, warehouse and title.

    A header is billable when its company, warehouse and title exist; disabled titles count. A statement has one line
    per warehouse and title, so its size follows the number of sites, not the number of reports.
    """
    names = [("company", "company_id", ledger.companies), ("warehouse", "warehouse_base_id", ledger.warehouses),
             ("title", "title_id", ledger.titles(SALES))]
    rows = headers_with_totals(ledger, SALES, select_headers(ledger, SALES))
    for what, key, table in names:
        known = table.select(F.col("id").alias(key), F.struct("name").alias(what))  # a null struct is an unknown id
        rows = rows.join(known, key, "left")
    missing = F.array_compact(F.array(*[F.when(F.col(what).isNull(), F.lit(f"unknown {what}")) for what, _, _ in names]))
    rows = rows.withColumn("missing", missing)
    per_line = rows.where(F.size("missing") == 0).groupBy(month_of(), "company_id", "warehouse_base_id", "title_id").agg(
        *[F.first(F.col(what)["name"]).alias(f"{what}_name") for what, _, _ in names],
        F.sum("quantity_total").alias("quantity"), F.sum("amount_total").cast(AMOUNT_SUM).alias("amount"))
    line = F.struct("warehouse_base_id", "warehouse_name", "title_id", "title_name", "quantity", "amount")
    billed = per_line.groupBy("month", "company_id").agg(
        F.first("company_name").alias("company_name"), F.array_sort(F.collect_list(line)).alias("lines"),
        F.sum("amount").cast(TOTAL_SUM).alias("total_amount"))
    unbillable = rows.where(F.size("missing") > 0).select(
        "header_id", "company_id", "warehouse_base_id", "target_date", "title_id",
        F.array_join("missing", ", ").alias("reason"), F.col("amount_total").alias("amount"))
    return Statements(billed, unbillable)
