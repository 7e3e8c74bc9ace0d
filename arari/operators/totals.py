"""Per-date and per-organisation-day totals, and the meeting of the two sides.

Sales and cost headers are not linked; they meet on (company, warehouse, date). Each
side is summed per key first and the two are merged by a union and one aggregation,
which is a full outer join on the key without a join: one shuffle on the key, with
map-side partial sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arari.operators.lines import headers_with_totals, select_headers
from arari.sources.ledger import COST, KEY, SALES, Ledger, Side
from arari.sources.schema import AMOUNT_SUM


def title_ids(ledger: Ledger, s: str | Side, code: str | None) -> DataFrame | None:
    """Ids of the titles of one side whose code equals ``code`` ignoring case; None when no code is given."""
    if code is None:
        return None
    return ledger.titles(s).where(F.lower(F.col("code")) == F.lit(code.lower())).select("id")


def daily_totals(
    ledger: Ledger,
    s: str | Side,
    start: dt.date,
    end: dt.date,
    company_id: int | None = None,
    warehouse_id: int | None = None,
) -> DataFrame:
    """One side's total amount per date that has a matching header."""
    h = select_headers(ledger, s, start, end, company_id, warehouse_id)
    return (
        headers_with_totals(ledger, s, h, with_quantity=False)
        .groupBy("target_date")
        .agg(F.sum("amount_total").cast(AMOUNT_SUM).alias("total_amount"))
    )


def org_day_totals(ledger: Ledger, s: str | Side, title: str | None = None) -> DataFrame:
    """One side's amount and quantity per (company, warehouse, day), optionally for one title."""
    ids = title_ids(ledger, s, title)
    h = select_headers(ledger, s, title_ids=ids)
    return (
        headers_with_totals(ledger, s, h, few=title is not None)
        .groupBy(*KEY)
        .agg(
            F.sum("amount_total").cast(AMOUNT_SUM).alias("amount_total"),
            F.sum("quantity_total").cast("long").alias("quantity_total"),
        )
    )


def active_keys(ledger: Ledger, title: str | None = None) -> DataFrame:
    """Distinct (company, warehouse, day) with a header on either side."""
    ids = {sd.name: title_ids(ledger, sd, title) for sd in (SALES, COST)}
    parts = []
    for sd in (SALES, COST):
        parts.append(select_headers(ledger, sd, title_ids=ids[sd.name]).select(*KEY))
    return parts[0].unionByName(parts[1]).distinct()


def side_bands(selected: dict[str, DataFrame]) -> dict[str, tuple[int | None, int | None]]:
    """Header-id band (min, max) of each side's selected headers, from one small aggregate."""
    tagged = None
    for name, h in selected.items():
        part = h.select(F.lit(name).alias("side"), "header_id")
        tagged = part if tagged is None else tagged.unionByName(part)
    rows = tagged.groupBy("side").agg(F.min("header_id").alias("lo"), F.max("header_id").alias("hi")).collect()
    found = {r["side"]: (r["lo"], r["hi"]) for r in rows}
    return {name: found.get(name, (None, None)) for name in selected}


def side_measures(
    ledger: Ledger,
    start: dt.date | None = None,
    end: dt.date | None = None,
    company_id: int | None = None,
    warehouse_id: int | None = None,
    title: str | None = None,
    with_quantity: bool = False,
) -> DataFrame:
    """Headers of both sides with their item totals in side-specific columns.

    Columns: KEY, header_id, side, sales_amount, cost_amount, sales_quantity,
    cost_quantity, sales_rows, cost_rows (rows = 1 per header).
    """
    ids = {sd.name: title_ids(ledger, sd, title) for sd in (SALES, COST)}
    selected = {
        sd.name: select_headers(ledger, sd, start, end, company_id, warehouse_id, ids[sd.name]) for sd in (SALES, COST)
    }
    bands, few = side_bands(selected), any(x is not None for x in (company_id, warehouse_id, title))
    parts = []
    for sd in (SALES, COST):
        t = headers_with_totals(ledger, sd, selected[sd.name], with_quantity, bands[sd.name], few)
        mine, other = (sd.name, COST.name if sd is SALES else SALES.name)
        parts.append(
            t.select(
                *KEY,
                "header_id",
                F.lit(sd.name).alias("side"),
                F.col("amount_total").alias(f"{mine}_amount"),
                F.lit(0).cast(AMOUNT_SUM).alias(f"{other}_amount"),
                F.col("quantity_total").alias(f"{mine}_quantity"),
                F.lit(0).cast("long").alias(f"{other}_quantity"),
                F.lit(1).cast("long").alias(f"{mine}_rows"),
                F.lit(0).cast("long").alias(f"{other}_rows"),
            )
        )
    return parts[0].unionByName(parts[1])


def align_sides(measures: DataFrame) -> DataFrame:
    """Sum both sides per key: one row per key with a header on either side."""
    return measures.groupBy(*KEY).agg(
        F.sum("sales_amount").cast(AMOUNT_SUM).alias("sales_amount"),
        F.sum("cost_amount").cast(AMOUNT_SUM).alias("cost_amount"),
        F.sum("sales_quantity").cast("long").alias("sales_quantity"),
        F.sum("cost_quantity").cast("long").alias("cost_quantity"),
        F.sum("sales_rows").cast("long").alias("sales_headers"),
        F.sum("cost_rows").cast("long").alias("cost_headers"),
    )

