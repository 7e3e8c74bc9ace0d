"""The profit reports: per organisation-day, per calendar day, per title, per company.

Every report is one lazy DataFrame plan over the ledger. Each side is summed per key
before the sides meet (see :mod:`arari.operators.totals`), names are attached after
aggregation, and ordering is applied last.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arari.functions.dates import calendar, check_range, day_count, month_to_date
from arari.functions.money import margin, with_profit
from arari.operators.dims import scope_labels, with_names
from arari.operators.lines import headers_with_totals, select_headers
from arari.operators.totals import align_sides, side_measures
from arari.sources.ledger import COST, KEY, ORG, SALES, Ledger
from arari.sources.schema import AMOUNT_SUM, TOTAL_PROFIT, TOTAL_SUM

ORG_DAY_COLUMNS = [
    "company_id",
    "company_name",
    "warehouse_base_id",
    "warehouse_name",
    "target_date",
    "sales_amount",
    "cost_amount",
    "profit_amount",
    "profit_margin",
]
ORG_DAY_ORDER = ["company_name", "warehouse_name", "target_date", "company_id", "warehouse_base_id"]

# Report orders: by date; newest date first, then names; by names, then date; by date, then id.
# Ids close every order so that ties are broken the same way on every run. A leading '-'
# marks a descending column.
ORDERS = {
    "date": ["target_date"],
    "date_desc_names": ["-target_date", "company_name", "warehouse_name", "company_id", "warehouse_base_id"],
    "names_date": ORG_DAY_ORDER,
    "date_id": ["target_date", "id"],
}


def order_report(df: DataFrame, order: str) -> DataFrame:
    """Sort a report by one of the named orders (a distributed range sort)."""
    cols = [F.col(c[1:]).desc() if c.startswith("-") else F.col(c) for c in ORDERS[order]]
    return df.orderBy(*cols)
DAY_COLUMNS = ["target_date", "sales_amount", "cost_amount", "profit_amount", "profit_margin"]


def org_day_rows(ledger: Ledger, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Unordered org-day profit rows (the body of :func:`org_day_report`)."""
    rows = align_sides(side_measures(ledger, start, end))
    return with_profit(with_names(rows, ledger)).select(*ORG_DAY_COLUMNS)


def org_day_report(ledger: Ledger, start, end) -> DataFrame:
    """Sales, cost, profit and margin per company, warehouse and day over all titles.

    One row per key with a header on either side in [start, end]; the missing side
    is 0; keys whose company or warehouse is unknown are dropped.
    """
    s, e = check_range(start, end)
    return org_day_rows(ledger, s, e).orderBy(*ORG_DAY_ORDER)


def month_to_date_report(ledger: Ledger, as_of) -> DataFrame:
    """The org-day report from the first day of as_of's month through as_of."""
    return org_day_report(ledger, *month_to_date(as_of))


@dataclass(frozen=True)
class PeriodRun:
    """One period report run: daily rows, totals and the message digest."""

    daily: DataFrame
    totals: DataFrame
    digest: DataFrame
    company_label: str
    warehouse_label: str


def fill_calendar(daily: DataFrame, start: dt.date, end: dt.date, measures: list[str], date_col: str = "target_date") -> DataFrame:
    """Every calendar day of [start, end] with ``daily``'s measures, zero on days without a row.

    ``daily`` holds at most one row per date, and the calendar is generated from the
    bounds, so both sides are bounded by the number of days.
    """
    spark = daily.sparkSession
    days = spark.range(1).select(F.explode(calendar(start, end)).alias(date_col))
    types = dict(daily.dtypes)
    return days.join(daily, date_col, "left").select(
        date_col, *[F.coalesce(F.col(m), F.lit(0)).cast(types[m]).alias(m) for m in measures]
    )


def period_daily(ledger: Ledger, start: dt.date, end: dt.date, company_id=None, warehouse_id=None) -> DataFrame:
    """Daily sales and cost for every calendar day of the range, zeros on empty days."""
    m = side_measures(ledger, start, end, company_id, warehouse_id)
    daily = m.groupBy("target_date").agg(
        F.sum("sales_amount").cast(AMOUNT_SUM).alias("sales_amount"),
        F.sum("cost_amount").cast(AMOUNT_SUM).alias("cost_amount"),
    )
    filled = fill_calendar(daily, start, end, ["sales_amount", "cost_amount"])
    return with_profit(filled).select(*DAY_COLUMNS)


def _totals_exprs() -> list:
    return [
        F.sum("sales_amount").cast(TOTAL_SUM).alias("total_sales"),
        F.sum("cost_amount").cast(TOTAL_SUM).alias("total_cost"),
    ]


def _finish_totals(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "total_profit", (F.col("total_sales") - F.col("total_cost")).cast(TOTAL_PROFIT)
    ).withColumn("total_margin", margin("total_profit", "total_sales"))


def period_run(ledger: Ledger, start, end, company_id=None, warehouse_id=None, latest: int = 10) -> PeriodRun:
    """Period report: every calendar day of [start, end], optionally for one company/warehouse.

    The range is checked before any table is read; given ids must exist. Totals and
    digest derive from the same daily rows.
    """
    s, e = check_range(start, end)
    company_label, warehouse_label = scope_labels(ledger, company_id, warehouse_id)
    daily = period_daily(ledger, s, e, company_id, warehouse_id)
    totals = _finish_totals(daily.agg(*_totals_exprs())).select(
        "total_sales",
        "total_cost",
        "total_profit",
        "total_margin",
        F.lit(day_count(s, e)).cast("int").alias("day_count"),
    )
    first_latest = e - dt.timedelta(days=latest - 1)
    point = F.struct(*DAY_COLUMNS)
    digest = _finish_totals(
        daily.agg(
            *_totals_exprs(),
            F.array_sort(F.collect_list(F.when(F.col("target_date") >= F.lit(first_latest), point))).alias("latest"),
        )
    ).select(
        F.lit(company_label).alias("company_label"),
        F.lit(warehouse_label).alias("warehouse_label"),
        F.lit(s).alias("start_date"),
        F.lit(e).alias("end_date"),
        "total_sales",
        "total_cost",
        "total_profit",
        "total_margin",
        "latest",
    )
    return PeriodRun(daily.orderBy("target_date"), totals, digest, company_label, warehouse_label)


def period_report(ledger: Ledger, start, end, company_id=None, warehouse_id=None) -> DataFrame:
    return period_run(ledger, start, end, company_id, warehouse_id).daily


def period_totals(ledger: Ledger, start, end, company_id=None, warehouse_id=None) -> DataFrame:
    return period_run(ledger, start, end, company_id, warehouse_id).totals


def period_digest(ledger: Ledger, start, end, company_id=None, warehouse_id=None) -> DataFrame:
    return period_run(ledger, start, end, company_id, warehouse_id).digest


def latest_days(daily: DataFrame, n: int = 10) -> DataFrame:
    """The n latest rows of a daily report, ascending by date (a top-k, not a sample)."""
    return daily.orderBy(F.col("target_date").desc()).limit(n).orderBy("target_date")


TITLE_COLUMNS = [
    "target_date",
    "company_id",
    "company_name",
    "warehouse_base_id",
    "warehouse_name",
    "sales_amount",
    "cost_amount",
    "profit_amount",
    "profit_margin",
    "sales_quantity",
    "cost_quantity",
]


def title_report(ledger: Ledger, title: str = "shipment") -> DataFrame:
    """Amounts and quantities per day, company and warehouse for one account title, all dates.

    The code is matched ignoring case in each side's own title table, so the two
    sides may use different ids; an unknown code gives no rows.
    """
    rows = align_sides(side_measures(ledger, title=title, with_quantity=True))
    return (
        with_profit(with_names(rows, ledger))
        .select(*TITLE_COLUMNS)
        .orderBy(
            F.col("target_date").desc(), "company_name", "warehouse_name", "company_id", "warehouse_base_id"
        )
    )


def title_summary(report: DataFrame) -> DataFrame:
    """Totals, distinct-date count, ratio-of-sums margin and per-day averages of a title report."""
    agg = report.agg(
        F.sum("sales_amount").cast(TOTAL_SUM).alias("total_sales"),
        F.sum("cost_amount").cast(TOTAL_SUM).alias("total_cost"),
        F.sum("sales_quantity").cast("long").alias("total_sales_quantity"),
        F.sum("cost_quantity").cast("long").alias("total_cost_quantity"),
        F.countDistinct("target_date").cast("long").alias("day_count"),
    ).where(F.col("day_count") > 0)
    agg = _finish_totals(agg)
    d = F.col("day_count").cast("double")
    return agg.select(
        "total_sales",
        "total_cost",
        "total_profit",
        "total_sales_quantity",
        "total_cost_quantity",
        "day_count",
        "total_margin",
        (F.col("total_sales").cast("double") / d).alias("avg_sales"),
        (F.col("total_cost").cast("double") / d).alias("avg_cost"),
        (F.col("total_profit").cast("double") / d).alias("avg_profit"),
        (F.col("total_sales_quantity").cast("double") / d).alias("avg_sales_quantity"),
        (F.col("total_cost_quantity").cast("double") / d).alias("avg_cost_quantity"),
    )


def company_summary(report: DataFrame) -> DataFrame:
    """Per-company totals of an org-day report plus one grand-total row (a rollup).

    Companies are grouped by id (namesakes stay apart). An empty report gives no rows.
    """
    g = report.groupingSets(
        [["company_id", "company_name"], []],
        "company_id",
        "company_name",
    ).agg(
        F.sum("sales_amount").cast(TOTAL_SUM).alias("total_sales"),
        F.sum("cost_amount").cast(TOTAL_SUM).alias("total_cost"),
        F.sum("profit_amount").cast(TOTAL_SUM).alias("total_profit"),
        F.count(F.lit(1)).cast("long").alias("row_count"),
        (F.grouping_id() > 0).alias("is_total"),
    )
    return (
        g.where(F.col("row_count") > 0)
        .select(
            "company_id",
            "company_name",
            "is_total",
            "total_sales",
            "total_cost",
            "total_profit",
            margin("total_profit", "total_sales").alias("total_margin"),
            "row_count",
        )
        .orderBy("is_total", "company_name", "company_id")
    )


def org_day_fanout(ledger: Ledger, start, end) -> DataFrame:
    """Legacy org-day totals whose cost join ignored the date, for reconciling old output.

    The legacy query joined every in-range sales line of an organisation with every
    in-range cost line of that organisation. Its totals follow in closed form from
    per-day sales (rows n(d), sum s(d)) and per-organisation cost (rows m, sum K):
    sales = s(d) * max(m, 1) and cost = K * n(d) on every sales day; an organisation
    without sales keeps its true cost days. The product itself is never built.
    """
    s, e = check_range(start, end)

    def per_day(sd):
        h = select_headers(ledger, sd, s, e)
        return headers_with_totals(ledger, sd, h, with_quantity=False).groupBy(*KEY).agg(
            F.sum(F.greatest(F.col("item_count"), F.lit(1))).cast("long").alias("n"),
            F.sum("amount_total").cast(AMOUNT_SUM).alias("v"),
        )

    sales_days = per_day(SALES)
    cost_days = per_day(COST)
    cost_org = cost_days.groupBy(*ORG).agg(
        F.sum("n").cast("long").alias("m"), F.sum("v").cast(TOTAL_SUM).alias("k")
    )
    with_sales = sales_days.join(cost_org, ORG, "left").select(
        *KEY,
        (F.col("v") * F.greatest(F.coalesce("m", F.lit(0)), F.lit(1))).cast(AMOUNT_SUM).alias("sales_amount"),
        (F.coalesce("k", F.lit(0)) * F.col("n")).cast(AMOUNT_SUM).alias("cost_amount"),
    )
    cost_only = cost_days.join(sales_days.select(*ORG).distinct(), ORG, "left_anti").select(
        *KEY, F.lit(0).cast(AMOUNT_SUM).alias("sales_amount"), F.col("v").alias("cost_amount")
    )
    rows = with_sales.unionByName(cost_only)
    return with_profit(with_names(rows, ledger)).select(*ORG_DAY_COLUMNS).orderBy(*ORG_DAY_ORDER)


def org_month_report(ledger: Ledger, start, end) -> DataFrame:
    """Monthly sales, cost, profit and margin per organisation, with its active days.

    Built from the org-day rows of [start, end]: each month sums the days of the range
    that fall in it; ``active_days`` counts days with a header on either side.
    """
    s, e = check_range(start, end)
    rows = org_day_rows(ledger, s, e)
    g = rows.groupBy(
        "company_id", "company_name", "warehouse_base_id", "warehouse_name", F.trunc("target_date", "month").alias("month")
    ).agg(
        F.sum("sales_amount").cast(TOTAL_SUM).alias("sales_amount"),
        F.sum("cost_amount").cast(TOTAL_SUM).alias("cost_amount"),
        F.count(F.lit(1)).cast("int").alias("active_days"),
    )
    g = g.withColumn("profit_amount", (F.col("sales_amount") - F.col("cost_amount")).cast(TOTAL_PROFIT))
    return g.select(
        "company_id", "company_name", "warehouse_base_id", "warehouse_name", "month",
        "sales_amount", "cost_amount", "profit_amount",
        margin("profit_amount", "sales_amount").alias("profit_margin"), "active_days",
    ).orderBy("company_name", "warehouse_name", "month", "company_id", "warehouse_base_id")
