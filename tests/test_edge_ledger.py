"""Reports on a hand-built ledger whose expected values are worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from arari.plans import reports
from builder import EDGE, day, write_ledger

START, END = day(1), day(5)


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    return write_ledger(spark, str(tmp_path_factory.mktemp("edge")), **EDGE)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_org_day_report(ledger):
    got = rows(
        reports.org_day_report(ledger, START, END),
        "company_id", "warehouse_base_id", "target_date", "sales_amount", "cost_amount", "profit_amount",
    )
    assert sorted(got) == sorted([
        (1, 1, day(1), Decimal("1700.000"), Decimal("600.000"), Decimal("1100.000")),
        (1, 1, day(2), Decimal("0.000"), Decimal("300.000"), Decimal("-300.000")),
        (1, 1, day(3), Decimal("1100.000"), Decimal("0.000"), Decimal("1100.000")),
        (2, 1, day(2), Decimal("0.000"), Decimal("0.000"), Decimal("0.000")),
        (2, 2, day(1), Decimal("2.500"), Decimal("0.000"), Decimal("2.500")),
        (3, 2, day(4), Decimal("0.000"), Decimal("123.000"), Decimal("-123.000")),
    ])
    margins = {(r["company_id"], r["warehouse_base_id"], r["target_date"]): r["profit_margin"]
               for r in reports.org_day_report(ledger, START, END).collect()}
    assert margins[(1, 1, day(1))] == pytest.approx(1100 / 1700 * 100)
    assert margins[(1, 1, day(2))] == 0.0
    assert margins[(2, 2, day(1))] == 100.0


def test_org_day_report_order_is_names_then_date(ledger):
    got = rows(reports.org_day_report(ledger, START, END), "company_name", "warehouse_name", "target_date")
    assert got == sorted(got)


def test_reversed_range_is_rejected_before_reading(ledger):
    with pytest.raises(ValueError):
        reports.org_day_report(ledger, day(5), day(1))
    with pytest.raises(ValueError):
        reports.period_run(ledger, day(5), day(1))


def test_fanout_reproduces_legacy_totals(ledger):
    got = rows(reports.org_day_fanout(ledger, START, END),
               "company_id", "warehouse_base_id", "target_date", "sales_amount", "cost_amount")
    assert sorted(got) == sorted([
        (1, 1, day(1), Decimal("5100.000"), Decimal("2700.000")),
        (1, 1, day(3), Decimal("3300.000"), Decimal("900.000")),
        (2, 1, day(2), Decimal("0.000"), Decimal("0.000")),
        (2, 2, day(1), Decimal("2.500"), Decimal("0.000")),
        (3, 2, day(4), Decimal("0.000"), Decimal("123.000")),
    ])


def test_fanout_equals_brute_force_product(ledger, spark):
    """The closed form equals summing the literal product of sales and cost lines."""
    from pyspark.sql import functions as F

    from arari.operators.lines import select_headers
    from arari.sources.ledger import COST, SALES, unified_items

    def line_rows(sd):
        h = select_headers(ledger, sd, START, END)
        i = unified_items(ledger, sd).dropDuplicates(["item_id"])
        return h.join(i, "header_id", "left").select(
            "company_id", "warehouse_base_id", "target_date", F.coalesce("amount", F.lit(0)).alias("amount")
        )

    s = line_rows(SALES).alias("s")
    c = line_rows(COST).alias("c")
    org = ["company_id", "warehouse_base_id"]
    product = s.join(c, org, "left").groupBy(*org, F.col("s.target_date").alias("target_date")).agg(
        F.sum("s.amount").alias("sales"), F.sum(F.coalesce(F.col("c.amount"), F.lit(0))).alias("cost")
    )
    brute = {(r[0], r[1], r[2]): (r[3], r[4]) for r in product.collect()}
    sales_orgs = {(k[0], k[1]) for k in brute}
    closed = {
        (r["company_id"], r["warehouse_base_id"], r["target_date"]): (r["sales_amount"], r["cost_amount"])
        for r in reports.org_day_fanout(ledger, START, END).collect()
        if (r["company_id"], r["warehouse_base_id"]) in sales_orgs
    }
    assert closed == brute


def test_period_report_and_totals(ledger):
    run = reports.period_run(ledger, START, END)
    daily = rows(run.daily, "target_date", "profit_amount")
    assert daily == [
        (day(1), Decimal("1102.500")),
        (day(2), Decimal("-300.000")),
        (day(3), Decimal("1100.000")),
        (day(4), Decimal("-123.000")),
        (day(5), Decimal("0.000")),
    ]
    t = run.totals.collect()[0]
    assert (t.total_sales, t.total_cost, t.total_profit, t.day_count) == (
        Decimal("2802.500"), Decimal("1023.000"), Decimal("1779.500"), 5)
    assert round(t.total_margin, 2) == 63.50
    g = run.digest.collect()[0]
    assert (g.company_label, g.warehouse_label) == ("全社", "全倉庫")
    assert [p.target_date for p in g.latest] == [day(i) for i in range(1, 6)]


def test_period_report_scope_and_unknown_ids(ledger):
    run = reports.period_run(ledger, START, END, company_id=1, warehouse_id=1)
    assert run.company_label == "Northwind Pallets" and run.warehouse_label == "Harbour site"
    assert rows(run.daily, "profit_amount")[:3] == [(Decimal("1100.000"),), (Decimal("-300.000"),), (Decimal("1100.000"),)]
    with pytest.raises(LookupError):
        reports.period_run(ledger, START, END, company_id=99)


def test_empty_range_gives_zero_days(ledger):
    run = reports.period_run(ledger, day(10), day(12))
    assert rows(run.daily, "sales_amount", "cost_amount") == [(Decimal("0.000"), Decimal("0.000"))] * 3
    assert run.totals.collect()[0].total_margin == 0.0
    assert reports.org_day_report(ledger, day(10), day(12)).count() == 0
    assert reports.company_summary(reports.org_day_report(ledger, day(10), day(12))).count() == 0


def test_title_report_and_summary(ledger):
    tr = reports.title_report(ledger, "SHIPMENT")
    assert tr.count() == 7
    s = reports.title_summary(tr).collect()[0]
    assert (s.total_sales, s.total_cost, s.total_profit) == (Decimal("3601.500"), Decimal("1023.000"), Decimal("2578.500"))
    assert (s.total_sales_quantity, s.total_cost_quantity, s.day_count) == (28, 19, 5)
    assert reports.title_report(ledger, "no-such-title").count() == 0
    assert reports.title_summary(reports.title_report(ledger, "no-such-title")).count() == 0
    dates = [r.target_date for r in tr.collect()]
    assert dates == sorted(dates, reverse=True)


def test_period_and_relative_filters(ledger):
    from arari.functions.dates import filter_period, filter_relative

    h = ledger.headers("sales")
    assert sorted(r.id for r in filter_period(h, day(2), day(3)).collect()) == [3, 4]
    assert sorted(r.id for r in filter_relative(h, day(3), days=2).collect()) == [3, 4]
    assert sorted(r.id for r in filter_relative(h, day(6), month_to_date_only=True).collect()) == [1, 2, 3, 4, 5, 6]
    with pytest.raises(ValueError):
        filter_period(h, day(3), day(2))


def test_named_orders_and_calendar_fill(ledger, spark):
    rep = reports.org_day_report(ledger, START, END)
    by_date = [r.target_date for r in reports.order_report(rep, "date_desc_names").collect()]
    assert by_date == sorted(by_date, reverse=True)
    daily = spark.createDataFrame([(day(2), Decimal("5.000"))], "target_date date, v decimal(23,3)")
    filled = reports.fill_calendar(daily, day(1), day(3), ["v"]).orderBy("target_date").collect()
    assert [(r.target_date, r.v) for r in filled] == [(day(1), Decimal("0.000")), (day(2), Decimal("5.000")), (day(3), Decimal("0.000"))]


def test_month_rollup(ledger):
    rows = reports.org_month_report(ledger, START, END).collect()
    got = {(r.company_id, r.warehouse_base_id): (r.sales_amount, r.cost_amount, r.active_days) for r in rows}
    assert got[(1, 1)] == (Decimal("2800.000"), Decimal("900.000"), 3)
    assert all(r.month == day(1) for r in rows)


def test_entry_lag(ledger):
    from arari.operators.quality import entry_lag

    got = {(r.side, r.target_date): (r.headers, r.late_headers, r.avg_lag_days, r.max_lag_days)
           for r in entry_lag(ledger, START, END).collect()}
    # Every test header was stamped on 2024-01-31, so a header of day d lags 31 - d days.
    assert got[("sales", day(1))] == (3, 3, 30.0, 30)
    assert got[("cost", day(4))] == (1, 1, 27.0, 27)
    assert ("sales", day(6)) not in got
