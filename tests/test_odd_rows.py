"""Dirty rows: re-delivered lines, orphans, nulls, unknown ids, namesakes, title id mismatches."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from arari.operators import lines, quality, totals
from arari.plans import reports
from builder import day, write_ledger

# Made-up dirty ledger. Company 4 shares company 1's name; header 9 names an unknown
# company; header 10 repeats header 1's natural key; title codes map to different ids
# on the two sides (shipment is 3 for sales and 5 for cost) and 'returns' is disabled.
SALES_TITLES = [(1, "warehousing", "Goods in", 0), (3, "shipment", "Goods out", 0), (4, "returns", "Returns", 1)]
COST_TITLES = [(1, "warehousing", "Goods in", 0), (5, "shipment", "Goods out", 0), (6, "returns", "Returns", 1)]
COMPANIES = [(1, "N-01", "Same Name"), (2, "S-02", "空港貨物サービス"), (4, "T-04", "Same Name")]
ODD = dict(
    companies=COMPANIES,
    sales_titles=SALES_TITLES,
    cost_titles=COST_TITLES,
    sales_headers=[
        (1, 1, 1, day(1), 3),
        (2, 4, 1, day(1), 3),
        (3, 2, 1, day(2), 4),
        (9, 77, 1, day(2), 3),
        (10, 1, 1, day(1), 3),
    ],
    sales_items=[
        (100, 1, "S", 10, 10, 100),
        (100, 1, "S", 10, 10, 100),
        (101, 1, "M", None, None, None),
        (102, 1, "ＸＬ", 2, 10, 25),
        (200, 2, "S", 1, 50, 50),
        (300, 3, "S", 1, -20, -20),
        (900, 9, "S", 1, 5, 5),
        (1000, 10, "S", 1, 7, 7),
        (5555, 555, "S", 1, 99999, 99999),
        (103, 1, "a-very-long-size-label", 1, 12000, 2000000),
    ],
    cost_headers=[(1, 1, 1, day(1), 5), (2, 2, 1, day(2), 6)],
    cost_items=[(100, 1, "S", 1, 30, 30), (101, 1, "S", 1, 30, 30), (200, 2, None, 1, 5, 5)],
)


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    return write_ledger(spark, str(tmp_path_factory.mktemp("odd")), **ODD)


def test_repeated_lines_count_once_and_orphans_are_ignored(odd):
    got = {r.header_id: (r.total_amount, r.item_count) for r in lines.report_totals(odd, "sales").collect()}
    assert got[1] == (Decimal("2000125.000"), 4)
    assert 555 not in got
    assert got[3] == (Decimal("-20.000"), 1)


def test_namesakes_stay_apart_and_unknown_companies_drop(odd):
    rep = reports.org_day_report(odd, day(1), day(5))
    keys = {(r.company_id, r.warehouse_base_id, r.target_date): r for r in rep.collect()}
    assert (1, 1, day(1)) in keys and (4, 1, day(1)) in keys
    assert keys[(1, 1, day(1))].sales_amount == Decimal("2000132.000")
    assert keys[(4, 1, day(1))].sales_amount == Decimal("50.000")
    assert not any(k[0] == 77 for k in keys)
    summary = reports.company_summary(rep).collect()
    assert sorted(r.company_id for r in summary if not r.is_total) == [1, 2, 4]
    total = [r for r in summary if r.is_total][0]
    assert total.total_sales == sum(r.total_sales for r in summary if not r.is_total)


def test_title_code_resolves_per_side(odd):
    rep = reports.title_report(odd, "shipment")
    got = {(r.company_id, r.target_date): (r.sales_amount, r.cost_amount) for r in rep.collect()}
    assert got[(1, day(1))] == (Decimal("2000132.000"), Decimal("60.000"))
    disabled = reports.title_report(odd, "returns")
    assert {(r.company_id, r.sales_amount, r.cost_amount) for r in disabled.collect()} == {
        (2, Decimal("-20.000"), Decimal("5.000"))
    }


def test_org_day_totals_keep_unknown_ids(odd):
    got = {r.company_id for r in totals.org_day_totals(odd, "sales").collect()}
    assert 77 in got
    assert {r.company_id for r in totals.active_keys(odd).collect()} == {1, 2, 4, 77}


def test_integrity_checks(odd):
    dups = quality.duplicate_keys(odd).collect()
    assert [(r.side, r.header_count, r.min_id, r.max_id) for r in dups] == [("sales", 2, 1, 10)]
    orphans = {(r.table_name, r.fk_column, r.row_id, r.missing_value) for r in quality.orphan_rows(odd).collect()}
    assert orphans == {
        ("sales_daily_reports", "company_id", 9, 77),
        ("sales_daily_report_items", "sales_daily_report_id", 5555, 555),
    }
    report = {(r.check_name, r.table_name): r.violating_rows for r in quality.integrity_report(odd).collect()}
    assert len(report) == 22
    assert report[("pk", "sales_daily_report_items")] == 2
    assert report[("natural_key", "sales_daily_reports")] == 2
    assert report[("fk:company_id", "sales_daily_reports")] == 1
    assert report[("code", "companies")] == 0


def test_conform_and_rule_checks(odd):
    now = dt.datetime(2024, 2, 1)
    rejected = {(r.table_name, r.row_id, r.reason) for r in quality.conform_rows(odd, now).collect()}
    assert ("sales_daily_report_items", 101, "null:quantity") in rejected
    assert ("sales_daily_report_items", 101, "null:amount") in rejected
    assert ("sales_daily_report_items", 103, "length:size") in rejected
    assert ("sales_daily_report_items", 102, "length:size") not in rejected
    rules = {(r.row_id, r.rule) for r in quality.rule_violations(odd, day(1)).collect()}
    assert (102, "amount_mismatch") in rules and (300, "negative_amount") in rules
    assert (3, "future_date") in rules and (101, "amount_mismatch") not in rules
    out = {(r.id, r.reason) for r in quality.outlier_items(odd).collect()}
    assert out == {(300, "negative"), (103, "high")}


def test_clamp_keeps_nulls(odd):
    got = {r.id: (r.amount_before, r.amount_after) for r in quality.clamp_amounts(odd).collect() if r.table_name.startswith("sales")}
    assert got[103] == (Decimal("2000000.000"), Decimal("100000.000"))
    assert got[300] == (Decimal("-20.000"), Decimal("0.000"))
    assert got[101] == (None, None)
    assert got[5555] == (Decimal("99999.000"), Decimal("99999.000"))


def test_ledger_lines_keep_empty_headers(spark, scratch):
    led = write_ledger(spark, scratch, sales_headers=[(1, 1, 1, day(1), 3), (2, 1, 1, day(2), 3)],
                       sales_items=[(10, 1, "S", 1, 1, 1), (10, 1, "S", 1, 1, 1)])
    keep = lines.ledger_lines(led, "sales", keep_empty=True).collect()
    drop = lines.ledger_lines(led, "sales", keep_empty=False).collect()
    assert sorted((r.header_id, r.item_id) for r in keep) == [(1, 10), (2, None)]
    assert [(r.header_id, r.item_id) for r in drop] == [(1, 10)]
