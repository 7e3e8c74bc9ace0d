"""Listings, totals and checks of a small ledger against values worked out by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from builder import EDGE, STAMP, TITLES, WAREHOUSES, d, day, write_ledger

from arari.operators import dims, lines, lookup, maintain, quality, series, totals
from arari.plans import jobs, reports
from arari.sources.ledger import SALES
from arari.sources.schema import SCHEMAS

# The edge ledger with a refund that outweighs the day's sales (delivered twice), one that outweighs the day's
# cost, a header without lines, a report entered twice, and a name with blanks around it.
COMPANIES = [(3, "Q-03", " Quay & Sons "), (1, "N-01", "Northwind Pallets"), (2, "S-02", "空港貨物サービス")]
REFUND = (41, 4, "S", -1, 1500, -1500)


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    return write_ledger(
        spark, str(tmp_path_factory.mktemp("worked")), companies=COMPANIES,
        sales_titles=[*reversed(TITLES), (9, "returns", "Returns", 1)],
        sales_headers=[*EDGE["sales_headers"], (7, 3, 1, day(5), 1), (8, 1, 1, day(1), 3)],
        sales_items=[*EDGE["sales_items"], REFUND, REFUND],
        cost_headers=EDGE["cost_headers"], cost_items=[*EDGE["cost_items"], (32, 3, "S", -1, 1623, -1623)])


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_dimensions_are_listed_unchanged_in_id_order(ledger):
    assert rows(dims.list_dimension(ledger, "companies")) == sorted(COMPANIES)
    assert rows(dims.list_dimension(ledger, "warehouse_bases")) == WAREHOUSES
    assert [r[1] for r in rows(dims.list_dimension(ledger, "sales_account_titles"))] == [
        "warehousing", "storage", "shipment", "returns"]
    with pytest.raises(ValueError):
        dims.list_dimension(ledger, "sales_daily_reports")


def test_every_pair_of_company_and_warehouse_by_name(ledger):
    assert rows(dims.org_grid(ledger).select("company_id", "company_name", "warehouse_base_id", "warehouse_name")) == [
        (3, " Quay & Sons ", 1, "Harbour site"), (3, " Quay & Sons ", 2, "丘の上センター"),
        (1, "Northwind Pallets", 1, "Harbour site"), (1, "Northwind Pallets", 2, "丘の上センター"),
        (2, "空港貨物サービス", 1, "Harbour site"), (2, "空港貨物サービス", 2, "丘の上センター")]


def test_daily_totals_of_one_side(ledger):
    def found(*args):
        return dict(rows(totals.daily_totals(ledger, *args)))

    assert found("sales", day(1), day(5)) == {day(1): d("1702.5"), day(2): d(-1500), day(3): d(1100), day(5): d(0)}
    assert found("sales", day(1), day(6), 1) == {day(1): d(1700), day(3): d(1100), day(6): d(999)}
    assert found("sales", day(1), day(6), 2, 2) == {day(1): d("2.5")}
    assert found("cost", day(2), day(4)) == {day(2): d(300), day(4): d(-1500)}
    assert found("cost", day(5), day(6)) == {}


def test_latest_days_include_days_without_data(ledger):
    daily = reports.period_report(ledger, day(1), day(5))
    last = reports.latest_days(daily, 3).select("target_date", "sales_amount", "cost_amount", "profit_amount")
    assert rows(last) == [(day(3), d(1100), d(0), d(1100)), (day(4), d(0), d(-1500), d(1500)), (day(5), d(0), d(0), d(0))]
    assert [r.target_date for r in reports.latest_days(daily).collect()] == [day(n) for n in range(1, 6)]


def test_negative_amounts_and_losses_are_flagged(ledger):
    found = quality.loss_checks(reports.org_day_report(ledger, day(1), day(5)))
    assert sorted(rows(found)) == [(1, 1, day(2), 0, 0, 1), (2, 1, day(2), 1, 0, 1), (3, 2, day(4), 0, 1, 0)]


def test_daily_quality_counts_missing_sides(ledger):
    assert rows(quality.daily_quality(ledger, day(8))) == [
        (day(6), 1, 1, 1, 0, 1), (day(5), 1, 1, 1, 0, 1), (day(4), 1, 1, 1, 1, 0),
        (day(3), 1, 1, 1, 0, 1), (day(2), 2, 2, 1, 1, 1), (day(1), 2, 2, 2, 0, 1)]
    assert [r[0] for r in rows(quality.daily_quality(ledger, day(12)))] == [day(6), day(5)]


def test_profile_counts_stored_rows(ledger):
    (found,) = quality.ledger_profile(ledger, day(4, 2)).collect()  # 30 days before is 5 January
    assert found.asDict() == dict(
        sales_reports_30d=2, cost_reports_30d=0, sales_reports=8, cost_reports=3, sales_items=8, cost_items=5, companies=3,
        warehouses=2, min_sales_date=day(1), max_sales_date=day(6), sales_org_count=4)


def test_grades_follow_their_thresholds(ledger):
    found = {r.metric: (r.value, r.grade) for r in quality.quality_grades(
        ledger, STAMP + dt.timedelta(hours=3), day(5), 5).collect()}
    assert found["lag"] == (pytest.approx(3), "warning")
    assert found["missing"] == (pytest.approx(100 * 18 / 25), "error")  # five organisations, seven days with a row
    assert found["outliers"] == (pytest.approx(100 * 2 / 12), "error")
    assert found["duplicates"] == (pytest.approx(100 * 2 / 11), "error")


def test_grades_of_an_empty_ledger_are_ok(spark, scratch):
    found = quality.quality_grades(write_ledger(spark, scratch), STAMP, day(5), 5).collect()
    assert {tuple(r) for r in found} == {(m, None, "ok") for m in ("lag", "missing", "outliers", "duplicates")}


def test_profit_shares_of_the_summed_profit(spark):
    def shares(*profits):
        stats = spark.createDataFrame(
            [(i, f"c{i}", 1, "w", d(p), p / 4) for i, p in enumerate(profits)],
            "company_id long, company_name string, warehouse_base_id long, warehouse_name string, "
            "total_profit decimal(34,3), avg_profit double")
        return [r.profit_ratio for r in series.profit_share(stats).orderBy("company_id").collect()]

    assert shares(300, -100, 200) == [0.75, -0.25, 0.5]
    assert shares(100, -100) == [None, None]


def test_values_are_remapped_once_and_by_exact_text(spark):
    given = [(1, 5, "7", "007", None, "x"), (2, 100_005, " 7", "99999", None, "x"), (3, 0, "100000", None, None, "x"),
             (4, 99_999, "7", "7.0", None, "x")]
    table = spark.createDataFrame(given, SCHEMAS["sample_rows"])

    def column(name):
        found = lookup.remap_values(table, name, lookup.shift_mapping(spark, name)).orderBy("id")
        assert rows(found.drop(name)) == rows(table.drop(name).orderBy("id"))
        return [r[name] for r in found.collect()]

    assert column("icol") == [100_005, 100_005, 0, 199_999]
    assert column("v16col") == ["100007", " 7", "100000", "100007"]
    assert column("v64col") == ["007", "199999", None, "7.0"]
    assert column("v255col") == [None] * 4


def test_lines_without_a_header_have_a_tier_of_their_own(spark, ledger, scratch):
    lost = write_ledger(spark, f"{scratch}/src", sales_headers=[(1, 1, 1, day(1), 3)],
                        sales_items=[(1, 1, "S", 1, 1, 1), (2, 77, "S", 1, 1, 1)])
    maintain.retention_tiers(lost, day(31, 12), f"{scratch}/out").collect()
    found = spark.read.parquet(f"{scratch}/out/{SALES.items}").collect()
    assert {r.id: r.tier for r in found} == {1: "active", 2: maintain.NO_HEADER}


def test_pages_of_lines_are_bounded_and_complete(ledger):
    found = lines.nest_item_pages(ledger, "sales", 1, 1, day(1), day(5), page_ids=12).collect()
    assert [(r.header_id, r.page, [i.id for i in r["items"]], r.page_total) for r in found] == [
        (1, 0, [11], d(1000)), (1, 1, [12], d(500)), (2, 1, [21], d(200)), (8, None, [], d(0)), (3, 2, [31], d(1100))]


def test_partitioned_facts_are_written_once_for_each_state(spark, scratch):
    def write(n):
        facts = [(i, day(i, 4, 2023), 1, 1, 10, STAMP) for i in range(1, n + 1)]
        write_ledger(spark, scratch, user_daily_reports=facts)

    def read():
        found = jobs.read_user_period(spark, scratch)
        return found.count(), {f.rsplit("/partition_name", 1)[0] for f in found.inputFiles()}

    write(3)
    (n, first), (_, again) = read(), read()
    assert n == 3 and first == again
    write(5)
    n, other = read()
    assert n == 5 and other != first
