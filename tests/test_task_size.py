"""Large tables are dealt to many tasks, so that no task has to hold a large share of the headers and their totals."""

from __future__ import annotations

import pytest
from builder import day, write_ledger
from pyspark.sql import functions as F

from arari.operators import lines, quality
from arari.plans import  reports
from arari.sources.ledger import SALES, unified_items

HEADERS = 2_000


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    headers = [(i, 1 + i % 3, 1 + i % 2, day(1 + i % 5), 3) for i in range(HEADERS)]
    items = [(i, i, "S", 1, 2, 2) for i in range(HEADERS)]
    return write_ledger(spark, str(tmp_path_factory.mktemp("tasks")), sales_headers=headers, sales_items=items,
                        cost_headers=headers, cost_items=items)


@pytest.fixture
def large(monkeypatch):
    """Makes the small tables of these tests count as large."""
    monkeypatch.setattr(lines, "TASK_ROWS", 50)


def dealt(df) -> list[str]:
    """Keys by which rows are dealt to a named number of partitions."""
    steps = [x.lstrip(" :+-") for x in df._jdf.queryExecution().optimizedPlan().toString().splitlines()]
    return [x.split("[")[1].split("#")[0] for x in steps if x.startswith("RepartitionByExpression")]


def test_headers_with_totals_are_not_merged_into_few_tasks(ledger, large):
    rows = lines.headers_with_totals(ledger, SALES, lines.select_headers(ledger, SALES))
    held = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == HEADERS and max(held) < HEADERS / 4


def test_lines_of_a_very_large_header_are_shared_by_many_tasks(spark, large, tmp_path):
    headers = [(i, 1, 1, day(i), 3) for i in range(1, 6)]
    items = [(i, 1 if i < 1_800 else 2 + i % 5, "S", 1, 2, 2) for i in range(HEADERS)]
    ledger = write_ledger(spark, str(tmp_path), sales_headers=headers, sales_items=[*items, *items[:100]])
    chosen = lines.select_headers(ledger, SALES).where("header_id < 3")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = lines.matched_items(unified_items(ledger, SALES), chosen, len(items) + 100)
        held = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        totals = lines.headers_with_totals(ledger, SALES, chosen, few=True).orderBy("header_id").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sum(held) == 1_940 and max(held) < 600
    assert [(r["header_id"], r["item_count"], r["amount_total"]) for r in totals] == [(1, 1_800, 3_600), (2, 40, 80)]


@pytest.mark.parametrize("few", [False, True])
def test_totals_are_the_same_in_many_tasks(spark, monkeypatch, tmp_path, few):
    headers = [(i, 1, 1, day(1 + i % 9), 3) for i in range(1, 100)]
    items = [(i, 1 if i % 3 else i % 90, "S", i % 7 or None, 2, i % 11 or None) for i in range(HEADERS)]
    ledger = write_ledger(spark, str(tmp_path), sales_headers=headers, sales_items=[*items, *items[:300]])
    found = []
    for rows in (lines.TASK_ROWS, 50):
        monkeypatch.setattr(lines, "TASK_ROWS", rows)
        found.append(lines.headers_with_totals(ledger, SALES, lines.select_headers(ledger, SALES), few=few))
    assert sorted(found[0].collect()) == sorted(found[1].collect())
    assert dealt(found[1]) and not dealt(found[0])


@pytest.mark.parametrize("make", [
    lambda ledger: reports.title_report(ledger),
    lambda ledger: reports.title_summary(reports.title_report(ledger)),
])
def test_reports_deal_headers_to_many_tasks(ledger, large, make):
    assert dealt(make(ledger)).count("header_id") >= 2


def test_integrity_keys_are_held_without_names(ledger):
    steps = quality.integrity_report(ledger)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not [x for x in steps if "Aggregate [" in x and "check_name" in x.split("], [")[0]]
