"""Ledger changes publish consistent snapshots, and reruns do not apply a change twice."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from arari.operators import maintain, quality
from arari.sources.ledger import  table_path
from arari.sources.schema import SCHEMAS
from builder import EDGE, STAMP, day, write_ledger


def _edge(spark, folder):
    return write_ledger(spark, folder, **EDGE)


def test_range_partitions_round_trip_and_prune(spark, scratch):
    rows = [(i, dt.date(2022, 12, 31) + dt.timedelta(days=i * 9), i % 3, i, i * 10, STAMP) for i in range(60)]
    rows += [rows[5]]
    facts = spark.createDataFrame(rows, SCHEMAS["user_daily_reports"])
    path = f"{scratch}/facts"
    maintain.write_range_partitioned(facts, path)
    report = {r.partition_name: r.row_count for r in maintain.partition_report(spark, path).collect()}
    assert report["p202301"] == 4 and report["p202302"] == 4 and "pmax" in report and sum(report.values()) == 61
    back = spark.read.parquet(path).drop("partition_name")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, facts.collect()))
    period = maintain.read_period(spark, path, day(1, 3, 2023), day(31, 5, 2023), SCHEMAS["user_daily_reports"])
    expected = facts.where(F.col("target_date").between(day(1, 3, 2023), day(31, 5, 2023)))
    assert sorted(map(tuple, period.collect())) == sorted(map(tuple, expected.collect()))
    plan = period._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [partition_name" in plan and "IN (p202303,p202304,p202305)" in plan
    assert maintain.partitions_overlapping(day(1, 3, 2023), day(31, 5, 2023)) == ["p202303", "p202304", "p202305"]
    assert maintain.partitions_overlapping(dt.date(2020, 1, 1), dt.date(2020, 2, 1)) == ["p202301"]


def test_retention_tiers(spark, scratch):
    led = write_ledger(spark, f"{scratch}/src", sales_headers=[
        (1, 1, 1, dt.date(2024, 6, 1), 3), (2, 1, 1, dt.date(2023, 12, 31), 3), (3, 1, 1, dt.date(2019, 12, 31), 3),
        (4, 1, 1, dt.date(2017, 12, 31), 3), (5, 1, 1, dt.date(2030, 1, 1), 3)],
        sales_items=[(1, 3, "S", 1, 1, 1)])
    got = {(r.table_name, r.tier): r.header_count for r in maintain.retention_tiers(led, day(31, 12, 2024), f"{scratch}/out").collect()}
    assert got == {("sales_daily_reports", "active"): 2, ("sales_daily_reports", "archive"): 1,
                   ("sales_daily_reports", "backup"): 1, ("sales_daily_reports", "beyond"): 1}
    items = spark.read.parquet(f"{scratch}/out/sales_daily_report_items").collect()
    assert [(r.id, r.tier) for r in items] == [(1, "backup")]


def test_table_path_naming():
    assert table_path("/x/", "companies") == "/x/companies.parquet"
