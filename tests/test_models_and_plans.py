"""Forecast and anomaly models against brute force; sketch error bounds; physical plan shape."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from arari.operators import quality
from arari.plans import forecast, jobs, reports
from arari.sources.ledger import read_ledger
from builder import day, write_ledger


def _trend_ledger(spark, folder):
    """Made-up organisation with a linear trend plus a weekday pattern and one spike."""
    headers, items = [], []
    for i in range(60):
        d = day(1) + dt.timedelta(days=i)
        amount = 1000 + 10 * i + (300 if d.weekday() == 0 else 0) + (50000 if i == 45 else 0)
        headers.append((i + 1, 1, 1, d, 3))
        items.append((i + 1, i + 1, "S", 1, amount, amount))
    return write_ledger(spark, folder, sales_headers=headers, sales_items=items)


def test_forecast_matches_least_squares(spark, scratch):
    led = _trend_ledger(spark, scratch)
    as_of = day(1) + dt.timedelta(days=59)
    out = forecast.profit_forecast(led, as_of, history_days=60, horizon=7).orderBy("target_date").collect()
    hist = reports.org_day_report(led, day(1), as_of).toPandas()
    y = hist["profit_amount"].astype(float).to_numpy()
    t = np.arange(len(y), dtype=float)
    b, a = np.polyfit(t, y, 1)
    resid = y - (a + b * t)
    dows = pd.to_datetime(hist["target_date"]).dt.dayofweek.to_numpy()
    effect = {k: resid[dows == k].mean() for k in range(7)}
    for j, r in enumerate(out):
        tt = len(y) + j
        expected = a + b * tt + effect[pd.Timestamp(r.target_date).dayofweek]
        assert r.forecast_profit == pytest.approx(expected, rel=1e-9, abs=1e-6)
    assert out[0].profit_slope_per_day == pytest.approx(b)
    assert len(out) == 7 and out[0].history_days == 60


def test_anomalies_match_brute_force(spark, scratch):
    led = _trend_ledger(spark, scratch)
    end = day(1) + dt.timedelta(days=59)
    got = {(r.target_date, r.direction) for r in forecast.profit_anomalies(led, day(1), end, window=30, z=3.0).collect()}
    hist = reports.org_day_report(led, day(1), end).toPandas()
    hist["p"] = hist["profit_amount"].astype(float)
    expected = set()
    for _, row in hist.iterrows():
        prior = hist[(hist.target_date < row.target_date) & (hist.target_date >= row.target_date - dt.timedelta(days=30))]
        if len(prior) >= 7 and prior.p.std() > 0:
            z = (row.p - prior.p.mean()) / prior.p.std()
            if abs(z) >= 3:
                expected.add((row.target_date, "high" if z > 0 else "low"))
    assert got == expected and (day(1) + dt.timedelta(days=45), "high") in got


def test_sketches_stay_within_five_percent(spark, data_root):
    led = read_ledger(spark, os.path.join(data_root, "sf0.01"))
    exact = {r.target_date: r for r in quality.daily_quality(led, jobs.QUALITY_AS_OF).collect()}
    approx = {r.target_date: r for r in quality.approx_daily_quality(led, jobs.QUALITY_AS_OF).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        for c in ("total_records", "unique_companies", "unique_warehouses", "null_sales", "null_costs"):
            assert abs(approx[k][c] - e[c]) <= 0.05 * e[c] + 1e-9
    months = quality.approx_active_orgs(led).collect()
    from pyspark.sql import functions as F

    h = led.headers("sales").select("company_id", "warehouse_base_id", "target_date").unionByName(
        led.headers("cost").select("company_id", "warehouse_base_id", "target_date"))
    ex = {r.month: r for r in h.groupBy(F.trunc("target_date", "month").alias("month")).agg(
        F.count_distinct("company_id", "warehouse_base_id").alias("orgs"), F.count_distinct("company_id").alias("cos"),
        F.count(F.lit(1)).alias("n")).collect()}
    assert {m.month for m in months} == ex.keys()
    for m in months:
        assert abs(m.active_orgs - ex[m.month].orgs) <= 0.05 * ex[m.month].orgs
        assert abs(m.active_companies - ex[m.month].cos) <= 0.05 * ex[m.month].cos
        assert m.headers == ex[m.month].n


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, data_root):
    df = jobs.org_day_report(spark, os.path.join(data_root, "sf0.01"))
    plan = df._jdf.queryExecution().optimizedPlan().toString() + _plan(df)
    assert "GreaterThanOrEqual(target_date,2022-01-01)" in plan
    assert "ReadSchema: struct<id:bigint,sales_daily_report_id:bigint,amount:decimal(13,3)>" in plan


def test_header_sums_are_partial_before_the_header_exchange(spark, data_root):
    """A hot header never travels whole: items are summed map-side before hashing on header id."""
    df = jobs.org_day_report(spark, os.path.join(data_root, "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan


@pytest.mark.parametrize("name", ["org_day_report", "period_report", "title_report", "profit_trends", "series_stats",
                                  "orphan_rows", "lookup_join", "daily_quality", "profit_forecast"])
def test_no_python_in_plans(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01")))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_results_do_not_depend_on_partitioning_or_time_zone(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    base = sorted(map(tuple, jobs.org_day_report(spark, folder).collect()))
    old = (spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.session.timeZone"))
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert sorted(map(tuple, jobs.org_day_report(spark, folder).collect())) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old[0])
        spark.conf.set("spark.sql.session.timeZone", old[1])


def test_period_report_equals_org_day_report_summed_by_day(spark, scratch):
    """Law: with every header's company and warehouse known, the day sums agree."""
    from builder import EDGE

    led = write_ledger(spark, scratch, **EDGE)
    daily = {r.target_date: r.profit_amount for r in reports.period_run(led, day(1), day(5)).daily.collect()}
    from collections import defaultdict

    summed = defaultdict(lambda: 0)
    for r in reports.org_day_report(led, day(1), day(5)).collect():
        summed[r.target_date] += r.profit_amount
    assert all(daily[k] == v for k, v in summed.items())


def test_hot_header_is_split_not_sent_to_one_task(spark, scratch):
    """One made-up header carries most lines; AQE splits its partition in the line join."""
    from arari.operators import lines as L

    headers = [(i, 1, 1, day(1 + i % 5), 3) for i in range(1, 42)]
    items = [(100000 + j, 1, "S", 1, 1, 1) for j in range(30000)]
    items += [(200000 + j, 2 + j % 39, "M", 1, 2, 2) for j in range(3000)]
    led = write_ledger(spark, scratch, sales_headers=headers, sales_items=items)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = L.ledger_lines(led, "sales", keep_empty=True)
        rows = df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert len(rows) == 33000 + 1
    assert sum(1 for r in rows if r.header_id == 1) == 30000
    assert "skew=true" in plan
