"""Series work on one row per organisation: the days that a series is filled with are never grouped, joined or sorted."""

from __future__ import annotations

from decimal import Decimal

import pytest
from builder import EDGE, day, write_ledger

from arari.operators.series import fill_series, flat_series
from arari.plans import forecast, reports


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    return write_ledger(spark, str(tmp_path_factory.mktemp("series")), **EDGE)


def optimized(df) -> list[str]:
    return [x.lstrip(" :+-") for x in df._jdf.queryExecution().optimizedPlan().toString().splitlines()]


@pytest.mark.parametrize("make", [
    lambda ledger: forecast.profit_forecast(ledger, day(5), 5, 3),
])
def test_rows_per_day_are_made_last(ledger, make):
    steps = [x.split(" ")[0] for x in optimized(make(ledger))]
    assert set(steps[:steps.index("Generate")]) <= {"Project"}
    assert steps.count("Generate") == 1


def test_gaps_are_filled_before_between_and_after_days(ledger):
    rows = reports.org_day_rows(ledger, day(1), day(5))
    twice = flat_series(fill_series(rows.unionByName(rows), day(1), day(5)), day(1)).where("company_id = 3").orderBy("target_date").collect()
    assert [(r.target_date, r.point_index, r.profit_amount, r.filled) for r in twice] == [
        (day(i + 1), i, Decimal(-123 if i == 3 else 0), i != 3) for i in range(5)]
