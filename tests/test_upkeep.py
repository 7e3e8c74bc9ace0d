"""Stored results stay right when the ledger grows, and untouched parts keep their files."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from arari.operators import changelog, layout, upkeep
from arari.sources import parts
from arari.sources.ledger import COST, SALES, read_ledger
from arari.sources.schema import SCHEMAS
from builder import EDGE, STAMP, day, write_ledger

LATER = STAMP + dt.timedelta(days=3)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _entered_later(spark, ledger, headers=(), items=()):
    """The ledger with more sales headers and items, entered after all others."""
    more = {SALES.headers: [(*h, LATER, LATER) for h in headers], SALES.items: [(*i, LATER, LATER) for i in items]}
    return ledger.replace(**{t: ledger[t].unionByName(spark.createDataFrame(r, SCHEMAS[t])) for t, r in more.items() if r})


def test_closed_months_stay_as_written(spark, scratch):
    ledger = write_ledger(spark, f"{scratch}/src", **EDGE)  # entered on 31 January 2024
    root = f"{scratch}/books"
    first = {(r.month, r.company_id, r.warehouse_base_id): r for r in upkeep.close_months(ledger, root, 10, dt.datetime(2024, 2, 12)).collect()}
    assert first[day(1), 1, 1].sales_amount == Decimal("3799.000") and first[day(1), 1, 1].cost_amount == 900
    files = parts.part_paths(spark, f"{root}/books")
    late = dt.datetime(2024, 2, 11)  # the first moment at which January is closed
    item = (93, 1, "S", 1, Decimal(5), Decimal(5), late, late)
    grown = ledger.replace(**{SALES.items: ledger.items(SALES).unionByName(spark.createDataFrame([item], SCHEMAS[SALES.items]))})
    again = {(r.month, r.company_id, r.warehouse_base_id): r for r in upkeep.close_months(grown, root, 10).collect()}
    assert again[day(1), 1, 1] == first[day(1), 1, 1]
    assert (again[day(1, 2), 1, 1].sales_amount, again[day(1, 2), 1, 1].sales_correction) == (5, 5)
    assert parts.part_paths(spark, f"{root}/books")["2024-01-01"] == files["2024-01-01"]
    in_time = dt.datetime(2024, 2, 10, 23, 59, 59)
    item = (*item[:6], in_time, in_time)
    grown = ledger.replace(**{SALES.items: ledger.items(SALES).unionByName(spark.createDataFrame([item], SCHEMAS[SALES.items]))})
    assert upkeep.monthly_books(grown).where("sales_correction != 0").count() == 0


def test_events_in_any_order_give_one_copy(spark, scratch):
    at = lambda n: dt.datetime(2024, 1, n)
    events = [("sales", 1, 7, "S", 1, None, Decimal(1), at(1), "insert"), ("sales", 1, 7, "M", 2, None, Decimal(9), at(3), "update"),
              ("sales", 2, 7, None, 1, None, None, at(2), "insert"), ("sales", 2, 7, None, 1, None, None, at(4), "delete"),
              ("cost", 1, 8, "L", 1, None, Decimal(3), at(2), "insert")]
    want = [("cost", 1, 8, "L", 1, None, Decimal("3.000"), at(2)), ("sales", 1, 7, "M", 2, None, Decimal("9.000"), at(3))]
    for k, order in enumerate((events, events[::-1], [*events[1::2], *events[::2], *events])):
        root = f"{scratch}/{k}"
        for event in order:
            changelog.apply_events(spark, root, spark.createDataFrame([event], changelog.EVENT))
        assert _rows(changelog.read_copy(spark, root)) == want
    assert changelog.read_copy(spark, f"{scratch}/none").count() == 0


def test_items_by_month_give_all_rows_back_and_prune(spark, data_root, scratch):
    ledger = read_ledger(spark, f"{data_root}/odd")
    layout.write_items_by_month(ledger, scratch)
    for sd in (SALES, COST):
        assert _rows(layout.read_items_by_month(spark, scratch, sd).drop("month")) == _rows(ledger.items(sd))
    some = layout.read_items_by_month(spark, scratch, SALES, "2023-03-15", "2023-04-02")
    assert {str(r.month) for r in some.select("month").distinct().collect()} == {"2023-03-01", "2023-04-01"}
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan
