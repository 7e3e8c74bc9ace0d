"""Prices and company names against plain Python, and the steps that jobs do besides returning rows."""

from __future__ import annotations

import collections
import datetime as dt
import statistics
import unicodedata

import pytest
from arari.operators import compare, quality
from arari.plans import  jobs, reports
from arari.sources.ledger import SALES, read_ledger
from builder import EDGE, write_ledger


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return read_ledger(spark, f"{data_root}/odd")


def test_companies_with_one_name_in_two_forms_are_found(spark, scratch):
    names = [(1, "a", "Northwind Pallets"), (2, "b", " ＮＯＲＴＨＷＩＮＤ　pallets"), (3, "c", "Quay"), (4, "d", "Straße 1"), (5, "e", "STRASSE1"), (6, "f", " "), (7, "g", "　")]
    ledger = write_ledger(spark, scratch, **{**EDGE, "companies": names})
    found = sorted(map(tuple, compare.duplicate_companies(ledger).collect()), key=lambda r: r[1])
    assert [(*r[:2], r[4], float(r[5])) for r in found] == [(1, 1, 6, 3799.0), (1, 2, 2, 2.5), (4, 4, 0, 0.0), (4, 5, 0, 0.0)]


def test_integrity_report_reads_each_table_once(odd):
    plan = quality.integrity_report(odd)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 8


def test_jobs_deliver_what_belongs_to_their_rows(spark, scratch, capsys, monkeypatch):
    write_ledger(spark, f"{scratch}/none")
    write_ledger(spark, f"{scratch}/some", **EDGE)
    monkeypatch.setattr(jobs, "new_run_dir", lambda _, job: f"{scratch}/{job}-{len(capsys.readouterr().out)}")
    assert jobs.title_report(spark, f"{scratch}/none").count() == 0
    assert "No reports" in capsys.readouterr().out
    monkeypatch.setattr(jobs, "new_run_dir", lambda _, job: f"{scratch}/out/{job}")
    assert jobs.title_report(spark, f"{scratch}/some").count() > 0
    assert "total_sales" in capsys.readouterr().out
    assert jobs.profit_trends(spark, f"{scratch}/some").count() == 3 * 365
    assert spark.read.parquet(f"{scratch}/out/profit_trends/series_stats").count() == 3
    bad = jobs.conform_rows(spark, f"{scratch}/some").count()
    assert bad == 0 and spark.read.parquet(f"{scratch}/out/conform_rows/{SALES.items}").count() == len(EDGE["sales_items"])
