"""Stored results that are brought up to date instead of computed anew: the daily profit summary and the monthly books."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arari.operators.lines import headers_with_totals
from arari.sources.ledger import COST, KEY, ORG, SALES, Ledger, unified_headers
from arari.sources.parts import read_parts, replace_parts
from arari.sources.schema import AMOUNT_SUM, PROFIT

SUMMARY = "company_id long, warehouse_base_id long, target_date date, sales_amount decimal(23,3), cost_amount decimal(23,3), month date"
BOOKS = ("month date, company_id long, warehouse_base_id long, sales_amount decimal(23,3), cost_amount decimal(23,3), "
         "profit_amount decimal(24,3), sales_correction decimal(23,3), cost_correction decimal(23,3)")


def wall_clock(time: dt.datetime) -> F.Column:
    """A time as it stands in the ledger's stamps, whatever the session's time zone."""
    return F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")


def known_at(ledger: Ledger, time: dt.datetime) -> Ledger:
    """The ledger with only those headers and items that were entered up to ``time``."""
    tables = [t for sd in (SALES, COST) for t in (sd.headers, sd.items)]
    return ledger.replace(**{t: ledger[t].where(F.col("created_at") <= wall_clock(time)) for t in tables})


def _summary(ledger: Ledger, keys: DataFrame | None = None) -> DataFrame:
    """Sales and cost per organisation and day, of all days or of ``keys`` only."""
    parts = []
    for sd in (SALES, COST):
        headers = unified_headers(ledger, sd).select("header_id", *KEY)
        if keys is not None:
            headers = headers.join(keys, KEY, "left_semi")
        amounts = [(F.col("amount_total") if sd is own else F.lit(0)).cast(AMOUNT_SUM).alias(f"{own.name}_amount") for own in (SALES, COST)]
        parts.append(headers_with_totals(ledger, sd, headers, with_quantity=False).select(*KEY, *amounts))
    return parts[0].unionByName(parts[1]).groupBy(*KEY).agg(*[
        F.sum(c).cast(AMOUNT_SUM).alias(c) for c in ("sales_amount", "cost_amount")]).withColumn("month", F.trunc("target_date", "month"))


def write_daily_summary(ledger: Ledger, root: str) -> None:
    """Store sales and cost per organisation and day under ``root``, one part per month."""
    replace_parts(_summary(ledger), root, "month")


def touched_days(ledger: Ledger, since: dt.datetime) -> DataFrame:
    """Organisation-days with a header, or an item of one, entered after ``since``."""
    parts = []
    for sd in (SALES, COST):
        new = F.col("created_at") > wall_clock(since)
        ids = ledger.headers(sd).where(new).select("id").unionByName(
            ledger.items(sd).where(new).select(F.col(sd.header_fk).alias("id"))).distinct()
        parts.append(ledger.headers(sd).join(ids, "id", "left_semi").select(*KEY))
    return parts[0].unionByName(parts[1]).distinct()


def refresh_daily_summary(ledger: Ledger, root: str, since: dt.datetime) -> DataFrame:
    """Bring the summary under ``root`` up to date with what was entered after ``since``; returns what changed.

    Only touched organisation-days are summed again, and only months with a changed figure get new files. Where nothing
    new was entered, nothing is written. The result has the previous figures, null for new organisation-days.
    """
    spark = ledger.companies.sparkSession
    now = _summary(ledger, touched_days(ledger, since))
    old = read_parts(spark, root, SUMMARY).select(*KEY, F.col("sales_amount").alias("previous_sales"),
                                                  F.col("cost_amount").alias("previous_cost"))
    changed = now.join(old, KEY, "left").where("previous_sales is null or previous_sales != sales_amount or previous_cost != cost_amount")
    path = f"{root.rstrip('/')}/changes/{uuid.uuid4().hex}"
    changed.write.parquet(path)
    changed = spark.read.parquet(path)
    months = [str(r.month) for r in changed.select("month").distinct().collect()]
    if months:
        stored = read_parts(spark, root, SUMMARY, months).join(changed.select(*KEY), KEY, "left_anti")
        replace_parts(stored.unionByName(changed.select(*stored.columns)), root, "month", months)
    profit = F.col("sales_amount") - F.col("cost_amount")
    change = F.coalesce(profit - (F.col("previous_sales") - F.col("previous_cost")), profit)
    return changed.select(*KEY, "previous_sales", "previous_cost", "sales_amount", "cost_amount",
                          change.cast("decimal(25,3)").alias("profit_change"))


def closed_at(month: F.Column, open_days: int) -> F.Column:
    """When the books of a month close: ``open_days`` days after its last day, at midnight."""
    return F.date_add(F.add_months(month, 1), open_days)


def monthly_books(ledger: Ledger, open_days: int = 10) -> DataFrame:
    """Sales, cost and corrections per month and organisation, each line booked in a month that was open at its entry.

    A line belongs to the month of its report unless that month had closed when the later of header and line was
    entered. It is then a correction in the earliest month that was still open.
    """
    def open_month(time: str) -> F.Column:
        return F.trunc(F.date_sub(F.to_date(time), open_days), "month")

    parts = []
    for sd in (SALES, COST):
        entered = ledger.items(sd).select(F.col("id").alias("item_id"), F.col(sd.header_fk).alias("header_id"),
                                          F.col(sd.amount_col).alias("amount"), open_month("created_at").alias("item_open")).distinct()
        sums = entered.groupBy("header_id", "item_open").agg(F.sum("amount").alias("amount"))  # few rows even for a huge header
        headers = ledger.headers(sd).select(F.col("id").alias("header_id"), *ORG, F.trunc("target_date", "month").alias("own"),
                                            open_month("created_at").alias("header_open"))
        rows = sums.join(headers, "header_id").withColumn("month", F.greatest("own", "item_open", "header_open"))
        amount, late = F.coalesce("amount", F.lit(0)), F.col("month") > F.col("own")
        parts.append(rows.select("month", *ORG, *[
            x.cast(AMOUNT_SUM).alias(name) for own in (SALES, COST) for x, name in (
                (amount if sd is own else F.lit(0), f"{own.name}_amount"),
                (F.when(late, amount).otherwise(0) if sd is own else F.lit(0), f"{own.name}_correction"))]))
    sums = [F.sum(c).cast(AMOUNT_SUM).alias(c) for c in ("sales_amount", "cost_amount", "sales_correction", "cost_correction")]
    return parts[0].unionByName(parts[1]).groupBy("month", *ORG).agg(*sums).withColumn(
        "profit_amount", (F.col("sales_amount") - F.col("cost_amount")).cast(PROFIT)).select(
        *[x.split()[0] for x in BOOKS.split(", ")])


def close_months(ledger: Ledger, root: str, open_days: int = 10, now: dt.datetime | None = None) -> DataFrame:
    """Write the monthly books under ``root``, one part per month, and return them as stored.

    A month that is stored and had closed by the last run stays as written. ``now`` is the time of this run, by default that
    of the latest entry.
    """
    spark = ledger.companies.sparkSession
    books = monthly_books(ledger, open_days)
    if now is None:
        latest = [ledger[t].agg(F.max("created_at").cast("string")).first()[0] for sd in (SALES, COST) for t in (sd.headers, sd.items)]
        now = max((dt.datetime.fromisoformat(x) for x in latest if x), default=dt.datetime(1970, 1, 1))
    runs = read_parts(spark, f"{root}/runs", "at timestamp_ntz")
    before = runs.agg(F.max("at")).first()[0]
    if before is not None:
        books = books.where(closed_at(F.col("month"), open_days) > wall_clock(before))
    replace_parts(books, f"{root}/books", "month")
    replace_parts(spark.range(1).select(wall_clock(max(now, before or now)).alias("at")), f"{root}/runs", "at")
    return read_parts(spark, f"{root}/books", BOOKS)
