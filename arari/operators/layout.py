"""Items laid out by the month of their report, which only the headers know."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from arari.functions.dates import check_range
from arari.sources.ledger import COST, SALES, Ledger, Side, side
from arari.sources.schema import AMOUNT_SUM, SCHEMAS


def write_items_by_month(ledger: Ledger, path: str) -> None:
    """Write both item tables under ``path``, one folder per month of the header's date.

    Rows are kept exactly as stored, repeated ones included; items without a header have a folder of their own.
    """
    for sd in (SALES, COST):
        months = ledger.headers(sd).select(F.col("id").alias(sd.header_fk), F.trunc("target_date", "month").alias("month"))
        items = ledger.items(sd)
        items.join(months, sd.header_fk, "left").select(*items.columns, "month").hint("rebalance", "month").write.partitionBy(
            "month").parquet(f"{path}/{sd.items}")


def read_items_by_month(spark: SparkSession, path: str, s: str | Side, start=None, end=None) -> DataFrame:
    """Items of one side with their month; with a date range, only the months that it overlaps are read."""
    name = side(s).items
    rows = spark.read.schema(StructType([*SCHEMAS[name].fields, StructField("month", DateType())])).parquet(f"{path}/{name}")
    if start is None and end is None:
        return rows
    first, last = check_range(start, end)
    return rows.where(F.col("month").between(F.lit(first.replace(day=1)), F.lit(last)))


def items_by_month(ledger: Ledger, path: str) -> DataFrame:
    """Write the layout, and count rows, headers and amounts per side and month as written."""
    write_items_by_month(ledger, path)
    parts = []
    for sd in (SALES, COST):
        rows = read_items_by_month(ledger.companies.sparkSession, path, sd)
        parts.append(rows.groupBy("month").agg(
            F.count(F.lit(1)).alias("row_count"), F.count_distinct(sd.header_fk).alias("header_count"),
            F.coalesce(F.sum(sd.amount_col), F.lit(0)).cast(AMOUNT_SUM).alias("amount_total")).select(F.lit(sd.name).alias("side"), "*"))
    return parts[0].unionByName(parts[1])
