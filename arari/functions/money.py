"""Profit and margin expressions.

Money stays exact decimal end to end. Only the margin, a ratio, is a double, and it is
computed from the decimal values just before dividing. Every division is guarded, so
ANSI mode never meets a zero divisor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arari.sources.schema import AMOUNT_SUM, PROFIT


def dec(c: Column | str, precision: int, scale: int = 3) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(f"decimal({precision},{scale})")


def zero_if_null(c: Column | str, precision: int = 23) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(0)).cast(f"decimal({precision},3)")


def margin(profit: Column | str, sales: Column | str) -> Column:
    """profit / sales * 100 as double when sales > 0, else 0."""
    p = F.col(profit) if isinstance(profit, str) else profit
    s = F.col(sales) if isinstance(sales, str) else sales
    return F.when(s > 0, p.cast("double") / s.cast("double") * F.lit(100.0)).otherwise(F.lit(0.0))


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when the divisor is zero or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def with_profit(df: DataFrame, sales: str = "sales_amount", cost: str = "cost_amount") -> DataFrame:
    """Add profit_amount = sales - cost (decimal(24,3)) and profit_margin (double)."""
    return df.withColumn("profit_amount", (F.col(sales).cast(AMOUNT_SUM) - F.col(cost).cast(AMOUNT_SUM)).cast(PROFIT)).withColumn(
        "profit_margin", margin("profit_amount", sales)
    )
