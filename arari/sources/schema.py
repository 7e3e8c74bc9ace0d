"""Declared schemas of the ledger, its dimensions and the exercise tables.

Every table is read with one of these schemas; nothing is inferred. Money is exact
decimal, ids are 64-bit (``user_id`` is 32-bit), audit stamps are wall-clock
``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ByteType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE = DecimalType(9, 3)
AMOUNT = DecimalType(13, 3)
AMOUNT_SUM = DecimalType(23, 3)
PROFIT = DecimalType(24, 3)
TOTAL_SUM = DecimalType(34, 3)
TOTAL_PROFIT = DecimalType(35, 3)

_AUDIT = [
    StructField("created_at", TimestampNTZType()),
    StructField("updated_at", TimestampNTZType()),
]


def _dimension() -> StructType:
    return StructType(
        [
            StructField("id", LongType()),
            StructField("code", StringType()),
            StructField("name", StringType()),
            *_AUDIT,
        ]
    )


def _titles() -> StructType:
    return StructType(
        [
            StructField("id", LongType()),
            StructField("code", StringType()),
            StructField("name", StringType()),
            StructField("disabled", ByteType()),
            *_AUDIT,
        ]
    )


def _headers(title_col: str) -> StructType:
    return StructType(
        [
            StructField("id", LongType()),
            StructField("company_id", LongType()),
            StructField("warehouse_base_id", LongType()),
            StructField("target_date", DateType()),
            StructField(title_col, LongType()),
            *_AUDIT,
        ]
    )


def _items(header_col: str, price_col: str, amount_col: str) -> StructType:
    return StructType(
        [
            StructField("id", LongType()),
            StructField(header_col, LongType()),
            StructField("size", StringType()),
            StructField("quantity", IntegerType()),
            StructField(price_col, PRICE),
            StructField(amount_col, AMOUNT),
            *_AUDIT,
        ]
    )


def _sample() -> StructType:
    return StructType(
        [
            StructField("id", LongType()),
            StructField("icol", LongType()),
            StructField("v16col", StringType()),
            StructField("v64col", StringType()),
            StructField("v255col", StringType()),
            StructField("v256col", StringType()),
        ]
    )


USER_DAILY_REPORTS = StructType(
    [
        StructField("id", LongType()),
        StructField("target_date", DateType()),
        StructField("user_id", IntegerType()),
        StructField("quantity", IntegerType()),
        StructField("amount", IntegerType()),
        StructField("created", TimestampNTZType()),
    ]
)

SCHEMAS: dict[str, StructType] = {
    "companies": _dimension(),
    "warehouse_bases": _dimension(),
    "sales_account_titles": _titles(),
    "cost_account_titles": _titles(),
    "sales_daily_reports": _headers("sales_account_title_id"),
    "cost_daily_reports": _headers("cost_account_title_id"),
    "sales_daily_report_items": _items("sales_daily_report_id", "price", "amount"),
    "cost_daily_report_items": _items("cost_daily_report_id", "cost_price", "cost_amount"),
    "user_daily_reports": USER_DAILY_REPORTS,
    "sample_rows": _sample(),
    "sample_matches": _sample(),
}

LEDGER_TABLES = (
    "companies",
    "warehouse_bases",
    "sales_account_titles",
    "cost_account_titles",
    "sales_daily_reports",
    "sales_daily_report_items",
    "cost_daily_reports",
    "cost_daily_report_items",
)

# Column length limits of the ledger schema, in characters.
CODE_MAX = 16
DIMENSION_NAME_MAX = 36
TITLE_NAME_MAX = 32
SIZE_MAX = 16
