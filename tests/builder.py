"""Build small ledger folders from Python rows for tests (all content is made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from arari.sources.ledger import read_ledger, table_path
from arari.sources.schema import SCHEMAS

STAMP = dt.datetime(2024, 1, 31, 18, 0, 0)

# Dimensions of most tests: three companies, two sites, three account titles per side.
COMPANIES = [(1, "N-01", "Northwind Pallets"), (2, "S-02", "空港貨物サービス"), (3, "Q-03", "Quay & Sons")]
WAREHOUSES = [(1, "HBR", "Harbour site"), (2, "HIL", "丘の上センター")]
TITLES = [(1, "warehousing", "Goods in", 0), (2, "storage", "Storage", 0), (3, "shipment", "Goods out", 0)]


def day(n: int, month: int = 1, year: int = 2024) -> dt.date:
    return dt.date(year, month, n)


def d(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def write_ledger(spark, folder: str, **tables):
    """Write every ledger table (defaults: seed dimensions, empty facts) and open it."""
    rows = {
        "companies": [(i, c, n, STAMP, STAMP) for i, c, n in tables.get("companies", COMPANIES)],
        "warehouse_bases": [(i, c, n, STAMP, STAMP) for i, c, n in tables.get("warehouses", WAREHOUSES)],
        "sales_account_titles": [(i, c, n, f, STAMP, STAMP) for i, c, n, f in tables.get("sales_titles", TITLES)],
        "cost_account_titles": [(i, c, n, f, STAMP, STAMP) for i, c, n, f in tables.get("cost_titles", TITLES)],
        "sales_daily_reports": [(*h, STAMP, STAMP) for h in tables.get("sales_headers", [])],
        "cost_daily_reports": [(*h, STAMP, STAMP) for h in tables.get("cost_headers", [])],
        "sales_daily_report_items": [
            (i, h, s, q, d(p), d(a), STAMP, STAMP) for i, h, s, q, p, a in tables.get("sales_items", [])
        ],
        "cost_daily_report_items": [
            (i, h, s, q, d(p), d(a), STAMP, STAMP) for i, h, s, q, p, a in tables.get("cost_items", [])
        ],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(table_path(folder, name))
    for name in ("user_daily_reports", "sample_rows", "sample_matches"):
        if name in tables:
            spark.createDataFrame(tables[name], SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
                table_path(folder, name)
            )
    return read_ledger(spark, folder)


# The edge ledger: January 2024, reporting range January 1-5. Headers are
# (id, company, warehouse, date, title); items are (id, header, size, quantity, price, amount).
EDGE = dict(
    sales_headers=[
        (1, 1, 1, day(1), 3),
        (2, 1, 1, day(1), 2),
        (3, 1, 1, day(3), 3),
        (4, 2, 1, day(2), 3),
        (5, 2, 2, day(1), 3),
        (6, 1, 1, day(6), 3),
    ],
    sales_items=[
        (11, 1, "S", 10, 100, 1000),
        (12, 1, "M", 5, 100, 500),
        (21, 2, None, 2, 100, 200),
        (31, 3, "S", 11, 100, 1100),
        (51, 5, "L", 1, 2.5, 2.5),
        (61, 6, "S", 1, 999, 999),
    ],
    cost_headers=[
        (1, 1, 1, day(1), 3),
        (2, 1, 1, day(2), 3),
        (3, 3, 2, day(4), 3),
    ],
    cost_items=[
        (11, 1, "S", 10, 40, 400),
        (12, 1, "M", 5, 40, 200),
        (21, 2, "S", 3, 100, 300),
        (31, 3, "XL", 1, 123, 123),
    ],
)
