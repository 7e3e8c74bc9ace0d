"""Header/item operators shared by every report.

Item tables can hold the same line twice (a re-delivered copy with the same id), and a
single header can carry a large share of all lines. Both facts shape the plans here:

* copies are removed by a ``distinct`` over the item id and the needed columns, which
  hashes on a uniform key;
* item measures are summed per header *before* any shuffle on the header id, so the
  partial aggregate collapses a hot header to one row per map task and no join or
  exchange ever carries all of its lines to one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arari.functions.dates import in_range
from arari.sources.ledger import KEY, Ledger, Side, side, unified_headers, unified_items
from arari.sources.schema import AMOUNT_SUM

# Rows that one task should hold of a large table.
TASK_ROWS = 250_000


def spread(df: DataFrame, rows: int, *key: str) -> DataFrame:
    """``df`` dealt by ``key`` into many partitions when ``rows``, the rows to be held with it, are many.

    Spark merges the partitions of a shuffle up to a size in bytes, which is millions of narrow rows in every sort and
    hash table of a task. It leaves a named number of partitions alone. Few rows are left to Spark.
    """
    parts = -(-rows // TASK_ROWS)
    return df.repartition(parts, *key) if parts > 16 else df


def distinct_items(ledger: Ledger, s: str | Side, columns: list[str] | None = None) -> DataFrame:
    """One row per item id of one side (re-delivered copies removed).

    Rows with equal item ids are identical copies, so a plain ``distinct`` over the
    selected columns (which include the id) keeps exactly one row per id; it plans as
    a hash aggregate without per-column ``first`` buffers.
    """
    items = unified_items(ledger, s)
    if columns is not None:
        items = items.select("item_id", *[c for c in columns if c != "item_id"])
    return items.distinct()


def header_band(headers: DataFrame) -> tuple[int | None, int | None]:
    """Smallest and largest header id of ``headers`` (two numbers fetched to the driver)."""
    row = headers.agg(F.min("header_id").alias("lo"), F.max("header_id").alias("hi")).collect()[0]
    return row["lo"], row["hi"]


def band_items(ledger: Ledger, s: str | Side, band: tuple[int | None, int | None] | None) -> DataFrame:
    """Items of one side whose header id lies in ``band`` (lo, hi); all items without one.

    Header ids grow as reports are entered, so a date range selects a narrow id band; the band is a superset of the
    wanted ids, so totals stay exact, while the literal bounds reach the Parquet scan (row-group skipping) and items
    outside them never reach the de-duplication shuffle.
    """
    items = unified_items(ledger, s)
    if band is None:
        return items
    lo, hi = band
    return items.where(F.lit(False) if lo is None else F.col("header_id").between(F.lit(lo), F.lit(hi)))


def matched_items(items: DataFrame, headers: DataFrame, rows: int) -> DataFrame:
    """``items`` whose header is one of ``headers``, with a ``share``; ``rows`` is the number of ``items``.

    A header with very many lines would bring them all into one task. Its lines are dealt into shares by their ids, and
    the header is repeated for each share; all other lines have share 0. Copies of a line have the same share.
    """
    ids, shares = headers.select("header_id"), -(-rows // TASK_ROWS)
    # Finds every header with more lines than one task should hold; a smaller one among them does no harm.
    large = items.stat.freqItems(["header_id"], max(0.5 / shares, 0.001)).first()[0] if shares > 16 else []
    if not large:
        return items.withColumn("share", F.lit(0)).join(spread(ids, rows, "header_id"), "header_id", "left_semi")
    is_large = F.col("header_id").isin(large)
    every, only = F.sequence(F.lit(0), F.lit(shares - 1)), F.array(F.lit(0))
    ids = ids.withColumn("share", F.explode(F.when(is_large, every).otherwise(only)))
    items = items.withColumn("share", F.when(is_large, F.pmod(F.hash("item_id"), F.lit(shares))).otherwise(0))
    return items.join(spread(ids, rows, "header_id", "share"), ["header_id", "share"], "left_semi")


def item_totals(items: DataFrame, rows: int, with_quantity: bool = True, headers: DataFrame | None = None) -> DataFrame:
    """Per header id of ``items``: amount_total (null when no amount), quantity_total, item_count.

    ``rows`` is the number of ``items``, by which they are dealt to tasks. Without ``with_quantity`` the quantity column
    is not read at all (it would otherwise be part of the de-duplication key and defeat column pruning); quantity_total
    is 0. With ``headers``, items of other headers, such as those of other titles, never reach the de-duplication.
    """
    columns = ["item_id", "header_id", *(["quantity"] if with_quantity else []), "amount"]
    items = items.select(*columns)
    if headers is None:
        items = spread(items, rows, "item_id")
    else:
        items, columns = matched_items(items, headers, rows), [*columns, "share"]
    quantity = F.sum(F.col("quantity").cast("long")) if with_quantity else F.lit(0).cast("long")
    return items.select(*columns).distinct().groupBy("header_id").agg(
        F.sum("amount").cast(AMOUNT_SUM).alias("amount_total"),
        quantity.alias("quantity_total"),
        F.count(F.lit(1)).alias("item_count"),
    )


def select_headers(
    ledger: Ledger,
    s: str | Side,
    start: dt.date | None = None,
    end: dt.date | None = None,
    company_id: int | None = None,
    warehouse_id: int | None = None,
    title_ids: DataFrame | None = None,
) -> DataFrame:
    """Headers of one side narrowed by date range, ids and titles.

    Each predicate is added only when its argument is given, so the Parquet scan
    receives exactly the filters that apply.
    """
    h = unified_headers(ledger, s)
    if start is not None and end is not None:
        h = h.where(in_range("target_date", start, end))
    if company_id is not None:
        h = h.where(F.col("company_id") == F.lit(company_id))
    if warehouse_id is not None:
        h = h.where(F.col("warehouse_base_id") == F.lit(warehouse_id))
    if title_ids is not None:
        h = h.join(title_ids.select(F.col("id").alias("title_id")), "title_id", "left_semi")
    return h


def headers_with_totals(
    ledger: Ledger,
    s: str | Side,
    headers: DataFrame,
    with_quantity: bool = True,
    band: tuple[int | None, int | None] | None = None,
    few: bool = False,
) -> DataFrame:
    """Attach item totals to headers; a header without items gets zeros.

    ``band`` bounds the item scan to the headers' id range (see :func:`band_items`);
    when omitted it is fetched from ``headers``. ``few``: the headers are a selection that leaves out
    most of that range, so items are matched with them before anything else.
    """
    items = band_items(ledger, s, band if band is not None else header_band(headers))
    rows = items.count()
    totals = item_totals(items, rows, with_quantity, headers if few else None)
    return spread(headers, rows, "header_id").join(totals, "header_id", "left").select(
        *headers.columns,
        F.coalesce("amount_total", F.lit(0)).cast(AMOUNT_SUM).alias("amount_total"),
        F.coalesce("quantity_total", F.lit(0)).cast("long").alias("quantity_total"),
        F.coalesce("item_count", F.lit(0)).cast("long").alias("item_count"),
    )


def ledger_lines(ledger: Ledger, s: str | Side, keep_empty: bool = True) -> DataFrame:
    """One row per (header, item); with keep_empty a header without items keeps one row.

    Lines come from an inner join of items with headers on the header id; AQE can
    split a hot header's item partition in an inner join (it cannot split the non-preserved
    side of an outer join). Headers without items are found against the distinct header
    ids of the items, which is skew-free, and added with empty item columns.
    """
    headers = unified_headers(ledger, s)
    items = distinct_items(ledger, s)
    cols = ["header_id", *KEY, "title_id", "item_id", "size", "quantity", "price", "amount"]
    lines = items.join(headers, "header_id").select(*cols)
    if not keep_empty:
        return lines
    empty = headers.join(items.select("header_id").distinct(), "header_id", "left_anti").select(
        "header_id",
        *KEY,
        "title_id",
        F.lit(None).cast("bigint").alias("item_id"),
        F.lit(None).cast("string").alias("size"),
        F.lit(None).cast("int").alias("quantity"),
        F.lit(None).cast("decimal(9,3)").alias("price"),
        F.lit(None).cast("decimal(13,3)").alias("amount"),
    )
    return lines.unionByName(empty)


def report_totals(ledger: Ledger, s: str | Side) -> DataFrame:
    """Total item amount and distinct item count of every header of one side."""
    h = unified_headers(ledger, side(s)).select("header_id")
    return headers_with_totals(ledger, s, h, with_quantity=False).select(
        "header_id", F.col("amount_total").alias("total_amount"), "item_count"
    )


def nest_items(
    ledger: Ledger, s: str | Side, company_id: int, warehouse_id: int, start: dt.date, end: dt.date
) -> DataFrame:
    """Headers of one organisation over a range, each with its items as an id-ordered array.

    The array holds every line of its header, so it is as large as the header; use
    :func:`ledger_lines` for a flat form when a header can be very large.
    """
    headers = select_headers(ledger, s, start, end, company_id, warehouse_id)
    items = distinct_items(ledger, s).join(headers.select("header_id"), "header_id", "left_semi")
    nested = items.groupBy("header_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("item_id").alias("id"), "size", "quantity", "price", "amount"
                )
            )
        ).alias("items"),
        F.sum("amount").alias("item_total"),
    )
    item_type = "array<struct<id:bigint,size:string,quantity:int,price:decimal(9,3),amount:decimal(13,3)>>"
    return (
        headers.join(nested, "header_id", "left")
        .select(
            "header_id",
            "target_date",
            "title_id",
            F.coalesce("items", F.array().cast(item_type)).alias("items"),
            F.coalesce("item_total", F.lit(0)).cast(AMOUNT_SUM).alias("item_total"),
        )
        .orderBy("target_date", "header_id")
    )


def nest_item_pages(
    ledger: Ledger, s: str | Side, company_id: int, warehouse_id: int, start: dt.date, end: dt.date, page_ids: int = 1_000
) -> DataFrame:
    """Like :func:`nest_items`, with the items of a header in pages of at most ``page_ids`` lines.

    A page holds the header's lines whose ids lie between two multiples of ``page_ids``; ``page`` is the lower one
    divided by it. No row grows with its header, and the pages of a very large header are built by many tasks. A
    header without lines has one row with a null page.
    """
    headers = select_headers(ledger, s, start, end, company_id, warehouse_id)
    items = distinct_items(ledger, s).join(headers.select("header_id"), "header_id", "left_semi")
    pages = items.groupBy("header_id", F.floor(F.col("item_id") / page_ids).alias("page")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("item_id").alias("id"), "size", "quantity", "price", "amount"))).alias("items"),
        F.sum("amount").alias("page_total"),
    )
    item_type = "array<struct<id:bigint,size:string,quantity:int,price:decimal(9,3),amount:decimal(13,3)>>"
    return headers.join(pages, "header_id", "left").select(
        "header_id", "target_date", "title_id", "page", F.coalesce("items", F.array().cast(item_type)).alias("items"),
        F.coalesce("page_total", F.lit(0)).cast(AMOUNT_SUM).alias("page_total"),
    ).orderBy("target_date", "header_id", "page")
