"""Ledger changes: delete with children, append batches, weekly seeding, corrections,
retention tiers and range-partitioned fact tables.

Every change writes new data folders and then publishes one manifest for all affected
tables (see :mod:`arari.sources.snapshot`), so headers and items change together.
New ids are derived from existing ids arithmetically (no global row numbering), which
keeps id assignment parallel and makes a rerun produce the same ids.

Each change takes an optional ``request``: a name that the caller gives to one wanted change. A
request that was applied before is not applied again but returns its result, so a job that stopped
half-way can be run again. Without a name, every call is a change of its own.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from arari.functions.dates import as_date, check_range, in_range, years_before
from arari.operators.quality import row_reasons
from arari.sources import snapshot as snap
from arari.sources.ledger import COST, KEY, SALES, Ledger
from arari.sources.schema import AMOUNT_SUM


def version_name(*parts) -> str:
    """A deterministic version name for a change, so a rerun targets the same folders."""
    return hashlib.sha1("|".join(str(p) for p in parts).encode()).hexdigest()[:16]


def change_name(kind: str, request: str | None) -> str:
    """The version name of a requested change; a new one where no request is named."""
    return version_name(kind, request or uuid.uuid4().hex)


def _count_row(spark: SparkSession, names: list[str], values: list[int]) -> DataFrame:
    schema = StructType([StructField(n, LongType()) for n in names])
    return spark.createDataFrame([tuple(int(v) for v in values)], schema)


def _start(ledger: Ledger, source: str, root: str, version: str) -> tuple[Ledger, int, dict, dict | None]:
    """The tables that the change ``version`` works on, and where it stands (see ``before_change``).

    They are those of the version published before it; ``ledger`` only counts while nothing is published.
    """
    spark = ledger.companies.sparkSession
    at, before, applied = snap.before_change(spark, root, source, version)
    return (snap.read_tables(spark, before) if at else ledger), at, dict(before), applied


# ---------------------------------------------------------------------------- delete


def delete_with_children(ledger: Ledger, source: str, root: str, start=None, end=None, request: str | None = None) -> DataFrame:
    """Delete sales headers dated in [start, end] (all when no range) with all their items.

    Kept items are every item whose header id is not a deleted header id (orphans
    stay). Both new tables are written, then published together.
    """
    spark = ledger.companies.sparkSession
    version = change_name("delete", request)
    ledger, at, manifest, applied = _start(ledger, source, root, version)
    headers = ledger.headers(SALES)
    items = ledger.items(SALES)
    if start is None and end is None:
        gone = F.lit(True)
    else:
        s, e = check_range(start, end)
        gone = F.coalesce(in_range("target_date", s, e), F.lit(False))
    deleted_ids = headers.where(gone).select(F.col("id").alias(SALES.header_fk))
    kept_headers = headers.where(~gone)
    kept_items = items.join(deleted_ids, SALES.header_fk, "left_anti").select(*items.columns)

    base = f"{root.rstrip('/')}/data/{version}"
    if applied is None:
        manifest[SALES.headers] = [snap.write_table(kept_headers, f"{base}/{SALES.headers}")]
        manifest[SALES.items] = [snap.write_table(kept_items, f"{base}/{SALES.items}")]
        snap.publish(spark, root, version, manifest, at)
    after = snap.read_tables(spark, applied or manifest)
    h_in, i_in = headers.count(), items.count()
    h_left, i_left = after.headers(SALES).count(), after.items(SALES).count()
    return _count_row(
        spark,
        ["headers_deleted", "items_deleted", "headers_left", "items_left"],
        [h_in - h_left, i_in - i_left, h_left, i_left],
    )


# ---------------------------------------------------------------------------- append


def append_reports(ledger: Ledger, source: str, root: str, start, end, request: str | None = None) -> DataFrame:
    """Re-append the sales lines of [start, end] as a batch of new headers and items.

    Base: headers dated outside the range and their items. Batch: one line per
    distinct item of an in-range header. Each distinct batch key (company, warehouse,
    date, title) becomes one new header; every line becomes an item of it. Lines with a
    null measure or an over-long size are quarantined with their reasons instead of written.
    The batch is refused when any of its keys already exists in the base.
    """
    spark = ledger.companies.sparkSession
    s, e = check_range(start, end)
    version = change_name("append", request)
    ledger, at, manifest, applied = _start(ledger, source, root, version)
    headers = ledger.headers(SALES)
    inside = F.coalesce(in_range("target_date", s, e), F.lit(False))
    base_h = headers.where(~inside)
    items = ledger.items(SALES)
    base_i = items.join(base_h.select(F.col("id").alias(SALES.header_fk)), SALES.header_fk, "left_semi")

    batch_h = headers.where(inside).select(
        F.col("id").alias("header_id"), *KEY, F.col(SALES.title_col).alias("title_id")
    )
    checked = row_reasons(items.drop("created_at", "updated_at").distinct(), SALES.items)
    lines = checked.withColumnsRenamed({"id": "item_id", SALES.header_fk: "header_id"}).join(batch_h, "header_id")
    good_lines = lines.where(F.size("_reasons") == 0)
    quarantined = lines.where(F.size("_reasons") > 0).select(
        "item_id", "header_id", "size", "quantity", "price", "amount", F.array_join("_reasons", ";").alias("reason"))

    existing = base_h.select(*KEY, F.col(SALES.title_col).alias("title_id"))
    clash = good_lines.select(*KEY, "title_id").distinct().join(existing, [*KEY, "title_id"], "left_semi")

    max_h = headers.agg(F.max("id")).scalar()
    max_i = items.agg(F.max("id")).scalar()
    min_batch_h = batch_h.agg(F.min("header_id")).scalar()
    min_batch_i = good_lines.agg(F.min("item_id")).scalar()

    keyed = good_lines.groupBy(*KEY, "title_id").agg(F.min("header_id").alias("_first"))
    new_h = keyed.select(
        (max_h + 1 + F.col("_first") - min_batch_h).alias("id"),
        *KEY,
        F.col("title_id").alias(SALES.title_col),
        "_first",
    )
    new_i = good_lines.join(keyed, [*KEY, "title_id"]).select(
        (max_i + 1 + F.col("item_id") - min_batch_i).alias("id"),
        (max_h + 1 + F.col("_first") - min_batch_h).alias(SALES.header_fk),
        "size",
        "quantity",
        F.col("price"),
        F.col("amount"),
    )
    now = F.current_timestamp().cast("timestamp_ntz")
    new_h_rows = new_h.select("id", *KEY, SALES.title_col, now.alias("created_at"), now.alias("updated_at"))
    new_i_rows = new_i.select("*", now.alias("created_at"), now.alias("updated_at"))

    base = f"{root.rstrip('/')}/data/{version}"
    if applied is None:
        if not clash.isEmpty():
            raise ValueError("batch repeats an existing header key; nothing appended")
        snap.write_table(quarantined, f"{base}/quarantine")
        manifest[SALES.headers] = [
            snap.write_table(base_h, f"{base}/base_headers"),
            snap.write_table(new_h_rows, f"{base}/new_headers"),
        ]
        manifest[SALES.items] = [
            snap.write_table(base_i, f"{base}/base_items"),
            snap.write_table(new_i_rows, f"{base}/new_items"),
        ]
        snap.publish(spark, root, version, manifest, at)

    new_headers = spark.read.parquet(f"{base}/new_headers")
    new_items = spark.read.parquet(f"{base}/new_items")
    per = new_items.groupBy(F.col(SALES.header_fk).alias("header_id")).agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum(F.col("quantity").cast("long")).alias("quantity_total"),
        F.sum("amount").cast(AMOUNT_SUM).alias("amount_total"),
    )
    return new_headers.select(
        *KEY, SALES.title_col, F.col("id").alias("header_id")
    ).join(per, "header_id", "left").select(
        *KEY,
        SALES.title_col,
        "header_id",
        F.coalesce("item_count", F.lit(0)).cast("long").alias("item_count"),
        F.coalesce("quantity_total", F.lit(0)).cast("long").alias("quantity_total"),
        F.coalesce("amount_total", F.lit(0)).cast(AMOUNT_SUM).alias("amount_total"),
    )


# ---------------------------------------------------------------------------- seeding

SIZES = ["S", "M", "L", "XL"]
# Unit price ranges of generated lines, in hundredths of a yen: sales 10.00-59.99,
# cost 5.00-34.99.
PRICE_CENTS = {"sales": (1000, 5999), "cost": (500, 3499)}


def _placed(ids: DataFrame, name: str) -> tuple[DataFrame, F.Column]:
    """Ids as column ``name`` with their distance from the smallest, and the length of the range they span."""
    low = ids.agg(F.min("id")).scalar()
    return (ids.select(F.col("id").alias(name), (F.col("id") - low).alias(f"{name}_at")),
            ids.agg(F.max("id") - F.min("id") + 1).scalar())


def seed_week(ledger: Ledger, source: str, root: str, end, seed: int = 42, request: str | None = None) -> DataFrame:
    """Generate 7 days (end-6..end) of headers for every company, warehouse and title per side.

    Each header gets 2-4 lines: size S/M/L/XL by position, quantity 10-109, a price
    with two decimals in the side's range, amount = quantity x price. Values are hashes
    of the header key, position and ``seed``, so equal inputs give equal rows. A side
    whose batch repeats an existing header key is not written and gives no rows.
    """
    spark = ledger.companies.sparkSession
    last = as_date(end)
    first = last - dt.timedelta(days=6)
    version = change_name("seed", request)
    base = f"{root.rstrip('/')}/data/{version}"
    ledger, at, manifest, applied = _start(ledger, source, root, version)
    published = applied is not None
    manifest = dict(applied) if published else manifest
    warehouses, n_warehouses = _placed(ledger.warehouses, "warehouse_base_id")
    companies, _ = _placed(ledger.companies, "company_id")
    outputs = []
    for sd in (SALES, COST):
        titles, n_titles = _placed(ledger.titles(sd), "title_id")
        lo, hi = PRICE_CENTS[sd.name]
        # Every combination is asked for, so the grid is a plain product of the three lists.
        grid = companies.crossJoin(warehouses).crossJoin(titles).select(
            "*", F.posexplode(F.sequence(F.lit(first), F.lit(last))).alias("d_pos", "target_date"))
        local = ((F.col("company_id_at") * n_warehouses + F.col("warehouse_base_id_at")) * n_titles
                 + F.col("title_id_at")) * 7 + F.col("d_pos")
        max_h = ledger.headers(sd).agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
        max_i = ledger.items(sd).agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
        keyhash = F.xxhash64(F.lit(seed), F.lit(sd.name), "company_id", "warehouse_base_id", "target_date", "title_id")
        heads = grid.select(
            (max_h + 1 + local).alias("id"), *KEY, "title_id", local.alias("_local"), keyhash.alias("_h")
        )
        n_items = F.pmod(F.col("_h"), F.lit(3)) + 2
        lines = heads.select("*", F.explode(F.sequence(F.lit(0), n_items - 1)).alias("i"))
        h2 = F.xxhash64(F.col("_h"), F.col("i"))
        quantity = (F.pmod(h2, F.lit(100)) + 10).cast("int")
        cents = F.pmod(F.xxhash64(h2, F.lit("price")), F.lit(hi - lo + 1)) + lo
        price = (cents.cast("decimal(9,0)") / 100).cast("decimal(9,3)")
        now = F.lit(f"{last} 23:00:00").cast("timestamp_ntz")
        item_rows = lines.select(
            (max_i + 1 + F.col("_local") * 4 + F.col("i")).alias("id"),
            F.col("id").alias(sd.header_fk),
            F.element_at(F.array(*[F.lit(x) for x in SIZES]), (F.col("i") % 4 + 1).cast("int")).alias("size"),
            quantity.alias("quantity"),
            price.alias(sd.price_col),
            (quantity * price).cast("decimal(13,3)").alias(sd.amount_col),
            now.alias("created_at"),
            now.alias("updated_at"),
        )
        header_rows = heads.select("id", *KEY, F.col("title_id").alias(sd.title_col), now.alias("created_at"), now.alias("updated_at"))
        existing = ledger.headers(sd).select(*KEY, F.col(sd.title_col).alias("title_id"))
        h_path, i_path = f"{base}/{sd.name}_headers", f"{base}/{sd.name}_items"
        if not published:
            clash = not heads.select(*KEY, "title_id").join(existing, [*KEY, "title_id"], "left_semi").isEmpty()
            if clash:
                continue
            manifest[sd.headers] = manifest[sd.headers] + [snap.write_table(header_rows, h_path)]
            manifest[sd.items] = manifest[sd.items] + [snap.write_table(item_rows, i_path)]
        elif h_path not in manifest[sd.headers]:
            continue
        written_h = spark.read.parquet(h_path)
        written_i = spark.read.parquet(i_path)
        per = written_i.groupBy(F.col(sd.header_fk).alias("id")).agg(
            F.count(F.lit(1)).cast("int").alias("item_count"),
            F.sum(sd.amount_col).cast(AMOUNT_SUM).alias("amount_total"),
        )
        outputs.append(
            written_h.join(per, "id", "left").select(
                F.lit(sd.name).alias("side"),
                *KEY,
                F.col(sd.title_col).alias("title_id"),
                F.coalesce("item_count", F.lit(0)).cast("int").alias("item_count"),
                F.coalesce("amount_total", F.lit(0)).cast(AMOUNT_SUM).alias("amount_total"),
            )
        )
    if not published:
        snap.publish(spark, root, version, manifest, at)
    if not outputs:
        schema = "side string, company_id bigint, warehouse_base_id bigint, target_date date, title_id bigint, item_count int, amount_total decimal(23,3)"
        return spark.createDataFrame([], schema)
    out = outputs[0]
    for o in outputs[1:]:
        out = out.unionByName(o)
    return out


# ---------------------------------------------------------------------------- corrections


def write_corrected_items(ledger: Ledger, source: str, root: str, correct: Callable[[Ledger], dict[str, DataFrame]],
                          request: str | None = None) -> str:
    """Publish corrected tables as a new version; returns the version.

    ``correct`` gives the new rows by table name for the current ledger.
    """
    spark = ledger.companies.sparkSession
    version = change_name("correct", request)
    ledger, at, manifest, applied = _start(ledger, source, root, version)
    if applied is None:
        base = f"{root.rstrip('/')}/data/{version}"
        for name, df in correct(ledger).items():
            manifest[name] = [snap.write_table(df, f"{base}/{name}")]
        snap.publish(spark, root, version, manifest, at)
    return version


# ---------------------------------------------------------------------------- double entries


def merge_double_entries(ledger: Ledger, source: str, root: str, request: str | None = None) -> DataFrame:
    """Keep one header per company, warehouse, day and title: that with the smallest id.

    The others' items move to it; all other rows stay as they are. Both tables of both sides are published
    together. Returns one row per repaired key. Only the few repeated headers are joined with the items,
    so a header with very many lines costs no more than others.
    """
    spark = ledger.companies.sparkSession
    version = change_name("merge", request)
    ledger, at, manifest, applied = _start(ledger, source, root, version)
    base, reports = f"{root.rstrip('/')}/data/{version}", []
    for sd in (SALES, COST):
        headers, items = ledger.headers(sd), ledger.items(sd)
        key = [*KEY, sd.title_col]
        groups = headers.groupBy(*key).agg(F.min("id").alias("kept_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
        path = f"{base}/{sd.name}_repeated"
        if applied is None:
            snap.write_table(headers.join(groups, key).select("id", "kept_id", "n", *key), path)
        repeated = spark.read.parquet(path)
        moves = repeated.where(F.col("id") != F.col("kept_id")).select(F.col("id").alias(sd.header_fk), F.col("kept_id"))
        if applied is None:
            kept = headers.join(moves.select(F.col(sd.header_fk).alias("id")), "id", "left_anti")
            moved = items.join(moves, sd.header_fk, "left").withColumn(sd.header_fk, F.coalesce("kept_id", sd.header_fk))
            manifest[sd.headers] = [snap.write_table(kept.select(*headers.columns), f"{base}/{sd.headers}")]
            manifest[sd.items] = [snap.write_table(moved.select(*items.columns), f"{base}/{sd.items}")]
        lines = items.select(F.col("id").alias("item_id"), F.col(sd.header_fk).alias("id"), F.col(sd.amount_col).alias("amount"))
        lines = lines.join(repeated, "id").select("item_id", "kept_id", (F.col("id") != F.col("kept_id")).alias("moved"),
                                                  "amount").distinct()
        sums = lines.groupBy("kept_id").agg(F.sum(F.col("moved").cast("long")).alias("moved_items"), F.sum("amount").alias("amount"))
        reports.append(repeated.where(F.col("id") == F.col("kept_id")).join(sums, "kept_id", "left").select(
            F.lit(sd.name).alias("side"), *KEY, F.col(sd.title_col).alias("title_id"), "kept_id",
            (F.col("n") - 1).alias("removed_count"), F.coalesce("moved_items", F.lit(0)).cast("long").alias("moved_items"),
            F.coalesce("amount", F.lit(0)).cast(AMOUNT_SUM).alias("amount_total")))
    if applied is None:
        snap.publish(spark, root, version, manifest, at)
    return reports[0].unionByName(reports[1])


# ---------------------------------------------------------------------------- retention

TIERS = ("active", "archive", "backup", "beyond")
NO_HEADER = "no_header"  # tier of items whose header does not exist


def retention_tier(d: F.Column, as_of: dt.date) -> F.Column:
    """active: within 1 year (future included); archive: 1-5 years; backup: 5-7; else beyond."""
    y1, y5, y7 = (years_before(as_of, n) for n in (1, 5, 7))
    return (
        F.when(d > F.lit(y1), F.lit("active"))
        .when(d > F.lit(y5), F.lit("archive"))
        .when(d > F.lit(y7), F.lit("backup"))
        .otherwise(F.lit("beyond"))
    )


def retention_tiers(ledger: Ledger, as_of, out_dir: str | None = None) -> DataFrame:
    """Header counts per (table, tier); with ``out_dir`` also lay headers and items out by tier.

    Items follow their header's tier through a join on the header id (AQE splits a
    hot header's item partition); items without a header have a tier of their own.
    """
    day = as_date(as_of)
    counts = None
    for sd in (SALES, COST):
        h = ledger.headers(sd).withColumn("tier", retention_tier(F.col("target_date"), day))
        if out_dir:
            h.write.mode("overwrite").partitionBy("tier").parquet(f"{out_dir}/{sd.headers}")
            written = ledger.companies.sparkSession.read.schema(h.schema).parquet(f"{out_dir}/{sd.headers}")
            tiers = written.select(F.col("id").alias(sd.header_fk), "tier")
            laid = ledger.items(sd).join(tiers, sd.header_fk, "left").withColumn("tier", F.coalesce("tier", F.lit(NO_HEADER)))
            laid.write.mode("overwrite").partitionBy("tier").parquet(
                f"{out_dir}/{sd.items}"
            )
            h = written
        c = h.groupBy("tier").agg(F.count(F.lit(1)).cast("long").alias("header_count")).select(
            F.lit(sd.headers).alias("table_name"), "tier", "header_count"
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts


# ---------------------------------------------------------------------------- range partitions

def month_partition(d: F.Column, year: int = 2023) -> F.Column:
    """Monthly range partition with exclusive upper bounds: p<year>01 takes every earlier
    date, p<year>02..p<year>12 their month, and pmax everything from the next year on."""
    first = dt.date(year, 2, 1)
    nxt = dt.date(year + 1, 1, 1)
    return (
        F.when(d < F.lit(first), F.lit(f"p{year}01"))
        .when(d >= F.lit(nxt), F.lit("pmax"))
        .otherwise(F.concat(F.lit("p"), F.date_format(d, "yyyyMM")))
    )


def partitions_overlapping(start: dt.date, end: dt.date, year: int = 2023) -> list[str]:
    """Names of the range partitions that can hold dates in [start, end]."""
    names = []
    for m in range(1, 13):
        lo = dt.date.min if m == 1 else dt.date(year, m, 1)
        hi = dt.date(year + (m == 12), m % 12 + 1, 1)
        if start < hi and end >= lo:
            names.append(f"p{year}{m:02d}")
    if end >= dt.date(year + 1, 1, 1):
        names.append("pmax")
    return names


def write_range_partitioned(df: DataFrame, path: str, date_col: str = "target_date", year: int = 2023) -> None:
    """Write facts laid out by monthly range partition (``partition_name`` folders)."""
    df.withColumn("partition_name", month_partition(F.col(date_col), year)).write.mode("overwrite").partitionBy(
        "partition_name"
    ).parquet(path)


def partition_report(spark: SparkSession, path: str) -> DataFrame:
    """One row per non-empty partition of a range-partitioned fact table."""
    t = spark.read.parquet(path)
    return t.groupBy("partition_name").agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.min("target_date").alias("min_date"),
        F.max("target_date").alias("max_date"),
        F.sum(F.col("quantity").cast("long")).cast("long").alias("quantity_total"),
        F.sum(F.col("amount").cast("long")).cast("long").alias("amount_total"),
    )


def read_period(spark: SparkSession, path: str, start, end, schema: StructType | None = None, year: int = 2023) -> DataFrame:
    """Rows dated in [start, end] from a range-partitioned table, reading only overlapping partitions."""
    s, e = check_range(start, end)
    t = spark.read.parquet(path)
    names = partitions_overlapping(s, e, year)
    out = t.where(F.col("partition_name").isin(names)).where(in_range("target_date", s, e))
    cols = [f.name for f in schema.fields] if schema else [c for c in t.columns if c != "partition_name"]
    return out.select(*cols)

