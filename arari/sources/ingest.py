"""Load raw ledger files into a clean, published snapshot, quarantining rows that break the rules.

Tables are settled in dependency order: the four dimensions, then both header tables
(checked against the *written* dimensions), then both item tables (checked against the
written headers). For every table:

1. rows identical to an earlier row are dropped and counted as duplicates;
2. each remaining row collects the reasons it breaks the ledger's rules: a null in any
   column but ``size``, an over-long code, name or size, an id shared with another
   row, a foreign key missing from the written parent, or (headers) a natural key
   already held by a valid header with a smaller id;
3. rows without reasons are written; the others go to the quarantine with reasons.

Headers are laid out by month of ``target_date`` and sorted by id; items are sorted by
their header id, so header-id bounded scans skip row groups. The snapshot is published (one
manifest for all eight tables) only after every table is written, and the version name
is derived from the source folder, so a rerun after a stop rewrites the same folders
and publishes the same snapshot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arari.operators.maintain import version_name
from arari.operators.quality import missing_values
from arari.sources import snapshot as snap
from arari.sources.ledger import COST, KEY, SALES, read_table
from arari.sources.schema import CODE_MAX, DIMENSION_NAME_MAX, SCHEMAS, SIZE_MAX, TITLE_NAME_MAX

DIMENSIONS = ("companies", "warehouse_bases", "sales_account_titles", "cost_account_titles")
NAME_LIMITS = {
    "companies": DIMENSION_NAME_MAX,
    "warehouse_bases": DIMENSION_NAME_MAX,
    "sales_account_titles": TITLE_NAME_MAX,
    "cost_account_titles": TITLE_NAME_MAX,
}


@dataclass(frozen=True)
class IngestResult:
    root: str
    version: str
    counts: DataFrame


def _reasons(df: DataFrame, table: str) -> list:
    cols = [f.name for f in SCHEMAS[table].fields]
    checks = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in cols if c != "size"]
    if "code" in cols:
        checks.append(F.when(F.char_length("code") > CODE_MAX, F.lit("length:code")))
    if table in NAME_LIMITS:
        checks.append(F.when(F.char_length("name") > NAME_LIMITS[table], F.lit("length:name")))
    if "size" in cols:
        checks.append(F.when(F.char_length("size") > SIZE_MAX, F.lit("length:size")))
    checks.append(F.when(F.count(F.lit(1)).over(Window.partitionBy("id")) > 1, F.lit("duplicate_id")))
    return checks


def _flag_missing(df: DataFrame, fk: str, parent: DataFrame) -> tuple[DataFrame, F.Column]:
    """Mark rows whose ``fk`` is absent from ``parent.id``.

    The missing values are found from the distinct foreign keys first, so a key that
    a very large share of the rows point to never becomes one join task.
    """
    flag = f"_missing_{fk}"
    missing = missing_values(df, fk, parent).select(F.col("v").alias(fk), F.lit(True).alias(flag))
    out = df.join(missing, fk, "left")
    return out, F.when(F.coalesce(F.col(flag), F.lit(False)), F.lit(f"fk:{fk}"))


def _settle(df: DataFrame, table: str, extra: list) -> DataFrame:
    """Distinct rows with an array ``_reasons`` of broken rules."""
    checks = _reasons(df, table) + extra
    return df.withColumn("_reasons", F.filter(F.array(*checks), lambda r: r.isNotNull()))


def _natural_key(settled: DataFrame, title_col: str) -> DataFrame:
    """Add 'natural_key' to valid headers whose key a valid header with a smaller id holds."""
    keys = [*KEY, title_col]
    w = Window.partitionBy(*keys)
    valid = F.size("_reasons") == 0
    first = F.min(F.when(valid, F.col("id"))).over(w)
    dup = valid & (F.col("id") > first)
    return settled.withColumn(
        "_reasons", F.when(dup, F.array_append("_reasons", F.lit("natural_key"))).otherwise(F.col("_reasons"))
    )


def ingest_ledger(spark: SparkSession, source: str, root: str) -> IngestResult:
    """Ingest the eight ledger tables of ``source`` into a snapshot under ``root``."""
    version = version_name("ingest", source, snap.fingerprint(spark, source))
    base = f"{root.rstrip('/')}/data/{version}"
    counts_path = f"{base}/_counts"
    at, _, applied = snap.before_change(spark, root, source, version)
    if applied is not None:
        return IngestResult(root, version, spark.read.parquet(counts_path))

    manifest: dict[str, list[str]] = {}
    written: dict[str, DataFrame] = {}
    count_rows = []

    def finish(table: str, settled: DataFrame, partition_by=None, sort_key: str = "id"):
        cols = [f.name for f in SCHEMAS[table].fields]
        settled = settled.persist()
        ok = F.size("_reasons") == 0
        stats = settled.agg(
            F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("read"),
            F.count(F.lit(1)).cast("long").alias("distinct"),
            F.coalesce(F.sum(ok.cast("long")), F.lit(0)).cast("long").alias("written"),
        ).collect()[0]
        good = settled.where(ok).select(*cols)
        bad = settled.where(~ok).select(
            F.lit(table).alias("table_name"),
            F.col("id").alias("row_id"),
            F.array_join("_reasons", ";").alias("reasons"),
            F.to_json(F.struct(*cols)).alias("row"),
        )
        path = f"{base}/{table}"
        if partition_by:
            good = good.withColumn("target_month", F.date_format("target_date", "yyyy-MM"))
        # Rows sorted by their header id within each file give tight row-group id ranges,
        # so scans bounded to a header-id band skip the row groups outside it.
        good = good.sortWithinPartitions(*(partition_by or []), sort_key)
        snap.write_table(good, path, partition_by)
        snap.write_table(bad, f"{base}/_quarantine/{table}")
        settled.unpersist()
        manifest[table] = [path]
        written[table] = snap.read_manifest_table(spark, {table: [path]}, table)
        read, distinct, w = stats["read"], stats["distinct"], stats["written"]
        count_rows.append((table, read, read - distinct, distinct - w, w))

    def distinct_rows(raw: DataFrame) -> DataFrame:
        """Distinct rows with the number of stored copies of each."""
        return raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))

    for t in DIMENSIONS:
        finish(t, _settle(distinct_rows(read_table(spark, source, t)), t, []))

    for sd in (SALES, COST):
        df = distinct_rows(read_table(spark, source, sd.headers))
        flags = []
        for fk, parent in (("company_id", "companies"), ("warehouse_base_id", "warehouse_bases"), (sd.title_col, sd.titles)):
            df, flag = _flag_missing(df, fk, written[parent])
            flags.append(flag)
        settled = _natural_key(_settle(df, sd.headers, flags), sd.title_col)
        finish(sd.headers, settled, ["target_month"])

    for sd in (SALES, COST):
        df, flag = _flag_missing(distinct_rows(read_table(spark, source, sd.items)), sd.header_fk, written[sd.headers])
        finish(sd.items, _settle(df, sd.items, [flag]), sort_key=sd.header_fk)

    counts = spark.createDataFrame(
        count_rows,
        "table_name string, rows_read bigint, rows_duplicate bigint, rows_quarantined bigint, rows_written bigint",
    )
    counts.coalesce(1).write.mode("overwrite").parquet(counts_path)
    snap.publish(spark, root, version, manifest, at)
    return IngestResult(root, version, spark.read.parquet(counts_path))
