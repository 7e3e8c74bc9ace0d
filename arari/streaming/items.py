"""Streaming ingestion of item lines with quarantine, re-delivery removal and restart safety.

Both item tables arrive as streams of files. Each micro-batch:

* removes copies of a line within the batch (same table and id);
* drops lines whose id an earlier batch already accepted or quarantined (re-deliveries);
* sends lines with a null quantity, price or amount, or a size over 16 characters, to
  the quarantine with a reason, and appends the rest to the item table;
* records its counts.

Every output of batch ``n`` goes to folders named for ``n`` and is written in overwrite
mode, and earlier batches are read only up to ``n - 1``: as the latest compacted set of
seen ids (refreshed every ``compact_every`` batches, marked complete after writing) plus
the batch folders after it. Spark's checkpoint replays an
interrupted batch with the same id and the same input, so a restart at any point
rewrites exactly the folders of that batch: nothing is lost or counted twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arari.sources import snapshot as snap
from arari.sources.ledger import COST, SALES, Side
from arari.sources.schema import SIZE_MAX
from arari.streaming.sources import stream_table

ITEM_COLUMNS = ["table_name", "id", "header_id", "size", "quantity", "price", "amount", "created_at", "updated_at"]


def _unified(df: DataFrame, sd: Side) -> DataFrame:
    return df.select(
        F.lit(sd.items).alias("table_name"),
        "id",
        F.col(sd.header_fk).alias("header_id"),
        "size",
        "quantity",
        F.col(sd.price_col).alias("price"),
        F.col(sd.amount_col).alias("amount"),
        "created_at",
        "updated_at",
    )


def bad_reason() -> F.Column:
    return (
        F.when(F.col("quantity").isNull(), F.lit("null:quantity"))
        .when(F.col("price").isNull(), F.lit("null:price"))
        .when(F.col("amount").isNull(), F.lit("null:amount"))
        .when(F.char_length("size") > SIZE_MAX, F.lit("length:size"))
    )


@dataclass
class ItemIngest:
    """Item ingestion state kept under ``root`` (items, quarantine, counts, checkpoint)."""

    spark: SparkSession
    root: str
    compact_every: int = 20

    @property
    def items_path(self) -> str:
        return f"{self.root}/items"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def counts_path(self) -> str:
        return f"{self.root}/counts"

    def _base(self, limit: int) -> int:
        """Latest completed compaction of seen ids at or below ``limit`` (-1 when none)."""
        done = [int(n.split("=", 1)[1]) for n in snap.list_names(self.spark, f"{self.root}/compacted/_done") if n.startswith("upto=")]
        done = [u for u in done if u <= limit]
        return max(done) if done else -1

    def _seen_ids(self, limit: int) -> DataFrame | None:
        """(table_name, id) accepted or quarantined by batches up to ``limit``.

        Read as the latest compacted id set plus the batch folders after it, by explicit
        path, so no batch lists or rescans the whole history of batch folders.
        """
        base = self._base(limit)
        parts = []
        if base >= 0:
            parts.append(self.spark.read.parquet(f"{self.root}/compacted/ids/upto={base}"))
        for folder in (self.items_path, self.quarantine_path):
            paths = [f"{folder}/batch={i}" for i in range(base + 1, limit + 1)]
            paths = [p for p in paths if snap.exists(self.spark, p)]
            if paths:
                parts.append(self.spark.read.parquet(*paths).select("table_name", "id"))
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def _compact(self, batch_id: int) -> None:
        ids = self._seen_ids(batch_id)
        if ids is not None:
            ids.distinct().write.mode("overwrite").parquet(f"{self.root}/compacted/ids/upto={batch_id}")
            snap.write_text(self.spark, f"{self.root}/compacted/_done/upto={batch_id}", "done")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        seen_rows = batch.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_seen"))
        fresh = batch.dropDuplicates(["table_name", "id"])
        batch_ids = fresh.select("table_name", "id")
        earlier = self._seen_ids(batch_id - 1)
        if earlier is not None:
            # Look the batch's ids up in the stored ids (a scan joined with the small
            # batch side) rather than shuffling every stored id against the batch.
            seen = earlier.join(batch_ids, ["table_name", "id"], "left_semi")
            fresh = fresh.join(seen, ["table_name", "id"], "left_anti")
        fresh = fresh.withColumn("reason", bad_reason()).persist()
        good = fresh.where(F.col("reason").isNull()).select(*ITEM_COLUMNS)
        bad = fresh.where(F.col("reason").isNotNull()).select(*ITEM_COLUMNS, "reason")
        good.write.mode("overwrite").parquet(f"{self.items_path}/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{self.quarantine_path}/batch={batch_id}")
        per = fresh.groupBy("table_name").agg(
            F.sum(F.col("reason").isNull().cast("long")).alias("rows_written"),
            F.sum(F.col("reason").isNotNull().cast("long")).alias("rows_quarantined"),
        )
        counts = seen_rows.join(per, "table_name", "left").select(
            "table_name",
            F.col("rows_seen").cast("long"),
            F.coalesce("rows_quarantined", F.lit(0)).cast("long").alias("rows_quarantined"),
            F.coalesce("rows_written", F.lit(0)).cast("long").alias("rows_written"),
        )
        counts.coalesce(1).write.mode("overwrite").parquet(f"{self.counts_path}/batch={batch_id}")
        fresh.unpersist()
        batch.unpersist()
        if (batch_id + 1) % self.compact_every == 0:
            self._compact(batch_id)

    def start(self, source: str, max_files_per_trigger: int | None = None, available_now: bool = True):
        """Start the stream over both item tables of ``source``; returns the StreamingQuery."""
        streams = [_unified(stream_table(self.spark, source, sd.items, max_files_per_trigger), sd) for sd in (SALES, COST)]
        union = streams[0].unionByName(streams[1])
        w = union.writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.root}/_checkpoint")
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
        return w.start()

    def counts(self) -> DataFrame:
        """Totals per item table: rows seen, re-deliveries, quarantined and written."""
        c = self.spark.read.parquet(self.counts_path)
        return c.groupBy("table_name").agg(
            F.sum("rows_seen").cast("long").alias("rows_seen"),
            (F.sum("rows_seen") - F.sum("rows_quarantined") - F.sum("rows_written")).cast("long").alias("rows_duplicate"),
            F.sum("rows_quarantined").cast("long").alias("rows_quarantined"),
            F.sum("rows_written").cast("long").alias("rows_written"),
        )

    def items(self) -> DataFrame:
        return self.spark.read.parquet(self.items_path).drop("batch")

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(self.quarantine_path).drop("batch")


def ingest_item_streams(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> ItemIngest:
    """Consume every item file available in ``source`` and return the ingestion state."""
    job = ItemIngest(spark, root.rstrip("/"))
    job.start(source, max_files_per_trigger).awaitTermination()
    return job
