"""Streams: arrival order, restarts and replayed batches give the batch results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from arari.sources.ledger import table_path
from arari.streaming.items import ItemIngest
from builder import EDGE, write_ledger
from oracle import diff


def _split(spark, src, dst, name, parts, key="id"):
    """Copy one table into ``parts`` files of a folder (each file one arrival)."""
    df = spark.read.parquet(table_path(src, name))
    for i in range(parts):
        chunk = df.where(F.pmod(F.hash(key), F.lit(parts)) == i)
        chunk.coalesce(1).write.mode("overwrite").parquet(f"{dst}/_part{i}")
        for f in os.listdir(f"{dst}/_part{i}"):
            if f.endswith(".parquet"):
                os.makedirs(table_path(dst, name), exist_ok=True)
                os.replace(f"{dst}/_part{i}/{f}", f"{table_path(dst, name)}/part-{i:03d}.parquet")


def _dirty_edge():
    edge = dict(EDGE)
    # Made-up re-deliveries and bad lines: a repeated line, a null amount, an over-long size.
    edge["sales_items"] = EDGE["sales_items"] + [EDGE["sales_items"][0], (70, 1, "S", 1, 5, None), (71, 1, "x" * 17, 1, 1, 1)]
    return edge


def test_item_ingest_survives_restart_and_replay(spark, scratch):
    src = f"{scratch}/src"
    write_ledger(spark, src, **_dirty_edge())
    arrivals = f"{scratch}/arrivals"
    _split(spark, src, arrivals, "sales_daily_report_items", 3)
    _split(spark, src, arrivals, "cost_daily_report_items", 2)
    root = f"{scratch}/state"
    job = ItemIngest(spark, root, compact_every=2)
    job.start(arrivals, max_files_per_trigger=1).awaitTermination()
    first = sorted(map(tuple, job.counts().collect()))
    # Simulate a crash after the last batch wrote its output but before it committed.
    commits = f"{root}/_checkpoint/commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")
    job.start(arrivals, max_files_per_trigger=1).awaitTermination()
    assert sorted(map(tuple, job.counts().collect())) == first
    counts = {r[0]: r[1:] for r in first}
    assert counts["sales_daily_report_items"] == (9, 1, 2, 6)
    assert counts["cost_daily_report_items"] == (4, 0, 0, 4)
    assert job.items().groupBy("table_name", "id").count().where("count > 1").count() == 0
    assert {r.reason for r in job.quarantine().collect()} == {"null:amount", "length:size"}
    assert any(n.startswith("upto=") for n in os.listdir(f"{root}/compacted/_done"))
