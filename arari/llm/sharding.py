"""Shards of nearly equal size by Karmarkar-Karp differencing, with equal texts kept together.

Differencing starts from one partial partition per group and repeatedly combines the two whose largest and
smallest shard lie furthest apart, in opposite order, until one partition is left. Groups are dealt over
blocks of bounded length that are solved in parallel; the blocks' partial partitions are combined in the
same way, level by level, so no task or driver ever holds all groups.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arari.llm.common import free_name, read_named, whole_text

BLOCK_UNITS = 20_000
SLOT_ROWS = 50_000


def difference(sums: list[list[int]], shards: int) -> tuple[list[int], list[list[int]]]:
    """Combine partial partitions into one.

    Returns the size of each shard and, for every unit given, the shard that each of its own parts went to.
    A unit's parts always go to different shards.
    """
    heap = []
    for i, parts in enumerate(sums):
        slots = sorted(((s, i * shards + k) for k, s in enumerate(parts)), key=lambda x: (-x[0], x[1]))
        heap.append((slots[-1][0] - slots[0][0], i, slots))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        slots = [(x + y, (p, q)) for (x, p), (y, q) in zip(a, reversed(b), strict=True)]
        slots.sort(key=lambda x: -x[0])
        heapq.heappush(heap, (slots[-1][0] - slots[0][0], i, slots))
    went = [[0] * shards for _ in sums]
    total = [0] * shards
    for shard, (size, tree) in enumerate(heap[0][2] if heap else []):
        total[shard] = size
        stack = [tree]
        while stack:
            node = stack.pop()
            if isinstance(node, tuple):
                stack.extend(node)
            else:
                went[node // shards][node % shards] = shard
    return total, went


def balanced_groups(groups: DataFrame, shards: int, block_units: int = BLOCK_UNITS) -> DataFrame:
    """A shard for each row of ``groups`` (unit string, size long), near-equal in total size.

    Units must be unique. The result has the columns unit and shard.
    """

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("unit")
        total, went = difference([list(map(int, x)) for x in rows.sums], shards)
        return pd.DataFrame({"unit": rows.unit, "block": rows.block.astype(str), "went": went,
                             "total": [total] + [None] * (len(rows) - 1)})

    units = groups.select("unit", F.concat(F.array("size"), F.array_repeat(F.lit(0).cast("long"), shards - 1))
                          .alias("sums"))
    levels = []
    while True:
        blocks = -(-units.count() // block_units)
        solved = (units.withColumn("block", F.pmod(F.xxhash64("unit", F.lit(len(levels))), F.lit(max(1, blocks))))
                  .groupBy("block").applyInPandas(solve, "unit string, block string, went array<int>, total array<long>")
                  .checkpoint())
        levels.append(solved)
        if blocks <= 1:
            break
        units = solved.where("total is not null").select(F.col("block").alias("unit"), F.col("total").alias("sums"))
    found = levels[0].select("unit", "block", F.col("went")[0].alias("shard"))
    for level in levels[1:]:
        up = level.select(F.col("unit").alias("block"), F.col("block").alias("next"), "went")
        found = found.join(up, "block").select("unit", F.col("next").alias("block"),
                                               F.expr("went[shard]").alias("shard"))
    return found.select("unit", "shard")


def _grouped(docs: DataFrame, group: str, size: str) -> DataFrame:
    text = whole_text().cast("binary")
    return docs.withColumn(group, F.sha2(text, 256)).withColumn(size, F.octet_length(text).cast("long") + 1)


def with_shards(docs: DataFrame, shards: int = 8, column: str = "shard") -> DataFrame:
    """``docs`` with a shard from 0; rows of equal text share one, and shards have near-equal bytes.

    A row counts its UTF-8 bytes plus one; a null text is an empty one. Repeated rows are kept and counted.
    """
    group, size = free_name(docs, "text_group"), free_name(docs, "text_size")
    sized = _grouped(docs, group, size)
    groups = sized.groupBy(F.col(group).alias("unit")).agg(F.sum(size).alias("size"))
    shard = balanced_groups(groups, shards).select(F.col("unit").alias(group), F.col("shard").alias(column))
    return sized.join(shard, group).drop(group, size)


def with_slots(rows: DataFrame, key: str, slot_rows: int = SLOT_ROWS) -> DataFrame:
    """``rows`` with a ``slot``: their place within their shard, from 0 without a gap.

    Rows are numbered within small buckets of the key's hash, after the rows of all earlier buckets of the shard.
    """
    buckets = max(1, -(-rows.count() // slot_rows))
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("n")
    starts = rows.groupBy("shard", "bucket").agg(F.count("*").alias("n")).select("shard", "bucket",
                                                                               before.alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy(key)) - 1
    return (rows.withColumn("place", place.cast("long")).join(starts, ["shard", "bucket"])
            .withColumn("slot", F.col("start") + F.col("place")).drop("bucket", "place", "start"))


def sharded_documents(spark: SparkSession, path: str) -> DataFrame:
    """Deal a folder's ``documents`` over eight shards of near-equal bytes and number the rows of each."""
    docs = read_named(spark, path, "documents")
    sized = _grouped(docs.select("doc_id", "text"), "unit", "size").select(
        "doc_id", "unit", "size", F.crc32(whole_text().cast("binary")).alias("text_crc32")).checkpoint()
    shard = balanced_groups(sized.groupBy("unit").agg(F.sum("size").alias("size")), 8)
    return with_slots(sized.join(shard, "unit").drop("unit"), "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
