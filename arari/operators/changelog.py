"""A stored copy of the item tables, kept up to date from the source's log of changes.

The log may deliver events late, more than once and in any order. The copy keeps the latest event of every item, deletions
included, so an older event can never undo a newer one, and applying events again changes nothing. Items lie in parts of
neighbouring ids; an update only rewrites the parts that its events touch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arari.sources.parts import part_paths, read_parts, replace_parts

PART_IDS = 5_000_000
KINDS = ("insert", "update", "delete")
EVENT = ("side string, id long, header_id long, size string, quantity int, price decimal(9,3), amount decimal(13,3), "
         "changed_at timestamp_ntz, kind string")
COLUMNS = [x.split()[0] for x in EVENT.split(", ")]


def latest_events(events: DataFrame) -> DataFrame:
    """The last event of every item; of events at the same time, a deletion counts as later than an update or an insertion."""
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    values = F.struct("changed_at", rank.alias("rank"), *[c for c in COLUMNS if c not in ("side", "id", "changed_at")])
    return events.groupBy("side", "id").agg(F.max(values).alias("x")).select("side", "id", "x.*").select(*COLUMNS)


def apply_events(spark: SparkSession, root: str, events: DataFrame) -> None:
    """Apply ``events`` (columns of ``EVENT``) to the copy under ``root``; a missing copy is empty.

    The latest events of an update are stored beside an existing copy first, so the log is read and grouped only once.
    """
    part = F.concat_ws("-", "side", F.floor(F.col("id") / PART_IDS).cast("string"))
    new, names = latest_events(events), []
    if part_paths(spark, root):
        stored = f"{root.rstrip('/')}/events/{uuid.uuid4().hex}"
        new.write.parquet(stored)
        new = spark.read.schema(EVENT).parquet(stored)
        names = [r.part for r in new.select(part.alias("part")).distinct().collect()]  # one name per PART_IDS ids
        if not names:
            return
        new = latest_events(read_parts(spark, root, EVENT, names).unionByName(new))
    replace_parts(new.withColumn("in", part), root, "in", names)


def read_copy(spark: SparkSession, root: str) -> DataFrame:
    """The items that exist in the copy, with the time of their latest event."""
    return read_parts(spark, root, EVENT).where("kind != 'delete'").drop("kind")
