"""Stored tables whose parts are replaced one by one.

A part is what shares one value of a column, such as a month. An update writes new files for the parts that change and
publishes a manifest that names all parts, old and new. Parts that don't change keep their files, readers see a whole
version, and an update that stops half-way leaves the old one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arari.sources import snapshot as snap


def part_paths(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of each part in the current version of ``root``, by the part's name."""
    return {name: paths[0] for name, paths in (snap.current_manifest(spark, root) or {}).items()}


def read_parts(spark: SparkSession, root: str, schema, names: Iterable[str] | None = None) -> DataFrame:
    """The rows of a stored table, or only of the parts ``names``; parts that don't exist have no rows."""
    paths = part_paths(spark, root)
    wanted = list(paths.values()) if names is None else [paths[x] for x in names if x in paths]
    return spark.read.schema(schema).parquet(*wanted) if wanted else spark.createDataFrame([], schema)


def replace_parts(rows: DataFrame, root: str, column: str, names: Iterable[str] = ()) -> None:
    """Store ``rows`` as the new content of their parts, and of the parts ``names``, which may have no rows left."""
    spark, at = rows.sparkSession, len(snap.history(rows.sparkSession, root))
    version = uuid.uuid4().hex
    folder = f"{root.rstrip('/')}/data/{version}"
    rows.withColumn("part", F.col(column).cast("string")).hint("rebalance", "part").write.partitionBy("part").parquet(folder)
    new = {x.removeprefix("part="): [f"{folder}/{x}"] for x in snap.list_names(spark, folder) if x.startswith("part=")}
    kept = {k: v for k, v in (snap.current_manifest(spark, root) or {}).items() if k not in set(names)}
    snap.publish(spark, root, version, kept | new, at)
