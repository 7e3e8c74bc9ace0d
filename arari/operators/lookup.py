"""Keyed lookups, lookup joins and value remapping on a chosen column of the sample tables.

A batch of keys is a table; all lookups for the batch run as one distributed join instead
of one query per key.
String columns are compared with the key's plain decimal text, exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE_COLUMNS = ["id", "icol", "v16col", "v64col", "v255col", "v256col"]
LOOKUP_COLUMNS = ("icol", "v16col", "v64col", "v255col", "v256col")


def key_range(spark: SparkSession, first: int = 1, last: int = 9_999) -> DataFrame:
    """Keys first..last as a bigint column ``lookup_key``."""
    return spark.range(first, last + 1).select(F.col("id").alias("lookup_key"))


def _check_column(col: str) -> None:
    if col not in LOOKUP_COLUMNS:
        raise ValueError(f"lookup column must be one of {LOOKUP_COLUMNS}, not {col!r}")


def _key_value(col: str) -> F.Column:
    """The key as the column's type: a number for icol, plain decimal text otherwise."""
    return F.col("lookup_key") if col == "icol" else F.col("lookup_key").cast("string")


def lookup_rows(rows: DataFrame, col: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose ``col`` equals a key, with lookup_key; keys that match no row)."""
    _check_column(col)
    k = keys.select("lookup_key", _key_value(col).alias("_k"))
    hits = rows.join(k, rows[col] == k["_k"]).select("lookup_key", *[rows[c] for c in SAMPLE_COLUMNS])
    misses = keys.join(hits.select("lookup_key").distinct(), "lookup_key", "left_anti")
    return hits, misses


def lookup_matches(left: DataFrame, right: DataFrame, col: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(right rows whose ``col`` equals a key that left rows hold too, with their number; keys without such a row).

    Each right row appears once, with ``match_count`` for the left rows that it meets, so a very common key costs
    no more than its rows. The left side is reduced to one count per key (bounded by the key table) first.
    """
    _check_column(col)
    k = keys.select("lookup_key", _key_value(col).alias("_k"))
    left_counts = left.join(k, left[col] == k["_k"]).groupBy("lookup_key").agg(F.count(F.lit(1)).alias("match_count"))
    hits = right.join(k, right[col] == k["_k"]).select("lookup_key", *[right[c] for c in SAMPLE_COLUMNS])
    matches = hits.join(left_counts, "lookup_key")
    return matches, keys.join(matches.select("lookup_key").distinct(), "lookup_key", "left_anti")


def lookup_join(left: DataFrame, right: DataFrame, col: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For each key, every (left row, right row) pair with both ``col`` equal to the key.

    Output is the right row per pair (a multiset): :func:`lookup_matches` with each row repeated by a generator, so
    a very common key never meets its left rows in a join task.
    """
    matches, misses = lookup_matches(left, right, col, keys)
    copies = F.explode(F.sequence(F.lit(1), F.col("match_count"))).alias("_copy")
    return matches.select("lookup_key", *SAMPLE_COLUMNS, copies).drop("_copy"), misses


def shift_mapping(spark: SparkSession, col: str, first: int = 1, last: int = 99_999, shift: int = 100_000) -> DataFrame:
    """Mapping table old -> old + shift for old in first..last, typed for ``col``."""
    _check_column(col)
    m = spark.range(first, last + 1).select(F.col("id").alias("old"), (F.col("id") + shift).alias("new"))
    if col != "icol":
        m = m.select(F.col("old").cast("string").alias("old"), F.col("new").cast("string").alias("new"))
    return m


def remap_values(df: DataFrame, col: str, mapping: DataFrame) -> DataFrame:
    """Replace ``col`` by mapping.new where it equals mapping.old; applied once, nulls stay null."""
    m = mapping.select(F.col("old").alias("_old"), F.col("new").alias("_new")).dropDuplicates(["_old"])
    joined = df.join(m, df[col] == m["_old"], "left")
    return joined.select(*[F.coalesce(m["_new"], df[c]).alias(c) if c == col else df[c] for c in df.columns])
