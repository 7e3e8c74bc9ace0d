"""Helpers shared by the corpus operators: Arrow text buffers, free column names, table access."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arari.session import new_run_dir

CHUNK_BYTES = 1 << 20


def read_named(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One Parquet table of a folder that holds ``<table>.parquet`` files or directories."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared work folder and read again: computed once, with a plan that starts afresh."""
    path = new_run_dir(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores appended until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def whole_text(column: str = "text") -> Column:
    """The text of a row; a null text counts as an empty one."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of an Arrow string or binary column and the offsets of its rows; nulls are empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends.astype(np.int64) - ends[0]


def chunks(offsets: np.ndarray, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges [a, b) that hold about ``most`` bytes each; a longer row is a range of its own."""
    a, n = 0, len(offsets) - 1
    while a < n:
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + most, "right")) - 1)
        yield a, min(b, n)
        a = b


def with_result(df: DataFrame, name: str, kind: T.DataType, text: Column,
                work: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``df`` with one more column: ``work`` of each Arrow batch of ``text``, in one pass without a shuffle."""
    given = free_name(df, "given_text")
    schema = T.StructType([*df.schema.fields, T.StructField(name, kind)])
    names = [f.name for f in schema.fields]

    def run(batches):
        for batch in batches:
            result = work(batch.column(batch.num_columns - 1))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], result], names=names)

    return df.withColumn(given, text).mapInArrow(run, schema)


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One 64-bit rank for each pair of 64-bit ranks."""
    h = a * np.uint64(0x9E3779B97F4A7C15)
    h ^= b
    h *= np.uint64(0xC2B2AE3D27D4EB4F)
    h ^= h >> np.uint64(29)
    return h


def word_hashes(data: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of every maximal run of bytes that ``is_word`` marks."""
    edge = np.diff(is_word.view(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if not len(starts):
        return starts, ends, np.zeros(0, np.uint64)
    lengths = ends - starts
    bytes_in = data[is_word].astype(np.uint64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(bytes_in)) - np.repeat(first, lengths)
    powers = np.full(int(lengths.max()), 0x9E3779B97F4A7C15, np.uint64)
    powers = np.multiply.accumulate(powers)
    spread = (bytes_in + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    spread ^= spread >> np.uint64(32)
    h = np.add.reduceat(spread * powers[place], first)
    h ^= h >> np.uint64(31)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    return starts, ends, h


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def spaced(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with a space after each, and where each then begins (and the last one ends)."""
    apart = np.full(len(data) + len(offsets) - 1, 32, np.uint8)
    apart[np.arange(len(data)) + np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))] = data
    return apart, offsets + np.arange(len(offsets))


def text_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word with A-Z in lower case, and the first word of each text; a word never crosses two texts.

    ``is_word`` marks the bytes that words are made of.
    """
    apart, begins = spaced(_LOWER[data], offsets)
    starts, _, h = word_hashes(apart, is_word[apart])
    return h, np.searchsorted(starts, begins)


def word_grams(h: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive words; fewer words have none."""
    if len(h) < n:
        return h[:0]
    out = h[:len(h) - n + 1]
    for i in range(1, n):
        out = mix(out, h[i:len(h) - n + 1 + i])
    return out
