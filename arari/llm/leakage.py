"""Benchmark passages in training documents, found by winnowed word fingerprints.

A window is ten consecutive words. Its fingerprint is the smallest hash among its five-word grams, so a
window that a document shares with a benchmark item always has the same fingerprint on both sides.

1. Tasks take the windows of all items. Which fingerprints occur is noted in a bitmap of a fixed size.
2. Tasks read each document once and keep the windows whose fingerprint is in the bitmap.
3. Spark joins those with the items' windows, and extends what meets over the words that it covers.

No text leaves the tasks, and equal documents are joined as one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arari.llm.common import (
    chunks,
    free_name,
    mix,
    read_named,
    stored,
    text_bytes,
    text_words,
    whole_text,
    with_result,
    word_grams,
)
from arari.llm.near import text_key

WINDOW, GRAM = 10, 5
FILTER_BITS = 22

_IS_WORD = np.zeros(256, bool)
_IS_WORD[ord("0"):ord("9") + 1] = _IS_WORD[ord("a"):ord("z") + 1] = _IS_WORD[128:] = True

SPANS = T.ArrayType(T.StructType([T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType())]))


def _least(grams: np.ndarray) -> np.ndarray:
    """The smallest gram of every window."""
    n = WINDOW - GRAM + 1
    out = grams[:max(0, len(grams) - n + 1)]
    for i in range(1, n):
        out = np.minimum(out, grams[i:len(grams) - n + 1 + i])
    return out


def _places(h: np.ndarray, whole: np.ndarray, n: int) -> np.ndarray:
    """The bitmap's place for the fingerprint of each window of ``n`` words; a shorter window is its own."""
    print_ = _least(word_grams(h, GRAM)) if n == WINDOW else whole
    return (mix(print_, np.full(len(print_), n, np.uint64)) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def item_windows(items: DataFrame) -> DataFrame:
    """Each different window of the benchmark: its length ``n``, hash, place in the bitmap, and the items that hold it."""
    def find(batches):
        for batch in batches:
            h, first = text_words(*text_bytes(batch.column("text")), _IS_WORD)
            for i, item in enumerate(batch.column("item").to_pylist()):
                own = h[first[i]:first[i + 1]]
                n = min(WINDOW, len(own))
                whole = word_grams(own, n) if n else own
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(whole), n, np.int32)), pa.array(whole.view(np.int64)),
                     pa.array(_places(own, whole, n)), pa.array([item] * len(whole), pa.string())],
                    names=["n", "window", "place", "item"])

    rows = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), whole_text().alias("text"))
    return rows.mapInArrow(find, "n int, window long, place long, item string").groupBy("n", "window", "place").agg(
        F.collect_set("item").alias("items"))


def _possible(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """The windows of ``docs`` (text_key, first word ``at``, n, window) whose fingerprint is among those of ``windows``."""
    places = windows.groupBy("place").agg(F.bit_or(F.expr("shiftleft(1, n)")).alias("lengths")).toPandas()  # 2 ** FILTER_BITS rows at most
    known = np.zeros(1 << FILTER_BITS, bool)
    known[places.place.to_numpy(np.int64)] = True
    lengths = np.bitwise_or.reduce(places.lengths.to_numpy(np.int64), initial=0)
    shared = docs.sparkSession.sparkContext.broadcast((known, [n for n in range(1, WINDOW + 1) if lengths >> n & 1]))

    def find(batches):
        known, lengths = shared.value
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for a, b in chunks(offsets):
                h, first = text_words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], _IS_WORD)
                for n in lengths:
                    whole = word_grams(h, n)
                    at = np.flatnonzero(known[_places(h, whole, n)])
                    text = np.searchsorted(first, at, "right") - 1
                    inside = at + n <= first[text + 1]
                    at, text = at[inside], text[inside]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("text_key").take(pa.array(text + a)), pa.array(at - first[text]),
                         pa.array(np.full(len(at), n, np.int32)), pa.array(whole[at].view(np.int64))],
                        names=["text_key", "at", "n", "window"])

    return docs.select(text_key().alias("text_key"), whole_text().alias("text")).mapInArrow(
        find, "text_key string, at long, n int, window long")


def _joined_runs(runs: pa.Array) -> pa.Array:
    """The runs of words that windows (first word, length) cover; runs that touch are one."""
    found = []
    for own in runs.to_pylist():
        spans: list[dict[str, int]] = []
        for at, n in sorted((r["at"], r["n"]) for r in own):
            if spans and at <= spans[-1]["last_word"] + 1:
                spans[-1]["last_word"] = max(spans[-1]["last_word"], at + n - 1)
            else:
                spans.append({"first_word": at, "last_word": at + n - 1})
        found.append(spans)
    return pa.array(found, pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64())])))


def leaked_texts(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each different text of ``docs`` that shares a window with the benchmark: text_key, items and covered word runs."""
    windows = stored(item_windows(benchmark))
    met = _possible(docs, windows).distinct().join(windows.drop("place"), ["n", "window"])
    texts = met.groupBy("text_key").agg(F.collect_list(F.struct("at", "n")).alias("runs"),
                                        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return stored(with_result(texts, "spans", SPANS, F.col("runs"), _joined_runs).drop("runs"))


def _word_counts(texts: pa.Array) -> pa.Array:
    data, offsets = text_bytes(texts)
    counts = [np.diff(text_words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], _IS_WORD)[1])
              for a, b in chunks(offsets)]
    return pa.array(np.concatenate([np.zeros(0, np.int64), *counts]), pa.int64())


def with_leaks(docs: DataFrame, benchmark: DataFrame, column: str = "leaks") -> DataFrame:
    """``docs`` with a struct of word count, covered words, items met (sorted as text) and covered word runs.

    Only A-Z change case; words are runs of digits, letters and non-ASCII characters. An item of fewer than
    ten words is one window. A null text, in a document or an item, has no words, and a null item_id is an empty
    one. Without documents or items nothing is covered. A column of ``docs`` named ``column`` is replaced.
    """
    docs = docs.drop(column)
    key, n_words = free_name(docs, "text_key"), free_name(docs, "n_words")
    found = leaked_texts(docs, benchmark).select(F.col("text_key").alias(key), F.struct("items", "spans").alias(column))
    counted = with_result(docs.withColumn(key, text_key()), n_words, T.LongType(), whole_text(), _word_counts)
    spans = F.coalesce(F.col(column)["spans"], F.array().cast(SPANS))
    covered = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["last_word"] - s["first_word"] + 1)
    return counted.join(found, key, "left").select(*docs.columns, F.struct(
        F.col(n_words).alias("n_words"), covered.alias("n_hit"),
        F.coalesce(F.col(column)["items"], F.array().cast("array<string>")).alias("items"), spans.alias("spans")).alias(column))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no window with the benchmark, with their columns as they are."""
    key = free_name(docs, "text_key")
    leaked = leaked_texts(docs, benchmark).select(F.col("text_key").alias(key))
    return docs.withColumn(key, text_key()).join(leaked, key, "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a folder: how many of its words lie in passages of the folder's ``benchmark``."""
    docs = read_named(spark, path, "documents").select("doc_id", "text")
    found = F.col("leaks")
    return with_leaks(docs, read_named(spark, path, "benchmark")).select(
        "doc_id", found["n_words"].alias("n_words"), found["n_hit"].alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ",").cast("binary"), 256).alias("items_sha256"),
        (found["n_hit"] > 0).alias("contaminated"), found["spans"].alias("spans"))
