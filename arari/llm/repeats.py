"""Exact repeated passages: bytes inside any string of a given length that starts more than once in the corpus.

Prefix doubling ranks a position by the pair of ranks at that position and at a growing offset, so ranks stand for
strings of 2, 4, 8 and more bytes. Ranks here are 64-bit hashes, which need no numbering across the corpus. To rank
every byte position of a corpus in each round would move many times its size, so Spark only ranks anchors:

1. Among the 32-byte ranks inside a passage, the smallest marks its anchor. Equal passages have equal anchors at
   equal distances. Anchors whose rank is unique are done: nothing there repeats.
2. All passages of one anchor in one text form a stretch. If every stretch with an anchor's rank has the same rank
   as a whole, all of its passages repeat, and they are done as well.
3. The stretches that are left go with their bytes to the partition of their anchor's rank. There every position is
   ranked up to the passage length, and ranks that occur twice are repeats. Anchors that very many stretches share
   are counted by passage instead, so no task holds all stretches of an anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arari.llm.common import chunks, mix, read_named, text_bytes, whole_text

LENGTH = 200
ANCHOR = 32
COMMON = 20_000
SPREAD_BYTES = 4 << 20
_HIGH = np.uint64(0xFFFFFFFF00000000)
_KEY = ["key", "mark"]


def ranks(data: np.ndarray, length: int, first: int) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of the strings of ``first`` (a power of two) and of ``length`` bytes at every position."""
    rank = data.astype(np.uint64) + np.uint64(1)
    reach, early = 1, rank
    while reach < length:
        step = min(reach, length - reach)
        rank = mix(rank[:max(0, len(rank) - step)], rank[step:])
        reach += step
        if reach == first:
            early = rank
    return early, rank


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of passages with a common anchor: text, first and last start in it, rank of anchor and of the whole run."""
    early, rank = ranks(data, length, ANCHOR)
    if not len(rank):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    least = (early & _HIGH) | np.arange(len(early), dtype=np.uint64)
    reach, wanted = 1, length - ANCHOR + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least = np.minimum(least[:len(least) - step], least[step:])
        reach += step
    anchor = (least & ~_HIGH).astype(np.int64)
    starts = np.arange(len(rank))
    text = np.searchsorted(offsets, starts, "right") - 1
    inside = starts + length <= offsets[text + 1]
    new = np.ones(len(rank), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]
    lo = np.flatnonzero(new & inside)
    # A run ends where the next begins, or with the last passage of its text.
    hi = np.append(lo[1:] - 1, len(rank) - 1) if len(lo) else lo
    hi = np.minimum(hi, offsets[text[lo] + 1] - length)
    whole = mix(mix(rank[lo], rank[hi]), (hi - lo + ((anchor[lo] - lo) << 16)).astype(np.uint64))
    return text[lo], lo - offsets[text[lo]], hi - offsets[text[lo]], early[anchor[lo]], whole


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with a key for joins (id and a hash of the text, as ids may repeat or be null) and packed text."""
    number = F.col("doc_id").cast("string").try_cast("long")
    keyed = docs.select("doc_id", F.coalesce(number, F.xxhash64("doc_id")).alias("key"), whole_text().alias("text"))
    keyed = keyed.select("doc_id", "key", F.hash("text").alias("mark"), "text")
    return keyed


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` with the text compressed, for a shuffle of less than half the size."""
    def pack(batches):
        codec = pa.Codec("zstd", compression_level=3)
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            packed = [codec.compress(data[a:b], asbytes=True) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(np.diff(offsets)), pa.array(packed, pa.binary())],
                                             names=["doc_id", *_KEY, "n_bytes", "packed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(pack, f"doc_id {kind}, key long, mark int, n_bytes long, packed binary")


def _unpacked(batch: pa.RecordBatch):
    codec = pa.Codec("zstd")
    for packed, n in zip(batch.column("packed"), batch.column("n_bytes").to_pylist(), strict=True):
        yield codec.decompress(packed.as_buffer(), n, asbytes=True) if n else b""


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    def find(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            key, mark = batch.column("key").to_numpy(), batch.column("mark").to_numpy()
            for a, b in chunks(offsets, 1 << 18):
                text, lo, hi, rank, whole = stretches(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[text + a]), pa.array(mark[text + a]), pa.array(lo.astype(np.int32)),
                     pa.array((hi - lo).astype(np.int16)), pa.array(rank.view(np.int64)), pa.array(whole.view(np.int64))],
                    names=[*_KEY, "lo", "more", "anchor", "whole"])

    return docs.select(*_KEY, "text").mapInArrow(find, "key long, mark int, lo int, more short, anchor long, whole long")


def _cut(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of the ``wanted`` stretches."""
    lists = wanted.groupBy(*_KEY).agg(F.collect_list(F.struct("lo", "more", "anchor", "common")).alias("parts"))

    def cut(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch, rows = whole.slice(at, 200), []
                for key, mark, text, parts in zip(batch.column("key").to_pylist(), batch.column("mark").to_pylist(),
                                                  _unpacked(batch), batch.column("parts").to_pylist(), strict=True):
                    rows += [(key, mark, p["lo"], p["anchor"], p["common"], text[p["lo"]:p["lo"] + p["more"] + length])
                             for p in parts]
                columns = zip(*rows, strict=True)
                kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.bool_(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                                 names=[*_KEY, "lo", "anchor", "common", "bytes"])

    return _packed(docs).join(lists, _KEY).select(*_KEY, "n_bytes", "packed", "parts").mapInArrow(
        cut, "key long, mark int, lo int, anchor long, common boolean, bytes binary")


def _passages(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rank, row and distance from the row's begin for every passage in a batch of stretches."""
    data, offsets = text_bytes(batch.column("bytes"))
    _, rank = ranks(data, length, ANCHOR)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets) - length + 1)
    start = np.arange(len(row)) + row * (length - 1)
    return rank[start], row, start - offsets[row]


def _runs(batch: pa.RecordBatch, row: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """Repeated passages, by row and place, as runs of starts."""
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(row)) - 1 if len(row) else first
    of, lo = row[first], batch.column("lo").to_numpy()
    return pa.RecordBatch.from_arrays(
        [batch.column("key").take(pa.array(of)), batch.column("mark").take(pa.array(of)),
         pa.array((lo[of] + place[first]).astype(np.int32)), pa.array((place[last] - place[first]).astype(np.int16))],
        names=[*_KEY, "lo", "more"])


def _compare(parts: DataFrame, length: int) -> DataFrame:
    """Runs of repeated passages in stretches, compared within the partition of their anchor."""
    def compare(batches):
        held, size = [], 0

        def finish(batch):
            rank, row, place = _passages(batch, length)
            order = np.argsort(rank, kind="stable")
            same = rank[order[1:]] == rank[order[:-1]]
            twice = np.zeros(len(rank), bool)
            twice[order[1:][same]] = twice[order[:-1][same]] = True
            return _runs(batch, row[twice], place[twice])

        for batch in batches:  # sorted by anchor: all before the last anchor met is complete
            held.append(batch)
            size += batch.nbytes
            if size > SPREAD_BYTES:
                whole = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                anchor = whole.column("anchor").to_numpy()
                done = int(np.searchsorted(anchor, anchor[-1]))
                if done:
                    yield finish(whole.slice(0, done))
                held = [whole.slice(done)]
                size = held[0].nbytes
        if held:
            yield finish(pa.Table.from_batches(held).combine_chunks().to_batches()[0])

    return parts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        compare, "key long, mark int, lo int, more short")


def _count(parts: DataFrame, length: int) -> DataFrame:
    """The same for anchors that very many stretches share: passages are counted by rank, in part before the shuffle."""
    def spread(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 2_000):
                batch = whole.slice(at, 2_000)
                rank, row, place = _passages(batch, length)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(row)), batch.column("mark").take(pa.array(row)),
                     pa.array((batch.column("lo").to_numpy()[row] + place).astype(np.int32)), pa.array(rank.view(np.int64))],
                    names=[*_KEY, "lo", "rank"])

    passages = parts.mapInArrow(spread, "key long, mark int, lo int, rank long")
    twice = passages.groupBy("rank").count().where("count > 1").select("rank")
    return passages.join(twice, "rank").select(*_KEY, "lo", F.lit(0).cast("short").alias("more"))


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Runs of repeated passages of keyed documents: first start (``lo``) and how many more starts follow."""
    anchors = _anchors(docs, length)
    ranked = anchors.groupBy("anchor").agg(F.count("*").alias("n"), F.min("whole").alias("low"),
                                           F.max("whole").alias("high")).where("n > 1")
    found = anchors.join(ranked.select("anchor", (F.col("low") == F.col("high")).alias("settled"),
                                       (F.col("n") > COMMON).alias("common")), "anchor").select(
        *_KEY, "lo", "more", "anchor", "settled", "common").checkpoint()
    parts = _cut(docs, found.where("not settled"), length).checkpoint()
    return (found.where("settled").select(*_KEY, "lo", "more")
            .union(_compare(parts.where("not common"), length)).union(_count(parts.where("common"), length)))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Documents (doc_id, text) without the bytes that lie in a string of ``length`` bytes that starts elsewhere too.

    All occurrences go, the first as well; the strings are judged on the input and never cross documents. The
    result has doc_id, n_bytes, ``spans`` (begin and end of each removed run) and ``kept`` (the other bytes, which
    may not be valid UTF-8). A null text is an empty one. Rows with equal id and text count as copies.
    """
    keyed = _keyed(docs)
    lists = repeated_spans(keyed, length).distinct().groupBy(*_KEY).agg(F.collect_list(F.struct("lo", "more")).alias("runs"))

    def remove(batches):
        kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch, spans, kept = whole.slice(at, 500), [], []
                for text, runs in zip(_unpacked(batch), batch.column("runs").to_pylist(), strict=True):
                    own, rest, last = [], [], 0
                    for lo, hi in sorted((r["lo"], r["lo"] + r["more"] + length) for r in runs or ()):
                        if own and lo <= own[-1]["end"]:
                            own[-1]["end"] = max(own[-1]["end"], hi)
                        else:
                            own.append({"begin": lo, "end": hi})
                    for span in own:
                        rest.append(text[last:span["begin"]])
                        last = span["end"]
                    spans.append(own)
                    kept.append(b"".join([*rest, text[last:]]))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(spans, kind),
                                                  pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _packed(keyed).join(lists, _KEY, "left").select("doc_id", "n_bytes", "packed", "runs").mapInArrow(
        remove, f"doc_id {kind}, n_bytes long, spans array<struct<begin: long, end: long>>, kept binary")


def repeated_passages(spark: SparkSession, path: str) -> DataFrame:
    """What is left of each of a folder's ``documents`` without passages of 200 bytes that occur more than once."""
    return without_repeats(read_named(spark, path, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "spans")
