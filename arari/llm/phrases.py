"""Document fingerprints by locally consistent parsing.

A text's bytes are divided into phrases, phrases into longer phrases, and so on. Where a phrase begins depends only on
a few neighbours, by deterministic coin tossing: each name is labelled by the lowest bit in which it differs from the
name before it and by that bit's value, so neighbours have different labels, and a phrase begins where a label is larger
than both beside it. Equal substrings are therefore divided alike wherever they stand, apart from their ends.

The name of a phrase is a hash of the names in it. A fingerprint keeps, for each of ``SIZE`` hash functions, a byte of
the smallest value over all names of the upper levels; the share of equal bytes estimates the share of common phrases.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arari.llm.common import chunks, mix, read_named, stored, text_bytes, whole_text

FIRST_LEVEL = 2  #: names of shorter phrases are common to unrelated texts
SIZE = 128

_RANDOM = np.random.default_rng(20_240_611)
_NAMES = _RANDOM.integers(1, 1 << 63, 256, np.uint64)
_TURNS = _RANDOM.integers(1, 1 << 31, SIZE, np.uint32) * np.uint32(2) + np.uint32(1)


def phrase_starts(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where phrases begin. No two neighbours in a text are equal; ``first`` has the place where each text begins.

    With b bits a value, there are 2 b labels, so a phrase has less than 4 b names, and about three on average.
    """
    one = values.dtype.type(1)
    differ = np.empty_like(values)
    np.bitwise_xor(values[1:], values[:-1], out=differ[1:])
    differ[first] = one
    low = differ & (~differ + one)
    labels = (differ ^ (differ - one)) - ((values & low) != 0)  # grows with the place of the bit; its value breaks ties
    peak = np.zeros(len(labels), bool)
    peak[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    peak[first - 1] = False  # the last name of a text, whose neighbour is another text's
    peak[first] = True
    return np.flatnonzero(peak)


def _joined(names: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One name for the names from each start to the next, in their order."""
    lengths = np.diff(starts, append=len(names))
    out = names[starts]
    more = np.arange(len(starts))
    for k in range(1, int(lengths.max())):
        more = more[lengths[more] > k]
        out[more] = mix(out[more], names[starts[more] + k])
    return out


def phrases(data: np.ndarray, first: np.ndarray):
    """The names of each level's phrases, and where those of each text begin. Texts aren't empty."""
    values, names = data, None
    while True:
        new = np.ones(len(values), bool)
        new[1:] = values[1:] != values[:-1]
        new[first] = True
        runs = np.flatnonzero(new)
        many = np.flatnonzero(~new[1:] & new[:-1])  # where runs of two or more begin
        values, first = values[runs], np.searchsorted(runs, first)
        names = _NAMES[values] if names is None else values.copy()
        if len(many):  # a run is one name
            at = np.searchsorted(runs, many)
            ends = np.append(runs, len(new))[at + 1]
            names[at] = mix(names[at], (ends - many).astype(np.uint64))
        starts = phrase_starts(values, first)
        values = names = _joined(names, starts)
        first = np.searchsorted(starts, first)
        yield names, first
        if len(names) == len(first):
            return


def fingerprints(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``SIZE`` bytes for each text. An empty text has zeros."""
    found = np.zeros((len(offsets) - 1, SIZE), np.uint8)
    full = np.flatnonzero(np.diff(offsets))
    if not len(full):
        return found
    least = np.full((SIZE, len(full)), np.iinfo(np.uint32).max, np.uint32)
    for level, (names, first) in enumerate(phrases(data, offsets[full]), 1):
        if level >= FIRST_LEVEL or len(names) == len(first):
            short = (names >> np.uint64(32)).astype(np.uint32)
            for k in range(SIZE):
                np.minimum(least[k], np.minimum.reduceat(short * _TURNS[k], first), out=least[k])
    least *= np.uint32(0x9E3779B1)
    found[full] = (least >> np.uint32(24)).T
    return found


def likeness(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Estimated share of common phrases of pairs of fingerprints, from 0 to 1."""
    return np.maximum(0, ((one == two).mean(1) * 256 - 1) / 255)


def _hex(prints: np.ndarray) -> list[str]:
    text = prints.tobytes().hex()
    return [text[i:i + 2 * SIZE] for i in range(0, len(text), 2 * SIZE)]


COLUMNS = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, "
           "near_next double")


def compared(texts: list[str]) -> list[pa.Array]:
    """``COLUMNS`` of each text but the last.

    The edited text has the first characters of the next text in place of its own last quarter, as many as there are.
    """
    edited = [x[:len(x) - len(x) // 4] + y[:len(x) // 4] for x, y in zip(texts, texts[1:])]
    own, other = (fingerprints(*text_bytes(pa.array(x, pa.large_string()))) for x in (texts, edited))
    return [pa.array([len(x) for x in texts[:-1]], pa.int64()),
            pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
            pa.array(_hex(own[:-1]), pa.string()), pa.array(_hex(other), pa.string()),
            pa.array(likeness(own[:-1], other)), pa.array(likeness(own[:-1], own[1:]))]


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of each document (doc_id, text), and how like it is to an edited form and to the next document.

    The next document is that with the next doc_id, after the last one the first; nulls come first and rows with equal
    ids in the order of their texts. Null texts are empty. Equal texts have equal fingerprints. The result has doc_id
    and ``COLUMNS``. Texts move once, into ranges of ids; each range leaves its first and last text for its neighbours.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", *[x.split()[0] for x in COLUMNS.split(", ")]]

    def in_range(batches):
        part, held, opening = TaskContext.get().partitionId(), None, None
        for whole in batches:
            _, offsets = text_bytes(whole.column("text"))
            for a, b in chunks(offsets):
                ids, texts = whole.column("doc_id").slice(a, b - a), whole.column("text").slice(a, b - a).to_pylist()
                if held is not None:
                    ids, texts = pa.concat_arrays([held[0], ids]), [held[1], *texts]
                opening = texts[0] if held is None else opening
                held = ids.slice(len(ids) - 1), texts[-1]
                n = len(ids) - 1
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(0, n), *compared(texts), pa.array([part] * n, pa.int32()), pa.nulls(n, pa.string()),
                     pa.nulls(n, pa.string())], names=[*names, "part", "first", "last"])
        if held is not None:
            yield pa.RecordBatch.from_arrays(
                [held[0], *[pa.nulls(1, x.type) for x in compared(["", ""])], pa.array([part], pa.int32()),
                 pa.array([opening]), pa.array([held[1]])], names=[*names, "part", "first", "last"])

    def at_ends(batches):
        for batch in batches:
            for i, texts in enumerate(zip(*(batch.column(k).to_pylist() for k in (1, 2)), strict=True)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, 1), *compared(list(texts))], names=names)

    rows = stored(docs.select("doc_id", whole_text().alias("text")).repartitionByRange("doc_id")
                  .sortWithinPartitions("doc_id", "text")
                  .mapInArrow(in_range, f"doc_id {kind}, {COLUMNS}, part int, first string, last string"))
    ends = rows.where("last is not null").select("doc_id", "part", "first", "last")  # one row per range
    order, whole = Window.orderBy("part"), Window.partitionBy()
    after = ends.select("part", F.coalesce(F.lead("part").over(order), F.min("part").over(whole)).alias("next"))
    pairs = ends.join(after, "part").join(ends.select(F.col("part").alias("next"), F.col("first").alias("following")), "next")
    closed = pairs.select("doc_id", "last", "following").mapInArrow(at_ends, f"doc_id {kind}, {COLUMNS}")
    return rows.where("last is null").select(*names).unionByName(closed)


def fingerprinted_documents(spark: SparkSession, path: str) -> DataFrame:
    """Fingerprints of a folder's ``documents``, with their likeness to an edited form and to the next document."""
    return with_fingerprints(read_named(spark, path, "documents"))
