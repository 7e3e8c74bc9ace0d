"""Near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

1. Equal texts are one node, so copies cost no comparisons.
2. Document frequencies of five-word shingles are counted over all different texts in a fixed number of hash
   buckets; the table has the same size for any corpus and goes to every task. Copies don't change them.
3. Improved consistent weighted sampling draws shingles in proportion to their TF-IDF weight. Two texts
   draw the same sample with the probability of their weighted Jaccard similarity. Samples are banded.
4. Each band's bucket is linked as stars around a few of its texts, and every link is checked by the exact
   weighted Jaccard similarity of the two whole texts. A bucket of few texts is compared completely. Longer
   ones that still hold several classes are linked again around more texts. Those that stay mixed are split by
   the rarest shingles of their texts, which every similar pair shares in part, and compared completely.
   Sums of weights rule out pairs that can't be similar before they are made.
5. Classes are the connected components of the links.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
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

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 12, 4
CENTRES, TURNS = 8, 3
KEPT_SHINGLES = 2_000_000
SUMS = 128
FREQUENCY_BITS = 18
POOL_BITS = 13
STEPS = 16  # levels of the logarithm of a weight, per unit

_IS_WORD = np.ones(256, bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False


def shingles(texts: pa.Array):
    """Distinct shingle hashes, ascending, and their counts for each text.

    A text of one to four words is a shingle of its own; one without words has none.
    """
    data, offsets = text_bytes(texts)
    for a, b in chunks(offsets):
        h, first = text_words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], _IS_WORD)
        grams = word_grams(h, SHINGLE)
        for i in range(b - a):
            lo, hi = first[i], first[i + 1]
            own = grams[lo:hi - SHINGLE + 1] if hi - lo >= SHINGLE else word_grams(h[lo:hi], hi - lo) if hi > lo else h[:0]
            yield np.unique(own, return_counts=True)


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency per hash bucket, counted over every row of ``docs``."""
    size = 1 << FREQUENCY_BITS

    def count(batches):
        seen, rows = np.zeros(size, np.int64), 0
        for batch in batches:
            for h, _ in shingles(batch.column(0)):
                seen[np.unique(h >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)] += 1
            rows += batch.num_rows
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, size)), pa.array(np.append(seen[at], rows))],
                                         names=["bucket", "n"])

    found = (docs.select(whole_text().alias("text")).mapInArrow(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())  # 2 ** FREQUENCY_BITS + 1 rows at most
    n = np.zeros(size + 1)
    n[found.bucket.to_numpy(np.int64)] = found.n
    return (np.log((n[size] + 1) / (n[:size] + 1)) + 1).clip(1).astype(np.float32)


def _weighted(found: tuple[np.ndarray, np.ndarray], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    h, count = found
    return h, count * idf[(h >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)]


class Sampler:
    """Improved consistent weighted sampling with the logarithm of weights rounded to a fixed grid.

    Each hash function gives a shingle one of a pool of random triples (r, c, b). For a weight S it holds
    t = floor(ln S / r + b), ln y = r (t - b) and ln a = ln c - ln y - r; the shingle with the smallest a is the
    sample, together with its t. Both depend on triple and grid level only, so they are looked up.
    """

    def __init__(self, samples: int) -> None:
        rng = np.random.default_rng(20_240_229)
        r, c, b = rng.gamma(2, size=1 << POOL_BITS), rng.gamma(2, size=1 << POOL_BITS), rng.random(1 << POOL_BITS)
        level = np.arange(20 * STEPS)[:, None] / STEPS
        t = np.floor(level / r + b)
        self.a = (np.log(c) - r * (t - b) - r).astype(np.float32).ravel()
        self.t = t.astype(np.uint64).ravel()
        self.turn = rng.integers(1, 1 << 63, samples, np.uint64) * np.uint64(2) + np.uint64(1)

    def __call__(self, h: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """A 64-bit sample for each hash function; ``h`` is ascending, and ties go to the smallest hash."""
        row = (np.log(weight) * STEPS).astype(np.int64).clip(0, 20 * STEPS - 1) << POOL_BITS
        n = len(self.turn)
        best, at = np.full(n, np.inf, np.float32), np.zeros(n, np.int64)
        cell = np.zeros(n, np.int64)
        for k in range(0, len(h), 2048):
            cells = ((h[k:k + 2048] * self.turn[:, None]) >> np.uint64(64 - POOL_BITS)).view(np.int64)
            cells += row[k:k + 2048]
            a = self.a[cells]
            least = a.argmin(1)
            value = a[np.arange(n), least]
            better = value < best
            best[better], at[better] = value[better], least[better] + k
            cell[better] = cells[np.arange(n), least][better]
        return mix(h[at], self.t[cell])


def text_bands(docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """``docs`` with an array of one bucket key per band; a text without words has an empty array."""
    shared = docs.sparkSession.sparkContext.broadcast(idf)

    def work(texts):
        sample = Sampler(BANDS * ROWS)
        keys = []
        for found in shingles(texts):
            if not len(found[0]):
                keys.append([])
                continue
            drawn = sample(*_weighted(found, shared.value)).reshape(BANDS, ROWS)
            key = np.arange(BANDS, dtype=np.uint64)
            for k in range(ROWS):
                key = mix(key, drawn[:, k])
            keys.append(key.view(np.int64))
        return pa.array(keys, pa.list_(pa.int64()))

    return with_result(docs, "bands", T.ArrayType(T.LongType()), whole_text(), work)


def text_sums(texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """``texts`` with the weight of each one's shingles, summed in ``SUMS`` groups of shingles."""
    shared = texts.sparkSession.sparkContext.broadcast(idf)

    def work(column):
        sums = []
        for found in shingles(column):
            h, w = _weighted(found, shared.value)
            sums.append(np.bincount((h % np.uint64(SUMS)).astype(np.int64), w, SUMS).astype(np.float32))
        return pa.array(sums, pa.list_(pa.float32()))

    return with_result(texts, "sums", T.ArrayType(T.FloatType()), F.col("text"), work)


class Profiles(dict):
    """Weighted shingles of the texts met last, by text key. ``KEPT_SHINGLES`` bounds the memory, not the result."""

    def __init__(self, idf: np.ndarray) -> None:
        super().__init__()
        self.idf, self.held = idf, 0

    def of(self, key: str, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if key not in self:
            if self.held > KEPT_SHINGLES:
                self.clear()
                self.held = 0
            self[key] = _weighted(next(shingles(text)), self.idf)
            self.held += len(self[key][0]) + 100
        return self[key]


def _similar(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray], least: float) -> bool:
    """Whether the weighted Jaccard similarity is ``least`` or more."""
    (h, w), (other, weight) = one, two
    _, at, to = np.intersect1d(h, other, assume_unique=True, return_indices=True)
    low = np.minimum(w[at], weight[to]).sum(dtype=np.float64)
    return low >= least * (w.sum(dtype=np.float64) + weight.sum(dtype=np.float64) - low) - 1e-6


def similar_pairs(pairs: DataFrame, texts: DataFrame, idf: np.ndarray, least: float = SIMILARITY) -> DataFrame:
    """Those ``pairs`` (a, b) of text keys whose whole texts have a weighted Jaccard similarity of ``least`` or more.

    Further columns of ``pairs`` stay.
    """
    shared, names = pairs.sparkSession.sparkContext.broadcast(idf), pairs.columns

    def check(batches):
        known = Profiles(shared.value)
        for batch in batches:
            keys = zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True)
            kept = [_similar(known.of(a, batch.column("text_a").slice(i, 1)),
                             known.of(b, batch.column("text_b").slice(i, 1)), least) for i, (a, b) in enumerate(keys)]
            yield batch.select(names).filter(pa.array(kept, pa.bool_()))

    both = pairs
    for end in "ab":
        both = both.join(texts.select(F.col("text_key").alias(end), F.col("text").alias(f"text_{end}")), end)
    return both.select(*names, "text_a", "text_b").mapInArrow(check, pairs.schema)


def components(links: DataFrame) -> DataFrame:
    """The smallest key of its connected component (``class``) for each key (``node``) in ``links`` (a, b)."""
    ends = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")),
                                          F.struct("a", F.col("a").alias("b")),
                                          F.struct(F.col("b").alias("a"), "b"))).alias("x")).select("x.a", "x.b")
    both = stored(ends.distinct())  # with each key as its own neighbour
    found = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("class"))
    while True:
        near = both.join(found, both["b"] == found["node"]).groupBy("a").agg(
            F.min("class").alias("next"), F.min(F.when(F.col("a") == F.col("b"), F.col("class"))).alias("class"))
        jump = found.select(F.col("node").alias("next"), F.col("class").alias("far"))
        moved = stored(near.join(jump, "next").select(F.col("a").alias("node"), "class",
                                                      F.least("next", "far").alias("next")))
        found = moved.select("node", F.col("next").alias("class"))
        if moved.where(F.col("class") != F.col("next")).isEmpty():
            return found


def _shared(buckets: DataFrame) -> DataFrame:
    """The rows (text_key, bucket) of buckets that hold several texts."""
    buckets = stored(buckets)
    return stored(buckets.join(buckets.groupBy("bucket").count().where("count > 1").select("bucket"), "bucket"))


def _mixed(buckets: DataFrame, turn: int) -> DataFrame:
    """Buckets of several classes, with their number of texts, that the turns before ``turn`` haven't compared completely."""
    mixed = buckets.groupBy("bucket").agg(F.count("*").alias("n"), F.min("class").alias("low"),
                                          F.max("class").alias("high")).where("low != high")
    return mixed.where(F.col("n") > CENTRES << 4 * (turn - 1)) if turn else mixed


def _centres(buckets: DataFrame, turn: int) -> DataFrame:
    """The centres (b, with its class as ``to``) for this turn of each bucket that holds several classes.

    Each turn has sixteen times as many as the one before, drawn by a hash of the text, so that buckets with the
    same texts share them. In a bucket with no more texts than that, all are centres, and later turns skip it.
    """
    most, mixed = CENTRES << 4 * turn, _mixed(buckets, turn)
    place = F.pmod(F.xxhash64("text_key", F.lit(turn)), F.lit(1 << 30)) / (1 << 30)
    return stored(buckets.join(mixed, "bucket").where(place * F.col("n") < most).select(
        "bucket", F.col("text_key").alias("b"), F.col("class").alias("to"), F.col("sums").alias("sums_b")))


def _total(sums: str) -> Column:
    return F.aggregate(sums, F.lit(0.0), lambda a, x: a + x)


def _stars(buckets: DataFrame, centres: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Pairs of each text of a bucket with the bucket's centres and their classes, where they are not in one yet.

    Two texts can't share more weight than the sums of their shingle groups share, and the lighter one of a similar
    pair has ``least`` of the other's weight, so it is on the same or the next level of weight. Both rules only leave
    out pairs that can't be similar, before any pair is made.
    """
    def level(total: str) -> Column:
        return F.floor(F.log(total) / (1e-6 - math.log(least))).cast("int")

    texts = buckets.withColumn("total", _total("sums")).withColumn("level", level("total"))
    near = centres.withColumn("total_b", _total("sums_b")).withColumn("level", F.explode(
        F.sequence(level("total_b") - 1, level("total_b") + 1)))
    low = F.aggregate(F.zip_with("sums", "sums_b", lambda x, y: F.least(x, y)), F.lit(0.0), lambda a, x: a + x)
    ends = F.array_sort(F.array(F.struct(F.col("text_key").alias("key"), "class"),
                                F.struct(F.col("b").alias("key"), F.col("to").alias("class"))))
    possible = low * (1 + least) >= (F.col("total") + F.col("total_b")) * (least * (1 - 1e-5))
    return texts.join(near, ["bucket", "level"]).where((F.col("class") != F.col("to")) & possible).select(
        ends.alias("x")).select(
        F.col("x")[0]["key"].alias("a"), F.col("x")[1]["key"].alias("b"),
        F.col("x")[0]["class"].alias("class_a"), F.col("x")[1]["class"].alias("class_b")).distinct()


def _merged(texts: DataFrame, links: DataFrame) -> DataFrame:
    """``texts`` (text_key, class, sums) after ``links`` have joined some of the classes."""
    joined = components(links.select(F.col("class_a").alias("a"), F.col("class_b").alias("b")).distinct())
    joined = joined.select(F.col("node").alias("class"), F.col("class").alias("now"))
    return stored(texts.join(joined, "class", "left").select(
        "text_key", F.coalesce("now", "class").alias("class"), "sums"))


def _linked(buckets: DataFrame, known: DataFrame, texts: DataFrame, idf: np.ndarray, least: float,
            turns: int | None = None) -> DataFrame:
    """``known`` (text_key, class, sums) after the similar texts of each bucket have joined their classes.

    Without a limit of ``turns``, every bucket is compared completely or ends as one class.
    """
    turn = 0
    while turn != turns:
        placed = buckets.join(known, "text_key")
        centres = _centres(placed, turn)
        if centres.isEmpty() and _mixed(placed, turn).isEmpty():  # a turn may draw no centre from a mixed bucket
            break
        new = stored(similar_pairs(_stars(placed, centres, least), texts, idf, least))
        if not new.isEmpty():
            known = _merged(known, new)
        turn += 1
    return known


def rare_shingles(texts: DataFrame, idf: np.ndarray, least: float = SIMILARITY) -> DataFrame:
    """Each text's rarest shingles (text_key, bucket), as many as leave less than ``least`` of its weight to the others.

    A similar pair shares at least ``least`` of the heavier text's weight. Were no rare shingle common to both, all
    they share would lie in the rest of one of them, which is too light. So every similar pair meets in a bucket.
    """
    shared = texts.sparkSession.sparkContext.broadcast(idf)

    def work(column):
        rare = []
        for found in shingles(column):
            h, w = _weighted(found, shared.value)
            order = np.lexsort((h, -shared.value[(h >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)]))
            spent = np.cumsum(w[order], dtype=np.float64)
            n = int(np.searchsorted(spent, spent[-1] * (1 - least + 1e-5), "right")) + 1 if len(h) else 0
            rare.append(h[order[:n]].view(np.int64))
        return pa.array(rare, pa.list_(pa.int64()))

    return with_result(texts.select("text_key", "text"), "rare", T.ArrayType(T.LongType()), F.col("text"), work).select(
        "text_key", F.explode("rare").alias("bucket"))


def text_classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The class of each different text of ``docs``: text_key and class, the smallest text_key of the class.

    Texts that are alone in their class may be missing.
    """
    texts = stored(docs.select(whole_text().alias("text")).groupBy(text_key().alias("text_key")).agg(F.first("text").alias("text")))
    idf = shingle_weights(texts)
    buckets = _shared(text_bands(texts, idf).select("text_key", F.explode("bands").alias("bucket")))
    wanted = buckets.select("text_key").distinct()
    texts = stored(text_sums(texts.join(wanted, "text_key", "left_semi"), idf))
    known = _linked(buckets, texts.select("text_key", F.col("text_key").alias("class"), "sums"), texts, idf, least, TURNS)
    mixed = _mixed(buckets.join(known, "text_key"), TURNS)
    left = stored(buckets.join(mixed, "bucket", "left_semi").select("text_key").distinct())
    if not left.isEmpty():
        parts = _shared(rare_shingles(texts.join(left, "text_key", "left_semi"), idf, least))
        known = _linked(parts, known, texts, idf, least)
    return known.drop("sums")


def text_key(column: str = "text") -> Column:
    return F.md5(whole_text(column).cast("binary"))


def near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The class of each document (doc_id, text): one row per input row, with the smallest doc_id of its class.

    Equal texts share a class, among them all texts without any character; a null text is an empty one. A text
    without words only matches equal texts. A null doc_id stays and takes part like any other row.
    """
    rows = stored(docs.select("doc_id", text_key().alias("text_key")))
    classed = rows.join(text_classes(docs, least), "text_key", "left").select("doc_id", F.coalesce("class", "text_key").alias("class"))
    first = classed.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return classed.join(first, "class").select("doc_id", "class_id", "class_size")


def keep_distinct(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One document of each class, that with the smallest doc_id, with its columns as they are.

    The row is chosen by class, not by doc_id: different texts stay, also if they share an id or have none. A null id
    comes last, and of equal ids the smallest text key is first. Of rows that agree in both, any one stays.
    """
    key, row = free_name(docs, "text_key"), free_name(docs, "row")
    rows = stored(docs.withColumns({key: text_key(), row: F.monotonically_increasing_id()}))
    classes = text_classes(docs, least).withColumnsRenamed({"text_key": "key"})
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", key, row)
    kept = rows.select("doc_id", key, row).join(classes, F.col(key) == F.col("key"), "left").groupBy(
        F.coalesce("class", key).alias("class")).agg(F.min(order).alias("first")).select(F.col("first")[row].alias("kept"))
    return rows.join(kept, F.col(row) == F.col("kept"), "left_semi").select(*docs.columns)


def near_duplicate_classes(spark: SparkSession, path: str) -> DataFrame:
    """Class id of every document of a folder's ``documents``."""
    return near_duplicates(read_named(spark, path, "documents"))
