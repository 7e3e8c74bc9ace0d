"""Alignment of two tokenizers: which of their tokens cover the same text.

Both divide the same bytes. A text is cut where tokens of both end together: such a cut is sought near the middle by
bisection, and both halves are cut in the same way. What has no cut inside is a group. Tokens whose bytes overlap are
linked. How many documents link a pair of ids tells good matches from chance ones.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arari.llm.common import chunks, free_name, read_named, stored, text_bytes, whole_text
from arari.llm.encoding import LOST, byte_level_ids, piece_hashes, piece_starts, sentence_piece_ids, spans

SHARED_PAIRS = 4_000_000  #: at most so many counted pairs (64 MB) go to every task; more are joined by Spark
ID_BITS = 32

COUNTS = "n_a long, n_b long, n_groups long, n_links long"


def common_cuts(a_ends: np.ndarray, b_ends: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into the smallest groups of tokens that cover the same bytes.

    ``a_ends`` and ``b_ends`` are the places where tokens end, ascending; ``a`` and ``b`` hold the first token of each
    text and the end of the last. Returns the same for the groups. All intervals of a depth are cut at once.
    """
    done_a, done_b = [a[-1:]], [b[-1:]]
    a_lo, a_hi, b_lo, b_hi = a[:-1], a[1:], b[:-1], b[1:]
    while len(a_lo):
        middle, at = (a_lo + a_hi) // 2, np.full(len(a_lo), -1)
        to, step = np.zeros(len(a_lo), np.int64), 0
        open_ = np.flatnonzero((a_hi - a_lo > 1) & (b_hi - b_lo > 1))
        while len(open_):
            for try_ in (middle[open_] + step, middle[open_] - step) if step else (middle[open_],):
                inside = (try_ > a_lo[open_]) & (try_ < a_hi[open_])
                end = a_ends[np.where(inside, try_, 1) - 1]
                found = np.searchsorted(b_ends, end)
                hit = inside & (b_ends[np.minimum(found, len(b_ends) - 1)] == end) & (at[open_] < 0)
                at[open_[hit]], to[open_[hit]] = try_[hit], found[hit] + 1
            step += 1
            open_ = open_[(at[open_] < 0) & (middle[open_] - step > a_lo[open_]) | (at[open_] < 0)
                          & (middle[open_] + step < a_hi[open_])]
        leaf, cut = at < 0, at >= 0
        done_a.append(a_lo[leaf])
        done_b.append(b_lo[leaf])
        a_lo, a_hi = np.concatenate([a_lo[cut], at[cut]]), np.concatenate([at[cut], a_hi[cut]])
        b_lo, b_hi = np.concatenate([b_lo[cut], to[cut]]), np.concatenate([to[cut], b_hi[cut]])
    return np.sort(np.concatenate(done_a)), np.sort(np.concatenate(done_b))


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens, as places in both lists, whose bytes overlap."""
    first = np.searchsorted(b_ends, np.append(0, a_ends[:-1]), "right")
    n = np.searchsorted(b_ends, a_ends) - first + 1
    return np.repeat(np.arange(len(a_ends)), n), spans(first, n)


class Digits:
    """Lists of numbers as text."""

    def __init__(self, most: int) -> None:
        names = [str(i).encode() for i in range(most)]
        self.width = np.array([len(x) for x in names], np.int64)
        self.text = np.array(names, f"S{self.width.max() + 1}").view(np.uint8).reshape(most, -1)

    def __call__(self, ids: np.ndarray, after: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The numbers, each followed by its byte of ``after``, and where each begins (and the last one ends)."""
        rows, width = self.text[ids], self.width[ids]
        rows[np.arange(len(ids)), width] = after
        shown = np.arange(rows.shape[1]) <= width[:, None]
        return rows[shown].tobytes(), np.append(0, np.cumsum(width + 1))


def groups_text(digits: Digits, a_ids: np.ndarray, b_ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Groups as ``a1,a2|b1;a3|b2,b3;`` and where the text of each begins (and the last one ends)."""
    n_a, n_b = np.diff(a), np.diff(b)
    start = a[:-1] + b[:-1]
    ids, after = np.empty(len(a_ids) + len(b_ids), np.int64), np.full(len(a_ids) + len(b_ids), ord(","), np.uint8)
    ids[spans(start, n_a)], ids[spans(start + n_a, n_b)] = a_ids, b_ids
    after[start + n_a - 1], after[start + n_a + n_b - 1] = ord("|"), ord(";")
    text, at = digits(ids, after)
    return text, at[np.append(start, len(ids))]


class Aligner:
    """Groups and links of texts; a text counts with a space before it."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes) -> None:
        self.a, self.b = byte_level_ids(byte_tokenizer), sentence_piece_ids(piece_model)
        self.digits = Digits(max(len(self.a.pieces), len(self.b.pieces)))

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        """n_a, n_b, n_groups, n_links, groups_sha256, pairs and times of each text.

        ``pairs`` are the different linked pairs of ids, and ``times`` tells how often each is linked. A text whose
        tokens don't give its bytes back has no tokens, like an empty one.
        """
        rows = len(offsets) - 1
        full = np.flatnonzero(np.diff(offsets))
        data = np.insert(data, offsets[full], 32)
        begins = offsets[full] + np.arange(len(full))
        starts = piece_starts(data, begins)
        h = piece_hashes(data, starts)
        ids, ends, firsts = [], [], []
        (a_ids, a_n), (b_ids, b_n) = self.a(data, starts, h), self.b(data, starts, h)
        piece = np.searchsorted(starts, np.append(begins, len(data)))
        lost = np.zeros(len(full), bool)
        for own, n in ((a_ids, a_n), (b_ids, b_n)):
            first = np.append(0, np.cumsum(n))[piece]
            lost[np.searchsorted(first, np.flatnonzero(own == LOST), "right") - 1] = True
            firsts.append(first)
        for own, first, lengths in zip((a_ids, b_ids), firsts, (self.a.lengths, self.b.lengths), strict=True):
            own = own[~np.repeat(lost, np.diff(first))]
            ids.append(own)
            ends.append(np.cumsum(lengths[own]))
        kept = full[~lost]
        a, b = (np.append(0, np.cumsum(np.diff(first)[~lost])) for first in firsts)
        counts = np.zeros((4, rows), np.int64)
        hashes, per_text = [""] * rows, np.zeros(rows, np.int64)
        pairs = times = np.zeros(0, np.int64)
        if len(kept):
            group_a, group_b = common_cuts(*ends, a, b)
            text, at = groups_text(self.digits, *ids, group_a, group_b)
            group = np.searchsorted(group_a, a)
            for i, lo, hi in zip(kept, at[group[:-1]], at[group[1:]], strict=True):
                hashes[i] = hashlib.sha256(text[lo:hi - 1]).hexdigest()
            one, two = overlaps(*ends)
            link = np.searchsorted(one, a)
            counts[:, kept] = np.diff(a), np.diff(b), np.diff(group), np.diff(link)
            pairs, times, per_text[kept] = _different(ids[0][one].astype(np.int64) << ID_BITS | ids[1][two], link)
        own = pa.array(np.append(0, np.cumsum(per_text)), pa.int32())
        return [*map(pa.array, counts), pa.array(hashes, pa.string()), pa.ListArray.from_arrays(own, pa.array(pairs)),
                pa.ListArray.from_arrays(own, pa.array(times.astype(np.int32)))]


def _different(pairs: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different ``pairs`` of each text, how often each occurs, and their number in each text."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((pairs, text))
    pairs, text = pairs[order], text[order]
    new = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]) | (text[1:] != text[:-1])))
    return pairs[new], np.diff(new, append=len(pairs)), np.bincount(text[new], minlength=len(first) - 1)


def align(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, groups_sha256, pairs and times of each document (doc_id, text).

    ``byte_tokenizer`` and ``piece_model`` are files on the driver. See ``Aligner``; null texts are empty.
    """
    with open(byte_tokenizer, encoding="utf-8") as one, open(piece_model, "rb") as two:
        shared = docs.sparkSession.sparkContext.broadcast((one.read(), two.read()))

    def work(batches):
        aligner = Aligner(*shared.value)
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for i, j in chunks(offsets):
                found = aligner(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), *found], names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, {COUNTS}, groups_sha256 string, pairs array<long>, times array<int>"
    names = ["doc_id", *[x.split()[0] for x in schema.split(", ")[1:]]]
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(work, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many documents link each pair of ids, and whether no other pair of its first id has more (``best``)."""

    def count(batches):
        known, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            own, times = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
            known, to = np.unique(np.concatenate([known, own]), return_inverse=True)
            n = np.bincount(to, np.concatenate([n, times]), len(known)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(n)], names=["pair", "n"])

    counts = aligned.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.shiftright("pair", ID_BITS)))  # no more rows than the vocabulary has
    return counts.withColumn("best", F.col("n") == most)


def with_pair_counts(aligned: DataFrame, counts: DataFrame, most: int = SHARED_PAIRS) -> DataFrame:
    """``aligned`` with n_best (links of a ``best`` pair) and count_sum (counts over all links) instead of the pairs.

    Up to ``most`` counted pairs go to every task. Beyond that, Spark joins them with the pairs of the documents.
    """
    counts = stored(counts)
    others = [c for c in aligned.columns if c not in ("pairs", "times")]
    if counts.count() > most:
        row = free_name(aligned, "row")
        rows = stored(aligned.withColumn(row, F.monotonically_increasing_id()))
        links = rows.select(row, F.inline(F.arrays_zip("pairs", "times"))).withColumnsRenamed({"pairs": "pair"})
        sums = links.join(counts, "pair").groupBy(row).agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("n") * F.col("times")).alias("count_sum"))
        return rows.join(sums, row, "left").select(*others, *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                                              for c in ("n_best", "count_sum")])
    known = counts.toArrow().sort_by("pair")  # at most ``most`` rows
    shared = aligned.sparkSession.sparkContext.broadcast(
        tuple(known.column(c).to_numpy() for c in ("pair", "n", "best")))

    def look_up(batches):
        pair, n, best = shared.value
        for batch in batches:
            pairs, times = batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1)
            at, often = np.searchsorted(pair, pairs.flatten().to_numpy()), times.flatten().to_numpy().astype(np.int64)
            first = np.append(0, np.cumsum(pairs.value_lengths().to_numpy()))
            sums = [np.diff(np.append(0, np.cumsum(x))[first]) for x in (best[at] * often, n[at] * often)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *map(pa.array, sums)], names=names)

    names = [*others, "n_best", "count_sum"]
    schema = ", ".join([f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in others])
    return aligned.select(*others, "pairs", "times").mapInArrow(look_up, f"{schema}, n_best long, count_sum long")


def aligned_documents(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Align a byte-level and a sentence-piece tokenizer over a folder's ``documents``, with corpus-wide link counts."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    aligned = stored(align(read_named(spark, path, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"))
    return with_pair_counts(aligned, pair_counts(aligned)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
