"""Document quality: histogram gradient-boosted trees over statistics of each whole text.

The trees are fitted on a bounded sample of labelled documents and flattened into arrays, so that
scoring is a few vectorised look-ups per tree level. Scoring reads every text once, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arari.llm.common import free_name, read_named, text_bytes, whole_text, with_result

SAMPLE_ROWS = 20_000
REJECT_BELOW = 0.3

_GROUPS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,;:", b"!?",
           b"#*$%&", b"|<>{}[]", b"\"'()-_/@=+\\~^`", bytes(range(128, 256))]
_SHARES = np.zeros((256, len(_GROUPS)))
for _i, _group in enumerate(_GROUPS):
    _SHARES[list(_group), _i] = 1
N_FEATURES = len(_GROUPS) + 8


def text_features(column: pa.Array) -> np.ndarray:
    """One row of statistics per text: length, shares of byte groups, and how much words and lines repeat.

    An empty or null text has zeros throughout.
    """
    data, offsets = text_bytes(column)
    out = np.zeros((len(column), N_FEATURES), np.float32)
    for i in range(len(column)):
        raw = data[offsets[i]:offsets[i + 1]]
        if not len(raw):
            continue
        text = raw.tobytes()
        words, lines = text.split(), text.split(b"\n")
        pairs = len(set(zip(words, words[1:], strict=False)))
        n = max(1, len(words))
        out[i, :len(_GROUPS)] = np.bincount(raw, minlength=256) @ _SHARES / len(raw)
        out[i, len(_GROUPS):] = (
            np.log1p(len(raw)), np.log1p(len(words)), len(raw) / n, len(set(words)) / n, pairs / max(1, n - 1),
            len(set(lines)) / len(lines), n / len(lines), max(map(len, words), default=0))
    return out


@dataclass(frozen=True)
class Trees:
    """Complete binary trees as arrays: a split per inner node, a value per leaf, and the starting log-odds."""

    feature: np.ndarray
    above: np.ndarray
    value: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, above, value in zip(self.feature, self.above, self.value, strict=True):
            at = np.zeros(len(x), np.int64)
            while len(at) and at[0] < inner:
                at = 2 * at + 1 + (x[rows, feature[at]] > above[at])
            total += value[at - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64,
              least: float = 5.0) -> Trees:
    """Boost trees on the logistic loss, choosing each split from histograms of binned features.

    ``least`` is the smallest sum of second derivatives in a leaf. Without rows, or with one label only,
    every score is the (smoothed) share of label 1.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(share / (1 - share)))
    inner = 2 ** depth - 1
    if not len(y) or y.min() == y.max():
        return Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), start)
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T.astype(np.float32)
    binned = np.stack([np.searchsorted(e, x[:, f], "left") for f, e in enumerate(edges)], 1)
    n, wide = x.shape
    cell = binned + np.arange(wide) * bins
    total = np.full(n, start)
    features, aboves, values = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        grad, hess = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        feature, above = np.zeros(inner, np.int64), np.full(inner, np.inf)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            keys = ((node - first)[:, None] * (wide * bins) + cell).ravel()
            size = count * wide * bins
            g = np.bincount(keys, np.repeat(grad, wide), size).reshape(count, wide, bins).cumsum(2)
            h = np.bincount(keys, np.repeat(hess, wide), size).reshape(count, wide, bins).cumsum(2)
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + 1) + (g_all - g) ** 2 / (h_all - h + 1) - g_all ** 2 / (h_all + 1)
            gain[(h < least) | (h_all - h < least)] = 0
            best = gain[:, :, :-1].reshape(count, -1)
            pick = best.argmax(1)
            for k in np.flatnonzero(best[np.arange(count), pick] > 1e-6):
                f, b = divmod(int(pick[k]), bins - 1)
                feature[first + k], above[first + k] = f, edges[f, b]
            node = 2 * node + 1 + (x[np.arange(n), feature[node]] > above[node])
        leaf = node - inner
        value = rate * np.bincount(leaf, grad, inner + 1) / (np.bincount(leaf, hess, inner + 1) + 1)
        total += value[leaf]
        features.append(feature)
        aboves.append(above)
        values.append(value)
    return Trees(np.array(features), np.array(aboves), np.array(values), start)


def held_out(column: str = "doc_id"):
    """True for the fifth of all ids that training never sees, chosen by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, label: str = "quality") -> Trees:
    """Fit on at most ``sample_rows`` labelled documents that are not held out, taken in the order of a hash of the id.

    The sample is the only part of the corpus that reaches the driver: a few numbers per sampled document.
    Rows without a label or an id are left out; an id that is labelled twice takes its lower label.
    """
    sample = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.min(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    texts = (docs.select("doc_id", whole_text().alias("text"))
             .join(F.broadcast(sample), "doc_id"))  # sample_rows ids and labels at most
    found = with_result(texts.select("doc_id", "label", "text"), "features", T.ArrayType(T.FloatType()), F.col("text"),
                        _feature_lists).select("doc_id", "label", "features").toPandas()
    found = found.sort_values("doc_id")
    x = np.stack(found.features) if len(found) else np.zeros((0, N_FEATURES), np.float32)
    return fit_trees(x.astype(np.float32), found.label.to_numpy(float))


def _feature_lists(column: pa.Array) -> pa.Array:
    x = text_features(column)
    return pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * N_FEATURES, pa.array(x.ravel()))


def score_quality(docs: DataFrame, trees: Trees, column: str = "score") -> DataFrame:
    """``docs`` with the probability that each text is of good quality; an empty or null text has a score as well."""
    return with_result(docs, column, T.DoubleType(), whole_text(),
                       lambda texts: pa.array(trees.score(text_features(texts)), pa.float64()))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = REJECT_BELOW) -> DataFrame:
    """The documents that score ``least`` or more, with their columns as they are."""
    score = free_name(docs, "score")
    return score_quality(docs, fit_quality(docs, labels), score).where(F.col(score) >= least).drop(score)


def quality_scores(spark: SparkSession, path: str) -> DataFrame:
    """Score every document of a folder's ``documents``, learning from its ``labels``."""
    docs = read_named(spark, path, "documents")
    trees = fit_quality(docs, read_named(spark, path, "labels"))
    scored = score_quality(docs.select("doc_id", "text"), trees)
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= REJECT_BELOW).cast("int").alias("predicted"))
