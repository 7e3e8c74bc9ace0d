"""Phrase fingerprints: the same wherever a text stands, alike where texts share passages."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from conftest import prose
from test_operators import texts_of

from arari.llm import phrases
from arari.llm.common import text_bytes


def prints(texts):
    return phrases.fingerprints(*text_bytes(pa.array(texts, pa.string())))


def plain_starts(values):
    """Phrase starts of one text, name by name."""
    def label(i):
        differ = values[i] ^ values[i - 1] if i else 1
        bit = (differ & -differ).bit_length() - 1
        return bit, 1 - (values[i] >> bit & 1)

    labels = [label(i) for i in range(len(values))]
    assert all(a != b for a, b in zip(labels[1:], labels[2:]))
    return [i for i in range(len(values)) if i == 0 or 0 < i < len(values) - 1 and labels[i - 1] < labels[i] > labels[i + 1]]


@pytest.mark.parametrize("bits", [8, 64])
def test_phrases_begin_where_labels_peak(bits):
    rng, texts = np.random.default_rng(bits), []
    for n in (1, 2, 3, 50, 1_000):
        values = [int(x) for x in rng.integers(0, 1 << bits, n, np.uint64 if bits == 64 else np.int64, endpoint=False)] \
            if bits == 8 else [int(x) for x in rng.integers(0, 1 << 63, n, np.uint64)]
        texts.append([x for i, x in enumerate(values) if not i or x != values[i - 1]])
    first = np.cumsum([0] + [len(x) for x in texts])[:-1]
    found = phrases.phrase_starts(np.array(sum(texts, []), np.uint8 if bits == 8 else np.uint64), first)
    assert found.tolist() == [at + i for at, x in zip(first.tolist(), texts, strict=True) for i in plain_starts(x)]


def test_a_passage_has_the_same_phrases_at_any_offset():
    passage = prose(400, 1)
    texts = [prose(k, 50 + k) + " " + passage + " " + prose(5, k) for k in (1, 2, 7, 30)]
    data, offsets = text_bytes(pa.array([passage, *texts]))
    for names, first in phrases.phrases(data, offsets[:-1]):
        parts = np.split(names, first[1:])
        inner = set(parts[0][8:-8].tolist())  # a level's parse looks a few names to each side
        for own in parts[1:]:
            assert inner <= set(own.tolist())
        if len(parts[0]) < 60:
            return


def test_equal_texts_have_equal_fingerprints_and_likeness_follows_shared_text(odd_docs):
    texts = [t for _, t in texts_of(odd_docs)] + ["", "a", "aa", "aaaa", "ab" * 500, "é" * 9]
    alone = np.concatenate([prints([t]) for t in texts])
    assert (prints(texts) == alone).all() and (prints(texts[::-1])[::-1] == alone).all()
    a, b = prose(900, 1), prose(900, 2)
    n = len(a)
    for share in (0.25, 0.5, 0.75):
        mixed = a[:int(n * share)] + b[:n - int(n * share)]
        near = phrases.likeness(prints([a]), prints([mixed]))[0]
        assert near == pytest.approx(share / (2 - share), abs=0.15)
    assert phrases.likeness(prints([a]), prints([b]))[0] < 0.1


def test_each_document_meets_the_next_across_ranges(spark, odd_docs, no_docs):
    rows = texts_of(odd_docs) + [(100 + i, prose(20 + i, i)) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = phrases.with_fingerprints(docs).collect()
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode()))
    texts = [t for _, t in rows]
    want = list(zip(*(x.to_pylist() for x in phrases.compared([*texts, texts[0]])), strict=True))
    key = lambda r: (r[0] is not None, r[0] or 0, r[2])
    assert sorted(map(tuple, found), key=key) == sorted([(i, *x) for (i, _), x in zip(rows, want, strict=True)], key=key)
    n = len(texts[-1])
    edited = texts[-1][:n - n // 4] + texts[0][:n // 4]
    assert want[-1][:2] == (n, hashlib.sha256(edited.encode()).hexdigest())
    assert phrases.with_fingerprints(no_docs).count() == 0
    one = phrases.with_fingerprints(spark.createDataFrame([(1, "abcdefgh")], "doc_id long, text string")).first()
    assert one.near_next == 1 and one.edited_sha256 == hashlib.sha256(b"abcdefab").hexdigest()
