"""The dataset manifest against trees and proofs built plainly in one place."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from arari.llm import manifest


def plain_hash(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """All levels of a tree, from the leaves up to the root."""
    levels = [list(leaves)]
    while len(levels[-1]) > 1:
        levels.append([plain_hash(levels[-1][i:i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def plain_way(levels, at):
    way = []
    for level in levels[:-1]:
        run = level[at // 16 * 16:at // 16 * 16 + 16]
        way.append((run[:at % 16], run[at % 16 + 1:]))
        at //= 16
    return way


def plain_leaf(*fields):
    return plain_hash(["-" if x is None else f"{len(str(x).encode())}:{x}" for x in fields])


def plain_manifest(rows):
    """rows: (doc_id, source, lang, n_chars, text)."""
    trees = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(*r))):
        trees.setdefault(r[1], []).append(r)
    names = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    built = {s: plain_tree([plain_leaf(*r) for r in trees[s]]) for s in names}
    top = plain_tree([built[s][-1][0] for s in names])
    found = []
    for k, s in enumerate(names):
        for at, r in enumerate(trees[s]):
            way = plain_way(built[s], at) + plain_way(top, k)
            text = r[4]
            if text is not None and r[0] is not None and zlib.crc32(str(r[0]).encode()) % 5 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded = plain_leaf(*r[:4], text)
            for left, right in way:
                folded = plain_hash([*left, folded, *right])
            found.append((r[0], built[s][0][at], built[s][-1][0], top[-1][0],
                          plain_hash([h for side in way for part in side for h in part]), folded, folded == top[-1][0]))
    return found


def key(row):
    return repr(tuple(row))


@pytest.mark.parametrize("levels", [1, 2, 3])
def test_manifest_equals_a_plain_one(spark, tmp_path, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    sizes = {"hot": 700, None: 17, "": 1, "é": 16, "one": 1, **{f"s{i}": 2 for i in range(20)}}
    rows = []
    for source, n in sizes.items():
        rows += [(len(rows) * 7 % 10_007 + i * 10_007, source, "en" if i % 3 else None, i, f"Text É {i}" if i % 4 else None)
                 for i in range(n)]
    rows += [rows[0], rows[0], (None, "hot", None, None, None), (None, "hot", None, None, ""), (5, "hot", "de", 1, "lower only")]
    docs = spark.createDataFrame([(*r, "own") for r in rows],
                                 "doc_id long, source string, lang string, n_chars long, text string, tree string")
    docs.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = manifest.manifest_proofs(spark, str(tmp_path)).collect()
    assert sorted(map(key, found)) == sorted(map(key, plain_manifest(rows)))
    assert 0 < sum(not r.verified for r in found) < len(rows) / 3


def test_one_document_and_none(spark, tmp_path):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    row = (1, "a", "en", 1, "x")
    one = manifest.manifest(spark.createDataFrame([row], schema)).first()
    assert one.leaf == one.subroot == one.root == one.folded_root == plain_leaf(*row) and one.verified
    assert one.proof_sha256 == plain_hash([])
    assert manifest.manifest(spark.createDataFrame([], schema)).count() == 0


def test_a_range_lacks_each_node_once():
    assert list(manifest.lacking(0, 300, 300)) == []
    lacks = list(manifest.lacking(20, 40, 300))
    assert len(lacks) == len(set(lacks)) == (20 - 16) + (48 - 40) + (16 - 2) + 1
