"""Tokenizer alignment against a plain version that compares every pair of tokens."""

from __future__ import annotations

import collections
import hashlib
import os

import numpy as np
import pytest
from test_operators import texts_of

from arari.llm import alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTES, PIECES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"


def plain(texts):
    """Counts, digest, best links and sum of counts of each text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_side, b_side = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    a_side.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    names = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    rows, held = [], collections.Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = [(i, bytes(names[c] for c in a_side.id_to_token(i)))
             for i in a_side.encode(whole.decode(), add_special_tokens=False).ids]
        b = [(i, bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i)
              else b_side.id_to_piece(i).replace("▁", " ").encode()) for i in b_side.encode(text or "")]
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            rows.append(([], [], [], []))
            continue
        a_ends, b_ends = (np.cumsum([len(x) for _, x in side]).tolist() for side in (a, b))
        links = [(i, j) for k, (i, x) in enumerate(a) for m, (j, y) in enumerate(b)
                 if a_ends[k] - len(x) < b_ends[m] and b_ends[m] - len(y) < a_ends[k]]
        groups, low = [], 0
        for end in sorted(set(a_ends) & set(b_ends)):
            groups.append("|".join(",".join(str(i) for (i, _), e in zip(side, ends, strict=True) if low < e <= end)
                                   for side, ends in ((a, a_ends), (b, b_ends))))
            low = end
        held.update(set(links))
        rows.append((a, b, groups, links))
    most = collections.Counter()
    for (i, _), n in held.items():
        most[i] = max(most[i], n)
    return [(len(a), len(b), len(g), len(x), hashlib.sha256(";".join(g).encode()).hexdigest() if g else "",
             sum(held[p] == most[p[0]] for p in x), sum(held[p] for p in x)) for a, b, g, x in rows]


@pytest.mark.parametrize("most", [alignment.SHARED_PAIRS, 0])
def test_groups_and_links_equal_a_comparison_of_all_tokens(spark, odd_docs, most):
    texts = [t for _, t in texts_of(odd_docs) if len(t) < 5_000]
    texts += ["a▁b", "x <|endoftext|> y</s>", " two  spaces ", "\n\n\tTab", "don't, won't!!", "漢字　かな ﬁ \x00", "🙂🙃 ok", "日本語" * 50]
    docs = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id long, text string").repartition(3)
    aligned = alignment.align(docs, BYTES, PIECES)
    rows = alignment.with_pair_counts(aligned, alignment.pair_counts(aligned), most).collect()
    found = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256, r.n_best, r.count_sum) for r in rows}
    assert len(rows) == len(texts) + 1
    assert found == dict(enumerate(plain(texts))) | {None: (0, 0, 0, 0, "", 0, 0)}


def test_no_documents(spark, no_docs):
    aligned = alignment.align(no_docs, BYTES, PIECES)
    assert alignment.with_pair_counts(aligned, alignment.pair_counts(aligned)).count() == 0


def test_a_long_text_is_cut_like_its_parts():
    rng = np.random.default_rng(3)
    a = np.unique(rng.integers(1, 100_000, 30_000))
    b = np.unique(rng.integers(1, 100_000, 20_000))
    a, b = np.append(a[a < 100_000], 100_000), np.append(b[b < 100_000], 100_000)
    cut_a, cut_b = alignment.common_cuts(a, b, np.array([0, len(a)]), np.array([0, len(b)]))
    shared = np.intersect1d(a, b)
    assert a[cut_a[1:] - 1].tolist() == b[cut_b[1:] - 1].tolist() == shared.tolist()
