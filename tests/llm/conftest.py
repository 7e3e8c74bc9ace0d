"""Small document tables for the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, score string, slot int"


def prose(n: int, seed: int, words: int = 4_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(words)}{'.' if k % 9 == 8 else ''}" for k in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank, very long, repeated and tied rows, with columns named like those that operators add."""
    base = prose(400, 1)
    near = base.replace("w1", "v1", 4)
    texts = [None, "", "   \n\t ", "one", "one two three", base, base, near, prose(300, 2) + " " + base[:700],
             prose(60_000, 3), "é́ ünï　code\x1c x  y \n\n z", "ha ha " * 200, prose(200, 5)]
    rows = [(i, t, None if i % 5 == 0 else "en", f"s{i % 3}", "own", i) for i, t in enumerate(texts)]
    rows += [rows[5], (None, prose(90, 6), "de", None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
