"""Word-piece lengths of texts by a linear longest-match automaton, without building the pieces.

The vocabulary is a trie over bytes. Where a node has no child for the next byte, its failure link leads to
the node of what remains after the longest pieces at the front are taken off, and the number of those pieces
is stored with the link. Links and numbers are resolved for every node and byte beforehand, so each byte of a
text costs one look-up; all words of a batch advance together.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arari.llm.common import chunks, read_named, spaced, text_bytes, whole_text, with_result

NODE_BITS = 24
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def read_pieces(path: str) -> list[bytes]:
    """Byte strings of a rank file: one base64 piece and its rank per line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def automaton(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Moves by (node, byte), each the next node plus the pieces taken off in the higher bits; and the pieces
    left at each node when a word ends. A byte that no piece covers counts as one piece."""
    children: dict[tuple[int, int], int] = {}
    whole = [False]
    levels: list[list[tuple[int, int, int]]] = []
    for piece in [*(bytes([b]) for b in range(256)), *pieces]:
        node = 0
        for depth, byte in enumerate(piece):
            to = children.get((node, byte))
            if to is None:
                to = children[node, byte] = len(whole)
                whole.append(False)
                if depth == len(levels):
                    levels.append([])
                levels[depth].append((node, byte, to))
            node = to
        if node:
            whole[node] = True
    taken = 1 << NODE_BITS
    moves = np.zeros((len(whole), 256), np.int32)
    fail, count, left = np.zeros(len(whole), np.int64), np.zeros(len(whole), np.int64), np.zeros(len(whole), np.int64)
    is_piece = np.array(whole)
    for depth, level in enumerate(levels):
        above, byte, node = np.array(level).T
        on = moves[fail[above], byte] if depth else np.zeros(len(node), np.int32)
        fail[node] = np.where(is_piece[node], 0, on % taken)
        count[node] = np.where(is_piece[node], 1, count[above] + on // taken)
        left[node] = count[node] + left[fail[node]]
        if not depth:
            moves[0, byte] = node
        moves[node] = moves[fail[node]] + (count[node] * taken).astype(np.int32)[:, None]
        if depth + 1 < len(levels):
            above, byte, node = np.array(levels[depth + 1]).T
            moves[above, byte] = node
    return moves, left


def count_pieces(data: np.ndarray, offsets: np.ndarray, moves: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Greedy longest-match pieces of each text; every word is matched with one space before it."""
    data, begins = spaced(data, offsets)
    edge = np.diff((~_SPACE[data]).view(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    text = np.searchsorted(begins, starts, "right") - 1
    length = ends - starts
    order = np.argsort(-length, kind="stable")
    at, length = starts[order], length[order]
    state = np.full(len(at), int(moves[0, 32]), np.int64)
    total = np.zeros(len(at), np.int64)
    flat, mask = moves.ravel(), (1 << NODE_BITS) - 1
    longer = len(at) - np.searchsorted(length[::-1], np.arange(int(length.max(initial=0))), "right")
    for i, n in enumerate(longer.tolist()):
        step = flat[(state[:n] << 8) + data[at[:n] + i]]
        total[:n] += step >> NODE_BITS
        state[:n] = step & mask
    total += left[state]
    return np.bincount(text[order], total, len(offsets) - 1).astype(np.int64)


def with_piece_counts(docs: DataFrame, vocabulary: str, column: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of word pieces of each text; null and empty texts have none.

    ``vocabulary`` is a rank file on the driver. Its pieces, some hundred kilobytes, go to every task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_pieces(vocabulary))
    built = []

    def work(texts):
        if not built:
            built.append(automaton(shared.value))
        data, offsets = text_bytes(texts)
        found = [count_pieces(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], *built[0])
                 for a, b in chunks(offsets)]
        return pa.array(np.concatenate(found) if found else np.zeros(0, np.int64))

    return with_result(docs, column, T.LongType(), whole_text(), work)


def piece_counts(spark: SparkSession, path: str, vocabulary: str | None = None) -> DataFrame:
    """Words and word pieces of every document of a folder's ``documents``."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_named(spark, path, "documents").select("doc_id", "text")
    return with_piece_counts(docs, vocabulary).select("doc_id", F.octet_length(whole_text()).cast("long").alias("n_bytes"),
                                                      "n_tokens")
