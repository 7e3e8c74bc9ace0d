"""Token ids as Parquet: encode texts, write them in id order, and read back any part.

A file has one row per document. Its columns can be read apart: a reader of counts or other metadata never
touches the ids. Ids are dictionary encoded, the ascending columns delta encoded; row groups and pages have
a set size and every page is indexed, so a filter on the document id reads a few pages only.
"""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arari.llm.common import chunks, read_named, text_bytes, whole_text
from arari.llm.encoding import byte_level, byte_level_ids, piece_hashes, piece_starts
from arari.session import new_run_dir

ROW_GROUP_BYTES = 64 << 20
PAGE_ROWS = 1_000
ID = "<u4"


class Encoder:
    """Token ids of texts, as the tokenizer's own ``encode`` gives them without adding special tokens."""

    def __init__(self, tokenizer: str) -> None:
        self.ids, self.whole = byte_level_ids(tokenizer), byte_level(tokenizer, plain=False)
        added = [re.escape(x.content.encode()) for x in self.whole.get_added_tokens_decoder().values()]
        self.added = re.compile(b"|".join(added) or b"(?!)")

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one text after another, and how many each has."""
        n = np.zeros(len(offsets) - 1, np.int64)
        full = np.flatnonzero(np.diff(offsets))
        starts = piece_starts(data, offsets[full])
        ids, each = self.ids(data, starts, piece_hashes(data, starts))
        if len(full):
            n[full] = np.add.reduceat(each, np.searchsorted(starts, offsets[full]))
        raw = data.tobytes()
        met = [x.start() for x in self.added.finditer(raw)]
        parts, done, at = [], 0, np.append(0, np.cumsum(n))
        for i in np.unique(np.searchsorted(offsets, met, "right") - 1):  # an added token divides a text in its own way
            own = self.whole.encode(raw[offsets[i]:offsets[i + 1]].decode(), add_special_tokens=False).ids
            parts += [ids[done:at[i]], np.array(own, ids.dtype)]
            done, n[i] = at[i + 1], len(own)
        return np.concatenate([*parts, ids[done:]]), n


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Write doc_id, n_tokens and tokens of each document (doc_id, text) to a new folder, ascending by doc_id.

    ``end_id`` ends every document; a null or empty text has no other id. ``tokenizer`` is a tokenizers file on
    the driver. Each row also has its part and the number of ids before it in that part, so that positions in
    the whole stream follow from one sum per part.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches):
        encoder, before, part = Encoder(shared.value), 0, TaskContext.get().partitionId()
        for whole in batches:
            data, offsets = text_bytes(whole.column("text"))
            for a, b in chunks(offsets):
                ids, n = encoder(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                ends = np.cumsum(n + 1)
                tokens = np.full(int(ends[-1]), end_id, np.int32)
                tokens[np.delete(np.arange(len(tokens)), ends - 1)] = ids
                tokens = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(tokens))
                yield pa.RecordBatch.from_arrays(
                    [whole.column("doc_id").slice(a, b - a), pa.array(np.full(b - a, part, np.int32)),
                     pa.array(before + ends - n - 1), pa.array(n + 1), tokens],
                    names=["doc_id", "part", "before", "n_tokens", "tokens"])
                before += len(tokens.values)

    kind = docs.schema["doc_id"].dataType.simpleString()
    (docs.select("doc_id", whole_text().alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, f"doc_id {kind}, part int, before long, n_tokens long, tokens array<int>")
     .write.options(**{"parquet.block.size": ROW_GROUP_BYTES, "parquet.page.row.count.limit": PAGE_ROWS,
                       "parquet.writer.version": "v2", "parquet.enable.dictionary#doc_id": "false",
                       "parquet.enable.dictionary#before": "false", "compression": "zstd"}).parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token folder, with ``start``: the number of ids of all documents before each."""
    rows = spark.read.parquet(path)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row per task that wrote
    base = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))
    return rows.join(F.broadcast(base), "part").select("doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "tokens")


def token_digests(rows: DataFrame) -> DataFrame:
    """``rows`` of ``read_tokens`` with a checksum of the ids in place of the ids."""

    def digest(batches):
        for batch in batches:
            tokens = batch.column("tokens")
            values, ends = tokens.values.to_numpy().astype(ID, copy=False), tokens.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "start", "n_tokens", "tokens").mapInArrow(
        digest, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def tokenised_documents(spark: SparkSession, path: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of a folder's ``documents`` and read them back: place, length and checksum of each."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    out = f"{new_run_dir(spark, 'tokens')}/ids"
    write_tokens(read_named(spark, path, "documents"), out, tokenizer)
    return token_digests(read_tokens(spark, out))
