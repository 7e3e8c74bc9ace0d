"""Merkle manifest of a dataset: one root hash for all documents, and a proof for each.

Every document is a leaf of its source's tree; the roots of the sources are the leaves of one more tree. Up to
``FAN`` neighbours share a parent. Leaves are stored in blocks of ``FAN ** BLOCK_LEVELS`` neighbours.

Proofs are made for whole blocks. A task works out which nodes its leaves lack on their way up, each named once however
many leaves need it, gets them in one join, derives the nodes that its leaves share, and expands the proof of each leaf
from both.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arari.llm.common import read_named, stored

FAN = 16
BLOCK_LEVELS = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def _hash(parts: list[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def widths(leaves: int) -> list[int]:
    """Number of nodes on each level of a tree, from its leaves up to its root."""
    found = [leaves]
    while found[-1] > 1:
        found.append(-(-found[-1] // FAN))
    return found


def lacking(low: int, high: int, leaves: int) -> Iterator[tuple[int, int]]:
    """The nodes (level, place) that proofs of the leaves from ``low`` to before ``high`` need besides their own."""
    for level, width in enumerate(widths(leaves)[:-1]):
        begin, end = low // FAN * FAN, min(-(-high // FAN) * FAN, width)
        yield from ((level, at) for at in [*range(begin, low), *range(high, end)])
        low, high = begin // FAN, -(-end // FAN)


def grown(nodes: dict[tuple[int, int], str], low: int, high: int, leaves: int, levels: int | None = None) -> None:
    """Add to ``nodes`` the parents, up to the root or for ``levels``, of the leaves from ``low`` to before ``high``."""
    all_widths = widths(leaves)
    for level, width in enumerate(all_widths[:-1][:levels]):
        low, high = low // FAN, -(-high // FAN)
        for at in range(low, high):
            nodes[level + 1, at] = _hash([nodes[level, k] for k in range(at * FAN, min(at * FAN + FAN, width))])


def siblings(nodes: dict[tuple[int, int], str], at: int, leaves: int) -> list[tuple[list[str], list[str]]]:
    """For each level from a leaf to its root, the hashes left and right of its way up."""
    way = []
    for level, width in enumerate(widths(leaves)[:-1]):
        begin = at // FAN * FAN
        way.append(([nodes[level, k] for k in range(begin, at)],
                    [nodes[level, k] for k in range(at + 1, min(begin + FAN, width))]))
        at //= FAN
    return way


def climbed(leaf: str, way: list[tuple[list[str], list[str]]]) -> str:
    """The root that a leaf and the hashes beside its way up give."""
    for left, right in way:
        leaf = _hash([*left, leaf, *right])
    return leaf


def placed(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with ``at``, their place in their tree by ``order``, and ``leaves``, the number of rows of the tree.

    Rows are sorted in ranges and counted per range, so a tree of any size is spread over many tasks.
    """
    rows = stored(rows.repartitionByRange(tree, *order).withColumn("part", F.spark_partition_id()))
    parts = rows.groupBy(tree, "part").agg(F.count("*").alias("n"))  # one row per tree and range
    whole = Window.partitionBy(tree)
    parts = parts.select(F.col(tree).alias("of"), F.col("part").alias("in"), F.sum("n").over(whole).alias("leaves"),
                         (F.sum("n").over(whole.orderBy("part")) - F.col("n")).alias("before"))
    place = F.row_number().over(Window.partitionBy(tree, "part").orderBy(*order)) - 1
    return rows.withColumn("place", place).join(
        parts, F.col(tree).eqNullSafe(F.col("of")) & (F.col("part") == F.col("in"))).withColumn(
        "at", F.col("before") + F.col("place")).drop("part", "place", "before", "of", "in")


def tree_nodes(leaves: DataFrame) -> DataFrame:
    """Nodes (tree, level, at, hash, leaves) from the roots of blocks up; ``leaves`` has tree, at, leaves and hash.

    A tree of one block has its root only.
    """
    def fold(rows: pd.DataFrame) -> pd.DataFrame:
        first, total = int(rows["at"].min()), int(rows["leaves"].iloc[0])
        nodes = {(0, int(at)): h for at, h in zip(rows["at"], rows["hash"], strict=True)}
        grown(nodes, first, first + len(rows), total, BLOCK_LEVELS)
        level, at = max(nodes)
        return pd.DataFrame({"tree": rows["tree"].iloc[:1], "level": level, "at": at, "hash": nodes[level, at], "leaves": total})

    block = F.floor(F.col("at") / FAN ** BLOCK_LEVELS)
    top = stored(leaves.select("tree", "at", "leaves", "hash").groupBy("tree", block).applyInPandas(
        fold, "tree string, level int, at long, hash string, leaves long"))
    found = top
    parts = F.array_sort(F.collect_list(F.struct("at", "hash")))
    while True:
        wide = top.join(top.groupBy("tree").agg(F.count("*").alias("n")).where("n > 1").select(
            F.col("tree").alias("wide")), F.col("tree").eqNullSafe(F.col("wide")), "left_semi")
        if wide.isEmpty():
            return found
        top = stored(wide.groupBy("tree", (F.col("level") + 1).alias("level"), F.floor(F.col("at") / FAN).alias("at")).agg(
            F.sha2(F.array_join(F.transform(parts, lambda x: x["hash"]), ""), 256).alias("hash"),
            F.first("leaves").alias("leaves")))
        found = found.unionByName(top)


def _text(column: str) -> Column:
    value = F.col(column).cast("string")
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def leaf_hash(text: Column | None = None) -> Column:
    """Hash of a document's fields, each as its length in bytes and its value; a null is a hyphen.

    ``text`` stands for the text column's part where it isn't the document's own.
    """
    return F.sha2(F.concat(*[_text(c) for c in FIELDS[:-1]], _text("text") if text is None else text), 256)


def proofs(leaves: DataFrame, nodes: DataFrame, outer: DataFrame | None = None) -> DataFrame:
    """Check each leaf against its tree's root by the hashes beside its way up.

    ``leaves`` has tree, at, leaves, doc_id, hash and ``claimed`` (the hash to check). ``outer`` has the way of each
    tree's root through the tree above: tree, lefts, rights. The result has tree, doc_id, hash, proof_sha256 (of all
    hashes beside the way, level by level and from left to right), folded_root and, without ``outer``, the ways.
    """
    block, with_ways = FAN ** BLOCK_LEVELS, outer is None
    blocks = leaves.groupBy("tree", F.floor(F.col("at") / block).alias("block")).agg(F.first("leaves").alias("leaves"))

    @F.udf("array<struct<level:int,at:long>>")
    def missing(number, total):  # once per block
        return list(lacking(number * block, min((number + 1) * block, total), total))

    wanted = blocks.select("tree", "block", F.inline(missing("block", "leaves")))
    beside = wanted.alias("w").join(nodes.alias("n"), F.expr(
        "w.tree <=> n.tree and w.level = n.level and w.at = n.at")).groupBy("w.tree", "w.block").agg(
        F.collect_list(F.struct("n.level", "n.at", "n.hash")).alias("beside"))  # up to FAN - 1 a level
    extra = blocks.alias("b").join(beside.alias("s"), F.expr("b.tree <=> s.tree and b.block = s.block"), "left").select(
        "b.tree", "b.block", "s.beside")
    if with_ways:
        extra = extra.withColumns({c: F.array().cast("array<array<string>>") for c in ("lefts", "rights")})
    else:
        extra = extra.alias("e").join(outer.alias("o"), F.expr("e.tree <=> o.tree")).select("e.*", "o.lefts", "o.rights")

    def expand(own: pd.DataFrame, more: pd.DataFrame) -> pd.DataFrame:
        row = more.iloc[0]
        first, total = int(own["at"].min()), int(own["leaves"].iloc[0])
        nodes = {(0, int(at)): h for at, h in zip(own["at"], own["hash"], strict=True)}
        for x in row["beside"] if row["beside"] is not None else ():
            nodes[int(x["level"]), int(x["at"])] = x["hash"]
        grown(nodes, first, first + len(own), total, BLOCK_LEVELS)
        number = first // block
        for level in range(BLOCK_LEVELS, len(widths(total)) - 1):  # above the block, the way is the same for all its leaves
            number //= FAN
            nodes[level + 1, number] = _hash([nodes[level, k] for k in range(
                number * FAN, min(number * FAN + FAN, widths(total)[level]))])
        above = [(list(x), list(y)) for x, y in zip(row["lefts"], row["rights"], strict=True)]
        ways = [siblings(nodes, int(at), total) + above for at in own["at"]]
        return pd.DataFrame({
            "tree": own["tree"], "doc_id": own["doc_id"], "hash": own["hash"],
            "proof_sha256": [_hash([h for side in way for part in side for h in part]) for way in ways],
            "folded_root": [climbed(x, way) for x, way in zip(own["claimed"], ways, strict=True)],
            **({"lefts": [[x for x, _ in way] for way in ways], "rights": [[x for _, x in way] for way in ways]}
               if with_ways else {})})

    kind = leaves.schema["doc_id"].dataType.simpleString()
    schema = f"tree string, doc_id {kind}, hash string, proof_sha256 string, folded_root string"
    if with_ways:
        schema += ", lefts array<array<string>>, rights array<array<string>>"
    by = F.floor(F.col("at") / block).alias("block")
    extra = extra.select(*[F.col(c).alias(c) for c in extra.columns])  # apart from the columns of ``leaves``
    return leaves.groupBy("tree", by).cogroup(extra.groupBy("tree", "block")).applyInPandas(expand, schema)


def manifest(docs: DataFrame, changed: Column | None = None) -> DataFrame:
    """The leaf, the roots of source and dataset, and the checked proof of each document.

    ``docs`` has the columns in ``FIELDS``; others are left out. ``changed`` is a text to check in place of the
    document's own, null where it is unchanged. Repeated rows are leaves of their own. The result has doc_id, leaf,
    subroot, root, proof_sha256, folded_root and verified.
    """
    other = F.lit(None).cast("string") if changed is None else changed
    kept = docs.select(*FIELDS).withColumn("other", other)
    tampered = F.when(F.col("other").isNotNull(), leaf_hash(_text("other")))
    rows = kept.select(F.col("source").cast("string").alias("tree"), "doc_id", leaf_hash().alias("hash"),
                       F.coalesce(tampered, leaf_hash()).alias("claimed"))
    leaves = stored(placed(stored(rows), "tree", ["doc_id", "hash"]))
    nodes = stored(tree_nodes(leaves))
    roots = nodes.groupBy("tree").agg(F.max_by("hash", "level").alias("hash"))
    sources = stored(placed(roots.select(F.lit("").alias("tree"), F.col("tree").alias("doc_id"), "hash",
                                         F.col("hash").alias("claimed")), "tree", ["doc_id"]))
    outer = stored(proofs(sources, tree_nodes(sources)).select(
        F.col("doc_id").alias("tree"), F.col("hash").alias("subroot"), F.col("folded_root").alias("root"), "lefts", "rights"))
    return proofs(leaves, nodes, outer).alias("p").join(outer.alias("o"), F.expr("p.tree <=> o.tree")).select(
        "doc_id", F.col("hash").alias("leaf"), "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))


def lower_ascii(text: str) -> Column:
    return F.translate(F.col(text), string.ascii_uppercase, string.ascii_lowercase)


def manifest_proofs(spark: SparkSession, path: str) -> DataFrame:
    """Manifest of a folder's ``documents``; a fifth of them is checked with a text in lower case, to show what fails."""
    fifth = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return manifest(read_named(spark, path, "documents"), F.when(fifth, lower_ascii("text")))
