"""Mixing sources to target weights over a tree of categories such as domain, language and source.

A token budget flows from the root to the leaves in proportion to weights. A node takes at most what its
documents can give, over as many epochs as allowed. What it can't take goes to its siblings first; only what
a whole subtree can't take reaches the siblings of its parent. Each leaf then takes a prefix of its documents
in a seeded order, whole epochs first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arari.llm.common import read_named, whole_text

BUCKETS = 1024
LONG_TOKENS = 1_000


def word_count(column: str = "text") -> Column:
    """Tokens of a text as runs of characters other than white space."""
    return F.regexp_count(whole_text(column), F.lit(r"\S+")).cast("long")


def _weight(weights: Mapping[str, float], path: Sequence[str]) -> Column:
    if not weights:
        return F.lit(1.0)
    known = F.create_map(*[F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))])
    return F.coalesce(F.try_element_at(known, F.concat_ws("/", *path)), F.lit(1.0))


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, float], budget: float,
                 epochs: int = 1) -> DataFrame:
    """Tokens that each leaf should give.

    ``leaves`` has the ``levels`` (strings, never null) and ``tokens``. ``weights`` names nodes by their path,
    such as ``web/en``, with a weight above 0 among their siblings; nodes that it doesn't name weigh 1. The
    result adds ``budget``. Leaves together get the whole budget, or all they can give if that is less.
    """
    room = F.sum(F.col("tokens") * F.lit(float(epochs)))
    given = leaves.agg(F.least(room, F.lit(float(budget))).alias("budget"))
    for depth in range(1, len(levels) + 1):
        path, above = list(levels[:depth]), list(levels[:depth - 1])
        nodes = leaves.groupBy(*path).agg(room.alias("room")).withColumn("weight", _weight(weights, path))
        nodes = nodes.join(given, above) if above else nodes.crossJoin(F.broadcast(given))  # one row: the root
        # Nodes that fill up soonest come first. A node is full if an even level over it and the later ones reaches its room.
        soonest = Window.partitionBy(*above).orderBy(F.col("room") / F.col("weight"), *path)
        rows = soonest.rowsBetween(Window.unboundedPreceding, -1)
        later = soonest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        left = F.greatest(F.lit(0.0), F.col("budget") - F.coalesce(F.sum("room").over(rows), F.lit(0.0)))
        nodes = nodes.withColumn("level", left / F.sum("weight").over(later))
        nodes = nodes.withColumn("open", F.when(F.col("room") > F.col("level") * F.col("weight"), F.col("level")))
        even = F.first("open", ignorenulls=True).over(soonest.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        given = nodes.withColumn("even", even).select(
            *path, F.coalesce(F.least("room", F.col("even") * F.col("weight")), F.col("room")).alias("budget"))
    return leaves.join(given, list(levels))


def select_mix(docs: DataFrame, levels: Sequence[str], weights: Mapping[str, float], share: float, epochs: int = 1,
               seed: int = 0, buckets: int = BUCKETS) -> DataFrame:
    """Choose documents so that ``share`` times the corpus's tokens follow the weights.

    ``docs`` has doc_id, tokens and the ``levels``; a null level is a category of its own with an empty name.
    The result has one row per document and epoch, with ``taken``: the tokens of the prefix that the budget
    covers. Only the last document of a leaf can be taken in part. Documents without tokens come along
    where their place in the order lies before the end of the prefix, or once if their leaf has no tokens at all.
    """
    docs = docs.select("doc_id", F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"),
                       *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in levels]).checkpoint()
    leaves = docs.groupBy(*levels).agg(F.sum("tokens").alias("tokens")).checkpoint()
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    leaves = leaf_budgets(leaves, levels, weights, share * total, epochs).withColumnRenamed("tokens", "leaf_tokens")
    whole = F.floor(F.col("budget") / F.greatest("leaf_tokens", F.lit(1)) + 1e-9)
    leaves = leaves.withColumn("full", F.when(F.col("leaf_tokens") == 0, 1).otherwise(whole))
    leaves = leaves.withColumn("rest", F.round(F.col("budget") - F.col("full") * F.col("leaf_tokens")).cast("long"))
    # Every epoch has an order of its own: a hash of seed, epoch and id, dealt over buckets by its leading bits.
    rows = docs.join(leaves.select(*levels, "full", "rest"), list(levels))
    rows = rows.withColumn("rank", F.xxhash64(F.lit(seed), "full", "doc_id"))
    rows = rows.withColumn("bucket", F.floor((F.col("rank") / 2.0 ** 64 + 0.5) * buckets))
    rows = rows.repartition(*levels, "bucket")  # after the join with its leaf, a large leaf would stay in one task
    before = F.sum("n").over(Window.partitionBy(*levels).orderBy("bucket")) - F.col("n")
    starts = rows.groupBy(*levels, "bucket").agg(F.sum("tokens").alias("n")).select(
        *levels, "bucket", before.alias("start"))
    order = Window.partitionBy(*levels, "bucket").orderBy("rank", "doc_id", "tokens").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("place", F.sum("tokens").over(order) - F.col("tokens")).join(starts, [*levels, "bucket"])
    left = F.col("rest") - F.col("start") - F.col("place")
    last = F.when(left > 0, F.col("full") + 1).otherwise(F.col("full"))
    rows = rows.withColumn("left", left).where(last > 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0).cast("long"), last - 1)))
    taken = F.when(F.col("epoch") == F.col("full"), F.least("tokens", "left")).otherwise(F.col("tokens"))
    return rows.select("doc_id", *levels, F.col("epoch").cast("int").alias("epoch"), "tokens", taken.alias("taken"))


def _described(docs: DataFrame) -> DataFrame:
    tokens = docs.select("doc_id", "lang", "source", word_count().alias("tokens"))
    return tokens.withColumn("domain", F.when(F.col("tokens") >= LONG_TOKENS, "long").otherwise("short"))


LEVELS = ("domain", "lang", "source")
WEIGHTS = {"short": 3.0, "long": 2.0, "short/en": 3.0, "long/en": 3.0}


def keep_mix(docs: DataFrame, share: float = 0.8, seed: int = 0) -> DataFrame:
    """The documents of one epoch that the weights choose, whole and with their columns as they are.

    Rows that share a doc_id stay or go together.
    """
    chosen = select_mix(_described(docs), LEVELS, WEIGHTS, share, seed=seed).select(
        F.col("doc_id").alias("chosen_id")).distinct()
    return docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["chosen_id"]), "left_semi")


def mixed_documents(spark: SparkSession, path: str) -> DataFrame:
    """Mix a folder's ``documents`` to weights over text length, language and source, repeating scarce ones up to twice."""
    docs = read_named(spark, path, "documents")
    return select_mix(_described(docs), LEVELS, WEIGHTS, share=0.8, epochs=2)
