"""Quality rules as weak supervision, in DataFrame functions only.

Each rule reads counts of a text and votes good, bad or not at all. Expectation-maximisation over all
documents estimates how often each rule gives each vote for good and for bad texts, and the posterior
probability of a good text decides, instead of asking that every rule passes. Documents only enter the
estimation as counts per combination of votes, so its tables have a fixed greatest length.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arari.llm.common import read_named, whole_text

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8
GOOD, NONE, BAD = 1, 0, -1


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) as counts per document.

    Words are separated by spaces and the characters 9 to 13. ``n_repeat_words`` counts the words inside
    eight-word windows that occur twice or more in the text, ``n_dup_lines`` the lines with a word that
    equal an earlier line. A null text has no words.
    """
    df = docs.select("doc_id", whole_text().alias("text"))
    df = df.withColumn("words", F.array_remove(F.split("text", SPACE), ""))
    df = df.withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    df = df.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"), F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_upper"),
        F.regexp_count("text", F.lit("!")).alias("n_shouts"), F.transform("words", lambda w: F.xxhash64(w)).alias("runs"))
    for reach in (1, 2, 4):  # hashes of 2, 4 and 8 words; those at the end of the text are too short and go below
        later = F.slice("runs", reach + 1, F.greatest(F.size("runs"), F.lit(1)))
        df = df.withColumn("runs", F.zip_with("runs", later, lambda a, b: F.xxhash64(a, b)))
    df = df.withColumn("runs", F.slice("runs", 1, F.greatest(F.size("runs") - WINDOW + 1, F.lit(0))))
    placed = F.array_sort(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("runs", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), placed))
    runs = F.col("runs")
    twice = F.filter(runs, lambda x, k: F.coalesce(F.get(runs, k - 1)["h"] == x["h"], F.lit(False))
                     | F.coalesce(F.get(runs, k + 1)["h"] == x["h"], F.lit(False)))
    start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
    covered = F.aggregate(F.array_sort(F.transform(twice, lambda x: x["i"])), start, lambda s, i: F.struct(
        (s["n"] + F.least(F.lit(WINDOW), i - s["last"])).alias("n"), i.alias("last")), lambda s: s["n"])
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("runs")


def _vote(value: Column, good: Column, bad: Column) -> Column:
    return F.when(value.isNull(), NONE).when(bad, BAD).when(good, GOOD).otherwise(NONE)


def rule_votes() -> dict[str, Column]:
    """The rules, over the columns of ``text_counts``."""
    words = F.when(F.col("n_words") > 0, F.col("n_words"))
    length, chars = F.col("word_chars") / words, F.when(F.col("word_chars") > 0, F.col("word_chars"))
    symbols, shouts, upper = F.col("n_symbols") / words, F.col("n_shouts") / words, F.col("n_upper") / chars
    lines = F.col("n_dup_lines") / F.when(F.col("n_lines") > 0, F.col("n_lines"))
    repeats = F.col("n_repeat_words") / words
    return {
        "enough_words": _vote(F.col("n_words"), F.col("n_words") >= 50, F.col("n_words") < 20),
        "word_length": _vote(length, length.between(3, 10), ~length.between(2, 15)),
        "few_symbols": _vote(symbols, symbols < 0.05, symbols > 0.3),
        "calm": _vote(shouts, shouts < 0.05, shouts > 0.3),
        "lower_case": _vote(upper, upper < 0.15, upper > 0.5),
        "own_lines": _vote(lines, lines < 0.05, lines > 0.3),
        "own_words": _vote(repeats, repeats < 0.05, repeats > 0.2),
    }


def _log_odds(table: dict[str, dict[int, float]], prior: float) -> Column:
    odds = F.lit(prior)
    for rule, by_vote in table.items():
        odds = odds + F.when(F.col(rule) == GOOD, by_vote[GOOD]).when(F.col(rule) == BAD, by_vote[BAD]).otherwise(
            by_vote[NONE])
    return odds


def fit_votes(votes: DataFrame, rules: list[str], turns: int = 15, belief: float = 0.02) -> Column:
    """The posterior probability of a good text as an expression over the votes of ``rules``.

    At first a text is good if no rule objects. ``belief`` is the weight, as a share of all documents, of the
    prior view that good texts rarely get a bad vote and bad texts get one from a third of the rules.
    """
    patterns = votes.groupBy(*rules).agg(F.count("*").alias("n")).checkpoint()  # 3 ** rules rows at most
    good = F.when(F.least(*rules) == BAD, 0.05).otherwise(0.98)
    before = {GOOD: (0.85, 0.4), NONE: (0.13, 0.27), BAD: (0.02, 0.33)}
    for _ in range(turns):
        sums = [F.sum(F.col("n") * good).alias("good"), F.sum("n").alias("all")]
        for rule in rules:
            for vote in (GOOD, NONE, BAD):
                here = F.when(F.col(rule) == vote, F.col("n")).otherwise(0)
                sums += [F.sum(here * good).alias(f"{rule} {vote} good"), F.sum(here).alias(f"{rule} {vote} all")]
        found = {k: float(v or 0) for k, v in patterns.agg(*sums).first().asDict().items()}
        extra = belief * found["all"] + 1
        n_good, n_bad = found["good"] + extra, found["all"] - found["good"] + extra
        table = {rule: {vote: math.log((found[f"{rule} {vote} good"] + extra * before[vote][0]) / n_good)
                        - math.log((found[f"{rule} {vote} all"] - found[f"{rule} {vote} good"]
                                    + extra * before[vote][1]) / n_bad) for vote in before} for rule in rules}
        good = 1 / (1 + F.exp(-_log_odds(table, math.log(n_good / n_bad))))
    return good


def vote_quality(docs: DataFrame) -> DataFrame:
    """Counts, votes and ``p_good`` for each document (doc_id, text), whose texts are read once."""
    rules = rule_votes()
    counts = text_counts(docs).checkpoint()
    votes = counts.select("*", *[v.alias(k) for k, v in rules.items()])
    return votes.withColumn("p_good", fit_votes(votes, [*rules]))


def quality_votes(spark: SparkSession, path: str) -> DataFrame:
    """Judge every document of a folder's ``documents`` by length, repetition and the combined votes."""
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return vote_quality(read_named(spark, path, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("p_good") >= 0.5)).alias("kept"), "p_good")
