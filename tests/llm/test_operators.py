"""Each corpus operator against a plain version of itself, on small and odd rows."""

from __future__ import annotations

import collections
import hashlib
import os
import re

import numpy as np
import pytest
from conftest import prose

from arari.llm import archives, boosted, leakage, mixing, near, pieces, repeats, sharding, tokens, voting

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def texts_of(df):
    return [(r.doc_id, r.text or "") for r in df.select("doc_id", "text").collect()]


def test_token_files_give_the_ids_of_whole_texts_back(spark, odd_docs, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    tokens.write_tokens(odd_docs, f"file://{tmp_path}/ids", file)
    found = tokens.read_tokens(spark, f"file://{tmp_path}/ids").collect()
    plain = Tokenizer.from_file(file)
    want = sorted((i is not None, i or 0, plain.encode(t, add_special_tokens=False).ids + [0]) for i, t in texts_of(odd_docs))
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.tokens) for r in found) == want
    found.sort(key=lambda r: r.start)
    assert [r.start for r in found] == np.cumsum([0] + [len(r.tokens) for r in found])[:-1].tolist()
    ids = [r.doc_id for r in found if r.doc_id is not None]
    assert ids == sorted(ids)


def plain_repeats(texts, length):
    seen = collections.Counter(t[k:k + length] for t in texts for k in range(len(t) - length + 1))
    kept = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - length + 1):
            if seen[t[k:k + length]] > 1:
                gone[k:k + length] = True
        kept.append(bytes(np.frombuffer(t, np.uint8)[~gone]))
    return kept


@pytest.mark.parametrize("common", [20_000, 1])
def test_repeated_passages_go_and_nothing_else(spark, monkeypatch, common):
    monkeypatch.setattr(repeats, "COMMON", common)
    shared, run = prose(80, 1), "ab" * 300
    texts = [None, "", "x" * 199, "x" * 200, "y" * 201, shared, shared, "q " + shared[:260] + " r", prose(50, 2) + shared[90:400],
             run, prose(70, 3) + shared[:199], "é" * 150 + shared[200:420]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r for r in repeats.without_repeats(docs).collect()}
    want = plain_repeats([(t or "").encode() for t in texts], 200)
    assert [bytes(found[i].kept) for i in range(len(texts))] == want
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_differencing_beats_dealing_in_order_and_keeps_equal_texts_together(spark, odd_docs, no_docs, monkeypatch):
    sizes = [int(x) for x in np.random.default_rng(1).integers(1, 10_000, 500)]
    total, went = sharding.difference([[s, 0, 0, 0] for s in sizes], 4)
    assert [sum(s for s, w in zip(sizes, went, strict=True) if w[0] == k) for k in range(4)] == total
    assert max(total) - min(total) <= 2
    monkeypatch.setattr(sharding, "BLOCK_UNITS", 3)
    rows = sharding.with_shards(odd_docs, 3).collect()
    assert len(rows) == odd_docs.count() and {r.shard for r in rows} <= {0, 1, 2}
    by_text = collections.defaultdict(set)
    for r in rows:
        by_text[r.text or ""].add(r.shard)
    assert all(len(x) == 1 for x in by_text.values())
    units = spark.createDataFrame([(str(i), s) for i, s in enumerate(sizes)], "unit string, size long")
    dealt = sharding.balanced_groups(units, 4, block_units=60).join(units, "unit").groupBy("shard").sum("size").collect()
    assert max(r[1] for r in dealt) - min(r[1] for r in dealt) < 100
    assert sharding.with_shards(no_docs).count() == 0


def test_slots_number_each_shard_without_gaps(spark):
    rows = spark.range(1_000).selectExpr("id doc_id", "cast(id % 3 as int) shard")
    for shard in range(3):
        slots = [r.slot for r in sharding.with_slots(rows, "doc_id", slot_rows=50).where(f"shard = {shard}").collect()]
        assert sorted(slots) == list(range(len(slots)))


def test_budgets_pass_shortages_to_siblings_before_other_branches(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 500), ("b", "x", 500), ("c", "x", 20)],
                                   "domain string, lang string, tokens long")
    found = {(r.domain, r.lang): r.budget for r in mixing.leaf_budgets(
        leaves, ["domain", "lang"], {"a": 2.0, "b": 1.0, "c": 1.0, "a/x": 1.0, "a/y": 1.0}, 400).collect()}
    # c can give 20 of its 100; the other 80 go to a and b as 2 to 1. x of a can give 10, so y takes the rest of a.
    assert found == pytest.approx({("a", "x"): 10, ("a", "y"): 760 / 3 - 10, ("b", "x"): 380 / 3, ("c", "x"): 20})


def test_mix_takes_the_budget_exactly_and_repeats_only_after_a_whole_epoch(spark, odd_docs, no_docs):
    docs = spark.range(2_000).selectExpr("id doc_id", "id % 7 + 1 tokens", "if(id % 10 = 0, 'rare', null) source")
    rows = mixing.select_mix(docs, ["source"], {}, share=0.3, epochs=3, buckets=16).collect()
    taken = collections.Counter()
    for r in rows:
        taken[r.source] += r.taken
    total = sum(i % 7 + 1 for i in range(2_000))
    assert sum(taken.values()) == pytest.approx(0.3 * total, abs=2)
    first = {r.doc_id for r in rows if r.source == "rare" and r.epoch == 0}
    assert len(first) == 200 and {r.doc_id for r in rows if r.source == "rare" and r.epoch == 1} <= first
    assert mixing.keep_mix(odd_docs, 1.0).count() == odd_docs.count()
    assert mixing.keep_mix(no_docs).count() == 0


def plain_leaks(text, items):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, met = split(text), set(), set()
    for item, t in items:
        own = split(t)
        n = min(10, len(own))
        for k in range(len(own) - n + 1 if n else 0):
            for at in range(len(words) - n + 1):
                if words[at:at + n] == own[k:k + n]:
                    hit.update(range(at, at + n))
                    met.add(str(item))
    return len(words), len(hit), sorted(met)


@pytest.mark.parametrize("bits", [leakage.FILTER_BITS, 1])
def test_every_shared_window_is_found(spark, monkeypatch, bits):
    monkeypatch.setattr(leakage, "FILTER_BITS", bits)
    items = [(1, prose(40, 1)), (2, None), (3, "Short item"), (10, prose(12, 2)), (4, "..."), (5, "Été ÉTÉ x1 y2 z3 a b c d e f"),
             (6, "short ITEM"), (7, prose(12, 2))]
    own = items[0][1]
    texts = [None, "", own, "a " + own[30:110].upper() + " b", "so short, ITEM short item", prose(9, 2), prose(10, 2) + " x",
             items[5][1], " ".join(own.split()[:9]), "short", prose(12, 2) + "! " + own[:90], prose(60_000, 3) + " " + own, own]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = leakage.with_leaks(docs, benchmark).collect()
    want = {i: plain_leaks(t, items) for i, t in enumerate(texts)}
    assert {r.doc_id: (r.leaks.n_words, r.leaks.n_hit, r.leaks["items"]) for r in found} == want
    assert all(r.leaks.n_hit == sum(s.last_word - s.first_word + 1 for s in r.leaks.spans) for r in found)
    assert {r.doc_id for r in leakage.drop_leaks(docs, benchmark).collect()} == {i for i, w in want.items() if not w[1]}


def test_leaks_of_odd_and_empty_tables(spark, odd_docs, no_docs):
    benchmark = spark.createDataFrame([(None, "one two three"), (2, None)], "item_id long, text string")
    named = odd_docs.withColumnsRenamed({"score": "leaks", "slot": "text_key"})
    found = leakage.with_leaks(named, benchmark)
    assert found.columns == ["doc_id", "text", "lang", "source", "text_key", "leaks"]
    assert {r.doc_id: r.leaks["items"] for r in found.collect() if r.leaks.n_hit} == {4: [""]}
    kept = leakage.drop_leaks(named, benchmark)
    assert kept.columns == named.columns and kept.count() == named.count() - 1
    assert leakage.with_leaks(no_docs, benchmark).count() == leakage.drop_leaks(no_docs, benchmark).count() == 0
    assert leakage.drop_leaks(named, benchmark.limit(0)).count() == named.count()


def test_a_table_of_one_short_document_has_its_leaks(spark):
    items = [(1, prose(40, 1)), (2, " ".join(prose(40, 1).split()[:3]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for n in range(13):
        text = " ".join(items[0][1].split()[:n])
        row = leakage.with_leaks(spark.createDataFrame([(n, text)], "doc_id long, text string").coalesce(1), benchmark).first()
        assert (row.leaks.n_words, row.leaks.n_hit, row.leaks["items"]) == plain_leaks(text, items)


def test_archives_give_pages_back_and_store_equal_payloads_once(spark, tmp_path):
    pages = spark.createDataFrame([(5, "http://a.example/ü x", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "v", ""),
                                   (7, "w\r\nX: y", "z" * 3_000_000)], "page_id long, url string, html string")
    folder = f"file://{tmp_path}/warc"
    found = {int(r.page_id): r for r in archives.read_archives(archives.write_archives(pages, folder), folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        2: ("response", None), 5: ("revisit", "2"), 3: ("response", None), 4: ("revisit", "3"), 7: ("response", None)}
    assert bytes(found[2].payload).decode() == "<p>é</p>" and found[5].payload_bytes == 9
    assert found[5].payload_digest == archives.digest("<p>é</p>".encode())
    assert found[7].payload_bytes == 3_000_000
    damaged = archives.record("1", None, b"abc", None, "2024-01-01T00:00:00Z").replace(b"abc", b"abd")
    with pytest.raises(ValueError):
        archives.parse(damaged)


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often, covered = collections.Counter(runs), set()
    for i, run in enumerate(runs):
        if often[run] > 1:
            covered.update(range(i, i + 8))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_text_counts_and_votes(spark, odd_docs, no_docs):
    texts = ["a b c d e f g h " * 3 + "x", "a\nb\na\n \n \n# | é　\x1c", *[t for _, t in texts_of(odd_docs)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: tuple(r[1:5]) + (r.n_repeat_words,) for r in voting.text_counts(docs).collect()}
    assert found == {i: plain_counts(t) for i, t in enumerate(texts)}
    clean = [prose(200, i) for i in range(60)]
    junk = ["BUY NOW!! ### $$$ " * 30 for _ in range(6)]
    judged = voting.vote_quality(spark.createDataFrame(list(enumerate(clean + junk)), "doc_id long, text string")).collect()
    assert all((r.p_good >= 0.5) == (r.doc_id < 60) for r in judged)
    assert voting.vote_quality(no_docs).count() == 0


def test_piece_counts_equal_greedy_matching(spark, odd_docs):
    file = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    known = set(pieces.read_pieces(file)) | {bytes([b]) for b in range(256)}
    longest = max(map(len, known))

    def plain(text):
        n = 0
        for word in text.encode().split():
            word = b" " + word
            while word:
                word = word[next(k for k in range(min(longest, len(word)), 0, -1) if word[:k] in known):]
                n += 1
        return n

    found = pieces.with_piece_counts(odd_docs, file).select("text", "n_tokens").collect()
    assert all(r.n_tokens == plain(r.text or "") for r in found)


def test_near_copies_share_a_class_and_others_do_not(spark, odd_docs, no_docs):
    rows = []
    for g in range(12):
        base = prose(300, 100 + g).split()
        for v in range(4):
            copy = list(base)
            copy[20 * v] = f"new{v}"
            rows.append((len(rows), " ".join(copy)))
    rows += [(100 + i, prose(150, 500 + i) + " " + prose(40, 9)) for i in range(30)]  # one common passage
    found = {r.doc_id: r.class_id for r in near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: i - i % 4 if i < 100 else i for i, _ in rows}
    odd = {(r.doc_id, r.class_id) for r in near.near_duplicates(odd_docs).collect()}
    assert {(0, 0), (1, 0), (5, 5), (6, 5), (7, 5), (2, 2), (3, 3)} <= odd
    assert near.near_duplicates(no_docs).count() == 0


def test_texts_with_equal_or_missing_ids_all_stay(spark):
    texts = [prose(60, i) for i in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (8, texts[3]), (None, texts[3]), (9, texts[4]), (None, None), (1, "")]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, text_key string").repartition(3)
    kept = near.keep_distinct(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted(
        [(0, texts[0]), (0, texts[1]), (7, texts[2]), (7, texts[3]), (9, texts[4]), (1, "")])


def test_exact_copies_do_not_hide_near_copies(spark):
    base = prose(100, 1).split()
    rows = [" ".join(base)] * 3_000 + [prose(100, 100 + i) for i in range(300)]
    for at in (20, 45, 70):
        rows.append(" ".join([*base[:at], "changed", *base[at + 1:]]))
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near.near_duplicates(docs).collect()}
    assert found == {i: 0 if i < 3_000 or i >= 3_300 else i for i in range(len(rows))}


def test_every_similar_pair_of_a_long_bucket_is_linked(spark, monkeypatch):
    """Pairs around the limit in one bucket, which takes several turns, against all pairs compared in plain Python."""
    monkeypatch.setattr(near, "CENTRES", 1)
    common = prose(120, 1)
    texts = {f"{i:02}": f"{common} {prose(10 + i % 7 * 8, 50 + i // 3)} {prose(4 * (i % 3), 200 + i)}" for i in range(40)}
    docs = spark.createDataFrame(list(texts.items()), "text_key string, text string")
    idf = near.shingle_weights(docs)

    def profile(text):
        words = text.lower().split()
        return collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))

    def weight(shingle):
        h, _ = next(near.shingles(near.pa.array([shingle])))
        return float(idf[h[0] >> np.uint64(64 - near.FREQUENCY_BITS)])

    weights = {}
    for text in texts.values():
        words = text.lower().split()
        for i in range(len(words) - 4):
            weights.setdefault(tuple(words[i:i + 5]), weight(" ".join(words[i:i + 5])))
    own = {k: profile(x) for k, x in texts.items()}

    def similarity(a, b):
        low = sum(weights[x] * min(own[a][x], own[b][x]) for x in own[a] | own[b])
        return low / sum(weights[x] * max(own[a][x], own[b][x]) for x in own[a] | own[b])

    expected = {(a, b) for a in texts for b in texts if a < b and similarity(a, b) >= 0.8}
    assert 5 < len(expected) < 600
    bucket = near.text_sums(docs, idf).select(
        "text_key", near.F.lit(1).alias("bucket"), near.F.col("text_key").alias("class"), "sums")
    centres = [near._centres(bucket, turn) for turn in range(3)]
    assert centres[1].count() < 40 and centres[2].count() == 40
    pairs = near._stars(bucket, centres[2])
    assert len(expected) <= pairs.count() < 40 * 39 // 2
    found = {(r.a, r.b) for r in near.similar_pairs(pairs, docs, idf).collect()}
    assert found == expected
    rare = collections.defaultdict(set)
    for r in near.rare_shingles(docs, idf).collect():
        rare[r.text_key].add(r.bucket)
    assert all(rare[a] & rare[b] for a, b in expected)


def test_a_pair_without_centres_in_a_long_bucket_is_linked(spark, monkeypatch):
    """One bucket holds all texts, and more of them than the centres of its turns."""
    monkeypatch.setattr(near, "CENTRES", 1)
    monkeypatch.setattr(near, "text_bands", lambda docs, idf: docs.withColumn("bands", near.F.array(near.F.lit(1))))
    base = prose(60, 7).split()
    rows = [prose(60, 1_000 + i) for i in range(700)] + [" ".join(base), " ".join([*base[:-1], "changed"])]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    place = near.F.pmod(near.F.xxhash64(near.F.md5("text"), near.F.lit(2)), near.F.lit(1 << 30)) / (1 << 30)
    assert docs.where("doc_id >= 700").where(place * len(rows) < 256).isEmpty()
    found = {r.doc_id: r.class_id for r in near.near_duplicates(docs).collect()}
    assert found == {i: min(i, 700) for i in range(len(rows))}


def test_components_follow_long_chains(spark):
    chain = spark.createDataFrame([(f"{i:03}", f"{i + 1:03}") for i in range(40)] + [("x", "y")], "a string, b string")
    found = {r.node: r["class"] for r in near.components(chain).collect()}
    assert found == {f"{i:03}": "000" for i in range(41)} | {"x": "x", "y": "x"}


def test_trees_learn_quality_of_documents_they_never_saw(spark, data_root, odd_docs):
    found = boosted.quality_scores(spark, f"{data_root}/sf0.01").join(
        spark.read.parquet(f"{data_root}/sf0.01/labels.parquet"), "doc_id").where("held_out").collect()
    good, bad = [r.score for r in found if r.quality == 1], [r.score for r in found if r.quality == 0]
    assert good and bad
    assert np.mean([[g > b for b in bad] for g in good]) > 0.9
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (5, None)], "doc_id long, quality int")
    trees = boosted.fit_quality(odd_docs, labels)
    assert boosted.score_quality(odd_docs, trees, "p").where("p between 0 and 1").count() == odd_docs.count()


def test_kept_text_digest_is_of_the_remaining_bytes(spark, tmp_path):
    spark.createDataFrame([(1, "short text")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    row = repeats.repeated_passages(spark, str(tmp_path)).first()
    assert (row.n_removed, row.kept_sha256) == (0, hashlib.sha256(b"short text").hexdigest())
