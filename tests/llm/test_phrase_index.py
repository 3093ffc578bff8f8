import re

import numpy as np
from corpus import documents, odd_texts, seeded, text

from bidtrail.llm import phrase_index as pi

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(body):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), body or ""))


def expected(body, items):
    own, hit, found = words(body), set(), set()
    for item, phrase in items:
        terms = words(phrase)
        n = min(13, len(terms))
        windows = {tuple(terms[i:i + n]) for i in range(len(terms) - n + 1)} if n else set()
        for i in range(len(own) - n + 1 if n else 0):
            if tuple(own[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(item))
    return len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)


def test_matches_plain_search(spark, monkeypatch):
    monkeypatch.setattr(pi, "QUERY_BLOCK_BYTES", 1500)
    monkeypatch.setattr(pi, "STEP_PHRASES", 11)
    rng = seeded()
    items = [(i, text(rng, n)) for i, n in enumerate([40, 30, 25, 13, 12, 5, 1, 60, 14])]
    items += [(20, None), (21, ""), (22, "..."), (23, items[0][1]), (23, items[1][1])]
    bodies = [text(rng, 400) for _ in range(20)] + odd_texts()
    for _, phrase in items[:9]:
        cut = phrase.split(" ")
        bodies += [text(rng, 80) + " " + phrase.upper() + " " + text(rng, 200), " ".join(cut[3:]), " ".join(cut[:9])]
    bodies += [items[0][1] + "!" + items[7][1]]
    benchmark = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "'x' AS doc_id")
    got = pi.contamination(documents(spark, bodies, "n_words item_id"), benchmark).drop("text_key").orderBy("doc_id").collect()
    assert [tuple(r[1:]) for r in got] == [expected(b, items) for b in bodies]


def test_nearby_words_match_with_slop(spark):
    docs = documents(spark, ["a b c x d e", "a b c d e", "e d c b a", "a b", "c d e"])
    benchmark = spark.createDataFrame([(1, "a b c d e")], "item_id long, text string")
    index = pi.build_index(docs)
    hits = lambda slop: {r.doc_id for r in pi.search(index, benchmark, slop=slop).where("item_id IS NOT NULL").collect()}
    assert hits(0) == {1}
    assert hits(1) == {0, 1}


def test_empty_tables(spark):
    docs = documents(spark, ["some words here"])
    benchmark = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert pi.contamination(docs.limit(0), benchmark).count() == 0
    assert pi.contamination(docs, benchmark.limit(0)).select("n_words", "n_hit", "contaminated").collect() == [(3, 0, False)]


def test_repeated_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "c"), (None, "a b")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, "a b")], "item_id long, text string")
    got = pi.contamination(docs, benchmark).select("doc_id", "n_hit").collect()
    assert sorted((r[0] or 0, r[1]) for r in got) == [(0, 2), (1, 0), (1, 2)]
