import re
from collections import Counter

import numpy as np
from corpus import odd_texts, seeded, text

from bidtrail.llm import source_divergence as sd


def plain_divergence(rows, least, top):
    """The audit's rows by plain dictionaries and whole numbers."""
    groups, used = {}, {}
    for lang, source, body in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), body or ""))
        groups.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(words)
        used.setdefault(lang or "", Counter()).update(set(words))
    out = set()
    for lang, sources in groups.items():
        kept = [w for w, n in used[lang].items() if n >= least]
        share = lambda c: {w: 1 + 10**9 * (c[w] + 5) // (sum(c[x] for x in kept) + 5 * len(kept)) for w in kept}
        usual = share(sum(sources.values(), Counter()))
        own = {s: share(c) for s, c in sources.items()}
        for s, p in own.items():
            pairs = [(-sum(abs(p[w] - q[w]) for w in kept), o.encode()) for o, q in own.items() if o != s]
            terms = [(usual[w] - p[w], w.encode()) for w in kept if sources[s][w] and p[w] > usual[w]]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(sorted(found)[:most], 1)}
    return out


def documents(spark, rows):
    return spark.createDataFrame([(i, *row, "mine") for i, row in enumerate(rows)],
                                 "doc_id long, lang string, source string, text string, value string")


def test_matches_a_plain_count(spark, monkeypatch):
    rng = seeded()
    words = ["Alder", "bÏrch", "cedar", "ÉLM", "fir-tree", "ash", "x", "yew9yew"]
    rows = [(rng.choice(["de", "en", None]), rng.choice(["a", "b", "ü", "Z", None]), text(rng, rng.randrange(30), words[i % 4:]))
            for i in range(400)]
    rows += [("de", "a", body) for body in odd_texts()] + rows[:20] + [("rare", "a", "one"), ("rare", "b", None), ("lone", None, "two")]
    monkeypatch.setattr(sd, "BLOCK", 2)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    got = [tuple(r) for r in sd.source_divergence(documents(spark, rows), 30, 3).collect()]
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == len(set(got)) and set(got) == plain_divergence(rows, 30, 3)
    assert ("rare", "a", "pair", "b", 0, 1) in got


def test_empty_table(spark):
    assert sd.source_divergence(documents(spark, [("a", "b", "c")]).limit(0)).count() == 0


def test_shares_are_exact():
    rng = seeded()
    totals = [rng.randrange(1, 9 * 10**15) for _ in range(200)]
    counts = [rng.randrange(0, t + 1) for t in totals]
    assert sd.shares(np.array(counts), np.array(totals)).tolist() == [1 + 10**9 * c // t for c, t in zip(counts, totals)]
