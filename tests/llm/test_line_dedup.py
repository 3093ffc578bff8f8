import hashlib
import re

import numpy as np
from corpus import documents, odd_texts, seeded, text

from bidtrail.llm import line_dedup, perfect_hash

EDGES = re.compile(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$")


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), EDGES.sub("", line))


def expected(rows):
    """Every document's lines, without those that a smaller doc_id holds."""
    holders = {}
    for doc, body in rows:
        for line in (body or "").split("\n"):
            if len(key(line)) >= 10:
                holders.setdefault(key(line), set()).add(doc)
    out = {}
    for doc, body in rows:
        lines = (body or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == doc]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def corpus():
    rng = seeded()
    shared = [text(rng, 5, break_chance=0) for _ in range(12)]
    bodies = ["\n".join(rng.choice([lambda: rng.choice(shared), lambda: "\t " + rng.choice(shared).upper() + "\r",
                                    lambda: text(rng, 4, break_chance=0), lambda: "short"])()
                        for _ in range(rng.randrange(1, 12))) for _ in range(150)]
    return bodies + odd_texts() * 2 + ["éééééééééé", "éééééééééé", "ééééééééé", "ééééééééé"]


def test_matches_plain_python(spark):
    rows = list(enumerate(corpus()))
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in
           line_dedup.dedup_lines(documents(spark, [t for _, t in rows])).collect()}
    assert got == expected(rows)


def test_common_line_is_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "TASK_PROBES", 20)
    rows = list(enumerate(corpus()))
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in
           line_dedup.dedup_lines(documents(spark, [t for _, t in rows])).collect()}
    assert got == expected(rows)


def test_clashing_columns_null_and_repeated_ids(spark):
    line = "the same long line"
    docs = spark.createDataFrame([(None, line), (None, line), (1, line), (1, line), (2, line)],
                                 "doc_id long, text string").selectExpr("*", "'x' AS n_lines", "'mine' AS shard")
    got = sorted((r.doc_id or 0, r.n_dropped, r.text, r.shard) for r in line_dedup.dedup_lines(docs).collect())
    assert got == [(0, 0, line, "mine")] * 2 + [(1, 0, line, "mine")] * 2 + [(2, 1, "", "mine")]


def test_empty_table(spark):
    assert line_dedup.dedup_lines(documents(spark, ["x"]).limit(0)).count() == 0


def test_query_columns(spark, data_dir):
    df = line_dedup.run_line_dedup(spark, f"{data_dir}/sf0.001")
    assert df.dtypes == [("doc_id", "bigint"), ("n_lines", "bigint"), ("n_dropped", "bigint"), ("kept_sha256", "string")]
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").collect()]
    want = {d: (n, gone, hashlib.sha256(t.encode()).hexdigest()) for d, (n, gone, t) in expected(rows).items()}
    assert {r[0]: tuple(r[1:]) for r in df.collect()} == want


def test_perfect_hash_is_minimal():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    a[:100] = a[0]  # equal in one half only
    table = perfect_hash.build(a, b)
    assert sorted(perfect_hash.slots(table, a, b)) == list(range(a.size))
