import numpy as np
from corpus import documents, odd_texts, seeded, text

from bidtrail.llm import passage_dedup as pd_


def shingle_set(line):
    words = line.lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def expected(bodies):
    """All pairs of lines, linked at a Jaccard similarity of 0.8."""
    lines = [(d, n, shingle_set(x)) for d, b in enumerate(bodies) for n, x in enumerate((b or "").split("\n"))
             if len(x.encode().split()) >= 10]
    label = list(range(len(lines)))
    changed = True
    while changed:
        changed = False
        for i in range(len(lines)):
            for j in range(i):
                a, b = lines[i][2], lines[j][2]
                if label[i] != label[j] and 5 * len(a & b) >= 4 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    holders = {}
    for own, (doc, _, _) in zip(label, lines):
        holders.setdefault(own, set()).add(doc)
    return sorted((doc, n, min(holders[own]), doc != min(holders[own]))
                  for own, (doc, n, _) in zip(label, lines) if len(holders[own]) > 1)


def test_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(pd_, "BUCKET_BLOCK", 4)
    rng = seeded(11)
    many = [f"word{i}" for i in range(500)]
    passages = [text(rng, n, many, 0) for n in (12, 20, 60, 90)]
    bodies = []
    for _ in range(60):
        passage = rng.choice(passages).split()
        for _ in range(rng.choice([0, 0, 1, 2])):
            passage[rng.randrange(len(passage))] = rng.choice(many)
        bodies.append("\n".join([text(rng, 15, many, 0), " ".join(passage), "too short"]))
    bodies += odd_texts() * 2
    got = pd_.repeated_passages(documents(spark, bodies, "key paragraph"), min_words=10).collect()
    assert sorted(map(tuple, got)) == expected(bodies)


def test_similar_counts_repeated_shingles_once():
    sets = [np.array(x, np.int64) for x in ([1, 2, 3, 4, 5], [1, 1, 1, 2, 3, 4, 5], [1, 2, 3, 9, 8], [7])]
    assert pd_.similar(sets).tolist() == [0, 0, 2, 3]


def test_bands_find_pairs_at_the_threshold():
    assert (1 - 0.8**pd_.BAND_ROWS) ** pd_.band_count() <= pd_.MISSED


def test_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d e f g h i j k"), (1, "a b c d e f g h i j k")], "doc_id long, text string")
    assert pd_.repeated_passages(docs, min_words=10).count() == 0
    assert pd_.repeated_passages(docs.limit(0), min_words=10).count() == 0


def test_finds_passages_inside_other_lines(spark, scratch):
    rng = seeded(8)
    many = [f"word{i}" for i in range(500)]
    passage = text(rng, pd_.PASSAGE_WORDS, many, 0).split()
    wrapped = "\n".join(" ".join(passage[i:i + 4]) for i in range(0, len(passage), 4))
    around = lambda inner: f"{text(rng, 70, many, 0)} {inner} {text(rng, 70, many, 0)}"
    bodies = [around(" ".join(passage)), around(wrapped), text(rng, 150, many, 0), around(" ".join(passage).upper())]
    documents(spark, bodies).write.parquet(f"{scratch}/documents.parquet")
    rows = pd_.run_passage_dedup(spark, scratch).collect()
    assert {(r.doc_id, r.component_id, r.removed) for r in rows} == {(0, 0, False), (1, 0, True), (3, 0, True)}
    runs = {tuple(bodies[r.doc_id].lower().split()[r.first_word:r.first_word + r.n_words]) for r in rows}
    assert all(" ".join(run) in " ".join(passage) for run in runs)


def test_every_neighbourhood_has_a_run():
    rng = seeded(6)
    run, near = 16, pd_.PLACES
    texts = [text(rng, size, [f"word{i}" for i in range(900)], 0).encode().split() for size in (0, 3, run - 1, run, run + near - 1, 300, 5, 40)]
    texts.append([b"same"] * 400)
    numbers, places, hashes = pd_.chosen_runs(texts, run)
    for i, words in enumerate(texts):
        own = places[numbers == i]
        assert all(((own >= at) & (own < at + near)).any() for at in range(len(words) - run - near + 2))
        assert (own + run <= len(words)).all()
        alone = pd_.chosen_runs([words], run)
        assert alone[1].tolist() == own.tolist() and alone[2].tolist() == hashes[numbers == i].tolist()
    assert (numbers == len(texts) - 1).sum() < 400 / near + near


def test_stretches_against_all_pairs(spark):
    """Every shared run of the smallest length is found, and every stretch found is shared word for word."""
    rng = seeded(12)
    many = [f"word{i}" for i in range(400)]
    shared = [text(rng, n, many, 0) for n in (20, 29, 30, 60, 200)]
    bodies = [" ".join([text(rng, rng.randrange(40), many, 0), rng.choice(shared), text(rng, 9, many, 0), rng.choice(shared)])
              for _ in range(60)] + [shared[4]] * 40
    docs = documents(spark, bodies)
    words = [body.lower().split() for body in bodies]
    runs = lambda n, own: {tuple(own[i:i + n]) for i in range(len(own) - n + 1)}
    found = pd_.repeated_runs(docs, min_words=30).collect()
    for length, least in ((30, True), (30 - pd_.PLACES + 1, False)):
        held = [runs(length, own) for own in words]
        sharing = {d for d in range(len(words)) if any(held[d] & held[other] for other in range(len(words)) if other != d)}
        assert (sharing <= {r.doc_id for r in found}) if least else ({r.doc_id for r in found} <= sharing)
    for r in found:
        piece = words[r.doc_id][r.first_word:r.first_word + r.n_words]
        assert len(piece) == r.n_words and r.removed == (r.doc_id != r.component_id)
    assert max(r.n_words for r in found) >= 200 - 2 * pd_.PLACES


def test_runs_of_odd_texts(spark):
    docs = documents(spark, odd_texts() * 2)
    assert {r.doc_id % 8 for r in pd_.repeated_runs(docs, min_words=30).collect()} == {7}
    assert pd_.repeated_runs(docs.limit(0)).count() == 0
