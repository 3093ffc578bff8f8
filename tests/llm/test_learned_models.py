from collections import Counter

import numpy as np
import pytest
from corpus import documents, odd_texts, seeded, text

from bidtrail.llm import language_id, masked_lm, quality_gam, quality_rules

#: Made-up words of two invented languages.
NORTH = ["skal", "bjork", "fjell", "vind", "hav", "gard", "natt", "lys", "stein", "vann"]
SOUTH = ["luna", "casa", "verde", "mare", "sole", "terra", "fiore", "notte", "strada", "vento"]


def languages(rng, n, length=60):
    return [(i, text(rng, length, NORTH if i % 2 else SOUTH), "north" if i % 2 else "south") for i in range(n)]


def test_language_of_unseen_texts(spark):
    rng = seeded()
    known = spark.createDataFrame(languages(rng, 80) + [(900, None, "south"), (901, "x", None)], "doc_id long, text string, lang string")
    dictionaries = language_id.learn_dictionaries(known)
    assert sorted(dictionaries) == ["north", "south"]
    fresh = languages(rng, 40, 12)
    docs = spark.createDataFrame(fresh, "doc_id long, text string, score string")
    got = {r.doc_id: r.lang_pred for r in language_id.predict_language(docs, dictionaries).collect()}
    assert got == {i: lang for i, _, lang in fresh}
    odd = language_id.predict_language(documents(spark, odd_texts() + ["123 ..."]), dictionaries).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in odd] == [True] * 4 + [False, False, False, True, True]
    assert all(0 <= r.score <= 1 for r in odd)
    assert language_id.learn_dictionaries(known.limit(0)) == {}
    assert [r.lang_pred for r in language_id.predict_language(docs, {}).collect()] == ["und"] * 40


def test_language_is_learned_from_whole_texts(spark):
    rng = seeded()
    # Made-up texts that open with a long passage in the other language.
    rows = [(i, text(rng, 600, SOUTH if i % 2 else NORTH) + text(rng, 3000, NORTH if i % 2 else SOUTH), "north" if i % 2 else "south")
            for i in range(20)]
    dictionaries = language_id.learn_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert dictionaries["north"].count(b"fjell") > 3 * dictionaries["south"].count(b"fjell")


def test_language_accuracy_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    got = language_id.run_language_id(spark, f"{data_dir}/sf0.01").where("held_out").join(docs, "doc_id")
    assert got.where("lang = lang_pred").count() >= 0.97 * got.count()


def test_gam_learns_steps_and_interactions():
    rng = np.random.default_rng(4)
    x = rng.uniform(0, 1, (4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality_gam.fit(x[:3000], y[:3000])
    assert np.mean((quality_gam.score(model, x[3000:]) > 0.5) == y[3000:]) > 0.93
    assert np.allclose(quality_gam.score(quality_gam.fit(x[:0], y[:0]), x), 0.5)
    assert (quality_gam.score(quality_gam.fit(x[:50] * 0, y[:50]), x) > 0).all()


def test_quality_on_held_out_documents(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    got = quality_gam.run_quality(spark, f"{data_dir}/sf0.01")
    assert got.where("score < 0 OR score > 1 OR score IS NULL").count() == 0
    tested = got.where("held_out").join(labels, "doc_id")
    assert tested.where("quality = predicted").count() >= 0.95 * tested.count()


def test_quality_of_odd_texts(spark):
    docs = documents(spark, odd_texts(), "score predicted")
    labels = spark.createDataFrame([(0, 1), (1, 0), (None, 1), (2, None), (4, 1)], "doc_id long, quality int")
    rows = quality_gam.with_quality(docs, quality_gam.train(docs, labels)).orderBy("doc_id").collect()
    assert len(rows) == len(odd_texts()) and rows[0].score == rows[1].score == rows[2].score
    assert quality_gam.with_quality(docs, quality_gam.train(docs, labels.limit(0))).count() == len(rows)


def plain_counts(body):
    """Words, their characters, symbols, repeated lines and words in repeated three-word windows."""
    body = body or ""
    words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", body) if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
    lines = [x for x in body.split("\n") if x.strip(" \t\n\v\f\r")]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in body), len(lines) - len(set(lines)), len(covered))


def test_rule_counts_match_plain_python(spark):
    rng = seeded()
    bodies = [text(rng, n, quality_words) for n in (0, 1, 2, 3, 4, 49, 50, 200, 600) for quality_words in
              (["a", "b#", "c|d"], NORTH + SOUTH, [str(i) for i in range(900)])]
    bodies += odd_texts() + [bodies[-1] + " " + bodies[-1], "a b c a b c", "same\nsame\n \n same"]
    ratios = [0.5] * quality_rules.BUCKETS
    got = quality_rules.judge(documents(spark, bodies, "n_words kept two"), ratios).orderBy("doc_id").collect()
    for row, body in zip(got, bodies, strict=True):
        counts = plain_counts(body)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts
        assert row.base_failed == (counts[0] < 50 or 2 * counts[4] > counts[0])
        assert row.llr == pytest.approx(0.5 if counts[0] else 0) and row.kept == (not row.base_failed)
        assert row.two == "mine"


def test_ratio_tells_trusted_texts_from_others(spark):
    rng = seeded()
    docs = spark.createDataFrame([(i, body) for i, body, _ in languages(rng, 60)], "doc_id long, text string")
    trusted = docs.where("doc_id % 2 = 1").select("doc_id")
    rows = quality_rules.judge(docs, quality_rules.log_ratios(docs, trusted)).collect()
    assert all(r.kept == bool(r.doc_id % 2) for r in rows)
    assert len(quality_rules.log_ratios(docs.limit(0), trusted.limit(0))) == quality_rules.BUCKETS


def test_masked_scores(spark):
    rng = seeded()
    pairs = list(zip(NORTH, SOUTH))
    ordered = [" ".join(w for _ in range(150) for w in rng.choice(pairs)) for _ in range(150)]
    docs = documents(spark, ordered + odd_texts(), "n_tokens")
    vocabulary, frequency = masked_lm.learn_vocabulary(docs)
    parameters = masked_lm.train(docs, vocabulary, frequency)
    shuffled = [" ".join(rng.sample(body.split(), 300)) for body in ordered[:20]]
    mean = lambda bodies: np.mean([r.mean_log_likelihood for r in masked_lm.with_scores(
        documents(spark, bodies), vocabulary, parameters).collect()])
    assert mean(ordered[:20]) > mean(shuffled) + 0.2
    rows = masked_lm.with_scores(docs, vocabulary, parameters).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows[-8:]] == [len((b or "").encode().split()) for b in odd_texts()]
    assert rows[-8].log_likelihood == 0 and rows[-8].mean_log_likelihood is None


def test_masked_scores_learn_from_short_texts(spark):
    rng = seeded()
    pairs = list(zip(NORTH, SOUTH))
    docs = documents(spark, [" ".join(rng.choice(pairs)) for _ in range(20_000)])
    vocabulary, frequency = masked_lm.learn_vocabulary(docs)
    parameters = masked_lm.train(docs, vocabulary, frequency)
    mixed = documents(spark, [" ".join(pair) for pair in pairs] + [" ".join(x) for x in zip(NORTH, SOUTH[1:])])
    scores = [r.log_likelihood for r in masked_lm.with_scores(mixed, vocabulary, parameters).orderBy("doc_id").collect()]
    assert np.mean(scores[:10]) > np.mean(scores[10:]) + 0.5


def test_words_seen_once_score_below_known_ones(spark):
    rng = seeded()
    # Made-up junk: words of random letters, each of them seen once.
    junk = lambda n: " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(n))
    known = junk(400).split()
    bodies = [text(rng, 100, known, 0) for _ in range(400)] + [junk(100) for _ in range(400)]
    docs = documents(spark, bodies)
    vocabulary, frequency = masked_lm.learn_vocabulary(docs)
    rows = masked_lm.with_scores(docs, vocabulary, masked_lm.train(docs, vocabulary, frequency)).orderBy("doc_id").collect()
    scores = [r.mean_log_likelihood for r in rows]
    assert min(scores[:400]) > max(scores[400:])


def test_units_spell_every_word(spark):
    docs = documents(spark, odd_texts() + [" ".join(NORTH + SOUTH)])
    vocabulary, frequency = masked_lm.learn_vocabulary(docs)
    for body in [*odd_texts(), "never seen ÿ \x01"]:
        spelt = b"".join(vocabulary[i] for i in masked_lm.Numbers(vocabulary).of((body or "").encode()))
        assert spelt == b"".join(b" " + word for word in (body or "").encode().split())
    assert frequency.sum() >= sum(len((b or "").encode().split()) for b in odd_texts())


def test_masked_probabilities_sum_to_one():
    net = masked_lm._unpack(masked_lm._start(np.arange(masked_lm.VOCABULARY)))
    around = np.tile([[5, 9, masked_lm.VOCABULARY, 70]], (masked_lm.VOCABULARY, 1))
    assert np.exp(masked_lm.log_probabilities(net, around, np.arange(masked_lm.VOCABULARY))).sum() == pytest.approx(1, abs=1e-3)


def test_masked_probabilities_equal_a_plain_softmax():
    rng = np.random.default_rng(3)
    net = masked_lm._unpack(rng.normal(0, 0.5, masked_lm.N_PARAMETERS).astype(np.float32))
    ids = rng.integers(0, masked_lm.VOCABULARY, 1500)
    around = masked_lm._windows(ids)
    got = masked_lm.log_probabilities(net, around, ids)
    for at in (0, 1, 700, 1499):
        hidden = np.tanh(sum(net["context"][side][around[at, side]] for side in range(4)))
        group, member = divmod(int(ids[at]), masked_lm.GROUPS)
        groups = np.exp(hidden @ net["group"] + net["group_bias"])
        members = np.exp(hidden @ net["member"] + net["member_bias"][group])
        assert got[at] == pytest.approx(np.log(groups[group] / groups.sum() * members[member] / members.sum()), abs=1e-4)


def test_windows_of_several_texts_stay_inside_each_text():
    end = masked_lm.VOCABULARY
    texts = [np.array(ids, np.uint16) for ids in ([7, 8, 9], [], [5], [0, 1])]
    assert masked_lm._windows(*texts).tolist() == [
        [end, end, 8, 9], [end, 7, 9, end], [7, 8, end, end], [end, end, end, end], [end, end, 1, end], [end, 0, end, end]]


def test_pieces_are_counted_inside_words():
    words = [(b" abab", 3), (b" ab", 2), (b" \x00\x00", 1), (" é".encode(), 5)]
    plain = Counter()
    for word, n in words:
        for size in range(2, masked_lm.PIECE_BYTES + 1):
            for at in range(len(word) - size + 1):
                plain[word[at:at + size]] += n
    assert {r["word"]: r["n"] for batch in masked_lm._pieces(words) for r in batch.to_pylist()} == plain
    assert list(masked_lm._pieces([])) == []


def test_masked_scores_of_an_empty_table(spark):
    docs = documents(spark, ["x"]).limit(0)
    vocabulary, frequency = masked_lm.learn_vocabulary(docs)
    assert masked_lm.with_scores(docs, vocabulary, masked_lm.train(docs, vocabulary, frequency)).count() == 0
