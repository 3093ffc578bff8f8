import numpy as np
from corpus import documents, odd_texts, seeded, text

from bidtrail.llm import toxicity

#: Made-up insults and plain words.
INSULTS = ["blorkhead", "snivelwort", "gruntling"]
PLAIN = [a + b for a in ("mar", "tel", "sov", "kin", "dra") for b in ("en", "ota", "ils", "ume", "ark", "o", "ipp")]


def labelled(spark, rng, n):
    rows = [(i, text(rng, 80, PLAIN + INSULTS if i % 4 == 0 else PLAIN), int(i % 4 == 0)) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_finds_insults_in_unseen_texts(spark):
    rng = seeded()
    known = labelled(spark, rng, 400)
    model = toxicity.train(known.drop("toxic"), known.select("doc_id", "toxic"))
    fresh = labelled(spark, rng, 80).withColumnRenamed("toxic", "expected").selectExpr("*", "'mine' AS score")
    rows = toxicity.with_toxicity(fresh, model).collect()
    assert np.mean([r.predicted == r.expected for r in rows]) > 0.95
    odd = toxicity.with_toxicity(documents(spark, [*odd_texts(), "gruntling " * 3, "gruntling " * 3]), model).orderBy("doc_id").collect()
    assert [r.predicted for r in odd] == [0] * len(odd_texts()) + [1, 1]
    assert odd[0].score == 0 and odd[-1].score == odd[-2].score


def test_without_examples(spark):
    docs = documents(spark, ["a b c", None])
    for labels in ([], [(0, 0), (None, 1), (1, None)], [(0, 1)]):
        model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert [r.predicted for r in toxicity.with_toxicity(docs, model).collect()] == [0, 0]
    assert toxicity.with_toxicity(docs.limit(0), model).count() == 0


def test_threshold_has_fewest_errors():
    assert toxicity.best_threshold(np.array([0.0, 1.0, 2.0, 3.0]), np.array([False, True, False, True])) in (0.5, 2.5)
    assert toxicity.best_threshold(np.zeros(0), np.zeros(0, bool)) > 0


def test_accuracy_on_held_out_documents(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    tested = toxicity.run_toxicity(spark, f"{data_dir}/sf0.1").where("held_out").join(labels, "doc_id")
    assert tested.where("toxic = predicted").count() >= 0.97 * tested.count()
    assert tested.where("toxic = 1 AND predicted = 1").count() >= 0.85 * tested.where("toxic = 1").count()
