import corpus_pipeline
import numpy as np
from corpus import odd_texts, seeded, text

from bidtrail.llm import byte_bpe


def test_stages_keep_the_columns_of_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    out = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert out.columns == [*docs.columns, "token_ids"]
    assert 0 < out.count() < docs.count()
    row = out.orderBy("doc_id").first()
    encoding = byte_bpe._encoding(byte_bpe.default_ranks())
    byte_bpe._ENCODINGS.clear()
    assert np.frombuffer(row.token_ids, "<u4").tolist() == encoding.encode_ordinary(row.text)


def test_every_stage_takes_odd_rows(spark, data_dir):
    rows = [(i if i % 5 else None, t, None, "mine") for i, t in enumerate(odd_texts() * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, component_id string")
    for _, stage in corpus_pipeline.STAGES:
        for table in (docs, docs.limit(0)):
            out = stage(spark, table, f"{data_dir}/sf0.001")
            assert set(docs.columns) <= set(out.columns)
            assert out.count() <= table.count()


def test_a_text_stays_when_another_one_with_its_id_goes(spark, scratch):
    rng = seeded(3)
    many = [f"word{i}" for i in range(500)]
    copied, unique, question = (text(rng, 80, many, 0) for _ in range(3))
    docs = spark.createDataFrame([(1, copied), (2, copied), (2, unique), (3, question), (3, unique + " x"), (None, "a"), (4, None)],
                                 "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    assert sorted(r.text or "" for r in left.where("doc_id < 3").collect()) == sorted([copied, unique])
    spark.createDataFrame([("q", question)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean = corpus_pipeline.drop_contaminated(spark, docs, scratch)
    assert sorted(r.text or "" for r in clean.collect()) == sorted([copied, copied, unique, unique + " x", "a", ""])
