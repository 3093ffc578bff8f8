from itertools import product

import pytest
from corpus import documents
from pyspark.sql import functions as F

from bidtrail.llm import hilbert_shards as hs


@pytest.mark.parametrize("dims, bits", [(2, 3), (3, 2), (3, 3), (4, 2)])
def test_curve_visits_every_cell_by_single_steps(dims, bits):
    cells = sorted(product(range(2**bits), repeat=dims), key=lambda p: hs.hilbert_index(p, bits))
    assert [hs.hilbert_index(p, bits) for p in cells] == list(range(2 ** (dims * bits)))
    assert all(sum(abs(x - y) for x, y in zip(a, b)) == 1 for a, b in zip(cells, cells[1:]))


def rows(spark, n):
    return spark.range(n).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.concat(F.lit("src"), F.col("id") % 7)).alias("source"),
        (F.col("id") * 37 % 1000).alias("size"), F.lit("mine").alias("slot"))


@pytest.mark.parametrize("n", [0, 1, 17, 40, 2013])
def test_shards_differ_by_one_row_at_most(spark, n):
    got = hs.hilbert_shards(rows(spark, n), ["source", "size"], "doc_id", 40).collect()
    assert sorted(r.doc_id for r in got) == list(range(n))
    by_shard = {s: sorted(r.slot for r in got if r.shard == s) for s in range(40)}
    assert {r.shard for r in got} <= set(range(40))
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    assert all(slots == list(range(len(slots))) for slots in by_shard.values())


def test_shards_are_narrow_in_every_column(spark):
    got = hs.hilbert_shards(rows(spark, 4000), ["source", "size"], "doc_id", 40)
    spans = got.groupBy("shard").agg((F.max("size") - F.min("size")).alias("span"), F.countDistinct("source").alias("n"))
    mean = spans.agg(F.avg("span"), F.avg("n")).first()
    assert mean[0] < 450 and mean[1] < 4


def test_written_shards_hold_whole_rows_and_few_addresses(spark, scratch):
    docs = rows(spark, 2000).select("doc_id", "size", F.concat(F.lit("https://www.site-"), F.col("doc_id") % 16, F.lit(".example/")).alias("source"),
                                    F.repeat(F.lit("text "), 3).alias("text"))
    hs.write_shards(docs, ["source", "size"], "doc_id", f"{scratch}/shards", 16)
    written = spark.read.parquet(f"{scratch}/shards")
    assert sorted(written.select(docs.columns).collect()) == sorted(docs.collect())
    assert written.groupBy("shard").agg(F.countDistinct("source").alias("n")).agg(F.avg("n")).first()[0] <= 6


def test_repeated_rows_and_keys_all_stay(spark):
    twice = rows(spark, 100).union(rows(spark, 100))
    got = hs.hilbert_shards(twice, ["source", "size"], "doc_id", 7)
    assert got.count() == 200 == got.select("shard", "slot").distinct().count()


def test_query(spark, data_dir):
    df = hs.run_hilbert_shards(spark, f"{data_dir}/sf0.001")
    assert df.columns == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    assert df.where("grown_shard IS NULL AND law = 'rows'").count() == df.count() > 0


def test_all_columns_null(spark):
    docs = documents(spark, [None] * 50).withColumn("text", F.lit(None).cast("string"))
    assert hs.hilbert_shards(docs, ["text"], "doc_id", 7).groupBy("shard").count().count() == 7
