"""From raw documents to token ids: a pipeline of the corpus operators.

Every stage takes what its predecessor kept.  Between stages the documents are
written as Parquet to the cluster's shared folder and read again, so that a lost
executor never costs more than its part of one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtrail.llm import byte_bpe, line_dedup, phrase_index, quality_gam, simhash
from bidtrail.llm.common import read_table
from bidtrail.sources.storage import shared_base


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts; it learns from the labels of these documents."""
    model = quality_gam.train(docs, read_table(spark, sf_dir, "labels"))
    return quality_gam.with_quality(docs, model).where("predicted = 1").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that another one with a smaller ``doc_id`` holds."""
    kept = line_dedup.dedup_lines(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast("long"))
    return kept.select(*docs.columns)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the texts of ``dropped (doc_id, text_key)``; another text with the same ``doc_id`` stays."""
    texts = dropped.select(F.col("doc_id").alias("dropped_id"), "text_key").distinct()
    return docs.join(texts, (docs["doc_id"] == texts["dropped_id"]) & (F.xxhash64(docs["text"]) == texts["text_key"]), "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of near duplicates.

    Repeated rows and near duplicates that share this ``doc_id`` all stay.
    """
    return _without(docs, simhash.near_duplicates(docs).where("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark text."""
    found = phrase_index.contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _without(docs, found.where("contaminated"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the token ids of their texts."""
    return byte_bpe.encode(docs, byte_bpe.default_ranks())


STAGES = [
    ("quality", keep_good_quality),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the documents that stay, with their token ids."""
    folder = f"{shared_base(spark)}/corpus_pipeline/{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
