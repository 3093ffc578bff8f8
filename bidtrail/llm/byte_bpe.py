"""Byte-level BPE encoding with overlapping chunks, and decoding.

Texts of at most ``CHUNK_CHARS`` characters are encoded where they are read.
Longer ones are cut into chunks that overlap, so that one huge text is spread
over the cluster:

1. every chunk is split into pre-tokens on its own, from wherever it begins;
2. neighbouring chunks are stitched at the first boundary that both found in
   their overlap.  From a common boundary on, both splits are the same, because
   a pre-token depends only on the text from its start;
3. the pieces between stitches are encoded, and their ids concatenated.

The cut of a chunk is placed at a space that follows other characters, which is
a boundary wherever a split began, so the overlap always holds a stitch.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidtrail.llm.common import append_columns, read_table

#: Splits a text into pre-tokens, each of which is encoded by itself.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Encoding a chunk takes some hundredths of a second; smaller ones would mostly cost shuffles.
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 256

_PRE_TOKEN = regex.compile(PATTERN)
_CUT = regex.compile(r"\S(?=\s)")
_SPACE = regex.compile(r"\s")


#: Takes a text as a single pre-token.
_WHOLE = r"(?s:.+)"
#: The encodings built in this task, by their rank file's content and split pattern.
_ENCODINGS: dict[tuple[bytes, str], tiktoken.Encoding] = {}


def _encoding(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    if (ranks, pattern) not in _ENCODINGS:
        pairs = (line.split() for line in ranks.splitlines() if line)
        _ENCODINGS[ranks, pattern] = tiktoken.Encoding(
            "bpe", pat_str=pattern, special_tokens={},
            mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})
    return _ENCODINGS[ranks, pattern]


def read_ranks(path: str) -> bytes:
    """The rank file's content; it is sent to the tasks, which need no access to the path."""
    with open(path, "rb") as file:
        return file.read()


def _ids(ranks: bytes, text: str) -> bytes:
    if len(text) <= 2 * CHUNK_CHARS:
        return np.array(_encoding(ranks).encode_ordinary(text), "<u4").tobytes()
    # Only a huge word or gap leaves such a piece; the library's own split overflows its stack on huge gaps.
    encode_one = _encoding(ranks, _WHOLE).encode_ordinary
    return b"".join(np.array(encode_one(m.group()), "<u4").tobytes() for m in _PRE_TOKEN.finditer(text))


def cut_chunks(text: str, size: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> list[tuple[int, int]]:
    """Start and end of the overlapping chunks of a text."""
    chunks, start = [], 0
    while True:
        cut = _CUT.search(text, start + size)
        # Two characters more settle every boundary up to the cut.
        if cut is None or cut.end() + 2 >= len(text):
            return [*chunks, (start, len(text))]
        chunks.append((start, cut.end() + 2))
        start = max(start + 1, cut.end() - overlap)


def boundaries(chunk: str, start: int) -> list[int]:
    """Positions in the text where pre-tokens of a chunk end that don't end in white space.

    A piece that ends there is split in the same way when it stands alone.
    """
    return [start + m.end() for m in _PRE_TOKEN.finditer(chunk) if not _SPACE.match(chunk, m.end() - 1)]


def _encode_long(texts: DataFrame, ranks: bytes) -> DataFrame:
    """``(key, ids)`` for distinct long texts ``(key, text)``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                rows = [(key, n, start, text[start:end]) for n, (start, end) in enumerate(cut_chunks(text))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["key", "n", "start", "chunk"])

    def split(batch: pa.RecordBatch) -> list[pa.Array]:
        heads, tails = [], []
        for chunk, start in zip(batch.column(3).to_pylist(), batch.column(2).to_pylist()):
            ends = boundaries(chunk, start)
            last = start + len(chunk)
            heads.append([e for e in ends if e <= start + OVERLAP_CHARS])
            tails.append([e for e in ends if last - OVERLAP_CHARS - 2 <= e <= last - 2])
        return [pa.array(heads, pa.list_(pa.int64())), pa.array(tails, pa.list_(pa.int64()))]

    def encode(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([_ids(ranks, piece) for piece in batch.column(2).to_pylist()], pa.binary())]

    def join(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([b"".join(p["ids"] for p in parts) for parts in batch.column(1).to_pylist()], pa.binary())]

    chunks = texts.mapInArrow(cut, "key string, n long, start long, chunk string").repartition("key", "n")
    split_chunks = append_columns(chunks, "chunk", "head array<long>, tail array<long>", split)
    in_text = Window.partitionBy("key").orderBy("n")
    stitched = split_chunks.withColumn("end", F.array_min(F.array_intersect("tail", F.lead("head").over(in_text))))
    begin = F.coalesce(F.lag("end").over(in_text), F.lit(0))
    pieces = stitched.withColumn("begin", begin).select(
        "key", "n", F.substring("chunk", F.col("begin") - F.col("start") + 1,
                                F.coalesce("end", F.lit(2**31 - 1)) - F.col("begin")).alias("piece"))
    encoded = append_columns(pieces.repartition("key", "n"), "piece", "ids binary", encode)
    parts = encoded.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("n", "ids"))).alias("parts"))
    return parts.mapInArrow(lambda batches: (pa.RecordBatch.from_arrays([b.column(0), *join(b)], names=["key", "ids"])
                                             for b in batches), "key string, ids binary")


def encode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``docs`` and ``token_ids``: the ids of the whole text as little-endian unsigned 32-bit integers.

    Special tokens in a text are ordinary text.  A null text is encoded like
    an empty one, to no ids.  Rows are independent, so repeated rows and
    repeated ids do no harm; a column named ``token_ids`` is replaced.
    """
    docs = docs.drop("token_ids")
    is_long = F.coalesce(F.length("text") > CHUNK_CHARS, F.lit(False))

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
        return [pa.array([_ids(ranks, text or "") for text in texts], pa.binary())]

    short = append_columns(docs.where(~is_long), "text", "token_ids binary", run)
    long = docs.where(is_long).withColumn("__key", F.sha2("text", 256))
    distinct = long.groupBy("__key").agg(F.first("text").alias("text"))
    ids = _encode_long(distinct, ranks).toDF("__key", "token_ids")
    return short.unionByName(long.join(ids, "__key").drop("__key"))


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` and ``decoded``: the bytes of its ``token_ids``, concatenated; null ids give null."""

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        decode_bytes = _encoding(ranks).decode_bytes
        ids = batch.column(batch.schema.get_field_index("token_ids")).to_pylist()
        return [pa.array([None if i is None else decode_bytes(np.frombuffer(i, "<u4").tolist()) for i in ids],
                         pa.binary())]

    return append_columns(encoded, "token_ids", "decoded binary", run)


def default_ranks() -> bytes:
    """The multilingual vocabulary in the folder that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


def run_byte_bpe(spark: SparkSession, root: str) -> DataFrame:
    """Per document: number of tokens, and the SHA-256 of its ids and of the bytes decoded from them."""
    ranks = default_ranks()
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    ids = encode(docs, ranks).drop("text")
    return decode(ids, ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
