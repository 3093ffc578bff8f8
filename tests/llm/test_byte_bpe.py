import numpy as np
import pytest
from corpus import documents, odd_texts, seeded, text

from bidtrail.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.default_ranks()


def long_texts():
    rng = seeded()
    mixed = ["can't", "we'll", "  ", "\n\n ", "12345", "naïve", "....", "!'s", "語", " \t", "x", "'r", "e"]
    return ["".join(rng.choice(mixed) + rng.choice(["", " "]) for _ in range(3000)) for _ in range(25)]


def test_ids_match_the_tokeniser_and_decode_back(spark, ranks, monkeypatch):
    monkeypatch.setattr(byte_bpe, "CHUNK_CHARS", 500)
    monkeypatch.setattr(byte_bpe, "OVERLAP_CHARS", 40)
    rng = seeded(2)
    bodies = long_texts() + [text(rng, 500)] * 3 + odd_texts() + [" " * 3000 + "end", "a" * 1700 + " b" * 900, "<|endoftext|>"]
    # A huge word or gap up to the end, and control characters that look like white space to some libraries.
    bodies += ["a" * 700 + " ", "a" * 700 + "\n\n", "^" * 700 + "\x1c b", ("\x1f" * 600 + " ") * 4, " " * 1_000_000]
    encoded = byte_bpe.encode(documents(spark, bodies, "key token_ids piece"), ranks)
    rows = byte_bpe.decode(encoded, ranks).collect()
    encoding = byte_bpe._encoding(ranks)
    byte_bpe._ENCODINGS.clear()
    assert len(rows) == len(bodies)
    for row in rows:
        body = bodies[row.doc_id] or ""
        if len(body) < 1_000_000:
            assert np.frombuffer(row.token_ids, "<u4").tolist() == encoding.encode_ordinary(body)
        assert bytes(row.decoded) == body.encode()
        assert row.key == "mine"


def test_chunks_always_share_a_boundary():
    for body in long_texts():
        chunks = byte_bpe.cut_chunks(body, 300, 30)
        assert chunks[0][0] == 0 and chunks[-1][1] == len(body) and len(chunks) > 5
        for (a, b), (c, d) in zip(chunks, chunks[1:]):
            left, right = byte_bpe.boundaries(body[a:b], a), byte_bpe.boundaries(body[c:d], c)
            assert set(e for e in left if c < e <= b - 2) & set(right)


def test_empty_table(spark, ranks):
    assert byte_bpe.encode(documents(spark, ["x"]).limit(0), ranks).count() == 0
