"""Small document tables for the corpus operators; all texts are made up for the tests."""

import random

WORDS = ["alder", "birch", "cedar", "elm", "fir", "hazel", "larch", "maple", "oak", "pine", "rowan", "willow",
         "Ökobaum", "ROSE", "teak"]


def text(rng, n_words, words=WORDS, break_chance=0.1):
    return "".join(rng.choice(words) + ("\n" if rng.random() < break_chance else " ") for _ in range(n_words))


def odd_texts():
    """Texts that break careless code: null, empty, white space only, one huge word, control characters."""
    return [None, "", " ", "\n\n\n", "x" * 40_000, " \t\x0b\x0c\r a\x00b    c", "é" * 12, "😀 " * 30]


def documents(spark, texts, extra=""):
    """Rows ``(doc_id, text)``; ``extra`` adds text columns by name, each with one value, to provoke clashes."""
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for name in extra.split():
        df = df.selectExpr("*", f"'mine' AS {name}")
    return df


def seeded(seed=7):
    return random.Random(seed)
