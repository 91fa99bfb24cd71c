"""Small document tables for tests; all texts are made up."""

import random

SCHEMA = "doc_id long, text string, id string, ids string, length int, words string"


def documents(spark, texts, first=0):
    """Documents with the given texts, and columns whose names operators use inside."""
    return spark.createDataFrame([(first + i, text, "x", "y", 1, "z") for i, text in enumerate(texts)], SCHEMA)


def odd_documents(spark):
    """Null and empty texts, white space alone, a null id, a repeated row and a very long text."""
    rows = [(1, None), (2, ""), (3, " \n\t "), (None, "lonely row of words"), (4, "twice the same"), (4, "twice the same"),
            (5, "ünïcödé " * 60_000), (6, "x" * 200_000), (7, None)]
    return spark.createDataFrame([(*row, "x", "y", 1, "z") for row in rows], SCHEMA)


def prose(seed, count, vocabulary=400):
    """Random words from a fixed vocabulary."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def edited(words, seed, changes):
    rng = random.Random(seed)
    out = list(words)
    for at in rng.sample(range(len(out)), changes):
        out[at] = f"new{rng.randrange(10**6)}"
    return out
