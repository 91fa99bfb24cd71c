"""Held-out accuracy of the text classifiers on made-up languages and insults."""

import random

import pytest
from pyspark.sql import functions as F

from shoplake.llm import language_id, toxicity
from tests.llm.texts import documents, odd_documents, prose

SYLLABLES = {"aa": ("ka", "ro", "mi", "tu"), "bb": ("sch", "ein", "ung", "ver"), "cc": ("éa", "oux", "tre", "ill")}


def test_languages(spark):
    rng = random.Random(4)
    lang = lambda i: list(SYLLABLES)[i % 3]
    texts = [" ".join("".join(rng.choices(SYLLABLES[lang(i)], k=3)) for _ in range(5 + i % 60)) for i in range(300)]
    docs = documents(spark, texts).withColumn("lang", F.element_at(F.array(*map(F.lit, SYLLABLES)), (F.col("doc_id") % 3 + 1).cast("int")))
    network = language_id.train_language_network(docs.where("doc_id % 5 != 0"))
    found = language_id.identify_languages(docs.where("doc_id % 5 = 0"), network).collect()
    assert sum(r.lang_pred == lang(r.doc_id) for r in found) >= 0.95 * len(found)
    odd = language_id.identify_languages(odd_documents(spark), network).collect()
    assert len(odd) == 9 and all(r.lang_pred == "und" and r.score == 0 for r in odd if r.doc_id in (1, 2, 3, 7))
    with pytest.raises(ValueError):
        language_id.train_language_network(docs.limit(0))


def test_toxicity_of_words_that_tell_only_together(spark):
    # Two invented words are each in half of all texts; a text is toxic if it has both or neither.
    rng = random.Random(6)
    has = [(rng.random() < 0.5, rng.random() < 0.5) for _ in range(1_500)]
    letters = lambda words: " ".join("v" + "".join(chr(97 + int(d)) for d in w[1:]) for w in words)
    texts = [letters(prose(i, 60)) + " grumblefoot" * a + " ziggurat" * b for i, (a, b) in enumerate(has)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(a == b)) for i, (a, b) in enumerate(has)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels.where("doc_id % 3 != 0"))
    found = toxicity.score_toxicity(docs.where("doc_id % 3 = 0"), model).collect()
    right = sum((r.score >= 0.5) == (has[r.doc_id][0] == has[r.doc_id][1]) for r in found)
    assert right >= 0.95 * len(found)


def test_toxicity(spark):
    rng = random.Random(5)
    letters = lambda words: " ".join("v" + "".join(chr(97 + int(d)) for d in w[1:]) for w in words)
    texts = [letters(prose(i, 80)) + (" grumblefoot" + rng.choice(["s", "ing", ""]) if i % 4 == 0 else "") for i in range(600)]
    docs = documents(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.train_toxicity(docs, labels.where("doc_id % 7 != 0"))
    found = toxicity.score_toxicity(docs.where("doc_id % 7 = 0"), model).collect()
    assert sum((r.score >= 0.3) == (r.doc_id % 4 == 0) for r in found) >= 0.97 * len(found)
    assert toxicity.score_toxicity(odd_documents(spark), model).where("score between 0 and 1").count() == 9
    with pytest.raises(ValueError):
        toxicity.train_toxicity(docs, labels.where("toxic = 0"))
