"""Cleaning of a document table for language-model training, stage by stage.

Each stage takes the session, the documents that the stage before it kept and
the folder of the other tables.  All but the last return the columns of the
documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import language_id, near_duplicates, packing, pii, substring_dedup
from shoplake.llm.queries import read, tokenizer_path
from shoplake.llm.storage import stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _with_text(docs: DataFrame, text_col: str) -> DataFrame:
    """The columns of documents with a changed text."""
    return docs.withColumn("text", F.col(text_col)).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Name every document's language by its text; documents without any go, null and empty texts among them."""
    if docs.isEmpty():  # nothing to learn from
        return docs.select(*COLUMNS)
    network = language_id.train_language_network(docs)
    found = language_id.identify_languages(docs, network, keep=("text", "source", "n_chars"))
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).withColumnRenamed("lang_pred", "lang").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates; documents without words have no duplicates."""
    return near_duplicates.drop_near_duplicates(docs).select(*COLUMNS)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents with nothing left go."""
    found = substring_dedup.remove_repeats(docs, keep=("lang", "source"))
    return _with_text(found.where("n_removed = 0 or n_removed < n_words"), "kept_text")


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Generalise personal data and secrets, and remove terms that disclose them; null and empty texts stay."""
    return _with_text(pii.find_personal_data(docs, keep=("lang", "source"), clean=True), "clean_text")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences; null and empty texts are a closing token each."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_duplicates", drop_near_duplicates),
    ("remove_repeated_passages", remove_repeated_passages),
    ("remove_personal_data", remove_personal_data),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table, each stage's result stored for the next."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
