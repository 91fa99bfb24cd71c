"""Named text queries over the ``documents``, ``labels`` and ``pages`` tables of a folder.

Each takes the session and the folder, applies one operator to a whole table
and reports its result per document in a compact, comparable form.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import (
    byte_bpe,
    fingerprints,
    language_id,
    near_duplicates,
    packing,
    pii,
    quality_rules,
    substring_dedup,
    token_files,
    toxicity,
    url_rules,
)
from shoplake.llm.native import GAPS
from shoplake.llm.storage import stored
from shoplake.session import run_dir


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_path(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(id_col: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id's text modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of three quarters of the ids."""
    docs = read(spark, data_dir, "documents")
    if docs.isEmpty():  # nothing to learn from, and nothing to score
        return spark.createDataFrame([], "doc_id long, held_out boolean, score double, predicted int")
    labels = read(spark, data_dir, "labels").where(fold("doc_id", 4) != 2)
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels))
    return scored.select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4,096 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for every page address."""
    return url_rules.judge_urls(read(spark, data_dir, "pages"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    coded = byte_bpe.encode_and_decode(read(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.tiktoken"))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from four fifths of the labelled ids."""
    docs = read(spark, data_dir, "documents")
    if docs.isEmpty():
        return spark.createDataFrame([], "doc_id long, held_out boolean, lang_pred string, score double")
    network = language_id.train_language_network(docs.where(fold("doc_id", 5) != 0))
    found = language_id.identify_languages(docs, network)
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document, and whether base limits and learned rules keep it."""
    stats = stored(quality_rules.text_statistics(read(spark, data_dir, "documents")), "text-statistics")
    labels = read(spark, data_dir, "labels").select("doc_id", "quality").distinct()
    rules = quality_rules.learn_rules(stats.join(labels, "doc_id"))
    failed = quality_rules.base_failed()
    return stats.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & quality_rules.keeps(rules)).alias("kept"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, of a half-replaced copy, and their likeness."""
    found = fingerprints.fingerprint_edits(read(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        "near_edited", "near_next",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.find_personal_data(read(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base = F.filter("spans", lambda x: x["kind"].isin(*pii.FIXED_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in pii.FIXED_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(read(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, those removed as repeated passages, and a digest of the rest."""
    found = substring_dedup.remove_repeats(read(spark, data_dir, "documents"))
    kept = F.regexp_replace(F.btrim(F.coalesce("kept_text", F.lit("")), F.lit(GAPS)), "[\\x20\\x09-\\x0D]+", " ")
    return found.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids in the token files written for the table."""
    path = f"{run_dir(spark, 'token-files')}/ids"
    token_files.write_token_files(read(spark, data_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"))
    found = token_files.read_token_files(spark, path)
    return found.select("doc_id", "start", F.col("n_ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
